"""The derived frames that jobs build on, over a folder of input tables.

Each function takes the session and the folder holding the input tables and
returns a lazy DataFrame; nothing runs until a job writes or collects. Jobs that
use a frame more than once materialise it themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import dedup, gather, parse, rules, series, star
from stationflow.session import new_run_dir
from stationflow.sinks.lake import materialize
from stationflow.sources.tables import read_table


def station_days(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_days")


def observations(spark: SparkSession, root: str, by_station: bool = False) -> DataFrame:
    """All parsed observations, repeated deliveries included."""
    return parse.melt_records(station_days(spark, root), by_station=by_station)


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw records without a usable date."""
    return parse.reject_records(station_days(spark, root))


def current(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivered version per station, date and datatype."""
    return dedup.current_from_records(station_days(spark, root))


def stored_current(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The current observations, computed once and read back from the job's run folder.

    A job with several outputs passes the stored copy to the functions below,
    so the raw records are read and deduplicated a single time.
    """
    return materialize(current(spark, root), f"{new_run_dir(spark, job)}/current")


def values(spark: SparkSession, root: str, observed: DataFrame | None = None) -> DataFrame:
    """Current observations with a usable value."""
    return series.drop_missing_values(current(spark, root) if observed is None else observed)


def standard_rules(spark: SparkSession, root: str, name: str = rules.DEFAULT_RULE_SET) -> DataFrame:
    return rules.rule_set(read_table(spark, root, "threshold_rules"), name)


def signals(spark: SparkSession, root: str, observed: DataFrame | None = None) -> DataFrame:
    usable = values(spark, root, observed)
    if observed is not None:
        usable = gather.gathered(usable, "station_id", rows=observed.count())
    return series.weather_signals(usable, standard_rules(spark, root))


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def dim_date(spark: SparkSession, root: str, observed: DataFrame | None = None) -> DataFrame:
    """The calendar of all observed days; later versions of an observation have its date, so any will do."""
    return star.build_dim_date(parse.observed_days(station_days(spark, root)) if observed is None else observed)


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return star.build_dim_location(stations(spark, root), read_table(spark, root, "location_lookup"))


def facts(spark: SparkSession, root: str, observed: DataFrame | None = None) -> DataFrame:
    observed = current(spark, root) if observed is None else observed
    return star.build_facts(observed, stations(spark, root), standard_rules(spark, root))


def events(spark: SparkSession, root: str, observed: DataFrame | None = None) -> DataFrame:
    return rules.extreme_events(current(spark, root) if observed is None else observed, standard_rules(spark, root))
