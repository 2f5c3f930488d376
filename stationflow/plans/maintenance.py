"""Looking after a published lake: restating a date range, taking over old files, checking signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.columns import record_date
from stationflow.operators import quality, series
from stationflow.operators.dedup import OBSERVATION_KEY
from stationflow.plans import inputs, streams
from stationflow.plans.loads import Reference, materialize, publish_batch, read_published, reference_inputs, work_dir
from stationflow.session import new_run_dir
from stationflow.sinks import lake
from stationflow.sources.tables import read_table

RELOAD_START, RELOAD_END = dt.date(2020, 1, 1), dt.date(2024, 12, 31)

#: What follows the station id in the name of a file that holds one station.
STATION_FILE_SUFFIX = "_weather_data.parquet"

_CHANGES = "station_id string, added bigint, revised bigint, unchanged bigint, extremes bigint, signals bigint"


def count_changes(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """How many of a batch's observations are new, revised or unchanged, per station.

    A stored null and a number differ. Both tables hold one row per observation.
    """
    if stored is None:
        stored = batch.where("false")
    before = stored.select(*OBSERVATION_KEY, F.col("value").alias("_before"), F.lit(True).alias("_stored"))
    known = F.col("_stored").isNotNull()
    same = F.col("value").eqNullSafe(F.col("_before"))
    return batch.join(before, list(OBSERVATION_KEY), "left").groupBy("station_id").agg(
        F.count_if(~known).alias("added"), F.count_if(known & ~same).alias("revised"), F.count_if(known & same).alias("unchanged")
    )


def with_derived_counts(spark: SparkSession, lake_root: str, stations: DataFrame) -> DataFrame:
    """``stations`` with each one's rows in the published events and signals."""
    for table, name in (("extreme_weather", "extremes"), ("weather_signals", "signals")):
        rows = read_published(spark, lake_root, table)
        if rows is None:
            stations = stations.withColumn(name, F.lit(0).cast("bigint"))
            continue
        counts = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
        stations = stations.join(counts, "station_id", "left").withColumn(name, F.coalesce("_n", F.lit(0))).drop("_n")
    return stations


def run_reload(spark: SparkSession, root: str, lake_root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Load the raw records dated from ``start`` to ``end`` again into a published lake.

    All six tables follow: values are upserted, and the events and signals of
    the stations concerned are rebuilt from their whole stored history. The load
    cursors stay where they are. Without a record in the range nothing is
    written. Returns one row per station with what changed.
    """
    batch = inputs.current(spark, root).where(F.col("date").between(start, end))
    work = work_dir(lake_root)
    batch = materialize(batch, f"{work}/batch")
    if batch.isEmpty():
        lake.remove_own_folder(spark, work)
        return spark.createDataFrame([], _CHANGES)
    stored = read_published(spark, lake_root, "weather_data")
    if stored is not None:
        stored = stored.where(F.col("date").between(start, end))
    changes = materialize(count_changes(stored, batch), f"{work}/changes")
    publish_batch(spark, lake_root, batch, reference_inputs(spark, root), csv=False)
    report = materialize(with_derived_counts(spark, lake_root, changes), f"{lake_root}/state/reloads/{start}_{end}")
    lake.remove_own_folder(spark, work)
    return report


def reload_date_range(
    spark: SparkSession, root: str, start_date: dt.date = RELOAD_START, end_date: dt.date = RELOAD_END
) -> DataFrame:
    """A chosen date range loaded again over the stored observations, with what it changed per station."""
    lake_root = new_run_dir(spark, "reload")
    publish_batch(spark, lake_root, read_table(spark, root, "lake_observations"), reference_inputs(spark, root), csv=False)
    return run_reload(spark, root, lake_root, start_date, end_date)


def read_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Observations from a folder of one Parquet file per station.

    The files hold ``date`` (text), ``type`` and ``value``. The station is the
    file's name without its suffix, exactly as written.
    """
    files = spark.read.schema("date string, type string, value double").option("pathGlobFilter", f"*{STATION_FILE_SUFFIX}").parquet(folder)
    # Spark gives the name as part of a URI, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    station = F.substr(name, F.lit(1), F.length(name) - len(STATION_FILE_SUFFIX))
    return files.select(station.alias("station_id"), record_date(F.col("date")).alias("date"), F.col("type").alias("datatype"), "value")


def migrate_files(spark: SparkSession, folder: str, lake_root: str, ref: Reference) -> DataFrame:
    """Publish a folder of station files as the six tables; returns one row per station.

    The files are only read. Running it again changes nothing.
    """
    work = work_dir(lake_root)
    batch = materialize(read_station_files(spark, folder), work)
    publish_batch(spark, lake_root, batch, ref, csv=False)
    spans = batch.select("station_id").distinct().join(read_published(spark, lake_root, "weather_data"), "station_id").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("observations"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return with_derived_counts(spark, lake_root, spans)


def check_stored_signals(spark: SparkSession, lake_root: str, rules: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Compare a lake's signals with those computed afresh from its observations.

    Works after any load. ``before`` is the signals table as it was before the
    load, to see how much the load changed; without it nothing counts as changed.
    """
    values = series.drop_missing_values(read_published(spark, lake_root, "weather_data"))
    recomputed = series.weather_signals(values, rules)
    stored = read_published(spark, lake_root, "weather_signals")
    return quality.compare_signals(recomputed if before is None else before, stored, recomputed)


def signals_refresh_equivalence(spark: SparkSession, root: str) -> DataFrame:
    """After landed pages refresh the stored signals, these equal a full recomputation, per station."""
    run_dir = new_run_dir(spark, "signals_equivalence")
    lake_root = f"{run_dir}/lake"
    rules = inputs.standard_rules(spark, root)
    before = materialize(series.weather_signals(series.drop_missing_values(read_table(spark, root, "lake_observations")), rules), f"{run_dir}/before")
    streams.land_and_refresh(spark, root, run_dir, lake_root, before, rules)
    return check_stored_signals(spark, lake_root, rules, before)
