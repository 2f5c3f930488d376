"""Jobs over parsed observations: parsing, rejects, deduplication and series views.

Every function takes the session and the folder holding the input tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import dedup, history, parse, series
from stationflow.operators.joins import STATIONS_MAX_ROWS, broadcast_if_small
from stationflow.plans import inputs
from stationflow.session import apply_job_conf, new_run_dir
from stationflow.sinks.lake import materialize
from stationflow.sources.json_pages import malformed_pages
from stationflow.sources.tables import read_table
from stationflow.streaming.ingest import undated_records


def parse_observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw wide station-day records melted into one typed row per measurement key.

    Records without a usable date go to a rejects table instead.
    """
    quarantine(inputs.rejects(spark, root), f"{new_run_dir(spark, 'parse')}/rejected_records")
    return inputs.observations(spark, root)


LOG = logging.getLogger(__name__)

REJECT_COLUMNS = ("record_id", "requested_station", "fetched_at", "reason", "raw_date")


def quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected records to their own table and return them as stored.

    The count per reason is logged and stored beside it, in ``{path}_by_reason``.
    """
    stored = materialize(rejects.select(*REJECT_COLUMNS), path)
    counts = materialize(parse.reject_counts(stored), f"{path}_by_reason")
    LOG.info("rejected records by reason: %s", {r.reason: r.rejected for r in counts.collect()})
    return stored


def reject_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose DATE is missing or unusable, quarantined with the reason.

    The rejects are written to a table of their own and read back from it.
    """
    return quarantine(inputs.rejects(spark, root), f"{new_run_dir(spark, 'rejects')}/rejected_records")


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivered version of each station, date and datatype."""
    return inputs.current(spark, root)


def drop_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Current observations with a usable value, the input of every series feature."""
    return inputs.values(spark, root)


# The request the window filter reproduces: the long-running station plus every
# station configured at location FIPS:27, five core datatypes, the 1990s.
REQUEST_STATIONS = ("QXW00000001",)
REQUEST_LOCATION = "FIPS:27"
REQUEST_DATATYPES = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD")
REQUEST_START = dt.date(1990, 1, 1)
REQUEST_END = dt.date(1999, 12, 31)


def restrict_to_request(
    observations: DataFrame,
    station_ids: DataFrame,
    datatypes: tuple[str, ...],
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Observations of the requested stations and datatypes within [start, end].

    ``station_ids`` is a one-column frame of station ids; it is joined with a
    left semi join, so repeated ids never repeat rows.
    """
    in_request = observations.filter(
        F.col("datatype").isin(*datatypes) & F.col("date").between(start, end)
    )
    ids = broadcast_if_small(station_ids.distinct(), STATIONS_MAX_ROWS)
    return in_request.join(ids, "station_id", "left_semi").select(*observations.columns)


def filter_request_window(spark: SparkSession, root: str) -> DataFrame:
    """Observations a fetch request for the configured stations, datatypes and decade returns."""
    stations = read_table(spark, root, "stations")
    requested = stations.filter(
        F.col("station_id").isin(*REQUEST_STATIONS) | (F.col("location") == REQUEST_LOCATION)
    ).select("station_id")
    return restrict_to_request(
        inputs.observations(spark, root),
        requested,
        REQUEST_DATATYPES,
        REQUEST_START,
        REQUEST_END,
    )


def group_series(spark: SparkSession, root: str) -> DataFrame:
    """Each station's datatype series as one ordered list of dated values."""
    return series.group_series(inputs.current(spark, root))


def series_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of every series, the range severity is scaled against."""
    return series.series_min_max(inputs.values(spark, root))


def missing_day_windows(spark: SparkSession, root: str) -> DataFrame:
    """Date windows in which a station delivered nothing, to be requested again."""
    return history.missing_day_windows(parse.observed_days(inputs.station_days(spark, root)))


def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Change log: every observation that a later delivery revised, from what to what."""
    return history.observation_revisions(inputs.observations(spark, root), inputs.standard_rules(spark, root))


def rejects_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records and malformed pages per station, reason and month, to find broken feeds."""
    apply_job_conf(spark)  # months are those of UTC
    pages = read_table(spark, root, "landed_pages")
    return parse.rejects_by_station(inputs.rejects(spark, root), undated_records(pages), malformed_pages(pages))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stored observations and the parsed batch as one bag, labelled by source."""
    stored = read_table(spark, root, "lake_observations")
    batch = inputs.observations(spark, root).select(
        "station_id", "date", "datatype", "value", "record_id", "fetched_at"
    )
    return dedup.union_batches(stored, batch).select(
        "station_id", "date", "datatype", "value", "record_id", "fetched_at", "source"
    )


def upsert_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended, duplicates dropped and final size of merging the parsed batch."""
    return dedup.upsert_audit(
        read_table(spark, root, "lake_observations"), inputs.observations(spark, root)
    )
