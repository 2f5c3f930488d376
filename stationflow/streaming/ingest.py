"""Structured Streaming ingest of landed JSON pages.

Pages land as Parquet files in a folder. The stream decodes each micro-batch,
quarantines malformed pages and undated records, and upserts the observations
into a stored table inside ``foreachBatch``.

Exactly-once without a transactional sink: every stored row carries the version
it came from (``landed_at``, ``page_id``, ``ordinal``) and the merge keeps the
greatest version per key. Replaying a micro-batch after a crash, re-landing a
page or receiving a late page therefore converges to the same table, and no
watermark is needed, so late corrections are never dropped. Progress lives in
the checkpoint folder.

Row-based windows cannot run on streaming frames, and a new record high
rescales every earlier severity in its series, so series signals are
recomputed over stored history after the stream (see :func:`touched_series`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from stationflow import schemas
from stationflow.operators import parse, rules
from stationflow.operators.dedup import OBSERVATION_KEY, keep_latest
from stationflow.sinks import lake
from stationflow.sources.json_pages import decode_pages, malformed_pages

VERSION = ("landed_at", "page_id", "ordinal")
_VERSION_FIELDS = [
    StructField("landed_at", TimestampType()),
    StructField("page_id", LongType()),
    StructField("ordinal", IntegerType()),
]

# Stored observations with the version of the landed record they came from.
VERSIONED_OBSERVATIONS = StructType(list(schemas.OBSERVATIONS.fields) + _VERSION_FIELDS)

# Latest landed version per key with its extreme-rule outcome.
VERSIONED_EXTREMES = StructType(
    list(schemas.OBSERVATIONS.fields)
    + [
        StructField("threshold", DoubleType()),
        StructField("condition", StringType()),
        StructField("is_extreme", schemas.WEATHER_SIGNALS["is_extreme"].dataType),
    ]
    + _VERSION_FIELDS
)

PAGE_REJECTS = StructType(
    [
        StructField("page_id", LongType()),
        StructField("requested_station", StringType()),
        StructField("page_offset", IntegerType()),
        StructField("landed_at", TimestampType()),
        StructField("reason", StringType()),
        StructField("body", StringType()),
    ]
)
RECORD_REJECTS = StructType(
    [
        StructField("page_id", LongType()),
        StructField("ordinal", IntegerType()),
        StructField("requested_station", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("reason", StringType()),
        StructField("raw_date", StringType()),
    ]
)


def landed_observations(pages: DataFrame) -> DataFrame:
    """Observations of every dated record in the pages, with their version columns."""
    return parse.melt_records(decode_pages(pages), carry=VERSION)


def undated_records(pages: DataFrame) -> DataFrame:
    """Landed records without a usable DATE."""
    return parse.reject_records(
        decode_pages(pages), carry=("page_id", "ordinal", "requested_station", "landed_at")
    )


def latest_versions(observations: DataFrame) -> DataFrame:
    """The greatest version per station, date and datatype within a set of landed rows."""
    return keep_latest(observations, OBSERVATION_KEY, order=VERSION, values=("value", *VERSION))


def read_landed_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Landed pages as a stream of Parquet files from ``landing_dir``.

    ``recursive`` also picks up files in subfolders (one folder per landing).
    """
    reader = spark.readStream.schema(schemas.LANDED_PAGES).option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def quarantine_batch(pages: DataFrame, rejects_root: str) -> None:
    """Upsert a micro-batch's malformed pages and undated records into their reject tables."""
    lake.upsert(malformed_pages(pages), f"{rejects_root}/pages", ("page_id",), PAGE_REJECTS, partition_by="requested_station")
    lake.upsert(
        undated_records(pages), f"{rejects_root}/records", ("page_id", "ordinal"), RECORD_REJECTS,
        partition_by="requested_station",
    )


def ingest_batch(pages: DataFrame, store_path: str, rejects_root: str) -> None:
    """Merge one micro-batch of pages into the versioned observation store."""
    pages = pages.persist()
    try:
        quarantine_batch(pages, rejects_root)
        lake.upsert(
            latest_versions(landed_observations(pages)),
            store_path,
            OBSERVATION_KEY,
            VERSIONED_OBSERVATIONS,
            order=VERSION,
            batch_wins=False,
        )
    finally:
        pages.unpersist()


def extremes_batch(pages: DataFrame, store_path: str, rules_df: DataFrame) -> None:
    """Merge one micro-batch into the latest-version store with each key's extreme outcome."""
    latest = latest_versions(landed_observations(pages))
    flagged = rules.attach_rules(latest, rules_df)
    value, above, below = F.col("value"), F.col("above"), F.col("below")
    over = F.coalesce(rules.breach_above(value, above), F.lit(False))
    extreme = rules.extreme_flag(value, above, below)
    outcome = flagged.select(
        *schemas.OBSERVATIONS.fieldNames(),
        F.when(extreme, F.when(over, above).otherwise(below)).alias("threshold"),
        F.when(extreme, F.when(over, F.lit("above")).otherwise(F.lit("below"))).alias("condition"),
        extreme.alias("is_extreme"),
        *VERSION,
    )
    lake.upsert(outcome, store_path, OBSERVATION_KEY, VERSIONED_EXTREMES, order=VERSION, batch_wins=False)


def start_stream(
    pages: DataFrame,
    handle_batch: Callable[[DataFrame], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``handle_batch`` on every micro-batch, tracking progress in ``checkpoint``."""
    writer = pages.writeStream.foreachBatch(lambda df, _epoch: handle_batch(df)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_ingest(spark: SparkSession, pages: DataFrame, store_path: str, rejects_root: str, checkpoint: str) -> None:
    """Ingest every page available now into the store, then stop."""
    query = start_stream(pages, lambda df: ingest_batch(df, store_path, rejects_root), checkpoint)
    query.awaitTermination()


def run_extremes(spark: SparkSession, pages: DataFrame, store_path: str, rules_df: DataFrame, checkpoint: str) -> None:
    """Maintain the latest-version extreme store from every page available now, then stop."""
    rules_df = rules_df.cache()
    query = start_stream(pages, lambda df: extremes_batch(df, store_path, rules_df), checkpoint)
    query.awaitTermination()


def current_extremes(store: DataFrame) -> DataFrame:
    """The events whose latest landed version is extreme."""
    return store.filter(F.col("is_extreme")).select(
        "station_id", "date", "datatype", "value", "threshold", "condition", "landed_at"
    )


def touched_series(pages: DataFrame) -> DataFrame:
    """Distinct (station_id, datatype) of every dated landed record."""
    return landed_observations(pages).select("station_id", "datatype").distinct()
