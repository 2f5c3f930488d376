"""Keeping the latest version per key, bag unions and upsert accounting.

Deduplication is written as a grouped ``max_by`` of the value columns over an
ordering struct. Unlike ``row_number`` over a window, an aggregate combines
map-side before the shuffle, so a key delivered thousands of times (one station
re-fetched over and over) never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators import gather, parse

# In the order of a series, so that one sort serves grouping, signals and files.
OBSERVATION_KEY = ("station_id", "datatype", "date")


def keep_latest(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``key``: the ``values`` of the row greatest in ``order``.

    The ordering struct compares its fields left to right, so ties on earlier
    fields fall through to later ones; rows tied on every ``order`` field are
    interchangeable (delivery copies) and any one is kept. Null keys group
    together.
    """
    ordering = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), ordering).alias("_latest")
    return df.groupBy(*key).agg(latest).select(
        *key, *[F.col(f"_latest.{c}").alias(c) for c in values]
    )


def current_observations(observations: DataFrame) -> DataFrame:
    """The latest delivered value per station, date and datatype.

    Latest means the greatest ``fetched_at``, ties broken by the greatest
    ``record_id``; rows repeated by a landing retry are the same delivery. A
    later null replaces an earlier number and the other way round.
    """
    return keep_latest(
        observations,
        OBSERVATION_KEY,
        order=("fetched_at", "record_id"),
        values=("value",),
    ).select("station_id", "date", "datatype", "value")


def current_from_records(raw: DataFrame) -> DataFrame:
    """:func:`current_observations` of raw records, with each station's rows in one task.

    The versions of a day are compared as whole records, of which there are far
    fewer than observations: a record keeps the measurements that no later
    record of its station and day holds. Records are dealt out by station and
    day for that, so one station delivered over and over is shared by many
    tasks. Only what is left, a calendar's worth at most, is gathered by station.
    The records are counted first, so that there are tasks enough for them.
    """
    version = ("fetched_at", "record_id")
    size = {"rows": raw.count(), "per_task": gather.RECORDS_PER_TASK}
    dated = gather.gathered(parse.dated_records(raw, carry=version), "station_id", "date", **size)
    latest_first = Window.partitionBy("station_id", "date").orderBy(*[F.desc(c) for c in version])
    keys = F.map_keys("_record")
    later = F.collect_set(keys).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    compared = dated.select("station_id", "date", "_record", F.flatten(later).alias("_later"))
    left = compared.where((F.size("_later") == 0) | (F.size(F.array_except(keys, "_later")) > 0))
    return parse.melt_dated(gather.gathered(left, "station_id", **size), replaced="_later")


def union_batches(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union of stored rows and a new batch, aligned by column name.

    Adds ``source`` = 'stored' or 'new'; columns missing on one side are null.
    """
    return stored.withColumn("source", F.lit("stored")).unionByName(
        batch.withColumn("source", F.lit("new")), allowMissingColumns=True
    )


def upsert_audit(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str] = OBSERVATION_KEY,
    table_name: str = "weather_data",
) -> DataFrame:
    """Rows appended, duplicates dropped and final size of merging ``batch``.

    One aggregation over the keyed union: ``final_rows`` is the number of
    distinct keys, ``duplicates_dropped`` the rows that did not survive.
    """
    keyed = stored.select(*key).withColumn("_new", F.lit(0)).unionByName(
        batch.select(*key).withColumn("_new", F.lit(1))
    )
    per_key = keyed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_new").alias("_new_rows")
    )
    return per_key.agg(
        F.coalesce(F.sum("_new_rows"), F.lit(0)).cast("bigint").alias("rows_appended"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1)))
        .cast("bigint")
        .alias("duplicates_dropped"),
        F.count(F.lit(1)).cast("bigint").alias("final_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*")
