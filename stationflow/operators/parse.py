"""Melting raw wide station-day records into long-form observations.

A raw record is a ``map<string,string>`` holding ``DATE``, ``STATION`` and one key
per measurement. Each measurement key becomes one observation row. Records
whose date cannot be used go to a rejects output with a reason instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import record_date, second_token, tenths_value

# Map keys that describe the record rather than a measurement.
RECORD_KEYS = ("DATE", "STATION")

MISSING_DATE = "missing_date"
INVALID_DATE = "invalid_date"
MALFORMED_PAGE = "malformed_page"


def _date_text(record: Column) -> Column:
    return record.getItem("DATE")


def station_of(record: Column, requested_station: Column) -> Column:
    """Station id from the record's STATION (prefix removed), else the requested one."""
    return F.coalesce(second_token(record.getItem("STATION")), requested_station)


def dated_records(
    raw: DataFrame,
    record_col: str = "record",
    carry: tuple[str, ...] = ("record_id", "batch_id", "fetched_at"),
    requested_col: str = "requested_station",
) -> DataFrame:
    """Every record with a valid date: ``carry`` columns, station_id, date and the record as ``_record``."""
    record = F.col(record_col)
    return raw.select(
        *carry,
        station_of(record, F.col(requested_col)).alias("station_id"),
        record_date(_date_text(record)).alias("date"),
        record.alias("_record"),
    ).filter(F.col("date").isNotNull())


def melt_dated(dated: DataFrame, carry: tuple[str, ...] = (), divisor: int = 10, replaced: str | None = None) -> DataFrame:
    """One row per measurement key of :func:`dated_records`.

    ``replaced`` names a column with a list of keys to leave out of each record.

    The whole map is exploded and the record keys filtered out afterwards: a
    plain filter on the key column compiles into the generated code, while a
    ``map_filter`` lambda is interpreted and would be evaluated again by the
    filters Catalyst infers for ``explode``.
    """
    wanted = ~F.col("datatype").isin(*RECORD_KEYS)
    if replaced:
        wanted = wanted & ~F.array_contains(replaced, F.col("datatype"))
    columns = (*carry, "station_id", "date")
    return dated.select(
        *columns, *([replaced] if replaced else []), F.explode("_record").alias("datatype", "_text")
    ).filter(wanted).select(*columns, "datatype", tenths_value(F.col("_text"), divisor).alias("value"))


def melt_records(
    raw: DataFrame,
    record_col: str = "record",
    carry: tuple[str, ...] = ("record_id", "batch_id", "fetched_at"),
    requested_col: str = "requested_station",
    divisor: int = 10,
    by_station: bool = False,
) -> DataFrame:
    """One row per measurement key of every record with a valid date.

    A key present with a null value gives a row with a null value; an absent key
    gives none. Output: ``carry`` columns, station_id, date, datatype, value.

    With ``by_station`` each station's records are brought together first. A
    record is far smaller than its observations, and what is then grouped by
    station, or by station and more, needs no further shuffle.
    """
    dated = dated_records(raw, record_col, carry, requested_col)
    if by_station:
        dated = dated.repartition("station_id")
    return melt_dated(dated, carry, divisor)


def observed_days(raw: DataFrame, record_col: str = "record", requested_col: str = "requested_station") -> DataFrame:
    """Station and date of every record that holds at least one measurement, null values included."""
    record = F.col(record_col)
    measured = F.size(F.array_except(F.map_keys(record), F.array(*map(F.lit, RECORD_KEYS)))) > 0
    return raw.where(measured).select(
        station_of(record, F.col(requested_col)).alias("station_id"), record_date(_date_text(record)).alias("date")
    ).where("date is not null")


def reject_records(
    raw: DataFrame,
    record_col: str = "record",
    carry: tuple[str, ...] = ("record_id", "requested_station", "fetched_at"),
) -> DataFrame:
    """Records whose DATE is missing or unusable, with the reason and the raw text.

    ``missing_date`` when the DATE key is absent or null, else ``invalid_date``.
    Together with :func:`melt_records` every input record is handled exactly once.
    """
    text = _date_text(F.col(record_col))
    return (
        raw.select(*carry, text.alias("raw_date"))
        .filter(record_date(F.col("raw_date")).isNull())
        .select(
            *carry,
            F.when(F.col("raw_date").isNull(), F.lit(MISSING_DATE))
            .otherwise(F.lit(INVALID_DATE))
            .alias("reason"),
            "raw_date",
        )
    )


def rejects_by_station(records: DataFrame, landed_records: DataFrame, pages: DataFrame) -> DataFrame:
    """Rejects of both feeds per requested station, reason and month of arrival.

    ``records`` has ``record_id`` and ``fetched_at``, ``landed_records`` has
    ``page_id``, ``ordinal`` and ``landed_at`` (both with ``reason``), ``pages``
    are malformed pages with ``page_id`` and ``landed_at``. Copies of a delivery
    count once. They are dropped after the rejects are found, so only rejects
    are shuffled.
    """
    both = [
        records.dropDuplicates(["record_id"]).select("requested_station", "reason", F.col("fetched_at").alias("at")),
        landed_records.dropDuplicates(["page_id", "ordinal"]).select("requested_station", "reason", F.col("landed_at").alias("at")),
        pages.dropDuplicates(["page_id"]).select("requested_station", F.lit(MALFORMED_PAGE).alias("reason"), F.col("landed_at").alias("at")),
    ]
    every = both[0].unionByName(both[1]).unionByName(both[2])
    return every.groupBy("requested_station", "reason", F.trunc("at", "month").alias("fetch_month")).agg(
        F.count(F.lit(1)).alias("rejects"), F.max("at").alias("last_reject_at")
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Number of rejected records per reason."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))
