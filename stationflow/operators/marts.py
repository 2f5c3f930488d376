"""Staging views and the two marts on top of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import is_weekend, season
from stationflow.operators.joins import CALENDAR_MAX_ROWS, broadcast_if_small

CALENDAR_ATTRIBUTES = ("date", "year", "month", "day", "season", "is_weekend")


def stg_observations(facts: DataFrame) -> DataFrame:
    """The fact's analysis columns plus station, without the date."""
    return facts.select(
        "station_id", "observation_id", "date_id", "location_id", "datatype", "value", "is_extreme"
    )


def stg_date(dim_date: DataFrame) -> DataFrame:
    """The date dimension without rows whose date is null."""
    return dim_date.filter(F.col("date").isNotNull()).select(
        "date_id", "date", "year", "month", "day", "season", "is_weekend"
    )


def stg_signals(signals: DataFrame) -> DataFrame:
    """The signal table's nine feature columns and station."""
    return signals.select(
        "station_id",
        "date",
        "datatype",
        "value",
        "rolling_avg_7d",
        "rolling_avg_30d",
        "deviation",
        "is_extreme",
        "severity_score",
        "consecutive_days",
    )


def with_calendar(rows: DataFrame) -> DataFrame:
    """``rows`` with the calendar attributes of their own date.

    The same as joining a calendar built from the same rows, without the join
    and without reading them twice for it.
    """
    d = F.col("date")
    return rows.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d), "season": season(F.month(d)), "is_weekend": is_weekend(d)})


def mart_extremes(staged_observations: DataFrame, staged_dates: DataFrame) -> DataFrame:
    """Extreme facts with the calendar of the matching ``date_id``; null when unmatched.

    The calendar has one row per observed day; it is counted and then sent to
    all executors, so pass a stored one.
    """
    calendar = broadcast_if_small(staged_dates.select("date_id", *CALENDAR_ATTRIBUTES), CALENDAR_MAX_ROWS)
    extreme = staged_observations.filter(F.col("is_extreme")).select(
        "station_id", "observation_id", "datatype", "value", "date_id"
    )
    return extreme.join(calendar, "date_id", "left").select(
        "station_id", "observation_id", "datatype", "value", *CALENDAR_ATTRIBUTES
    )


def mart_signals(staged_signals: DataFrame, staged_dates: DataFrame) -> DataFrame:
    """All signal rows with the calendar joined on date; the output date is the calendar's."""
    calendar = broadcast_if_small(staged_dates.select(*CALENDAR_ATTRIBUTES), CALENDAR_MAX_ROWS).alias("d")
    s = staged_signals.alias("s")
    joined = s.join(calendar, F.col("s.date") == F.col("d.date"), "left")
    return joined.select(
        F.col("s.station_id").alias("station_id"),
        F.col("s.rolling_avg_7d").alias("rolling_avg_7d"),
        F.col("s.rolling_avg_30d").alias("rolling_avg_30d"),
        F.col("s.is_extreme").alias("is_extreme"),
        F.col("s.severity_score").alias("severity_score"),
        F.col("s.consecutive_days").alias("consecutive_days"),
        F.col("s.deviation").alias("deviation"),
        F.col("s.datatype").alias("datatype"),
        F.col("s.value").alias("value"),
        *[F.col(f"d.{c}").alias(c) for c in CALENDAR_ATTRIBUTES],
    )
