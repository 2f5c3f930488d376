"""Analyst reports and dashboard measures.

Every report reduces its input by an aggregate first; the joins and shares then
run on the small aggregated result, never on the observation rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.columns import decade

HOTTEST_DAYS = 20


def exact_mean(value: Column, value_scale: int = 1) -> Column:
    """Mean of values with at most ``value_scale`` decimals, summed as exact integers."""
    factor = float(10**value_scale)
    scaled = F.round(value * F.lit(factor)).cast("decimal(20,0)")
    return F.sum(scaled).cast("double") / (F.count(scaled).cast("double") * F.lit(factor))


def cold_days_by_decade(events: DataFrame) -> DataFrame:
    """Extreme daily minima per decade, in the order of decades.

    ``events`` are extreme observations with the ``year`` of their calendar day;
    those without one are left out.
    """
    return (
        events.filter((F.col("datatype") == "TMIN") & F.col("year").isNotNull())
        .groupBy(decade(F.col("year")).alias("decade"))
        .agg(F.count(F.lit(1)).alias("extreme_cold_days"))
        .orderBy("decade")
    )


def _with_share(counts: DataFrame, count_col: str) -> DataFrame:
    total = F.sum(count_col).over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", (F.col(count_col) / total).cast("double"))


def extremes_by_decade(mart: DataFrame) -> DataFrame:
    """Extreme events per decade of the calendar year; rows without a year are skipped."""
    return (
        mart.filter(F.col("year").isNotNull())
        .groupBy(decade(F.col("year")).alias("decade"))
        .agg(F.count(F.lit(1)).alias("extreme_events"))
    )


def extremes_by_season(mart: DataFrame) -> DataFrame:
    """Extreme events per season with each season's share."""
    counts = (
        mart.filter(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("extreme_events"))
    )
    return _with_share(counts, "extreme_events")


def extremes_by_datatype(mart: DataFrame) -> DataFrame:
    """Extreme events per datatype with each datatype's share."""
    counts = mart.groupBy("datatype").agg(F.count(F.lit(1)).alias("extreme_events"))
    return _with_share(counts, "extreme_events")


def yearly_avg_temperature(values: DataFrame, value_scale: int = 1) -> DataFrame:
    """Mean TMAX and mean TMIN per calendar year, all stations together."""
    temps = values.filter(F.col("datatype").isin("TMAX", "TMIN"))
    tmax = F.when(F.col("datatype") == "TMAX", F.col("value"))
    tmin = F.when(F.col("datatype") == "TMIN", F.col("value"))
    return temps.groupBy(F.year("date").alias("year")).agg(
        exact_mean(tmax, value_scale).alias("avg_tmax"),
        exact_mean(tmin, value_scale).alias("avg_tmin"),
    )


def hottest_days(facts: DataFrame, limit: int = HOTTEST_DAYS) -> DataFrame:
    """The highest extreme daily maxima, ranked value desc, then date, then station."""
    top = (
        facts.filter((F.col("datatype") == "TMAX") & F.col("is_extreme"))
        .select("station_id", "date", F.col("value").alias("tmax_celsius"))
        .orderBy(F.desc("tmax_celsius"), F.asc("date"), F.asc("station_id"))
        .limit(limit)
    )
    order = Window.orderBy(F.desc("tmax_celsius"), F.asc("date"), F.asc("station_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "station_id", "date", "tmax_celsius"
    )


def dashboard_measures(
    by_decade: DataFrame, by_season: DataFrame, by_datatype: DataFrame, yearly: DataFrame
) -> DataFrame:
    """All dashboard measures in one long table (measure, group_key, value, share)."""

    def events(df: DataFrame, measure: str, key: str) -> DataFrame:
        if "share" not in df.columns:
            df = _with_share(df, "extreme_events")
        share = F.col("share")
        return df.select(
            F.lit(measure).alias("measure"),
            F.col(key).cast("string").alias("group_key"),
            F.col("extreme_events").cast("double").alias("value"),
            share.cast("double").alias("share"),
        )

    def means(col: str, measure: str) -> DataFrame:
        return yearly.filter(F.col(col).isNotNull()).select(
            F.lit(measure).alias("measure"),
            F.col("year").cast("string").alias("group_key"),
            F.col(col).alias("value"),
            F.lit(None).cast("double").alias("share"),
        )

    return (
        events(by_decade, "events_by_decade", "decade")
        .unionByName(events(by_season, "events_by_season", "season"))
        .unionByName(events(by_datatype, "events_by_datatype", "datatype"))
        .unionByName(means("avg_tmax", "avg_tmax_by_year"))
        .unionByName(means("avg_tmin", "avg_tmin_by_year"))
    )
