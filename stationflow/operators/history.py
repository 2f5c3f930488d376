"""What happened to a station's record over time: missing days, revisions and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.dedup import OBSERVATION_KEY
from stationflow.operators.rules import attach_rules, extreme_flag

#: What the source sends, read as tenths, where it has no temperature.
MISSING_MARKERS = (999.9, -999.9)
TEMPERATURES = ("TMAX", "TMIN")


def missing_day_windows(days: DataFrame) -> DataFrame:
    """Unbroken runs of days that are absent between a station's first and last day.

    ``days`` has ``station_id`` and ``date``, repeated at will. Days are reduced
    to one row each before the shuffle, so a station holds at most one row a day
    however often it was delivered.
    """
    observed = days.select("station_id", "date").where("date is not null").distinct()
    following = F.lead("date").over(Window.partitionBy("station_id").orderBy("date"))
    missing = F.datediff("_next", "date") - 1
    return (
        observed.withColumn("_next", following)
        .where(missing > 0)
        .select(
            "station_id",
            F.date_add("date", 1).alias("window_start"),
            F.date_sub("_next", 1).alias("window_end"),
            missing.cast("bigint").alias("missing_days"),
        )
    )


def observation_revisions(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """Every delivery that changed an observation, with the value before and after.

    Deliveries of one observation are ordered by ``fetched_at``, then
    ``record_id``. Copies of a delivery hold the same value and stand side by
    side in that order, so they never count as a change. Null and a number
    differ; a first delivery changes nothing.
    """
    order = Window.partitionBy(*OBSERVATION_KEY).orderBy("fetched_at", "record_id")
    changed = (
        observations.select(*OBSERVATION_KEY, "record_id", "fetched_at", "value")
        .withColumn("old_value", F.lag("value").over(order))
        .withColumn("_first", F.row_number().over(order) == 1)
        .where(~F.col("_first") & ~F.col("value").eqNullSafe(F.col("old_value")))
    )
    extreme = lambda value: extreme_flag(F.col(value), F.col("above"), F.col("below"))
    return attach_rules(changed, rules).select(
        "station_id",
        "date",
        "datatype",
        "record_id",
        F.col("fetched_at").alias("revised_at"),
        "old_value",
        F.col("value").alias("new_value"),
        extreme("old_value").alias("was_extreme"),
        extreme("value").alias("is_extreme"),
    )


def _tenths(value: Column) -> Column:
    return F.round(value * 10).cast("decimal(20,0)")


def temperature_anomalies(values: DataFrame) -> DataFrame:
    """Yearly mean departure of temperatures from each station's own monthly normals.

    A normal is the mean of a station's values in one calendar month over all
    years. Each station weighs the same in a year, however many days it
    reported, so stations that join or leave don't shift the record. Values are
    reduced to one sum per station, year and month before anything else.
    """
    usable = values.where(F.col("datatype").isin(*TEMPERATURES) & ~F.col("value").isin(*MISSING_MARKERS))
    monthly = usable.groupBy("station_id", "datatype", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(_tenths(F.col("value"))).alias("_sum"), F.count("value").alias("_days")
    )
    every_year = Window.partitionBy("station_id", "datatype", "month")
    normal = F.sum("_sum").over(every_year).cast("double") / F.sum("_days").over(every_year)
    departures = monthly.withColumn("_departure", F.col("_sum").cast("double") - F.col("_days") * normal)
    stations = departures.groupBy("station_id", "datatype", "year").agg(
        (F.sum("_departure") / F.sum("_days") / 10).alias("_anomaly")
    )
    return stations.groupBy("year", "datatype").agg(
        F.round(F.avg("_anomaly"), 4).alias("mean_anomaly"), F.count("*").alias("stations")
    )
