"""Jobs that build the per-series signal table and views over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import dedup, series
from stationflow.operators.joins import STATIONS_MAX_ROWS, broadcast_if_small
from stationflow.plans import inputs
from stationflow.plans.loads import store_table
from stationflow.session import new_run_dir
from stationflow.sinks.lake import materialize

_SERIES_COLUMNS = ("station_id", "datatype", "date", "value")


def weather_signals(spark: SparkSession, root: str) -> DataFrame:
    """Rolling means, deviation, extreme flag, severity and streak for every series, stored as the signals table."""
    return store_table(spark, "weather_signals", "weather_signals", inputs.signals(spark, root))


def rolling_avg_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row trailing mean of every series."""
    return inputs.signals(spark, root).select(*_SERIES_COLUMNS, "rolling_avg_7d")


def rolling_avg_30d(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-row trailing mean of every series."""
    return inputs.signals(spark, root).select(*_SERIES_COLUMNS, "rolling_avg_30d")


def deviation(spark: SparkSession, root: str) -> DataFrame:
    """Each value's distance from its own seven-row trailing mean."""
    return inputs.signals(spark, root).select(*_SERIES_COLUMNS, "deviation")


def severity_score(spark: SparkSession, root: str) -> DataFrame:
    """Extreme values scored from 0 at the threshold to 1 at the series' worst."""
    return inputs.signals(spark, root).select(*_SERIES_COLUMNS, "is_extreme", "severity_score")


def consecutive_days(spark: SparkSession, root: str) -> DataFrame:
    """Position of each row in its current run of extreme rows."""
    return inputs.signals(spark, root).select(*_SERIES_COLUMNS, "is_extreme", "consecutive_days")


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """Signal rows numbered in station, datatype and date order."""
    rows = materialize(inputs.values(spark, root), f"{new_run_dir(spark, 'ordered_series')}/values")
    return series.number_series_rows(rows, rows=rows.count()).select("seq", "station_id", "datatype", "date", "value")


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station and datatype: first and last usable day and the share of days between them observed."""
    return series.series_coverage(inputs.values(spark, root))


def longest_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of extreme rows per series with its first and last date."""
    return series.longest_streaks(inputs.signals(spark, root))


BATCH_SIGNAL_COLUMNS = (*series.SIGNAL_COLUMNS, "batch_id")


def latest_fetches(observations: DataFrame) -> DataFrame:
    """When each batch fetched its last observation."""
    return observations.groupBy("batch_id").agg(F.max("fetched_at").alias("_batch_at"))


def batch_scoped_signals(observations: DataFrame, rules: DataFrame, fetches: DataFrame | None = None) -> DataFrame:
    """Signals computed inside each fetch batch alone, then the last batch per row kept.

    Equivalent to upserting batch by batch in order of each batch's greatest
    ``fetched_at`` (ties by batch_id), without a driver-side loop: every batch is
    one more window partition, and the final pick is one grouped max. Pass
    stored ``fetches`` (of :func:`latest_fetches`) to spare a shuffle of all signals.
    """
    per_batch = dedup.keep_latest(
        observations,
        ("batch_id", "station_id", "datatype", "date"),
        order=("fetched_at", "record_id"),
        values=("value",),
    )
    values = series.drop_missing_values(per_batch)
    scoped = series.add_signals(values, rules, key=("batch_id", "station_id", "datatype"))
    batch_order = latest_fetches(observations) if fetches is None else broadcast_if_small(fetches, STATIONS_MAX_ROWS)
    ranked = scoped.join(batch_order, "batch_id")
    signal_values = [c for c in BATCH_SIGNAL_COLUMNS if c not in ("station_id", "date", "datatype")]
    return dedup.keep_latest(
        ranked,
        dedup.OBSERVATION_KEY,
        order=("_batch_at", "batch_id"),
        values=signal_values,
    ).select(*BATCH_SIGNAL_COLUMNS)


def signals_batch_scope(spark: SparkSession, root: str) -> DataFrame:
    """The original per-batch signals: each fetch batch computed alone, later batches winning."""
    fetches = materialize(latest_fetches(inputs.observations(spark, root)), f"{new_run_dir(spark, 'signals_batch_scope')}/fetches")
    return batch_scoped_signals(inputs.observations(spark, root, by_station=True), inputs.standard_rules(spark, root), fetches)
