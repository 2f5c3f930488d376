"""Analyst questions and dashboard measures over the marts and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import history, reports
from stationflow.operators.marts import with_calendar
from stationflow.plans import inputs
from stationflow.session import new_run_dir


def dated_events(spark: SparkSession, root: str) -> DataFrame:
    """Extreme events with the calendar attributes of their date, in one pass over the raw records."""
    return with_calendar(inputs.events(spark, root))


def cold_days_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """How many extreme cold days each decade recorded, across all stations."""
    return reports.cold_days_by_decade(dated_events(spark, root))


def extremes_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Extreme events per decade."""
    return reports.extremes_by_decade(dated_events(spark, root))


def extremes_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Extreme events and their share per season."""
    return reports.extremes_by_season(dated_events(spark, root))


def extremes_by_datatype(spark: SparkSession, root: str) -> DataFrame:
    """Extreme events and their share per datatype."""
    return reports.extremes_by_datatype(dated_events(spark, root))


def yearly_avg_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily maximum and minimum temperature per year."""
    return reports.yearly_avg_temperature(inputs.values(spark, root))


def temperature_anomaly_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean departure from each station's monthly normals, undisturbed by a changing network."""
    return history.temperature_anomalies(inputs.values(spark, root))


def hottest_days(spark: SparkSession, root: str) -> DataFrame:
    """The twenty hottest extreme daily maxima on record."""
    return reports.hottest_days(inputs.facts(spark, root))


def refresh_dashboard(mart: DataFrame, values: DataFrame, path: str) -> DataFrame:
    """Compute every dashboard measure in one table and write it where the dashboard reads."""
    measures = reports.dashboard_measures(
        reports.extremes_by_decade(mart),
        reports.extremes_by_season(mart),
        reports.extremes_by_datatype(mart),
        reports.yearly_avg_temperature(values),
    )
    measures.coalesce(1).write.mode("overwrite").parquet(path)
    return mart.sparkSession.read.schema(measures.schema).parquet(path)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard measure refreshed in one run, in long form."""
    path = f"{new_run_dir(spark, 'dashboard')}/dashboard/measures"
    observed = inputs.stored_current(spark, root, "dashboard")
    return refresh_dashboard(with_calendar(inputs.events(spark, root, observed)), inputs.values(spark, root, observed), path)
