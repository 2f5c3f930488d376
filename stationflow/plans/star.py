"""Jobs that build and store the star schema: both dimensions and the observation fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.plans import inputs
from stationflow.plans.loads import store_table


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """One row per observed date with its yyyyMMdd key and calendar attributes."""
    return store_table(spark, "dim_date", "dim_date", inputs.dim_date(spark, root))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Every registered station's location resolved to state and region."""
    return store_table(spark, "dim_location", "dim_location", inputs.dim_location(spark, root))


def fact_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every current observation with its date key, location key, id and extreme flag."""
    return store_table(spark, "fact_observations", "fact_weather_observations", inputs.facts(spark, root))
