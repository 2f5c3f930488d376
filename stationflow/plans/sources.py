"""Jobs that read the project's sources: stored Parquet, JSON pages and the threshold list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.session import new_run_dir
from stationflow.sources import json_pages, seed
from stationflow.sources.tables import read_table, register_table, table_path


def src_parquet_tables(spark: SparkSession, root: str) -> DataFrame:
    """The stored observations read with their declared schema and registered for SQL."""
    register_table(spark, table_path(root, "lake_observations"), schemas.OBSERVATIONS, "lake_observations")
    return spark.table("lake_observations")


def src_threshold_seed(spark: SparkSession, root: str) -> DataFrame:
    """The published threshold list with its threshold text read as a double."""
    return seed.threshold_seed(read_table(spark, root, "reference_thresholds"))


def src_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON pages decoded into one raw record per array element.

    Malformed pages are written to a rejects table of their own first.
    """
    pages = read_table(spark, root, "landed_pages")
    rejects = f"{new_run_dir(spark, 'json_pages')}/rejects/pages"
    json_pages.malformed_pages(pages).write.mode("append").parquet(rejects)
    return json_pages.decode_pages(pages)
