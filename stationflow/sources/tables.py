"""Reading stored Parquet tables with declared schemas.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of part files).
Readers always pass the declared schema so Parquet footers are not sampled for
inference and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationflow import schemas


def table_path(root: str, name: str) -> str:
    """Location of a named table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; a missing path reads as empty.

    Only a missing path is forgiven. Any other failure (corrupt footer, schema
    clash, permissions) propagates so a broken table never looks empty.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the input tables by name with its declared schema."""
    return read_parquet(spark, table_path(root, name), schemas.INPUT_TABLES[name])


def register_table(spark: SparkSession, path: str, schema: StructType, name: str) -> DataFrame:
    """Read a stored table and register it as a temporary view for SQL use."""
    df = read_parquet(spark, path, schema)
    df.createOrReplaceTempView(name)
    return df
