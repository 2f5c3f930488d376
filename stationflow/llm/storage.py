"""Intermediate tables kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    This cuts lineage: what follows reads files, so a lost executor costs the
    tasks it ran and never the work before them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
