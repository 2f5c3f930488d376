"""The published reference thresholds as a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def threshold_seed(reference: DataFrame) -> DataFrame:
    """``(datatype, threshold, unit)`` with the threshold text read as a double.

    Surrounding blanks are ignored; text that is not a number gives null. Units
    are not converted and no direction is added.
    """
    return reference.select(
        "datatype",
        F.trim(F.col("threshold")).try_cast("double").alias("threshold"),
        "unit",
    )


def read_threshold_csv(spark, path: str) -> DataFrame:
    """Load the reference list from a CSV file with a header, threshold forced to double."""
    raw = spark.read.schema("datatype string, threshold string, unit string").option(
        "header", True
    ).csv(path)
    return threshold_seed(raw)
