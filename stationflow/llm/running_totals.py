"""Running totals over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.storage import stored


def running_totals(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same group.

    ``group`` must not be null; ``order`` should be unique within a group, as
    ties are numbered arbitrarily. The rows are range-sorted and written once.
    Each sorted part is then summed on its own and shifted by the totals of the
    parts before it, so a group that holds most rows spreads over many tasks.
    Pass narrow rows: keys and numbers, not texts.
    """
    sorted_rows = rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id())
    parts = stored(sorted_rows, "running-totals")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy(group, "_part").agg(F.sum(value).alias("_total"))
    shifts = totals.select(group, "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(shifts, [group, "_part"])
        .withColumn("before", F.col("_shift") + F.col("_within"))
        .drop("_part", "_within", "_shift")
    )
