"""Bringing rows together by key, in tasks that stay the same size however large the table is.

The number of shuffle partitions is fixed for a session, and adaptive execution
merges partitions by their compressed size. Station records compress to a few
bytes an observation, so on large tables one task would get more rows than it
can sort in memory and would spill them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task sorts in well under half a gigabyte.
OBSERVATIONS_PER_TASK = 2_000_000
# A record holds about seven observations.
RECORDS_PER_TASK = 250_000


def gathered(df: DataFrame, *columns: str, rows: int, per_task: int | None = None) -> DataFrame:
    """``df`` with equal ``columns`` in one task each, about ``per_task`` of ``rows`` rows to a task.

    ``rows`` is the size of ``df`` or an upper bound. Small tables are left to
    adaptive execution.
    """
    tasks = -(-rows // (per_task or OBSERVATIONS_PER_TASK))
    cores = df.sparkSession.sparkContext.defaultParallelism
    if tasks <= cores:
        return df.repartition(*columns)
    return df.repartition(max(tasks, 4 * cores), *columns)
