"""Writing tables: CSV appends, Parquet snapshots, the lake layout and upserts.

Plain Parquet has no MERGE. An upsert reads only the stored partitions the batch
touches, unites them with the batch, keeps the last row per key (batch rows win)
and overwrites exactly those partitions. Spark writes the new partitions beside
the table and puts them in place once all are complete, so a job may read what it
replaces, a failed attempt leaves the table intact and a retry converges. Where the
key lacks the partition column, and in tables without partitions, the merged rows
are first written to a staging folder made by this run.

Upserts never delete rows. Station tables are partitioned by ``station_id``, so a
batch for a few stations rewrites a few folders, not the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.operators.dedup import keep_latest
from stationflow.operators.gather import gathered

# Layers of the lake and the table each published table lives in.
LAYERS = ("raw", "extreme", "features", "dimensions", "facts")
TABLE_LAYERS = {
    "weather_data": "raw",
    "extreme_weather": "extreme",
    "weather_signals": "features",
    "dim_date": "dimensions",
    "dim_location": "dimensions",
    "fact_weather_observations": "facts",
}

# Above this many touched partitions the stored side is semi-joined instead of
# filtered with a literal list; most of the table is being rewritten anyway.
MAX_LISTED_PARTITIONS = 5_000


def layer_path(root: str, layer: str, table: str, fmt: str = "parquet") -> str:
    """``{root}/{layer}/{fmt}/{table}``; an unknown layer raises ``ValueError``."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {', '.join(LAYERS)}")
    return f"{root.rstrip('/')}/{layer}/{fmt}/{table}"


def table_location(root: str, table: str, fmt: str = "parquet") -> str:
    """Where a published table lives in the layout."""
    return layer_path(root, TABLE_LAYERS[table], table, fmt)


def append_csv(df: DataFrame, path: str) -> None:
    """Append rows to a CSV folder; every part file carries its own header.

    The files are gzipped: as plain text a copy takes many times its table's space.
    They are written on every load and seldom read, so speed counts for more than size.
    """
    writer = df.write.mode("append").option("header", True).option("compression", "gzip")
    writer.option("zlib.compress.level", "BEST_SPEED").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`append_csv`; headers never become rows."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored copy.

    Used instead of caching: the stored copy survives executor loss and cuts
    the lineage, so later outputs never replay the upstream shuffle.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a Snappy Parquet snapshot with ``df``; rewriting leaves one copy."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def try_read(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None when the path is missing."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return df.select(*schema.fieldNames())


def _clustered(
    df: DataFrame, partition_by: str | None, key: Sequence[str], together: bool = False, spread: bool = False
) -> DataFrame:
    """Rows rebalanced by partition column and sorted by (partition, key) before a write.

    The ``rebalance`` hint lets adaptive execution split a hot station over
    several tasks and merge small ones into right-sized files, without the
    sampling pass a range partitioning needs; sorted files give tight min/max
    statistics for later filters. Rows that already come ``together``, each
    partition's in one task, are not moved again. ``spread`` is for few rows in many
    partitions: adaptive execution would write them all in one task, though
    every file takes its time however few rows it has.
    """
    order = [c for c in ([partition_by] if partition_by else []) + list(key) if c in df.columns]
    if spread and partition_by:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_by)
    elif not together:
        df = df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")
    return df.sortWithinPartitions(*order)


def _write_table(
    df: DataFrame, path: str, partition_by: str | None, key: Sequence[str], mode: str, together: bool = False,
    spread: bool = False,
) -> None:
    writer = _clustered(df, partition_by, key, together, spread).write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    elif mode == "overwrite" and exists(df.sparkSession, path):
        fresh = _staging_path(path)
        writer.parquet(fresh)
        _swap_in(df.sparkSession, fresh, path)
    else:
        writer.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as its object."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files rather than one file."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def _swap_in(spark: SparkSession, fresh: str, path: str) -> None:
    """Put a completely written folder in a table's place.

    Until then the table keeps its rows, whatever fails. The old copy is moved
    to ``_replaced`` beside the table and comes back if the new one can't take
    its place. It is never deleted here: earlier runs wrote it.
    """
    aside = _staging_path(path, "_replaced")
    fs, table = _file_system(spark, path)
    _, new = _file_system(spark, fresh)
    _, old = _file_system(spark, aside)
    fs.mkdirs(old.getParent())
    if not fs.rename(table, old):
        raise OSError(f"{path} can't be replaced")
    if not fs.rename(new, table):
        fs.rename(old, table)
        raise OSError(f"{fresh} can't be moved to {path}")


def _write_staging(df: DataFrame, path: str) -> None:
    """A plain, unpartitioned write of rows that are rewritten into the table next.

    No clustering here: the final write rebalances and sorts once.
    """
    df.write.mode("overwrite").parquet(path)


def _staging_path(path: str, folder: str = "_staging") -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{folder}/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created; other paths are never removed."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)
    except Exception:
        pass


def create_table(
    rows: DataFrame, path: str, key: Sequence[str], partition_by: str | None = "station_id", together: bool = False
) -> None:
    """Write a new table from rows that are unique on ``key``; an existing one is an error.

    ``together`` says that each partition's rows are in one task already.
    """
    _write_table(rows, path, partition_by, key, "errorifexists", together)


def _gathered(df: DataFrame, partition_by: str | None, rows: int | None) -> DataFrame:
    """Rows brought together by partition; grouping them by key and writing them then needs no other shuffle."""
    return gathered(df, partition_by, rows=rows or 0) if partition_by else df


def _touched_stored(stored: DataFrame, batch: DataFrame, partition_by: str) -> DataFrame:
    touched = batch.select(partition_by).distinct()
    listed = [r[0] for r in touched.limit(MAX_LISTED_PARTITIONS + 1).collect()]
    if len(listed) <= MAX_LISTED_PARTITIONS:
        cond = F.col(partition_by).isin(*[v for v in listed if v is not None])
        if any(v is None for v in listed):
            cond = cond | F.col(partition_by).isNull()
        return stored.filter(cond)
    # Null equals nothing in the join, so rows without a partition value are added as they are.
    return stored.join(touched, partition_by, "left_semi").unionByName(stored.filter(F.col(partition_by).isNull()))


def upsert(
    batch: DataFrame,
    path: str,
    key: Sequence[str],
    schema: StructType,
    partition_by: str | None = "station_id",
    order: Sequence[str] = (),
    batch_wins: bool = True,
    audit: bool = False,
    spread: bool = False,
    rows: int | None = None,
) -> dict[str, int] | None:
    """Merge ``batch`` into the table at ``path`` on ``key``; batch rows win.

    Stored rows whose key is absent from the batch stay, and nothing is
    deleted. Within the batch the row greatest in ``order`` wins. With
    ``batch_wins=False`` the ``order`` columns are stored in the table and the
    greatest version wins whichever side it is on (a stored row with null
    versions loses to any versioned one), so replays and late batches can never
    overwrite newer values. An empty batch reads and writes nothing; a missing
    table is created from the deduplicated batch. With ``audit`` it returns
    rows appended, duplicates dropped and final size (three extra counts).
    ``spread`` writes few rows of many partitions in many tasks. ``rows``, how many
    rows table and batch have together, if known, lets more tasks share large merges.
    """
    spark = batch.sparkSession
    columns = schema.fieldNames()
    batch = batch.select(*columns, *[c for c in order if c not in columns])
    if batch.isEmpty():
        return {"rows_appended": 0, "duplicates_dropped": 0, "final_rows": None} if audit else None
    values = [c for c in columns if c not in key]
    appended = batch.count() if audit else 0
    stored = try_read(spark, path, schema)
    if stored is None:
        fresh = keep_latest(_gathered(batch, partition_by if partition_by in key else None, rows), key, order=tuple(order), values=values).select(*columns)
        _write_table(fresh, path, partition_by, key, "overwrite", together=partition_by in key, spread=spread)
        if not audit:
            return None
        final = spark.read.schema(schema).parquet(path).count()
        return {"rows_appended": appended, "duplicates_dropped": appended - final, "final_rows": final}

    before = stored.count() if audit else 0
    affected = _touched_stored(stored, batch, partition_by) if partition_by else stored
    both = affected.select(
        *columns, F.lit(0).alias("_batch"), *[F.lit(None).alias(c) for c in order if c not in columns]
    ).unionByName(batch.withColumn("_batch", F.lit(1)))
    merged = keep_latest(
        _gathered(both, partition_by if partition_by in key else None, rows),
        key,
        order=("_batch", *order) if batch_wins else (*order, "_batch"),
        values=values,
    ).select(*columns)
    if partition_by in key:
        _write_table(merged, path, partition_by, key, "overwrite", together=True, spread=spread)
    else:
        staging = _staging_path(path)
        _write_staging(merged, staging)
        staged = spark.read.schema(schema).parquet(staging).select(*columns)
        _write_table(staged, path, partition_by, key, "overwrite", spread=spread)
        remove_own_folder(spark, staging)
    if not audit:
        return None
    final = spark.read.schema(schema).parquet(path).count()
    return {
        "rows_appended": appended,
        "duplicates_dropped": before + appended - final,
        "final_rows": final,
    }


def replace_partitions(df: DataFrame, path: str, schema: StructType, partition_by: str = "station_id",
                       key: Sequence[str] = (), csv_path: str | None = None, staged: bool = True,
                       together: bool = False) -> None:
    """Replace the partitions ``df`` covers with its rows; other partitions stay.

    With ``staged`` (the default) the rows go through a staging folder like
    :func:`upsert`, so ``df`` may be derived from the table it replaces, and
    ``csv_path`` receives the staged rows as CSV. When ``df`` reads other
    tables only, ``staged=False`` writes it straight into the table,
    and ``together`` says that each partition's rows are in one task already.
    """
    spark = df.sparkSession
    columns = schema.fieldNames()
    if not staged:
        _write_table(df.select(*columns), path, partition_by, key, "overwrite", together)
        return
    staging = _staging_path(path)
    _write_staging(df.select(*columns), staging)
    staged = spark.read.schema(schema).parquet(staging).select(*columns)
    if not staged.isEmpty():
        _write_table(staged, path, partition_by, key, "overwrite")
        if csv_path:
            append_csv(staged, csv_path)
    remove_own_folder(spark, staging)
