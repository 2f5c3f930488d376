"""Spark session settings and the shared work folder.

Jobs that write intermediate or published tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be visible to every
executor (HDFS, S3, a shared mount), so nothing here falls back to a local
temporary directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC so dates never shift, AQE so shuffle
# partition counts follow the data, and skew-join splitting for hot stations.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(
    master: str | None = None,
    app_name: str = "stationflow",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs, read from the session.

    ``spark.checkpoint.dir`` is preferred; a checkpoint folder set on the
    SparkContext is accepted too. Raises when neither is set, because a
    machine-local default would break on a multi-node cluster.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs depend on for this session."""
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.sources.partitionOverwriteMode",
    ):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/stationflow/{job}-{uuid.uuid4().hex[:12]}"
