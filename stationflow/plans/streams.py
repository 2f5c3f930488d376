"""Streaming jobs over the landed pages: ingest, extreme events and signal refresh.

The landed pages of a folder of tables are the stream source (file name
``landed_pages.parquet``); a fresh run folder holds the store, the rejects and
the checkpoint, so a rerun of the job never sees an earlier run's progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import series
from stationflow.plans import inputs
from stationflow.plans.loads import TABLE_KEYS, materialize, read_published, refresh_signals
from stationflow.session import apply_job_conf, new_run_dir
from stationflow.sinks import lake
from stationflow.sources.tables import read_table, table_path
from stationflow.streaming import ingest

LANDED_FILE = "landed_pages.parquet"


def landed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed pages as a stream, whether the table is one file or a folder of part files."""
    table = table_path(root, "landed_pages")
    if lake.is_folder(spark, table):
        return ingest.read_landed_stream(spark, table)
    return ingest.read_landed_stream(spark, root, file_glob=LANDED_FILE)


def seed_store(spark: SparkSession, stored: DataFrame, path: str) -> None:
    """Write existing observations as the starting store; they carry no version."""
    seeded = stored.select(
        *schemas.OBSERVATIONS.fieldNames(),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in ingest.VERSIONED_OBSERVATIONS.fields[4:]],
    )
    lake.upsert(seeded, path, ("station_id", "date", "datatype"), ingest.VERSIONED_OBSERVATIONS)


def ingest_into(spark: SparkSession, root: str, run_dir: str, store_path: str) -> DataFrame:
    """Stream every landed page into ``store_path``; returns the stored observations."""
    apply_job_conf(spark)
    ingest.run_ingest(
        spark, landed_stream(spark, root), store_path, f"{run_dir}/rejects", f"{run_dir}/checkpoints/ingest"
    )
    return spark.read.schema(schemas.OBSERVATIONS).parquet(store_path).select(*schemas.OBSERVATIONS.fieldNames())


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages streamed into the stored observations, starting from the lake table."""
    run_dir = new_run_dir(spark, "stream_ingest")
    store = f"{run_dir}/store/observations"
    seed_store(spark, read_table(spark, root, "lake_observations"), store)
    return ingest_into(spark, root, run_dir, store)


def stream_extreme_events(spark: SparkSession, root: str) -> DataFrame:
    """Extreme events of the latest landed version per key, kept current as pages arrive."""
    apply_job_conf(spark)
    run_dir = new_run_dir(spark, "stream_extremes")
    store = f"{run_dir}/store/latest"
    ingest.run_extremes(
        spark, landed_stream(spark, root), store, inputs.standard_rules(spark, root),
        f"{run_dir}/checkpoints/extremes",
    )
    stored = lake.try_read(spark, store, ingest.VERSIONED_EXTREMES)
    if stored is None:
        return spark.createDataFrame([], ingest.VERSIONED_EXTREMES).transform(ingest.current_extremes)
    return ingest.current_extremes(stored)


def land_and_refresh(
    spark: SparkSession, root: str, run_dir: str, lake_root: str, signals: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Stream the landed pages into a lake and refresh the signals they touch.

    The lake starts from the stored observations and their ``signals``. Each
    touched station's signal partitions are then replaced. Returns the touched
    series.
    """
    observations_path = lake.table_location(lake_root, "weather_data")
    seed_store(spark, read_table(spark, root, "lake_observations"), observations_path)
    key, signal_schema, _ = TABLE_KEYS["weather_signals"]
    lake.upsert(signals, lake.table_location(lake_root, "weather_signals"), key, signal_schema)
    ingest_into(spark, root, run_dir, observations_path)
    pages = spark.read.schema(schemas.LANDED_PAGES).parquet(table_path(root, "landed_pages"))
    touched = materialize(ingest.touched_series(pages), f"{run_dir}/touched")
    refresh_signals(spark, lake_root, touched.select("station_id"), rules_df)
    return touched


def signals_history_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Signals of every series the landed pages touch, recomputed over the whole stored history."""
    run_dir = new_run_dir(spark, "signals_refresh")
    lake_root = f"{run_dir}/lake"
    rules_df = inputs.standard_rules(spark, root)
    stored = series.drop_missing_values(read_table(spark, root, "lake_observations"))
    touched = land_and_refresh(spark, root, run_dir, lake_root, series.weather_signals(stored, rules_df), rules_df)
    signals = read_published(spark, lake_root, "weather_signals")
    return signals.join(touched, ["station_id", "datatype"], "left_semi").select(*series.SIGNAL_COLUMNS)
