"""Batch, incremental and backfill loads into the lake layout.

A load takes a batch of current observations, publishes the six tables by
upsert, and (for incremental loads) advances each station's cursor only after
every table is written. Signals use the stored history of every touched
station, so a daily batch of two days still gets full 30-row frames, true
series maxima and unbroken streaks.

The batch is written once to a staging table in the run folder and every
output reads it from there: the observations are computed once, and a lost
executor re-reads a stored file instead of replaying the whole parse and
shuffle.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType

from stationflow import schemas
from stationflow.functions.columns import RECORD_START, window_end
from stationflow.operators import parse, rules, series, star
from stationflow.operators.dedup import OBSERVATION_KEY, current_from_records
from stationflow.operators.gather import gathered
from stationflow.operators.joins import STATIONS_MAX_ROWS, broadcast_if_small
from stationflow.plans import inputs
from stationflow.session import apply_job_conf, new_run_dir
from stationflow.sinks import lake
from stationflow.sinks.lake import materialize
from stationflow.sources.tables import read_table

# Key each published table is upserted on, and whether it is partitioned by station.
TABLE_KEYS = {
    "weather_data": (OBSERVATION_KEY, schemas.OBSERVATIONS, True),
    "extreme_weather": ((*OBSERVATION_KEY, "condition"), schemas.EXTREME_EVENTS, True),
    "weather_signals": (OBSERVATION_KEY, schemas.WEATHER_SIGNALS, True),
    "dim_date": (("date",), schemas.DIM_DATE, False),
    "dim_location": (("location_id",), schemas.DIM_LOCATION, False),
    "fact_weather_observations": (OBSERVATION_KEY, schemas.FACT_OBSERVATIONS, True),
}
# Tables built from the stored observations of each station.
DERIVED_TABLES = ("extreme_weather", "weather_signals")
PUBLISHED_TABLES = tuple(TABLE_KEYS)

CURSOR_SCHEMA = schemas.STATION_CURSORS
DEFAULT_AS_OF = dt.date(2027, 1, 1)
WINDOW_YEARS = 10

# Published tables written side by side within one load.
PUBLISH_THREADS = 6

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


@dataclass(frozen=True)
class Reference:
    """The lookup inputs every load needs besides the observations."""

    stations: DataFrame
    lookup: DataFrame
    rules: DataFrame


def reference_inputs(spark: SparkSession, root: str) -> Reference:
    return Reference(
        stations=inputs.stations(spark, root),
        lookup=read_table(spark, root, "location_lookup"),
        rules=inputs.standard_rules(spark, root),
    )


def work_dir(lake_root: str) -> str:
    """A folder for one run's intermediate tables."""
    return f"{lake_root}/_work/{uuid.uuid4().hex}"


def read_published(spark: SparkSession, lake_root: str, table: str) -> DataFrame | None:
    """A published table, or None before its first load.

    A station whose derived rows have all gone keeps one row without a date in
    its partition; it is left out here.
    """
    _, schema, _ = TABLE_KEYS[table]
    df = lake.try_read(spark, lake.table_location(lake_root, table), schema)
    return df.where("date is not null") if df is not None and table in DERIVED_TABLES else df


def store_table(spark: SparkSession, job: str, table: str, rows: DataFrame) -> DataFrame:
    """Write one published table of its own, in a fresh lake, and read it back.

    ``rows`` must be unique on the table's key and, in a station table, come
    from :func:`inputs.current`, which has each station's rows in one task. They
    are computed once, on their way into the table.
    """
    key, schema, partitioned = TABLE_KEYS[table]
    lake_root = new_run_dir(spark, job)
    apply_job_conf(spark)
    path, partition_by = lake.table_location(lake_root, table), "station_id" if partitioned else None
    lake.create_table(rows.select(*schema.fieldNames()), path, key, partition_by, together=partitioned)
    return read_published(spark, lake_root, table)


def _upsert_table(lake_root: str, table: str, batch: DataFrame, csv: bool, by_station: bool) -> None:
    key, schema, partitioned = TABLE_KEYS[table]
    rows = batch.select(*schema.fieldNames())
    path, partition_by = lake.table_location(lake_root, table), "station_id" if partitioned else None
    if not lake.exists(batch.sparkSession, path):  # rows of a batch are unique on their key
        lake.create_table(rows, path, key, partition_by, together=partitioned and by_station)
        if csv:
            rows = lake.try_read(batch.sparkSession, path, schema)
    else:
        lake.upsert(rows, path, key, schema, partition_by)
    if csv:
        lake.append_csv(rows, lake.table_location(lake_root, table, fmt="csv"))


def _history(observations: DataFrame, touched: DataFrame) -> DataFrame:
    """All stored observations of the touched stations, those without a station included."""
    return observations.join(touched, F.col("station_id").eqNullSafe(F.col("_touched")), "left_semi")


def _replace_derived(
    spark: SparkSession, lake_root: str, table: str, rows: DataFrame, filled: DataFrame, touched: DataFrame
) -> None:
    """Replace the touched stations' rows of a derived table with ``rows``.

    ``filled`` names the stations that ``rows`` covers. Overwriting partitions
    leaves those without new rows as they are, so a stored station that has
    none left gets a single row without a date.
    """
    key, schema, _ = TABLE_KEYS[table]
    before = read_published(spark, lake_root, table)
    if before is not None:
        covered = filled.select(F.col("station_id").alias("_covered")).distinct()
        stored = before.select(F.col("station_id").alias("_stored")).distinct()
        emptied = touched.join(covered, F.col("_touched").eqNullSafe(F.col("_covered")), "left_anti").join(
            stored, F.col("_touched").eqNullSafe(F.col("_stored")), "left_semi"
        )
        work = work_dir(lake_root)
        markers = materialize(emptied.select(F.col("_touched").alias("station_id")), work)
        rows = rows.unionByName(markers, allowMissingColumns=True)
    # Derived tables are built from the observations table, not from themselves,
    # so they overwrite their station partitions directly, without staging.
    lake.replace_partitions(rows, lake.table_location(lake_root, table), schema, key=key, staged=False, together=True)
    if before is not None:
        lake.remove_own_folder(spark, work)


def _touched(stations: DataFrame) -> DataFrame:
    return broadcast_if_small(stations.select(F.col("station_id").alias("_touched")).distinct(), STATIONS_MAX_ROWS)


def refresh_signals(
    spark: SparkSession, lake_root: str, touched_stations: DataFrame, rules_df: DataFrame,
    csv: bool = False, observations: DataFrame | None = None,
) -> DataFrame:
    """Recompute the signals of every touched station over its stored history.

    Reads the stored observations of those stations, rebuilds their series and
    replaces their partitions of the signals table; other stations stay as
    they are. With ``csv`` the republished rows are also appended to the CSV
    copy. ``observations`` is the stored table if it is open already. Returns the
    recomputed rows.
    """
    touched = _touched(touched_stations)
    stored = read_published(spark, lake_root, "weather_data") if observations is None else observations
    values = series.drop_missing_values(_history(stored, touched))
    recomputed = series.weather_signals(values.repartition("station_id"), rules_df)
    _replace_derived(spark, lake_root, "weather_signals", recomputed, values, touched)
    if csv:
        _copy_signals(spark, lake_root, touched)
    return recomputed


def _copy_signals(spark: SparkSession, lake_root: str, touched: DataFrame) -> None:
    """Append the touched stations' stored signals to the CSV copy."""
    republished = _history(read_published(spark, lake_root, "weather_signals"), touched)
    lake.append_csv(republished, lake.table_location(lake_root, "weather_signals", fmt="csv"))


def refresh_events(
    spark: SparkSession, lake_root: str, touched_stations: DataFrame, rules_df: DataFrame, observations: DataFrame
) -> None:
    """Rebuild the extreme events of every touched station from its stored history.

    An event whose observation was revised to a normal or missing value goes.
    """
    touched = _touched(touched_stations)
    events = rules.extreme_events(_history(observations, touched), rules_df)
    _replace_derived(spark, lake_root, "extreme_weather", events.repartition("station_id"), events, touched)


def refresh_derived(spark: SparkSession, lake_root: str, batch: DataFrame, rules_df: DataFrame, csv: bool) -> None:
    """Rebuild events and signals of the batch's stations, or of all stored ones where the table is still missing."""
    stored = read_published(spark, lake_root, "weather_data")

    def stations(table: str) -> DataFrame:
        return batch if lake.exists(spark, lake.table_location(lake_root, table)) else stored

    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        refreshed = [
            pool.submit(refresh_events, spark, lake_root, stations("extreme_weather"), rules_df, stored),
            pool.submit(refresh_signals, spark, lake_root, stations("weather_signals"), rules_df, False, stored),
        ]
        for future in refreshed:
            future.result()
    if csv:
        _copy_signals(spark, lake_root, _touched(batch))


def publish_batch(
    spark: SparkSession,
    lake_root: str,
    batch: DataFrame,
    ref: Reference,
    scope: str = "history",
    csv: bool = True,
    derive: bool = True,
) -> bool:
    """Publish the six tables for a batch of current observations.

    ``batch`` has one row per observation and is read several times, so pass a
    stored table. ``scope="history"`` rebuilds the signals and extreme events of touched
    stations from their stored history, so revised values leave nothing behind;
    on a first load the batch is that history, and all tables are built at once.
    ``scope="batch"`` computes both from the batch alone and upserts them, as a
    per-fetch pipeline would. With ``derive=False`` a first load leaves out both
    tables: the next load builds them for all stations, so don't stop there. Returns
    False for an empty batch, and writes nothing then but tables left out before.
    """
    if scope not in ("history", "batch"):
        raise ValueError("scope must be 'history' or 'batch'")
    first = not lake.exists(spark, lake.table_location(lake_root, "weather_data"))
    if batch.isEmpty():
        if not first and not all(lake.exists(spark, lake.table_location(lake_root, table)) for table in DERIVED_TABLES):
            apply_job_conf(spark)
            refresh_derived(spark, lake_root, batch, ref.rules, csv=False)
        return False
    apply_job_conf(spark)
    # New station tables are built and written station by station, with one shuffle each.
    rows = gathered(batch, "station_id", rows=batch.count()) if first else batch
    events = rules.extreme_events(rows, ref.rules)
    outputs = {
        "weather_data": rows,
        "fact_weather_observations": star.build_facts(rows, ref.stations, ref.rules),
        "dim_date": star.build_dim_date(batch),
        "dim_location": star.build_dim_location(ref.stations, ref.lookup),
    }
    from_batch = scope == "batch" or first
    if from_batch and derive:
        outputs["extreme_weather"] = events
        outputs["weather_signals"] = series.weather_signals(series.drop_missing_values(rows), ref.rules)
    # The tables are independent given the stored batch, so their jobs run side
    # by side and share the executors instead of queueing one after another.
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        done = [pool.submit(_upsert_table, lake_root, table, df, csv, first) for table, df in outputs.items()]
        for future in done:
            future.result()
    if not from_batch:
        refresh_derived(spark, lake_root, batch, ref.rules, csv)
        if csv:
            lake.append_csv(events, lake.table_location(lake_root, "extreme_weather", fmt="csv"))
    return True


def published_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per published table with its stored row count."""
    frames = []
    for table in PUBLISHED_TABLES:
        df = read_published(spark, lake_root, table)
        if df is not None:
            frames.append(df.select(F.lit(table).alias("table_name")).groupBy("table_name").agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count")))
    if not frames:
        return spark.createDataFrame([], COUNT_SCHEMA)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


LOG = logging.getLogger(__name__)


def quarantine_records(rejects: DataFrame, path: str) -> dict[str, int]:
    """Upsert undated records into the rejects table and log the count per reason.

    Keyed on ``record_id`` (delivery copies share it), so a rerun adds nothing.
    """
    lake.upsert(rejects, path, ("record_id",), schemas.REJECTED_RECORDS, partition_by="requested_station", spread=True)
    stored = lake.try_read(rejects.sparkSession, path, schemas.REJECTED_RECORDS)
    counts = {} if stored is None else {
        r.reason: r.rejected for r in parse.reject_counts(stored).collect()
    }
    LOG.info("rejected records by reason: %s", counts)
    return counts


def load_all(spark: SparkSession, root: str, lake_root: str, scope: str = "history", csv: bool = True) -> None:
    """Parse, quarantine, deduplicate and publish everything in ``root``'s raw records."""
    raw = inputs.station_days(spark, root)
    quarantine_records(parse.reject_records(raw), f"{lake_root}/rejects/rejected_records")
    work = work_dir(lake_root)
    batch = materialize(current_from_records(raw), f"{work}/current")
    publish_batch(spark, lake_root, batch, reference_inputs(spark, root), scope=scope, csv=csv)
    lake.remove_own_folder(spark, work)


def run_full_load(
    spark: SparkSession, root: str, lake_root: str, scope: str = "history", csv: bool = True
) -> DataFrame:
    """:func:`load_all`, then one row per published table with its row count.

    Opening a table lists the folders of all its stations, so jobs that read the
    tables themselves call :func:`load_all`.
    """
    load_all(spark, root, lake_root, scope, csv)
    return published_counts(spark, lake_root)


def full_load(spark: SparkSession, root: str) -> DataFrame:
    """The batch job over all raw records: six tables published, with their row counts."""
    return run_full_load(spark, root, new_run_dir(spark, "full_load"))


# --- cursors and windows -------------------------------------------------------------------


CURSOR_VIEW = StructType(
    [
        StructField("station_id", StringType()),
        StructField("last_run_date", DateType()),
        StructField("has_cursor", BooleanType()),
    ]
)


def station_cursors(stations: DataFrame, cursors: DataFrame, default: dt.date = RECORD_START) -> DataFrame:
    """Each registered station's cursor date, or ``default`` when it has none."""
    known = cursors.select("station_id", F.col("last_run_date").alias("_cursor"))
    return (
        stations.select("station_id")
        .join(broadcast_if_small(known, STATIONS_MAX_ROWS), "station_id", "left")
        .select(
            "station_id",
            F.coalesce("_cursor", F.lit(default)).alias("last_run_date"),
            F.col("_cursor").isNotNull().alias("has_cursor"),
        )
    )


def load_windows(cursors: DataFrame, as_of: dt.date, years: int = WINDOW_YEARS) -> DataFrame:
    """Each station's next window: from its cursor to the earlier of ten years on and yesterday."""
    return cursors.select(
        "station_id",
        F.col("last_run_date").alias("window_start"),
        window_end(F.col("last_run_date"), F.lit(as_of), years).alias("window_end"),
    )


def slice_windows(current: DataFrame, windows: DataFrame) -> DataFrame:
    """Current observations inside their station's window, both ends included."""
    bounded = broadcast_if_small(windows, STATIONS_MAX_ROWS)
    return current.join(bounded, "station_id", "inner").filter(
        F.col("date").between(F.col("window_start"), F.col("window_end"))
    )


def load_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Each registered station's last processed date, defaulting to the start of the record."""
    return station_cursors(inputs.stations(spark, root), read_table(spark, root, "station_cursors"))


def incremental_slice(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each station's current observations from its cursor to the end of its next window."""
    windows = load_windows(load_cursor(spark, root), as_of)
    return slice_windows(inputs.current(spark, root), windows).select(
        "station_id", "date", "datatype", "value", "window_start", "window_end"
    )


def _stored_cursors(spark: SparkSession, lake_root: str) -> DataFrame | None:
    return lake.try_read(spark, f"{lake_root}/state/cursors", CURSOR_SCHEMA)


def _save_cursors(lake_root: str, windows: DataFrame) -> None:
    advanced = windows.select("station_id", F.col("window_end").alias("last_run_date"))
    lake.upsert(advanced, f"{lake_root}/state/cursors", ("station_id",), CURSOR_SCHEMA, partition_by=None)


LOG_SCHEMA = StructType(
    [
        StructField("station_id", StringType()),
        StructField("window_start", DateType()),
        StructField("window_end", DateType()),
        StructField("observations_loaded", LongType()),
    ]
)

RUN_SCHEMA = StructType(
    [
        StructField("station_id", StringType()),
        StructField("run", IntegerType()),
        StructField("window_start", DateType()),
        StructField("window_end", DateType()),
        StructField("observations_loaded", LongType()),
    ]
)


def numbered_runs(log: DataFrame) -> DataFrame:
    """Run numbers from 1 per station, in window order (a few rows per station)."""
    order = Window.partitionBy("station_id").orderBy("window_start")
    return log.select(
        "station_id",
        F.row_number().over(order).cast("int").alias("run"),
        "window_start",
        "window_end",
        "observations_loaded",
    )


def restore_loaded_history(
    spark: SparkSession, lake_root: str, current: DataFrame, cursors: DataFrame, ref: Reference, as_of: dt.date
) -> None:
    """Publish what earlier loads covered: each station's observations up to its cursor.

    A lake that starts with cursors but without their tables would otherwise
    lack the history before them, and signals behind a cursor would be wrong.
    In a new lake the events and signals are left to the load that follows, which
    would build most of them again. Nothing is recorded as loaded before that.
    """
    reached = cursors.select("station_id", F.col("last_run_date").alias("_reached"))
    covered = current.join(broadcast_if_small(reached, STATIONS_MAX_ROWS), "station_id").where(
        (F.col("date") <= F.col("_reached")) & (F.col("date") < F.lit(as_of))
    )
    work = work_dir(lake_root)
    publish_batch(spark, lake_root, materialize(covered.drop("_reached"), work), ref, csv=False, derive=False)
    lake.remove_own_folder(spark, work)


def incremental_step(
    spark: SparkSession,
    lake_root: str,
    current: DataFrame,
    ref: Reference,
    initial_cursors: DataFrame,
    as_of: dt.date,
    only_pending: bool = False,
    csv: bool = True,
    log_path: str | None = None,
    stations: DataFrame | None = None,
) -> DataFrame:
    """One scheduled run: slice each station's window, publish, then advance cursors.

    Cursors come from the lake's cursor table once it exists, else from
    ``initial_cursors``. The cursor write comes last, so a failure anywhere
    before it leaves every cursor where it was and the window is retried. An
    empty window still advances. ``stations`` are the registered ones unless
    given. Returns the per-station window rows.
    """
    stored = _stored_cursors(spark, lake_root)
    stations = ref.stations if stations is None else stations
    cursors = station_cursors(stations, stored if stored is not None else initial_cursors)
    windows = load_windows(cursors, as_of)
    if only_pending:
        windows = windows.filter(F.col("window_start") < F.lit(as_of - dt.timedelta(days=1)))
    run_dir = work_dir(lake_root)
    windows = materialize(windows, f"{run_dir}/windows")
    batch = materialize(
        slice_windows(current, windows).select(*schemas.OBSERVATIONS.fieldNames()),
        f"{run_dir}/slice",
    )
    publish_batch(spark, lake_root, batch, ref, csv=csv)
    loaded = batch.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    report = materialize(
        windows.join(loaded, "station_id", "left").select(
            "station_id",
            "window_start",
            "window_end",
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("observations_loaded"),
        ),
        f"{run_dir}/report",
    )
    if log_path:
        lake.upsert(report, log_path, ("station_id", "window_start"), LOG_SCHEMA, partition_by=None)
    _save_cursors(lake_root, windows)
    for done in ("windows", "slice"):
        lake.remove_own_folder(spark, f"{run_dir}/{done}")
    return report


def incremental_load(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The scheduled job: each registered station's next window published, cursors advanced.

    The lake holds what earlier loads brought, up to each station's cursor.
    """
    lake_root = new_run_dir(spark, "incremental_load")
    current = materialize(inputs.current(spark, root), f"{lake_root}/_work/current")
    ref, cursors = reference_inputs(spark, root), read_table(spark, root, "station_cursors")
    restore_loaded_history(spark, lake_root, current, cursors, ref, as_of)
    return incremental_step(spark, lake_root, current, ref, cursors, as_of)


def run_backfill(
    spark: SparkSession,
    root: str,
    lake_root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_runs: int | None = None,
    csv: bool = True,
) -> DataFrame:
    """Repeat incremental runs until every station's cursor reaches the day before ``as_of``.

    Stations are the registered ones and any other with an observation. A new
    lake first gets the history that the given cursors stand for.
    Each run's window rows are appended to a run log in the lake, so a backfill
    stopped after any run resumes from the stored cursors and numbers its runs
    on from the log. The observations are computed anew then, so records that
    came in since are loaded too. ``max_runs`` stops early (to test resuming).
    """
    ref = reference_inputs(spark, root)
    work = work_dir(lake_root)
    current = materialize(inputs.current(spark, root), work)
    log_path = f"{lake_root}/state/runs"
    initial = read_table(spark, root, "station_cursors")
    reporting = ref.stations.select("station_id").union(current.select("station_id")).where("station_id is not null").distinct()
    stations = materialize(reporting, f"{lake_root}/state/stations/{uuid.uuid4().hex}")
    if _stored_cursors(spark, lake_root) is None:
        restore_loaded_history(spark, lake_root, current, initial, ref, as_of)
    done_runs = 0
    while max_runs is None or done_runs < max_runs:
        stored = _stored_cursors(spark, lake_root)
        if stored is not None:
            cursors = station_cursors(stations, stored)
            if cursors.filter(F.col("last_run_date") < F.lit(as_of - dt.timedelta(days=1))).isEmpty():
                break
        incremental_step(
            spark, lake_root, current, ref, initial, as_of,
            only_pending=stored is not None, csv=csv, log_path=log_path, stations=stations,
        )
        done_runs += 1
    lake.remove_own_folder(spark, work)
    log = lake.try_read(spark, log_path, LOG_SCHEMA)
    return numbered_runs(log) if log is not None else spark.createDataFrame([], RUN_SCHEMA)


def chunked_backfill(spark: SparkSession, root: str) -> DataFrame:
    """All history loaded in ten-year windows until every station is caught up."""
    return run_backfill(spark, root, new_run_dir(spark, "chunked_backfill"))
