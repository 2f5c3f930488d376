"""Sinks, upserts, full and incremental loads, backfill and the landed-page stream.

Every test writes its own small input tables to a fresh folder; the station
records, ids and pages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import json

import pytest
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.plans import loads
from stationflow.sinks import lake
from stationflow.streaming import ingest

FETCHED = dt.datetime(2025, 3, 1, 8, 0, 0)
RULES = [("standard", "TMAX", 35.0, None, "C"), ("standard", "TMIN", None, -20.0, "C"),
         ("standard", "PRCP", 25.0, None, "mm")]
LOOKUP = [("27", "Minnesota", "MN", "Midwest")]


def record(date, **values):
    return {"DATE": f"{date}T00:00:00", "STATION": "GHCND:USC00213567", **values}


# Three unsorted records for one station, as a fetch would return them.
FIXTURE_RECORDS = [
    record("2024-01-15", TMAX="320", TMIN="150", PRCP="50"),
    record("2024-07-01", TMAX="400", TMIN="180", PRCP="120"),
    record("2024-01-10", TMAX="280", TMIN="-250", PRCP="0"),
]


def write_inputs(spark, folder, records, station_ids=("USC00213567",), cursors=()):
    days = [(i + 1, 1, 0, i, "USC00213567", FETCHED, r) for i, r in enumerate(records)]
    tables = {
        "station_days": (days, schemas.STATION_DAYS),
        "stations": ([(s, i, "FIPS:27", s, 0.0, 0.0, None) for i, s in enumerate(station_ids)], schemas.STATIONS),
        "location_lookup": (LOOKUP, schemas.LOCATION_LOOKUP),
        "threshold_rules": (RULES, schemas.THRESHOLD_RULES),
        "station_cursors": (list(cursors), schemas.STATION_CURSORS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def table_rows(spark, lake_root, table):
    df = loads.read_published(spark, lake_root, table)
    return sorted(tuple(r) for r in df.collect())


def test_full_load_end_to_end(spark, workdir):
    root = write_inputs(spark, f"{workdir}/in", FIXTURE_RECORDS)
    counts = {r.table_name: r.row_count for r in loads.run_full_load(spark, root, f"{workdir}/lake").collect()}
    assert counts == {"weather_data": 9, "extreme_weather": 2, "weather_signals": 9, "dim_date": 3,
                      "dim_location": 1, "fact_weather_observations": 9}
    signals = {(r.datatype, r.date): r for r in loads.read_published(spark, f"{workdir}/lake", "weather_signals").collect()}
    july = signals[("TMAX", dt.date(2024, 7, 1))]
    assert july.rolling_avg_7d == pytest.approx(33.3333, abs=1e-4)
    assert (july.is_extreme, july.severity_score, july.consecutive_days) == (True, 1.0, 1)
    cold = signals[("TMIN", dt.date(2024, 1, 15))]
    assert cold.rolling_avg_7d == -5.0 and cold.deviation == 20.0
    csv = lake.read_csv(spark, lake.table_location(f"{workdir}/lake", "weather_data", "csv"), schemas.OBSERVATIONS)
    assert csv.count() == 9


def test_full_load_replay_changes_nothing(spark, workdir):
    root = write_inputs(spark, f"{workdir}/in", FIXTURE_RECORDS)
    lake_root = f"{workdir}/lake"
    loads.run_full_load(spark, root, lake_root, csv=False)
    before = {t: table_rows(spark, lake_root, t) for t in loads.PUBLISHED_TABLES}
    loads.run_full_load(spark, root, lake_root, csv=False)
    assert {t: table_rows(spark, lake_root, t) for t in loads.PUBLISHED_TABLES} == before


def test_empty_input_publishes_nothing(spark, workdir):
    root = write_inputs(spark, f"{workdir}/in", [])
    assert loads.run_full_load(spark, root, f"{workdir}/lake").count() == 0


def test_history_scope_keeps_streaks_across_batches(spark, workdir):
    days = [record("2024-06-01", TMAX="400"), record("2024-06-02", TMAX="410"), record("2024-06-03", TMAX="420")]
    lake_root = f"{workdir}/lake"
    loads.run_full_load(spark, write_inputs(spark, f"{workdir}/a", days[:2]), lake_root, csv=False)
    loads.run_full_load(spark, write_inputs(spark, f"{workdir}/b", days[1:]), lake_root, csv=False)
    signals = loads.read_published(spark, lake_root, "weather_signals").orderBy("date").collect()
    assert [s.consecutive_days for s in signals] == [1, 2, 3]
    assert [s.rolling_avg_7d for s in signals] == [40.0, 40.5, 41.0]


def test_revised_values_leave_nothing_behind(spark, workdir):
    lake_root = f"{workdir}/lake"
    for number, text in enumerate(("400", "200", None, "410")):
        root = write_inputs(spark, f"{workdir}/{number}", [record("2024-06-01", TMAX=text)])
        loads.run_full_load(spark, root, lake_root, csv=False)
        loads.run_full_load(spark, root, f"{workdir}/fresh{number}", csv=False)
        for table in ("weather_data", "extreme_weather", "weather_signals", "fact_weather_observations"):
            fresh = loads.read_published(spark, f"{workdir}/fresh{number}", table)
            assert table_rows(spark, lake_root, table) == ([] if fresh is None else sorted(map(tuple, fresh.collect()))), (text, table)


def test_backfill_ignores_a_half_written_copy_and_loads_new_records(spark, workdir):
    lake_root = f"{workdir}/lake"
    spark.createDataFrame([], schemas.OBSERVATIONS).write.parquet(f"{lake_root}/_work/current")
    loads.run_backfill(spark, write_inputs(spark, f"{workdir}/a", FIXTURE_RECORDS[:1]), lake_root, max_runs=1, csv=False)
    loads.run_backfill(spark, write_inputs(spark, f"{workdir}/b", FIXTURE_RECORDS), lake_root, csv=False)
    assert loads.read_published(spark, lake_root, "weather_data").count() == 9


def test_upsert_new_rows_win_and_empty_batch_is_skipped(spark, workdir):
    path = f"{workdir}/table"
    day = dt.date(2024, 1, 1)
    stored = spark.createDataFrame([("QX1", day, "TMAX", 30.0), ("QX1", day, "TMIN", 1.0)], schemas.OBSERVATIONS)
    lake.upsert(stored, path, ("station_id", "date", "datatype"), schemas.OBSERVATIONS)
    batch = spark.createDataFrame(
        [("QX1", day, "TMAX", 99.0), ("QX1", day + dt.timedelta(days=1), "TMAX", 5.0), ("QX2", day, "TMAX", None)],
        schemas.OBSERVATIONS,
    )
    audit = lake.upsert(batch, path, ("station_id", "date", "datatype"), schemas.OBSERVATIONS, audit=True)
    assert audit == {"rows_appended": 3, "duplicates_dropped": 1, "final_rows": 4}
    got = {(r.station_id, r.date, r.datatype): r.value for r in spark.read.parquet(path).collect()}
    assert got[("QX1", day, "TMAX")] == 99.0 and got[("QX1", day, "TMIN")] == 1.0 and got[("QX2", day, "TMAX")] is None
    empty = spark.createDataFrame([], schemas.OBSERVATIONS)
    assert lake.upsert(empty, f"{workdir}/never", ("station_id",), schemas.OBSERVATIONS) is None
    assert lake.try_read(spark, f"{workdir}/never", schemas.OBSERVATIONS) is None


def test_csv_append_doubles_and_snapshot_replaces(spark, workdir):
    df = spark.createDataFrame([("QX1", dt.date(2024, 1, 1), "TMAX", 40.0, 35.0, "above")], schemas.EXTREME_EVENTS)
    df2 = df.union(df.withColumn("datatype", F.lit("PRCP")))
    for _ in range(2):
        lake.append_csv(df2, f"{workdir}/csv")
        lake.write_snapshot(df2, f"{workdir}/snap")
    assert lake.read_csv(spark, f"{workdir}/csv", schemas.EXTREME_EVENTS).count() == 4
    assert all(name.endswith(".csv.gz") for name in os.listdir(f"{workdir}/csv") if name.startswith("part-"))
    assert spark.read.parquet(f"{workdir}/snap").count() == 2


def test_unknown_layer_is_rejected():
    with pytest.raises(ValueError):
        lake.layer_path("/lake", "staging", "weather_data")


def test_backfill_resumes_and_equals_full_load(spark, workdir):
    decades = [record(f"{y}-05-0{d}", TMAX=str(300 + y % 100), TMIN="-250") for y in (1940, 1955, 1990, 2026) for d in (1, 2)]
    root = write_inputs(spark, f"{workdir}/in", decades)
    full = f"{workdir}/full"
    loads.run_full_load(spark, root, full, csv=False)
    chunked = f"{workdir}/chunked"
    partial = loads.run_backfill(spark, root, chunked, max_runs=2, csv=False)
    assert partial.count() == 2
    runs = loads.run_backfill(spark, root, chunked, csv=False).orderBy("run").collect()
    assert [r.run for r in runs] == list(range(1, 10))
    assert runs[0].window_start == dt.date(1938, 1, 1) and runs[-1].window_end == dt.date(2026, 12, 31)
    assert all(a.window_end == b.window_start for a, b in zip(runs, runs[1:]))
    assert sum(r.observations_loaded for r in runs) == 16
    for table in ("weather_data", "extreme_weather", "weather_signals", "fact_weather_observations", "dim_date"):
        assert table_rows(spark, chunked, table) == table_rows(spark, full, table), table


def test_failed_publish_keeps_cursor(spark, workdir, monkeypatch):
    root = write_inputs(spark, f"{workdir}/in", FIXTURE_RECORDS, cursors=[("USC00213567", dt.date(2024, 1, 1))])
    lake_root = f"{workdir}/lake"
    current = loads.materialize(
        loads.inputs.current(spark, root), f"{lake_root}/_work/current"
    )
    ref = loads.reference_inputs(spark, root)
    initial = loads.read_table(spark, root, "station_cursors")

    def broken(*args, **kwargs):
        raise RuntimeError("publish failed")

    monkeypatch.setattr(loads, "publish_batch", broken)
    with pytest.raises(RuntimeError):
        loads.incremental_step(spark, lake_root, current, ref, initial, dt.date(2027, 1, 1))
    assert lake.try_read(spark, f"{lake_root}/state/cursors", schemas.STATION_CURSORS) is None
    monkeypatch.undo()
    report = loads.incremental_step(spark, lake_root, current, ref, initial, dt.date(2027, 1, 1)).collect()
    assert [(r.window_start, r.window_end, r.observations_loaded) for r in report] == [
        (dt.date(2024, 1, 1), dt.date(2026, 12, 31), 9)
    ]
    cursor = lake.try_read(spark, f"{lake_root}/state/cursors", schemas.STATION_CURSORS).collect()
    assert [(c.station_id, c.last_run_date) for c in cursor] == [("USC00213567", dt.date(2026, 12, 31))]


def land(spark, folder, name, pages):
    """Write pages (page_id, station, landed_at, list of records or raw body) as one landed file."""
    rows = [(pid, "QX1", 0, at, body if isinstance(body, str) else json.dumps(body)) for pid, at, body in pages]
    spark.createDataFrame(rows, schemas.LANDED_PAGES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_stream_restart_late_pages_and_rejects(spark, workdir):
    landing, store, rejects, checkpoint = (f"{workdir}/{p}" for p in ("landing", "store", "rejects", "ck"))
    t1, t2, t0 = dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 2), dt.datetime(2026, 9, 1)
    land(spark, landing, "a", [
        (1, t1, [{"DATE": "2026-09-30T00:00:00", "STATION": "GHCND:QX1", "TMAX": "300"}]),
        (2, t1, '[{"DATE": "2026-09-30T00:00:00", "TMAX": "3'),
        (3, t1, []),
    ])
    pages = ingest.read_landed_stream(spark, landing, "*.parquet", recursive=True)
    ingest.run_ingest(spark, pages, store, rejects, checkpoint)
    land(spark, landing, "b", [
        (4, t2, [{"DATE": "2026-09-30T00:00:00", "STATION": "GHCND:QX1", "TMAX": 410}, {"TMAX": "1"}]),
        (5, t0, [{"DATE": "2026-09-30T00:00:00", "STATION": "GHCND:QX1", "TMAX": "100"}]),
        (1, t1, [{"DATE": "2026-09-30T00:00:00", "STATION": "GHCND:QX1", "TMAX": "300"}]),
    ])
    ingest.run_ingest(spark, ingest.read_landed_stream(spark, landing, "*.parquet", recursive=True), store, rejects, checkpoint)
    ingest.run_ingest(spark, ingest.read_landed_stream(spark, landing, "*.parquet", recursive=True), store, rejects, checkpoint)
    rows = [(r.station_id, r.datatype, r.value, r.page_id) for r in spark.read.parquet(store).collect()]
    assert rows == [("QX1", "TMAX", 41.0, 4)]
    assert [r.page_id for r in spark.read.parquet(f"{rejects}/pages").collect()] == [2]
    assert spark.read.parquet(f"{rejects}/records").count() == 1


def test_empty_window_advances_cursor_and_replay_adds_nothing(spark, workdir):
    root = write_inputs(spark, f"{workdir}/in", FIXTURE_RECORDS, cursors=[("USC00213567", dt.date(1950, 1, 1))])
    lake_root = f"{workdir}/lake"
    current = loads.materialize(loads.inputs.current(spark, root), f"{lake_root}/_work/current")
    ref = loads.reference_inputs(spark, root)
    initial = loads.read_table(spark, root, "station_cursors")
    report = loads.incremental_step(spark, lake_root, current, ref, initial, dt.date(2027, 1, 1)).collect()
    assert [(r.window_start, r.window_end, r.observations_loaded) for r in report] == [
        (dt.date(1950, 1, 1), dt.date(1959, 12, 31), 0)
    ]
    cursor = lake.try_read(spark, f"{lake_root}/state/cursors", schemas.STATION_CURSORS).collect()
    assert [c.last_run_date for c in cursor] == [dt.date(1959, 12, 31)]
    assert loads.read_published(spark, lake_root, "weather_data") is None

    replay_root = f"{workdir}/replay"
    loads.incremental_step(spark, replay_root, current, ref, loads.read_table(spark, root, "station_cursors")
                           .withColumn("last_run_date", F.lit(dt.date(2024, 1, 1))), dt.date(2027, 1, 1))
    before = table_rows(spark, replay_root, "weather_data")
    lake.upsert(spark.createDataFrame([("USC00213567", dt.date(2024, 1, 1))], schemas.STATION_CURSORS),
                f"{replay_root}/state/cursors", ("station_id",), schemas.STATION_CURSORS, partition_by=None)
    loads.incremental_step(spark, replay_root, current, ref, initial, dt.date(2027, 1, 1))
    assert table_rows(spark, replay_root, "weather_data") == before and len(before) == 9
