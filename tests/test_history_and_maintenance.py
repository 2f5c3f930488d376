"""Revisions, gaps, anomalies, rejects, restated ranges, station files and signal checks.

All rows are small and made up for the tests, some of them deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest

from stationflow import schemas
from stationflow.operators import history, parse, quality, rules
from stationflow.plans import loads, maintenance
from test_loads_and_sinks import LOOKUP, record, table_rows, write_inputs

OBSERVED = "record_id bigint, fetched_at timestamp, station_id string, date date, datatype string, value double"
STANDARD = [("TMAX", 35.0, None), ("TMIN", None, -20.0)]
BOUNDS = "datatype string, above double, below double"


def day(n: int) -> dt.date:
    return dt.date(2024, 2, 26) + dt.timedelta(days=n)


def test_missing_days_form_whole_windows(spark):
    days = [("A", day(n)) for n in (0, 0, 1, 3, 4, 9)] + [("B", day(5)), ("C", day(1)), ("C", day(2)), ("D", None)]
    found = history.missing_day_windows(spark.createDataFrame(days, "station_id string, date date")).collect()
    assert sorted(map(tuple, found)) == [("A", day(2), day(2), 1), ("A", day(5), day(8), 4)]


def test_a_day_with_only_null_values_counts_as_observed(spark):
    made = [{"DATE": "2024-01-01"}, {"DATE": "2024-01-02", "TMAX": None}, {"DATE": "bad", "TMAX": "1"}, {"STATION": "G:A", "TMAX": "1"}]
    raw = spark.createDataFrame([("A", r) for r in made], "requested_station string, record map<string,string>")
    assert [tuple(r) for r in parse.observed_days(raw).collect()] == [("A", dt.date(2024, 1, 2))]


def test_revisions_follow_the_order_of_deliveries(spark):
    at = lambda hour: dt.datetime(2025, 3, 1, hour)
    deliveries = [(1, 1, 30.0), (3, 3, 36.0), (2, 3, None), (2, 3, None), (4, 4, 36.0), (5, 5, 30.0)]
    rows = [(n, at(hour), "A", day(0), "TMAX", value) for n, hour, value in deliveries] + [(9, at(1), "A", day(1), "TMAX", 40.0)]
    found = history.observation_revisions(spark.createDataFrame(rows, OBSERVED), spark.createDataFrame(STANDARD, BOUNDS)).collect()
    changes = [(r.record_id, r.old_value, r.new_value, r.was_extreme, r.is_extreme) for r in sorted(found, key=lambda r: r.record_id)]
    assert changes == [(2, 30.0, None, False, False), (3, None, 36.0, False, True), (5, 36.0, 30.0, True, False)]


def test_anomalies_ignore_a_stations_level_and_its_number_of_days(spark):
    def values(shift: float):
        rows = [("A", dt.date(2000 + y, 1, d), "TMAX", y + shift) for y in (0, 1) for d in range(1, 20)]
        rows += [("B", dt.date(2000, 1, 1), "TMAX", -5.0), ("B", dt.date(2001, 1, 1), "TMAX", -2.0), ("B", dt.date(2001, 1, 2), "TMAX", 999.9)]
        return spark.createDataFrame(rows + [("C", dt.date(2001, 7, 1), "PRCP", 3.0)], schemas.OBSERVATIONS.simpleString()[7:-1].replace(":", " "))

    expected = [(2000, "TMAX", -1.0, 2), (2001, "TMAX", 1.0, 2)]  # A departs by 0.5 either way, B by 1.5
    for shift in (0.0, 12.3):
        assert sorted(map(tuple, history.temperature_anomalies(values(shift)).collect())) == expected


def test_thresholds_of_both_sources_meet_in_one_unit(spark):
    published = [("TMAX", 95.0, "F"), ("TMIN", 14.0, "F"), ("AWND", 10.0, "mph"), ("EVAP", 1.0, "knots")]
    values = [("TMAX", 35.0), ("TMAX", 35.1), ("TMIN", -10.0), ("TMIN", -10.1), ("TMIN", -30.0), ("AWND", 4.5), ("PRCP", 26.0)]
    found = rules.reconcile_thresholds(
        spark.createDataFrame(values, "datatype string, value double"),
        spark.createDataFrame(published, "datatype string, threshold double, unit string"),
        spark.createDataFrame([*STANDARD, ("PRCP", 25.0, None)], BOUNDS),
    )
    assert sorted(map(tuple, found.collect())) == [
        ("AWND", "above", 4.4704, None, 1, 0, 0), ("EVAP", "above", None, None, 0, 0, 0), ("PRCP", "above", None, 25.0, 0, 1, 0),
        ("TMAX", "above", 35.0, 35.0, 1, 1, 1), ("TMIN", "below", -10.0, -20.0, 2, 1, 1),
    ]


def test_rejects_count_each_delivery_once(spark):
    may, june = dt.datetime(2025, 5, 31, 23, 59), dt.datetime(2025, 6, 1)
    records = [(1, "A", may, "missing_date")] * 2 + [(2, "A", may, "missing_date"), (3, "A", june, "invalid_date")]
    landed = [(1, 1, "A", may, "missing_date"), (1, 2, "A", may, "missing_date"), (1, 2, "A", may, "missing_date")]
    found = parse.rejects_by_station(
        spark.createDataFrame(records, "record_id bigint, requested_station string, fetched_at timestamp, reason string"),
        spark.createDataFrame(landed, "page_id bigint, ordinal int, requested_station string, landed_at timestamp, reason string"),
        spark.createDataFrame([(7, "B", june)] * 3, "page_id bigint, requested_station string, landed_at timestamp"),
    )
    assert sorted(map(tuple, found.collect())) == [
        ("A", "invalid_date", dt.date(2025, 6, 1), 1, june), ("A", "missing_date", dt.date(2025, 5, 1), 4, may), ("B", "malformed_page", dt.date(2025, 6, 1), 1, june),
    ]


def test_reload_restates_a_range_and_leaves_cursors_alone(spark, workdir):
    lake_root = f"{workdir}/lake"
    old = [record("2019-06-01", TMAX="400"), record("2020-06-01", TMAX="410"), record("2020-06-02", TMAX=None), record("2020-06-03", TMAX="100")]
    loads.run_full_load(spark, write_inputs(spark, f"{workdir}/old", old), lake_root, csv=False)
    cursors = spark.createDataFrame([("USC00213567", dt.date(2020, 6, 3))], schemas.STATION_CURSORS)
    cursors.write.parquet(f"{lake_root}/state/cursors")
    new = [record("2019-06-01", TMAX="1"), record("2020-06-01", TMAX="200"), record("2020-06-02", TMAX="360"), record("2020-06-03", TMAX="100"), record("2020-06-04", TMIN=None)]
    root = write_inputs(spark, f"{workdir}/new", new)
    reload = lambda: [tuple(r) for r in maintenance.run_reload(spark, root, lake_root, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).collect()]
    assert reload() == [("USC00213567", 1, 2, 1, 2, 4)]
    tables = {t: table_rows(spark, lake_root, t) for t in loads.PUBLISHED_TABLES}
    assert [(r[1].isoformat(), r[3]) for r in tables["extreme_weather"]] == [("2019-06-01", 40.0), ("2020-06-02", 36.0)]
    assert reload() == [("USC00213567", 0, 0, 4, 2, 4)]
    assert {t: table_rows(spark, lake_root, t) for t in loads.PUBLISHED_TABLES} == tables
    assert [tuple(r) for r in spark.read.parquet(f"{lake_root}/state/cursors").collect()] == [("USC00213567", dt.date(2020, 6, 3))]
    nothing = maintenance.run_reload(spark, root, f"{workdir}/none", dt.date(1990, 1, 1), dt.date(1990, 1, 2))
    assert nothing.count() == 0 and loads.read_published(spark, f"{workdir}/none", "weather_data") is None


def test_station_files_keep_their_stations(spark, workdir):
    stations = ["QX1", "qx1", "Q+X%20 é"]
    for n, station in enumerate(stations):
        rows = spark.createDataFrame([("2024-01-01", "TMAX", 36.0 + n), ("2024-01-03", "TMIN", None)], "date string, type string, value double")
        rows.coalesce(1).write.parquet(f"{workdir}/files/{station}{maintenance.STATION_FILE_SUFFIX}-parts")
    folder = pathlib.Path(f"{workdir}/files")
    for station in stations:
        part = next((folder / f"{station}{maintenance.STATION_FILE_SUFFIX}-parts").glob("*.parquet"))
        (folder / f"{station}{maintenance.STATION_FILE_SUFFIX}").write_bytes(part.read_bytes())
    before = {p.name: p.read_bytes() for p in folder.glob(f"*{maintenance.STATION_FILE_SUFFIX}")}
    register = spark.createDataFrame([("QX1", 5, "FIPS:27", "x", 0.0, 0.0, None)], schemas.STATIONS)
    ref = loads.Reference(register, spark.createDataFrame(LOOKUP, schemas.LOCATION_LOOKUP), spark.createDataFrame(STANDARD, BOUNDS))
    migrate = lambda: sorted(map(tuple, maintenance.migrate_files(spark, str(folder), f"{workdir}/lake", ref).collect()))
    first = migrate()
    assert first == sorted((s, 2, dt.date(2024, 1, 1), dt.date(2024, 1, 3), 1, 1) for s in stations)
    tables = {t: sorted(loads.read_published(spark, f"{workdir}/lake", t).collect(), key=str) for t in loads.PUBLISHED_TABLES}
    assert {(r.station_id, r.value) for r in tables["weather_data"] if r.datatype == "TMAX"} == {(s, 36.0 + n) for n, s in enumerate(stations)}
    assert migrate() == first
    assert {t: sorted(loads.read_published(spark, f"{workdir}/lake", t).collect(), key=str) for t in loads.PUBLISHED_TABLES} == tables
    assert {p.name: p.read_bytes() for p in folder.glob(f"*{maintenance.STATION_FILE_SUFFIX}")} == before


@pytest.mark.parametrize("defect, differing", [("none", 0), ("stale", 1), ("missing", 1), ("surplus", 1), ("repeated", 1), ("tiny", 0)])
def test_signal_check_finds_planted_defects(spark, defect, differing):
    row = lambda n, value=1.0: ("A", day(n), "TMAX", value, 1.0, 1.0, 0.0, False, 0.0, 0)
    table = lambda rows: spark.createDataFrame(rows, schemas.WEATHER_SIGNALS)
    right = [row(0), row(1), row(2)]
    stored = {"none": right, "stale": [row(0, 2.0), *right[1:]], "missing": right[1:], "surplus": [*right, row(5)], "repeated": [*right, row(1)], "tiny": [row(0, 1.0 + 1e-12), *right[1:]]}[defect]
    found = quality.compare_signals(table(right[:2]), table(stored), table(right)).collect()
    assert [tuple(r) for r in found] == [("A", 3, 1, differing, "fail" if differing else "pass")]


def test_signals_after_an_incremental_load_pass_the_check(spark, workdir):
    root = write_inputs(spark, f"{workdir}/in", [record(f"2024-06-0{d}", TMAX=str(340 + 10 * d)) for d in range(1, 8)], cursors=[("USC00213567", dt.date(2024, 6, 4))])
    current = loads.materialize(loads.inputs.current(spark, root), f"{workdir}/current")
    ref, cursors = loads.reference_inputs(spark, root), loads.read_table(spark, root, "station_cursors")
    loads.restore_loaded_history(spark, f"{workdir}/lake", current, cursors, ref, dt.date(2027, 1, 1))
    loads.incremental_step(spark, f"{workdir}/lake", current, ref, cursors, dt.date(2027, 1, 1), csv=False)
    checked = maintenance.check_stored_signals(spark, f"{workdir}/lake", ref.rules).collect()
    assert [tuple(r) for r in checked] == [("USC00213567", 7, 0, 0, "pass")]


def test_restored_history_gets_its_signals_once_even_when_nothing_new_came(spark, workdir):
    root = write_inputs(spark, f"{workdir}/in", [record(f"2024-06-0{d}", TMAX=str(340 + 10 * d)) for d in range(1, 8)], cursors=[("USC00213567", dt.date(2024, 6, 9))])
    current = loads.materialize(loads.inputs.current(spark, root), f"{workdir}/current")
    ref, cursors = loads.reference_inputs(spark, root), loads.read_table(spark, root, "station_cursors")
    loads.restore_loaded_history(spark, f"{workdir}/lake", current, cursors, ref, dt.date(2027, 1, 1))
    assert loads.read_published(spark, f"{workdir}/lake", "weather_signals") is None
    report = loads.incremental_step(spark, f"{workdir}/lake", current, ref, cursors, dt.date(2027, 1, 1), csv=False)
    assert [r.observations_loaded for r in report.collect()] == [0]
    checked = maintenance.check_stored_signals(spark, f"{workdir}/lake", ref.rules).collect()
    assert [tuple(r) for r in checked] == [("USC00213567", 7, 0, 0, "pass")]
    assert loads.read_published(spark, f"{workdir}/lake", "extreme_weather").count() == 6  # above 35, from the second day on
