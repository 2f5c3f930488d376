"""Jobs leave behind the tables, views and reports that others read, and read raw records once."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from stationflow.plans import extremes, inputs, loads, observations, reports, signals, star
from stationflow.session import shared_dir
from test_loads_and_sinks import record, write_inputs

STATION = "USC00213567"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    days = [record("2024-01-15", TMAX="320", TMIN="-250"), record("2024-07-01", TMAX="400", PRCP=None), {"DATE": "20240101", "TMAX": "1"}, {"TMAX": "1"}]
    return write_inputs(spark, str(tmp_path_factory.mktemp("stored")), days)


def newest(spark, job: str, rest: str):
    """What the last run of a job stored under ``rest`` of its folder."""
    found = glob.glob(f"{shared_dir(spark).removeprefix('file:')}/stationflow/{job}-*/{rest}")
    return spark.read.parquet(max(found, key=os.path.getmtime))


@pytest.mark.parametrize("query, job, rest, rows", [
    (extremes.extreme_events, "extreme_events", "extreme/parquet/extreme_weather", 2),
    (signals.weather_signals, "weather_signals", "features/parquet/weather_signals", 3),
    (star.dim_date, "dim_date", "dimensions/parquet/dim_date", 2),
    (star.dim_location, "dim_location", "dimensions/parquet/dim_location", 1),
    (star.fact_observations, "fact_observations", "facts/parquet/fact_weather_observations", 4),
])
def test_tables_are_stored(spark, root, query, job, rest, rows):
    returned = query(spark, root)
    assert returned.count() == rows
    assert sorted(map(str, newest(spark, job, rest).select(*returned.columns).collect())) == sorted(map(str, returned.collect()))


def test_undated_records_and_their_counts_are_stored(spark, root):
    assert observations.parse_observations(spark, root).count() == 4
    assert {r.reason for r in newest(spark, "parse", "rejected_records").collect()} == {"missing_date", "invalid_date"}
    observations.reject_bad_records(spark, root)
    assert {tuple(r) for r in newest(spark, "rejects", "rejected_records_by_reason").collect()} == {("missing_date", 1), ("invalid_date", 1)}


@pytest.mark.parametrize("query", [
    reports.cold_days_by_decade, reports.extremes_by_decade, reports.extremes_by_season, reports.extremes_by_datatype, reports.dashboard_refresh,
     signals.ordered_series,
])
def test_raw_records_are_read_once(spark, root, monkeypatch, query):
    reads = []
    station_days = inputs.station_days
    monkeypatch.setattr(inputs, "station_days", lambda *a: reads.append(1) or station_days(*a))
    query(spark, root)
    assert len(reads) == 1


DAY = dt.date(2024, 1, 1)
FACT = (STATION, "2024-01-01_TMAX", 20240101, DAY, 1, "TMAX", 36.0, True)
SIGNAL = (STATION, DAY, "TMAX", 36.0, 36.0, 36.0, 0.0, True, 1.0, 1)
EVENT = (STATION, DAY, "TMAX", 36.0, 35.0, "above")
OBSERVED = (STATION, DAY, "TMAX", 36.0)


def changed(row: tuple, place: int, value) -> tuple:
    return (*row[:place], value, *row[place + 1 :])
