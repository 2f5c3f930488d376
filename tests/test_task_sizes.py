"""Large tables are shared by as many tasks as their rows need, with the same results."""

import datetime as dt

import pytest

from stationflow.operators import dedup, gather, series


@pytest.fixture
def raw(spark):
    # Made-up station records: each of 40 days is delivered twice, the second time with a higher TMAX.
    rows = []
    for station in ("A", "B", "C"):
        for day in range(40):
            for version in (1, 2):
                date = dt.date(2024, 1, 1) + dt.timedelta(day)
                rows.append((len(rows), station, dt.datetime(2024, 6, version), {"DATE": f"{date}T00:00:00", "TMAX": str(100 * version + day)}))
    return spark.createDataFrame(rows, "record_id bigint, requested_station string, fetched_at timestamp, record map<string,string>")


def test_latest_versions_get_tasks_for_their_records(raw, monkeypatch):
    monkeypatch.setattr(gather, "RECORDS_PER_TASK", 4)
    current = dedup.current_from_records(raw)
    assert current.rdd.getNumPartitions() >= raw.count() / 4
    assert {(r.station_id, r.date.day + 31 * (r.date.month - 1), r.value) for r in current.collect()} == {
        (station, day + 1, (200 + day) / 10) for station in "ABC" for day in range(40)
    }


def test_numbered_series_get_tasks_for_their_rows(raw, monkeypatch):
    values = dedup.current_from_records(raw)
    expected = {(r.station_id, r.date): n for n, r in enumerate(sorted(values.collect(), key=lambda r: (r.station_id, r.date)), 1)}
    monkeypatch.setattr(gather, "OBSERVATIONS_PER_TASK", 2)
    numbered = series.number_series_rows(values, rows=120)
    assert {(r.station_id, r.date): r.seq for r in numbered.collect()} == expected
