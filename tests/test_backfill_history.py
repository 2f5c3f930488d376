"""A backfill from cursors ends with the same tables as a full load. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from stationflow import schemas
from stationflow.plans import loads
from test_loads_and_sinks import RULES, LOOKUP, FETCHED, table_rows


def test_backfill_with_cursors_and_an_unregistered_station_equals_a_full_load(spark, workdir):
    stations = {"A": dt.date(2005, 6, 1), "B": None, "unregistered": None}
    days = [
        (n, 1, 0, n, station, FETCHED, {"DATE": f"{year}-06-0{day}", "TMAX": str(340 + year % 40), "TMIN": None})
        for n, (station, year, day) in enumerate((s, y, d) for s in stations for y in (1930, 1950, 2004, 2005, 2026, 2027) for d in (1, 2))
        if station == "A" or year > 1938  # what precedes the record's start is kept only by a cursor
    ]
    root = f"{workdir}/in"
    tables = {
        "stations": ([(s, n, "FIPS:27", s, 0.0, 0.0, None) for n, s in enumerate("AB")], schemas.STATIONS),
        "location_lookup": (LOOKUP, schemas.LOCATION_LOOKUP),
        "threshold_rules": (RULES, schemas.THRESHOLD_RULES),
        "station_cursors": ([(s, c) for s, c in stations.items() if c], schemas.STATION_CURSORS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    for folder, rows in ((root, days), (f"{workdir}/until", [d for d in days if d[6]["DATE"] < "2027"])):
        spark.createDataFrame(rows, schemas.STATION_DAYS).write.parquet(f"{folder}/station_days.parquet")
    for name in tables:
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{workdir}/until/{name}.parquet")
    loads.run_full_load(spark, f"{workdir}/until", f"{workdir}/full", csv=False)
    loads.run_backfill(spark, root, f"{workdir}/lake", max_runs=1, csv=False)
    runs = loads.run_backfill(spark, root, f"{workdir}/lake", csv=False).collect()
    assert {r.station_id for r in runs} == set(stations)
    assert min(r.window_start for r in runs if r.station_id == "A") == dt.date(2005, 6, 1)
    for table in loads.PUBLISHED_TABLES:
        assert table_rows(spark, f"{workdir}/lake", table) == table_rows(spark, f"{workdir}/full", table), table
