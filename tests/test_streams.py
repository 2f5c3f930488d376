"""Stream jobs over the given landed pages, checked against plain recomputation."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from stationflow import schemas
from stationflow.operators import series
from stationflow.plans import inputs, streams
from stationflow.sources.tables import read_table
from stationflow.streaming import ingest


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def expected_store(spark, root):
    """Stored rows overridden by the latest landed version, decoded in plain Python."""
    store = {(r.station_id, r.date, r.datatype): r.value for r in read_table(spark, root, "lake_observations").collect()}
    best = {}
    for page in read_table(spark, root, "landed_pages").collect():
        body = page.body.strip()
        try:
            items = json.loads(body)
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for ordinal, item in enumerate(items, start=1):
            text = item.get("DATE")
            head = text[:10] if isinstance(text, str) else ""
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
                continue
            try:
                date = dt.date.fromisoformat(head)
            except ValueError:
                continue
            station = item.get("STATION")
            station = station.split(":")[1] if isinstance(station, str) and ":" in station else station
            station = station if station is not None else page.requested_station
            for key, raw in item.items():
                if key in ("DATE", "STATION"):
                    continue
                raw = None if raw is None else str(raw).strip(" ")
                value = int(raw) / 10 if raw is not None and re.fullmatch(r"[+-]?[0-9]+", raw) else None
                version = (page.landed_at, page.page_id, ordinal)
                k = (station, date, key)
                if k not in best or version > best[k][0]:
                    best[k] = (version, value)
    store.update({k: v for k, (_, v) in best.items()})
    return store


def test_stream_ingest_matches_plain_merge(spark, root):
    got = {(r.station_id, r.date, r.datatype): r.value for r in streams.stream_ingest(spark, root).collect()}
    assert got == expected_store(spark, root)


def test_history_refresh_equals_full_recompute(spark, root):
    refreshed = streams.signals_history_refresh(spark, root)
    stored = streams.stream_ingest(spark, root)
    pages = spark.read.schema(schemas.LANDED_PAGES).parquet(f"{root}/landed_pages.parquet")
    expected = (
        series.weather_signals(series.drop_missing_values(stored), inputs.standard_rules(spark, root))
        .join(ingest.touched_series(pages), ["station_id", "datatype"], "left_semi")
        .select(*refreshed.columns)
    )
    assert refreshed.count() == expected.count()
    assert refreshed.exceptAll(expected).isEmpty() and expected.exceptAll(refreshed).isEmpty()
