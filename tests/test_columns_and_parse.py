"""Column builders and record parsing on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationflow.functions import columns as C
from stationflow.operators import parse
from stationflow.schemas import STATION_DAYS

FETCHED = dt.datetime(2025, 3, 1, 12, 0, 0)


def raw_frame(spark, records, requested="QX1"):
    """Station-day rows from a list of record dicts (made up for the test)."""
    rows = [(i + 1, 1, 0, i, requested, FETCHED, rec) for i, rec in enumerate(records)]
    return spark.createDataFrame(rows, STATION_DAYS)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_tenths_value_accepts_only_signed_integers(spark):
    texts = ["320", "  320", "+5", "-9999", "3.5", "", "T", "M", "NaN", "1_000", "32.0", None, "99999999999999999999"]
    got = [r[0] for r in one_column(spark, texts).select(C.tenths_value(F.col("x"))).collect()]
    assert got == [32.0, 32.0, 0.5, -999.9, None, None, None, None, None, None, None, None, None]


def test_record_date_is_strict(spark):
    texts = ["2024-01-15T00:00:00", "2003-07-04", "2003-07-04 00:00:00", " 2003-07-04T00:00:00",
             "19500312", "2019-02-30T00:00:00", "1987/06/14", "N/A", None]
    got = [r[0] for r in one_column(spark, texts).select(C.record_date(F.col("x"))).collect()]
    assert got == [dt.date(2024, 1, 15), dt.date(2003, 7, 4), dt.date(2003, 7, 4), None, None, None, None, None, None]


def test_second_token(spark):
    texts = ["GHCND:QX1", "ghcnd:QX1", "QX1", "FIPS: 27", "A:B:C", None]
    got = [r[0] for r in one_column(spark, texts).select(C.second_token(F.col("x"))).collect()]
    assert got == ["QX1", "QX1", "QX1", " 27", "B", None]


def test_calendar_columns(spark):
    dates = [dt.date(2024, 1, 15), dt.date(2024, 4, 1), dt.date(2024, 7, 5), dt.date(2024, 7, 6),
             dt.date(2024, 7, 7), dt.date(2024, 7, 8), dt.date(2024, 10, 1), dt.date(2024, 12, 31)]
    df = one_column(spark, dates, "date").select(
        C.date_key(F.col("x")), C.season(F.month("x")), C.is_weekend(F.col("x")),
        C.observation_id(F.col("x"), F.lit("TMAX")), C.decade(F.year("x")),
    )
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == [20240115, 20240401, 20240705, 20240706, 20240707, 20240708, 20241001, 20241231]
    assert [g[1] for g in got] == ["Winter", "Spring", "Summer", "Summer", "Summer", "Summer", "Fall", "Winter"]
    assert [g[2] for g in got] == [False, False, False, True, True, False, False, False]
    assert got[0][3] == "2024-01-15_TMAX"
    assert got[0][4] == 2020
    assert one_column(spark, [1938], "int").select(C.decade(F.col("x"))).first()[0] == 1930


def test_window_end(spark):
    starts = [dt.date(1938, 1, 1), dt.date(1947, 12, 31), dt.date(2016, 2, 29), dt.date(2024, 6, 15)]
    df = one_column(spark, starts, "date").select(C.window_end(F.col("x"), F.lit(dt.date(2027, 1, 1))))
    assert [r[0] for r in df.collect()] == [
        dt.date(1947, 12, 31), dt.date(1957, 12, 30), dt.date(2026, 2, 27), dt.date(2026, 12, 31)
    ]


def test_melt_keeps_null_values_and_skips_absent_keys(spark):
    raw = raw_frame(spark, [
        {"DATE": "2024-01-15T00:00:00", "STATION": "GHCND:QX9", "TMAX": "320", "SNOW": None, "PRCP": "T"},
        {"DATE": "2024-01-16T00:00:00", "TMAX": "330", "TMIN": "-25"},
    ])
    got = sorted(tuple(r) for r in parse.melt_records(raw).select("station_id", "date", "datatype", "value").collect())
    assert got == [
        ("QX1", dt.date(2024, 1, 16), "TMAX", 33.0),
        ("QX1", dt.date(2024, 1, 16), "TMIN", -2.5),
        ("QX9", dt.date(2024, 1, 15), "PRCP", None),
        ("QX9", dt.date(2024, 1, 15), "SNOW", None),
        ("QX9", dt.date(2024, 1, 15), "TMAX", 32.0),
    ]


def test_rejects_cover_every_undated_record_once(spark):
    raw = raw_frame(spark, [
        {"STATION": "GHCND:QX9", "TMAX": "320"},
        {"DATE": None, "TMAX": "320"},
        {"DATE": "19500312", "TMAX": "1"},
        {"DATE": " 2003-07-04T00:00:00", "TMAX": "1"},
        {"DATE": "2019-02-30T00:00:00", "TMAX": "1"},
        {"DATE": "2003-07-04", "TMAX": "1"},
    ])
    rejects = sorted((r.reason, r.raw_date) for r in parse.reject_records(raw).collect())
    assert rejects == [
        ("invalid_date", " 2003-07-04T00:00:00"),
        ("invalid_date", "19500312"),
        ("invalid_date", "2019-02-30T00:00:00"),
        ("missing_date", None),
        ("missing_date", None),
    ]
    assert parse.melt_records(raw).count() == 1
    counts = {r.reason: r.rejected for r in parse.reject_counts(parse.reject_records(raw)).collect()}
    assert counts == {"invalid_date": 3, "missing_date": 2}
