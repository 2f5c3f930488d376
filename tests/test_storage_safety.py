"""Storage keeps every row, and odd input neither fails a job nor slips through."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.columns import tenths_value
from stationflow.operators.series import series_window, trailing_mean
from stationflow.plans import streams
from stationflow.sinks import lake
from stationflow.sources.json_pages import decode_pages, malformed_pages
from stationflow.sources.tables import read_table

KEY = ("station_id", "date", "datatype")


@pytest.mark.parametrize("listed", [5000, 0])
def test_upsert_keeps_rows_without_a_station(spark, workdir, monkeypatch, listed):
    monkeypatch.setattr(lake, "MAX_LISTED_PARTITIONS", listed)
    rows = lambda *r: spark.createDataFrame(r, "station_id string, day string, datatype string, value double").select(
        "station_id", F.to_date("day").alias("date"), "datatype", "value"
    )
    lake.upsert(rows((None, "2024-01-01", "TMAX", 1.0), ("A", "2024-01-01", "TMAX", 2.0)), f"{workdir}/t", KEY, schemas.OBSERVATIONS)
    lake.upsert(rows((None, "2024-01-02", "TMAX", 3.0), ("A", "2024-01-01", "TMAX", 4.0)), f"{workdir}/t", KEY, schemas.OBSERVATIONS)
    assert sorted(r.value for r in spark.read.parquet(f"{workdir}/t").collect()) == [1.0, 3.0, 4.0]


def test_a_failed_write_leaves_the_old_table(spark, workdir):
    cursors = spark.createDataFrame([("A", 1)], "station_id string, n int")
    lake._write_table(cursors, f"{workdir}/cursors", None, ["station_id"], "overwrite")
    failing = cursors.withColumn("n", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        lake._write_table(failing, f"{workdir}/cursors", None, ["station_id"], "overwrite")
    assert spark.read.parquet(f"{workdir}/cursors").count() == 1
    lake._write_table(cursors.withColumn("n", F.lit(2)), f"{workdir}/cursors", None, ["station_id"], "overwrite")
    assert [r.n for r in spark.read.parquet(f"{workdir}/cursors").collect()] == [2]


def test_landed_pages_stream_from_a_file_and_from_a_folder(spark, data_dir, workdir):
    pages = read_table(spark, f"{data_dir}/sf0.001", "landed_pages")
    pages.repartition(3).write.parquet(f"{workdir}/landed_pages.parquet")
    counts = []
    for number, root in enumerate((f"{data_dir}/sf0.001", workdir)):
        query = streams.landed_stream(spark, root).writeStream.format("memory").queryName(f"landed{number}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.table(f"landed{number}").count())
    assert counts[0] == counts[1] == pages.count() > 0


# Page bodies made up for this test.
GOOD = ['[{"a":"1"}]', '\n[{"a":"1"}]\n', "[]", ' [{"a":null}] ']
BAD = ['[{"a":1}] junk]', '[{"a":1}]]', '[{"a":1}', '{"a":1}', "", "null"]


def test_page_bodies_are_judged_whole(spark):
    rows = [(n, "A", 0, None, body) for n, body in enumerate([*GOOD, *BAD])]
    pages = spark.createDataFrame(rows, "page_id bigint, requested_station string, page_offset int, landed_at timestamp, body string")
    assert {r.page_id for r in malformed_pages(pages).collect()} == set(range(len(GOOD), len(rows)))
    assert {(r.page_id, r.record["a"]) for r in decode_pages(pages).collect()} == {(0, "1"), (1, "1"), (3, None)}


def test_values_end_with_their_digits_and_huge_ones_have_means(spark):
    texts = spark.createDataFrame([("320",), ("320\n",), (" 320 ",)], "text string")
    assert [r[0] for r in texts.select(tenths_value(F.col("text"))).collect()] == [32.0, None, 32.0]
    huge = spark.createDataFrame([("A", "TMAX", n, 5e17) for n in range(3)], "station_id string, datatype string, date int, value double")
    means = huge.select(trailing_mean(F.col("value"), series_window(), 7)).collect()
    assert [r[0] for r in means] == [5e17] * 3


def test_page_numbers_stay_as_written(spark):
    # Bodies made up for the test.
    body = r'[{"a": 12.50, "b":1e5, "c":-0, "d":"x: 1.50 \" 2.50", "e":null, "f":true, "g":{"h":1}, "i":12345678901234567890123, "j":-1.5E+03}, null, {"a":2.0}]'
    pages = spark.createDataFrame([(1, body), (2, '[{"a": 01.50}]'), (3, '[{"a": 1.}]')], "page_id int, body string")
    pages = pages.selectExpr("page_id", "'S' requested_station", "0 page_offset", "timestamp'2024-01-01' landed_at", "body")
    first, second = decode_pages(pages).orderBy("ordinal").collect()
    assert first.record == {
        "a": "12.50", "b": "1e5", "c": "-0", "d": 'x: 1.50 " 2.50', "e": None, "f": "true",
        "g": '{"h":1}', "i": "12345678901234567890123", "j": "-1.5E+03",
    }
    assert (second.ordinal, second.record) == (3, {"a": "2.0"})
    assert {r.page_id for r in malformed_pages(pages).collect()} == {2, 3}


def test_upserts_into_station_partitions_write_each_row_once(spark, workdir, monkeypatch):
    def rows(*values):
        return spark.createDataFrame([(s, dt.date(2024, 1, 1), "TMAX", v) for s, v in values], schemas.OBSERVATIONS)

    monkeypatch.setattr(lake, "_write_staging", None)
    for batch in (rows(("A", 1.0), ("B", 2.0)), rows(("B", 3.0), (None, 4.0))):
        lake.upsert(batch, f"{workdir}/t", ("station_id", "datatype", "date"), schemas.OBSERVATIONS)
    stored = spark.read.schema(schemas.OBSERVATIONS).parquet(f"{workdir}/t").select("station_id", "value").collect()
    assert {tuple(r) for r in stored} == {("A", 1.0), ("B", 3.0), (None, 4.0)} and len(stored) == 3
