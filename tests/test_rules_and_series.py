"""Rules, series signals and the star schema on small series built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stationflow.operators import dedup, parse, rules, series, star
from stationflow.schemas import LOCATION_LOOKUP, OBSERVATIONS, STATIONS

DAY0 = dt.date(2024, 1, 1)
RULES_SCHEMA = "datatype string, above double, below double"
STANDARD = [("TMAX", 35.0, None), ("TMIN", None, -20.0), ("PRCP", 25.0, None)]


def observations(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS)


def series_rows(values, datatype="TMAX", station="QX1", start=DAY0):
    return [(station, start + dt.timedelta(days=i), datatype, v) for i, v in enumerate(values)]


def signals_of(spark, values, datatype="TMAX", rule_rows=STANDARD):
    df = observations(spark, series_rows(values, datatype))
    out = series.weather_signals(series.drop_missing_values(df), spark.createDataFrame(rule_rows, RULES_SCHEMA))
    return [r.asDict() for r in out.orderBy("date").collect()]


def test_flag_extremes_strict_bounds_and_missing_rules(spark):
    df = observations(spark, [
        ("QX1", DAY0, "TMAX", 35.0), ("QX1", DAY0, "TMIN", -20.0), ("QX1", DAY0, "PRCP", 25.1),
        ("QX1", DAY0, "AWND", 999.0), ("QX2", DAY0, "TMAX", None), ("QX2", DAY0, "TMIN", -999.9),
    ])
    flagged = rules.flag_extremes(df, spark.createDataFrame(STANDARD, RULES_SCHEMA))
    got = {(r.station_id, r.datatype): r.is_extreme for r in flagged.collect()}
    assert got == {
        ("QX1", "TMAX"): False, ("QX1", "TMIN"): False, ("QX1", "PRCP"): True,
        ("QX1", "AWND"): False, ("QX2", "TMAX"): False, ("QX2", "TMIN"): True,
    }


def test_extreme_events_condition_and_threshold(spark):
    df = observations(spark, [("QX1", DAY0, "TMAX", 40.0), ("QX1", DAY0, "TMIN", -25.0), ("QX1", DAY0, "SNOW", None)])
    two_sided = [("TMAX", 35.0, -20.0), ("TMIN", None, -20.0), ("SNOW", 25.0, None)]
    events = rules.extreme_events(df, spark.createDataFrame(two_sided, RULES_SCHEMA))
    got = sorted((r.datatype, r.threshold, r.condition) for r in events.collect())
    assert got == [("TMAX", 35.0, "above"), ("TMIN", -20.0, "below")]


def test_rolling_means_and_deviation(spark):
    rows = signals_of(spark, [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0])
    assert rows[0]["rolling_avg_7d"] == 10.0 and rows[0]["deviation"] == 0.0
    assert rows[-1]["rolling_avg_7d"] == 40.0
    rows = signals_of(spark, [30.0] * 7 + [40.0])
    assert rows[0]["deviation"] == 0.0
    assert rows[-1]["deviation"] == pytest.approx(8.5714, abs=1e-4)
    rows = signals_of(spark, [float(v) for v in range(1, 32)])
    assert rows[-1]["rolling_avg_30d"] == 16.5
    assert signals_of(spark, [12.3])[0]["rolling_avg_30d"] == 12.3


def test_severity_scales_to_series_extremes(spark):
    assert [r["severity_score"] for r in signals_of(spark, [20.0, 40.0, 45.0])] == [0.0, 0.5, 1.0]
    assert [r["severity_score"] for r in signals_of(spark, [0.0, -25.0, -30.0], "TMIN")] == [0.0, 0.5, 1.0]
    both = [("TMAX", 35.0, -20.0)]
    assert [r["severity_score"] for r in signals_of(spark, [40.0, -25.0], rule_rows=both)] == [1.0, 1.0]


def test_streaks_count_rows(spark):
    assert [r["consecutive_days"] for r in signals_of(spark, [40.0, 41.0, 42.0])] == [1, 2, 3]
    assert [r["consecutive_days"] for r in signals_of(spark, [40.0, 20.0, 40.0])] == [1, 0, 1]
    assert [r["consecutive_days"] for r in signals_of(spark, [40.0, None, 41.0])] == [1, 2]


def test_streaks_do_not_mix_series(spark):
    df = observations(spark, series_rows([40.0, 41.0]) + series_rows([-25.0, 0.0], "TMIN"))
    out = series.weather_signals(df, spark.createDataFrame(STANDARD, RULES_SCHEMA))
    got = {(r.datatype, r.date): r.consecutive_days for r in out.collect()}
    assert [got[("TMAX", DAY0)], got[("TMAX", DAY0 + dt.timedelta(days=1))]] == [1, 2]
    assert [got[("TMIN", DAY0)], got[("TMIN", DAY0 + dt.timedelta(days=1))]] == [1, 0]


def brute_force_signals(values, above, below):
    """Row-by-row signals of one series, written the obvious way."""
    out, streak = [], 0
    vmax, vmin = max(values), min(values)
    for i, v in enumerate(values):
        w7, w30 = values[max(0, i - 6): i + 1], values[max(0, i - 29): i + 1]
        up = above is not None and v > above
        down = below is not None and v < below
        extreme = up or down
        if not extreme:
            sev = 0.0
        elif up:
            sev = 1.0 if vmax - above <= 0 else min(1.0, (v - above) / (vmax - above))
        else:
            sev = 1.0 if below - vmin <= 0 else min(1.0, (below - v) / (below - vmin))
        streak = streak + 1 if extreme else 0
        out.append((sum(w7) / len(w7), sum(w30) / len(w30), extreme, sev, streak))
    return out


def test_signals_match_brute_force_on_random_series(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-30, 45), 1) for _ in range(120)]
    got = signals_of(spark, values, rule_rows=[("TMAX", 35.0, -20.0)])
    expected = brute_force_signals(values, 35.0, -20.0)
    for row, (m7, m30, extreme, sev, streak) in zip(got, expected):
        assert row["rolling_avg_7d"] == pytest.approx(m7, abs=1e-9)
        assert row["rolling_avg_30d"] == pytest.approx(m30, abs=1e-9)
        assert row["is_extreme"] == extreme
        assert row["severity_score"] == pytest.approx(sev, abs=1e-12)
        assert row["consecutive_days"] == streak


def test_longest_streak_picks_first_longest_run(spark):
    values = [40.0, 41.0, 20.0, 40.0, 41.0, 20.0, 36.0]
    df = observations(spark, series_rows(values))
    signals = series.weather_signals(df, spark.createDataFrame(STANDARD, RULES_SCHEMA))
    (row,) = series.longest_streaks(signals).collect()
    assert (row.longest_streak, row.streak_start, row.streak_end) == (2, DAY0, DAY0 + dt.timedelta(days=1))


def test_number_series_rows_matches_global_sort(spark):
    rows = []
    for station in ("QX2", "QX1", "QXa", "QXB"):
        for datatype in ("TMIN", "TMAX", "PRCP"):
            rows += series_rows([1.0] * random.Random(station + datatype).randint(1, 9), datatype, station)
    df = observations(spark, rows)
    numbered = series.number_series_rows(df).collect()
    expected = sorted((r[0], r[2], r[1]) for r in rows)
    got = sorted(((r.station_id, r.datatype, r.date), r.seq) for r in numbered)
    assert [key for key, _ in sorted(got, key=lambda kv: kv[1])] == expected
    assert [seq for _, seq in sorted(got, key=lambda kv: kv[1])] == list(range(1, len(rows) + 1))


def test_group_series_round_trip(spark):
    rows = series_rows([3.0, None, 1.0]) + series_rows([7.0], "TMIN", "QX2")
    grouped = series.group_series(observations(spark, rows)).collect()
    back = sorted((g.station_id, e.date, g.datatype, e.value) for g in grouped for e in g.series)
    assert back == sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    assert sorted(g.n_obs for g in grouped) == [1, 3]


def test_keep_latest_prefers_newest_delivery(spark):
    later = dt.datetime(2025, 5, 1)
    earlier = dt.datetime(2025, 4, 1)
    df = spark.createDataFrame(
        [
            ("QX1", DAY0, "TMAX", 30.0, earlier, 1),
            ("QX1", DAY0, "TMAX", None, later, 2),
            ("QX1", DAY0, "TMAX", None, later, 2),
            ("QX1", DAY0, "TMIN", 5.0, later, 3),
            ("QX1", DAY0, "TMIN", 6.0, later, 4),
        ],
        "station_id string, date date, datatype string, value double, fetched_at timestamp, record_id long",
    )
    got = {r.datatype: r.value for r in dedup.current_observations(df).collect()}
    assert got == {"TMAX": None, "TMIN": 6.0}


def test_dim_location_fallbacks(spark):
    stations = spark.createDataFrame(
        [("QX1", 1, "FIPS:27", None, 0.0, 0.0, None), ("QX2", 2, "FIPS:99", None, 0.0, 0.0, None),
         ("QX3", 3, "USC00213567", None, 0.0, 0.0, None), ("QX4", 4, None, None, 0.0, 0.0, None),
         ("QX5", 5, "FIPS: 27", None, 0.0, 0.0, None), ("QX6", 6, "fips:27", None, 0.0, 0.0, None)],
        STATIONS,
    )
    lookup = spark.createDataFrame(
        [("27", "Minnesota", "MN", "Midwest"), ("USC00213567", "Minnesota", "MN", "Midwest")], LOCATION_LOOKUP
    )
    got = {r.location_id: (r.fips_code, r.state_abbr) for r in star.build_dim_location(stations, lookup).collect()}
    assert got == {1: ("27", "MN"), 2: ("99", "??"), 3: ("USC00213567", "MN"), 4: (None, "??"),
                   5: (" 27", "??"), 6: ("27", "MN")}


def test_facts_keep_rows_and_nulls(spark):
    obs = observations(spark, [("QX1", dt.date(2024, 1, 15), "TMAX", None), ("QX9", dt.date(2024, 1, 15), "TMAX", 40.0)])
    stations = spark.createDataFrame([("QX1", 7, "FIPS:27", None, 0.0, 0.0, None)], STATIONS)
    facts = star.build_facts(obs, stations, spark.createDataFrame(STANDARD, RULES_SCHEMA)).collect()
    got = sorted((f.station_id, f.observation_id, f.date_id, f.location_id, f.is_extreme) for f in facts)
    assert got == [("QX1", "2024-01-15_TMAX", 20240115, 7, False), ("QX9", "2024-01-15_TMAX", 20240115, None, True)]


def test_signals_of_raw_records_take_one_shuffle_and_one_sort(spark):
    schema = "record_id bigint, batch_id bigint, requested_station string, fetched_at timestamp, record map<string,string>"
    current = dedup.current_observations(parse.melt_records(spark.createDataFrame([], schema), by_station=True))
    bounds = spark.createDataFrame([], "datatype string, above double, below double")
    plan = series.weather_signals(series.drop_missing_values(current), bounds)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_trailing_means_equal_those_of_each_frame(spark):
    values = [round(0.1 * (n * 37 % 101) - 4, 1) for n in range(45)]
    rows = spark.createDataFrame([("A", "TMAX", n, v) for n, v in enumerate(values)], "station_id string, datatype string, date int, value double")
    found = rows.select("date", series.trailing_mean(F.col("value"), series.series_window(), 7).alias("mean")).collect()
    for n, mean in found:
        frame = [round(v * 10) for v in values[max(0, n - 6): n + 1]]
        assert mean == sum(frame) / (len(frame) * 10.0)


RAW_SCHEMA = "record_id bigint, batch_id bigint, requested_station string, fetched_at timestamp, record map<string,string>"


def test_latest_versions_picked_by_record_equal_those_picked_by_observation(spark):
    # Made-up deliveries: few days, many versions with different keys, copies and null values.
    rng = random.Random(5)
    rows = []
    for n in range(300):
        keys = rng.sample(("TMAX", "TMIN", "PRCP", "SNOW"), rng.randint(0, 4))
        record = {"DATE": f"2024-01-0{rng.randint(1, 9)}T00:00:00"} | {k: rng.choice((None, str(n))) for k in keys}
        row = (n, 1, rng.choice(("QX1", "QX2", None)), dt.datetime(2025, 1, rng.randint(1, 5)), record)
        rows += [row] * rng.randint(1, 2)
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    by_record = dedup.current_from_records(raw)
    by_observation = dedup.current_observations(parse.melt_records(raw))
    assert by_record.columns == by_observation.columns
    assert sorted(map(repr, by_record.collect())) == sorted(map(repr, by_observation.collect()))


def test_a_station_delivered_often_is_dealt_out_by_day(spark):
    rows = [(n, 1, "QX1", dt.datetime(2025, 1, 1), {"DATE": f"2024-01-{n % 28 + 1:02d}", "TMAX": "1"}) for n in range(280)]
    current = dedup.current_from_records(spark.createDataFrame(rows, RAW_SCHEMA))
    plan = current._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and "date#" in exchanges[-1] and "date#" not in exchanges[0]
    assert current.count() == 28


def test_signals_scale_each_value_once(spark):
    rows = observations(spark, series_rows([1.0, 2.0]))
    plan = series.weather_signals(rows, spark.createDataFrame(STANDARD, RULES_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("round(" in line for line in plan.splitlines()) == 1
    assert max(line.count("windowspecdefinition") for line in plan.splitlines()) < 8
