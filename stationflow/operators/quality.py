"""Data-quality checks over the published tables.

Each check returns rows ``(table_name, check_name, columns, severity, failures,
status)`` as a lazy DataFrame. Counting is done with one aggregation per table;
joins run on pre-aggregated keys wherever the check allows it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stationflow.operators.joins import STATIONS_MAX_ROWS, broadcast_if_small

ERROR = "error"
WARN = "warn"

RESULT_COLUMNS = ("table_name", "check_name", "columns", "severity", "failures", "status")

# Staging columns the modelling run requires to be filled, per view.
NOT_NULL_COLUMNS = {
    "stg_observations": ("observation_id", "date_id", "datatype", "value"),
    "stg_date": ("date_id", "date", "year", "month", "day", "season", "is_weekend"),
    "stg_signals": (
        "date",
        "datatype",
        "value",
        "deviation",
        "is_extreme",
        "severity_score",
        "consecutive_days",
    ),
}


def status(failures: Column, severity: Column) -> Column:
    """'pass' at zero failures, else 'fail' for errors and 'warn' for warnings."""
    return (
        F.when(failures == 0, F.lit("pass"))
        .when(severity == ERROR, F.lit("fail"))
        .otherwise(F.lit("warn"))
    )


def _rows(counts: DataFrame, specs: Sequence[tuple[str, str, str, str, str]]) -> DataFrame:
    """Turn a one-row frame of failure counts into one result row per spec.

    A spec is (count column, table_name, check_name, columns, severity).
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(check).alias("check_name"),
                F.lit(cols).alias("columns"),
                F.lit(severity).alias("severity"),
                F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias("failures"),
            )
            for count_col, table, check, cols, severity in specs
        ]
    )
    exploded = counts.select(F.inline(entries))
    return exploded.withColumn("status", status(F.col("failures"), F.col("severity"))).select(
        *RESULT_COLUMNS
    )


def check_not_null(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Null count of each column, one aggregation over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    return _rows(counts, [(f"_n{i}", table_name, "not_null", c, ERROR) for i, c in enumerate(columns)])


def check_unique(df: DataFrame, table_name: str, key: Sequence[str], severity: str) -> DataFrame:
    """Number of distinct fully non-null key values that occur more than once."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    repeated = (
        df.filter(complete)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .agg(F.count(F.lit(1)).alias("_dups"))
    )
    return _rows(repeated, [("_dups", table_name, "unique", ",".join(key), severity)])


def check_foreign_keys(facts: DataFrame, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Facts whose date_id or location_id is null or missing from its dimension.

    Facts are counted per key first, so each anti join sees one row per key.
    """

    def orphans(key: str, dim: DataFrame, bound: int | None) -> DataFrame:
        per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        known = dim.select(key).distinct()
        if bound is not None:
            known = broadcast_if_small(known, bound)
        counts = per_key.join(known, key, "left_anti").agg(F.sum("_n").alias("_orphans"))
        return _rows(
            counts, [("_orphans", "fact_weather_observations", "foreign_key", key, ERROR)]
        )

    return orphans("date_id", dim_date, None).unionByName(
        orphans("location_id", dim_location, STATIONS_MAX_ROWS)
    )


def check_extremes_subset(events: DataFrame, current: DataFrame) -> DataFrame:
    """Extreme events without a current observation of equal key and value."""
    key = ["station_id", "date", "datatype", "value"]
    missing = events.select(*key).join(current.select(*key), key, "left_anti").agg(
        F.count(F.lit(1)).alias("_missing")
    )
    return _rows(
        missing,
        [("_missing", "extreme_weather", "subset_of_raw", ",".join(key), ERROR)],
    )


def _per_station(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy("station_id").agg(F.count(F.lit(1)).alias(alias))


def check_reconcile(
    events: DataFrame, facts: DataFrame, signals: DataFrame, current: DataFrame
) -> DataFrame:
    """Stations whose counts disagree: events vs extreme facts, extreme facts vs
    extreme signals, and fact rows vs current observations. A station missing
    from one side counts 0 there."""
    counts = [
        _per_station(events, "_events"),
        _per_station(facts.filter(F.col("is_extreme")), "_extreme_facts"),
        _per_station(signals.filter(F.col("is_extreme")), "_extreme_signals"),
        _per_station(facts, "_facts"),
        _per_station(current, "_current"),
    ]
    joined = reduce(lambda a, b: a.join(b, "station_id", "full_outer"), counts)

    def differ(a: str, b: str) -> Column:
        return F.count_if(F.coalesce(F.col(a), F.lit(0)) != F.coalesce(F.col(b), F.lit(0)))

    summary = joined.agg(
        differ("_events", "_extreme_facts").alias("_a"),
        differ("_extreme_facts", "_extreme_signals").alias("_b"),
        differ("_facts", "_current").alias("_c"),
    )
    return _rows(
        summary,
        [
            ("_a", "extreme_weather", "reconcile", "station_id", ERROR),
            ("_b", "weather_signals", "reconcile", "station_id", ERROR),
            ("_c", "fact_weather_observations", "reconcile", "station_id", ERROR),
        ],
    )


def check_ranges(signals: DataFrame) -> DataFrame:
    """Severity outside [0, 1] or null, and negative or null streaks."""
    sev, streak = F.col("severity_score"), F.col("consecutive_days")
    counts = signals.agg(
        F.count_if(sev.isNull() | (sev < 0) | (sev > 1)).alias("_sev"),
        F.count_if(streak.isNull() | (streak < 0)).alias("_streak"),
    )
    return _rows(
        counts,
        [
            ("_sev", "weather_signals", "range", "severity_score", ERROR),
            ("_streak", "weather_signals", "range", "consecutive_days", ERROR),
        ],
    )


#: Numbers that differ by less are the same signal.
SIGNAL_TOLERANCE = 1e-9


def compare_signals(before: DataFrame, stored: DataFrame, recomputed: DataFrame, tolerance: float = SIGNAL_TOLERANCE) -> DataFrame:
    """Per station, on how many observations signal tables disagree.

    ``changed_rows`` compares ``before`` with ``recomputed``, ``differing_rows``
    compares ``stored`` with it. Two tables disagree on an observation that only
    one of them has, that one has more often, or where any column differs,
    numbers by more than ``tolerance``. The tables are laid over one another and
    grouped by observation, which takes one shuffle and no join.
    """
    key = ("station_id", "datatype", "date")
    columns = [f for f in recomputed.schema.fields if f.name not in key]
    tables = {"b": before, "s": stored, "r": recomputed}
    every = None
    for name, table in tables.items():
        marked = table.select(*key, *(f.name for f in columns), F.lit(name).alias("_table"))
        every = marked if every is None else every.unionByName(marked)
    per_table = [F.count_if(F.col("_table") == name).alias(f"_n_{name}") for name in tables]
    per_table += [F.max(F.when(F.col("_table") == name, F.col(f.name))).alias(f"{f.name}_{name}") for name in tables for f in columns]

    def disagree(one: str, other: str) -> Column:
        found = F.col(f"_n_{one}") != F.col(f"_n_{other}")
        for f in columns:
            a, b = F.col(f"{f.name}_{one}"), F.col(f"{f.name}_{other}")
            apart = F.abs(a - b) > tolerance if isinstance(f.dataType, NumericType) else a != b
            found = found | F.coalesce(apart, a.isNull() != b.isNull())
        return found

    compared = every.groupBy(*key).agg(*per_table).select("station_id", "_n_r", disagree("b", "r").alias("_changed"), disagree("s", "r").alias("_differs"))
    counts = compared.groupBy("station_id").agg(
        F.sum("_n_r").alias("signal_rows"), F.count_if("_changed").alias("changed_rows"), F.count_if("_differs").alias("differing_rows")
    )
    return counts.withColumn("status", F.when(F.col("differing_rows") == 0, "pass").otherwise("fail"))
