"""Per-series signals: rolling means, deviation, severity and streaks.

A series is one station's datatype in date order. All signal windows share the
partitioning ``(station_id, datatype)`` and the ordering by date, so the whole
feature table costs one shuffle and one sort. After deduplication a series holds
at most one row per day, so no window partition can outgrow a calendar's worth
of rows however skewed the raw deliveries are.

Frames count rows, not calendar days: a gap of months is one step, and a
dropped null never shortens a frame or breaks a streak.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.columns import not_nan
from stationflow.operators.gather import gathered
from stationflow.operators.rules import attach_rules, breach_above, extreme_flag

SERIES_KEY = ("station_id", "datatype")

# A power of two, so that dividing a double by it and multiplying it again are exact.
_PART = float(2**31)

SIGNAL_COLUMNS = (
    "station_id",
    "date",
    "datatype",
    "value",
    "rolling_avg_7d",
    "rolling_avg_30d",
    "deviation",
    "is_extreme",
    "severity_score",
    "consecutive_days",
)


def drop_missing_values(observations: DataFrame) -> DataFrame:
    """Observations with a usable value (neither null nor NaN)."""
    return observations.filter(not_nan(F.col("value")))


def series_window(key: Sequence[str] = SERIES_KEY):
    return Window.partitionBy(*key).orderBy("date")


def _summands(value: Column, value_scale: int) -> tuple[Column, Column]:
    """A value as an exact integer in two parts: multiples of ``_PART`` and what is left.

    Sums of huge readings exceed a bigint, and decimals of that size are slow to add up.
    """
    scaled = F.when(F.abs(value) < F.lit(float("inf")), F.round(value * F.lit(float(10**value_scale))))
    rest = scaled % F.lit(_PART)
    return ((scaled - rest) / F.lit(_PART)).cast("bigint"), rest.cast("bigint")


def _frame_mean(until_now: Sequence[Column], before: Sequence[Column], value_scale: int) -> Column:
    """Mean of a frame from running (high, rest, count) sums now and before the frame."""
    high, rest, count = (now - F.coalesce(then, F.lit(0)) for now, then in zip(until_now, before))
    # A frame without values has no mean.
    return F.when(count > 0, (high * F.lit(_PART) + rest) / (count * F.lit(float(10**value_scale))))


def trailing_mean(value: Column, window, rows: int, value_scale: int = 1) -> Column:
    """Mean of this row and up to ``rows - 1`` earlier rows of the series.

    Values carry at most ``value_scale`` decimals (tenths for station data), so
    they are summed as exact integers and divided once. The result is the
    correctly rounded mean, independent of the order the frame is summed in.
    A frame's sum is the running sum less the one from before the frame: Spark
    carries running sums from row to row, but adds up a moving frame anew.
    """
    high, rest = _summands(value, value_scale)

    def sums(last: int) -> list[Column]:
        so_far = window.rowsBetween(Window.unboundedPreceding, last)
        return [F.sum(high).over(so_far), F.sum(rest).over(so_far), F.count(rest).over(so_far)]

    return _frame_mean(sums(Window.currentRow), sums(-rows), value_scale)


def severity(
    value: Column,
    above: Column,
    below: Column,
    is_extreme: Column,
    series_max: Column,
    series_min: Column,
) -> Column:
    """0 when not extreme; else the breach scaled to the series' worst value, capped at 1.

    Above: ``(value - above) / (max - above)``; below: ``(below - value) / (below - min)``.
    The breached side applies (``above`` first); a denominator of 0 or less gives 1.
    """
    up = series_max - above
    down = below - series_min
    over = F.coalesce(breach_above(value, above), F.lit(False))
    score_up = F.when(up <= 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), (value - above) / up))
    score_down = F.when(down <= 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), (below - value) / down)
    )
    return (
        F.when(~is_extreme, F.lit(0.0))
        .when(over, score_up)
        .otherwise(score_down)
        .cast("double")
    )


def add_signals(
    values: DataFrame,
    rules: DataFrame,
    key: Sequence[str] = SERIES_KEY,
    value_scale: int = 1,
) -> DataFrame:
    """The feature table over non-null observations.

    ``values`` needs ``key`` columns, date and value, with one row per key and
    date. Returns ``key``, date, value and the signal columns.
    """
    w = series_window(key)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value, above, below = F.col("value"), F.col("above"), F.col("below")
    flagged = attach_rules(values, rules).withColumn(
        "is_extreme", extreme_flag(value, above, below)
    )
    # Each value is scaled once and summed once; the second pass looks the sums up again
    # where a frame begins, which gives the same means as :func:`trailing_mean`.
    high, rest = _summands(value, value_scale)
    seen = flagged.withColumns({"_high": high, "_rest": rest}).withColumns(
        {
            "_sum_high": F.sum("_high").over(running),
            "_sum_rest": F.sum("_rest").over(running),
            "_count": F.count("_rest").over(running),
            "_max": F.max(value).over(whole),
            "_min": F.min(value).over(whole),
            "_position": F.row_number().over(w),
        }
    )
    sums = ("_sum_high", "_sum_rest", "_count")
    looked_up = seen.withColumns(
        {f"{c}_{rows}": F.lag(c, rows).over(w) for rows in (7, 30) for c in sums}
        | {"_last_normal": F.max(F.when(~F.col("is_extreme"), F.col("_position"))).over(running)}
    )

    def mean(rows: int) -> Column:
        return _frame_mean([F.col(c) for c in sums], [F.col(f"{c}_{rows}") for c in sums], value_scale)

    return (
        looked_up.withColumns({"rolling_avg_7d": mean(7), "rolling_avg_30d": mean(30)})
        .withColumn("deviation", value - F.col("rolling_avg_7d"))
        .withColumn("severity_score", severity(value, above, below, F.col("is_extreme"), F.col("_max"), F.col("_min")))
        .withColumn(
            "consecutive_days",
            F.when(F.col("is_extreme"), F.col("_position") - F.coalesce("_last_normal", F.lit(0)))
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .select(
            *values.columns, "is_extreme", "rolling_avg_7d", "rolling_avg_30d", "deviation", "severity_score", "consecutive_days"
        )
    )


def weather_signals(values: DataFrame, rules: DataFrame, value_scale: int = 1) -> DataFrame:
    """The signals table in its published column order."""
    return add_signals(values, rules, value_scale=value_scale).select(*SIGNAL_COLUMNS)


def group_series(observations: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Each series as one date-sorted list of ``(date, value)`` with its length.

    Dates are unique within a series after deduplication, so a list holds at
    most one entry per calendar day.
    """
    return observations.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("date", "value"))).alias("series"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def series_coverage(values: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """First and last day, usable values and the share of calendar days covered, per series.

    Frames and streaks count rows, so a series with gaps spans more calendar
    time per frame than its name suggests; ``coverage`` shows how much.
    """
    spans = values.groupBy(*key).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("observed_days"),
    )
    calendar_days = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return spans.select(
        *key,
        "first_date",
        "last_date",
        "observed_days",
        calendar_days.alias("calendar_days"),
        (F.col("observed_days") / calendar_days).cast("double").alias("coverage"),
    )


def series_min_max(values: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Smallest and largest value per series."""
    return values.groupBy(*key).agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )


def longest_streaks(signals: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Longest run of extreme rows per series, with its first and last date.

    Only extreme rows take part. Each run begins at ``consecutive_days = 1``, so
    carrying that row's date forward gives every row its run's start. The
    earliest run wins a tie.
    """
    extreme = signals.filter(F.col("consecutive_days") > 0)
    running = series_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_start = extreme.withColumn(
        "_start",
        F.last(F.when(F.col("consecutive_days") == 1, F.col("date")), ignorenulls=True).over(
            running
        ),
    )
    best = F.min_by(
        F.struct(F.col("consecutive_days"), F.col("_start"), F.col("date")),
        F.struct(-F.col("consecutive_days"), F.col("date")),
    )
    return with_start.groupBy(*key).agg(best.alias("_best")).select(
        *key,
        F.col("_best.consecutive_days").cast("int").alias("longest_streak"),
        F.col("_best._start").alias("streak_start"),
        F.col("_best.date").alias("streak_end"),
    )


def number_series_rows(signals: DataFrame, key: Sequence[str] = SERIES_KEY, rows: int | None = None) -> DataFrame:
    """``seq``: 1-based position in the order station_id, datatype, date.

    Computed as offsets, not one global window: rows are counted per series, the
    counts are prefix-summed per station (one row per station in one small
    window) and within each station, and each row adds its position in its
    series. No task ever sorts more than one station's series list or one series.
    With the number of ``rows``, if known, large tables are shared by more tasks.
    """
    station_col, datatype_col = key
    per_series = signals.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    per_station = per_series.groupBy(station_col).agg(F.sum("_n").alias("_station_n"))
    station_offset = per_station.withColumn(
        "_station_offset",
        F.coalesce(
            F.sum("_station_n").over(
                Window.orderBy(station_col).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(station_col, "_station_offset")
    series_offset = per_series.withColumn(
        "_series_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(station_col)
                .orderBy(datatype_col)
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).join(station_offset, station_col)
    offsets = series_offset.select(
        *key, (F.col("_station_offset") + F.col("_series_offset")).alias("_offset")
    )
    placed = signals if rows is None else gathered(signals, *key, rows=rows)
    # Numbered before the join, which then finds the rows dealt out and sorted.
    return (
        placed.withColumn("_position", F.row_number().over(series_window(key)))
        .join(offsets, list(key))
        .withColumn("seq", (F.col("_offset") + F.col("_position")).cast("bigint"))
        .drop("_offset", "_position")
    )
