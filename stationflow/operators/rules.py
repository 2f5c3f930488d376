"""Extreme-value rules: attaching bounds, flagging breaches, listing events.

A rule set is a table ``(datatype, above, below)`` with at most one row per
datatype; a null bound tests nothing on that side. Rules are a tiny lookup, so
they are broadcast (behind a size check) and every test stays a column
expression on the observation rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import not_nan
from stationflow.operators.joins import RULES_MAX_ROWS, broadcast_if_small

DEFAULT_RULE_SET = "standard"


def rule_set(rules: DataFrame, name: str = DEFAULT_RULE_SET) -> DataFrame:
    """The bounds of one named rule set: datatype, above, below."""
    return rules.filter(F.col("rule_set") == name).select("datatype", "above", "below")


def attach_rules(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """Each observation with its datatype's ``above`` and ``below``.

    A left join on the exact datatype: observations without a rule keep both
    bounds null and none is lost or repeated (rules are unique per datatype).
    """
    bounds = rules.select("datatype", "above", "below")
    return observations.join(broadcast_if_small(bounds, RULES_MAX_ROWS), "datatype", "left")


def breach_above(value: Column, above: Column) -> Column:
    return not_nan(value) & (value > above)


def breach_below(value: Column, below: Column) -> Column:
    return not_nan(value) & (value < below)


def extreme_flag(value: Column, above: Column, below: Column) -> Column:
    """Strictly above ``above`` or strictly below ``below``; false for null or NaN."""
    return F.coalesce(breach_above(value, above) | breach_below(value, below), F.lit(False))


def flag_extremes(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """Observations with ``is_extreme``, without the bound columns."""
    flagged = attach_rules(observations, rules)
    return flagged.withColumn(
        "is_extreme", extreme_flag(F.col("value"), F.col("above"), F.col("below"))
    ).drop("above", "below")


def extreme_events(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """The breaching observations with the breached ``threshold`` and ``condition``.

    ``above`` wins when both sides hold. Null values and datatypes without a rule
    never give a row.
    """
    value, above, below = F.col("value"), F.col("above"), F.col("below")
    over = F.coalesce(breach_above(value, above), F.lit(False))
    return (
        attach_rules(observations, rules)
        .filter(extreme_flag(value, above, below))
        .select(
            "station_id",
            "date",
            "datatype",
            "value",
            F.when(over, above).otherwise(below).alias("threshold"),
            F.when(over, F.lit("above")).otherwise(F.lit("below")).alias("condition"),
        )
    )


#: How a threshold in a published unit becomes one in the rules' unit (degrees C, mm, m/s).
UNIT_CONVERSIONS = {
    "F": lambda threshold: (threshold - 32) * 5 / 9,
    "inches": lambda threshold: threshold * 25.4,
    "mph": lambda threshold: threshold * 0.44704,
}
#: Datatypes whose published threshold is a lower bound.
LOW_EXTREMES = ("TMIN",)


def reconcile_thresholds(values: DataFrame, published: DataFrame, rules: DataFrame) -> DataFrame:
    """Published thresholds beside the configured bounds, and what each calls extreme.

    ``published`` has ``datatype``, ``threshold`` and ``unit``. Its thresholds are
    converted to the rules' units and rounded to four decimals; an unknown unit
    gives null. Datatypes that only one source has keep the other side null and
    its count 0. Values are first reduced to one count per datatype and value.
    """
    converted = F.lit(None).cast("double")
    for unit, convert in UNIT_CONVERSIONS.items():
        converted = F.when(F.col("unit") == unit, F.round(convert(F.col("threshold")), 4)).otherwise(converted)
    low = F.col("datatype").isin(*LOW_EXTREMES)
    sources = published.select("datatype", converted.alias("reference_threshold")).join(
        rules.select("datatype", F.when(low, F.col("below")).otherwise(F.col("above")).alias("configured_threshold")),
        "datatype", "full_outer",
    )
    per_value = values.groupBy("datatype", "value").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_value.join(broadcast_if_small(sources, RULES_MAX_ROWS), "datatype", "inner")

    def beyond(threshold: str) -> Column:
        value, bound = F.col("value"), F.col(threshold)
        return F.coalesce(F.when(low, value < bound).otherwise(value > bound), F.lit(False))

    def counted(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    reference, configured = beyond("reference_threshold"), beyond("configured_threshold")
    counts = joined.groupBy("datatype").agg(
        counted(reference).alias("reference_extremes"),
        counted(configured).alias("configured_extremes"),
        counted(reference & configured).alias("common_extremes"),
    )
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("reference_extremes", "configured_extremes", "common_extremes")]
    return sources.join(counts, "datatype", "left").select(
        "datatype", F.when(low, "below").otherwise("above").alias("condition"),
        "reference_threshold", "configured_threshold", *filled,
    )


def compare_rule_sets(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Observations and breaches per rule set and datatype.

    ``values`` holds non-null observations. Values are first reduced to one
    count per datatype and value, so the rule comparison runs on a table whose
    size follows the distinct values, not the rows. One output row per rules
    row; a datatype without observations counts 0.
    """
    per_value = values.groupBy("datatype", "value").agg(F.count(F.lit(1)).alias("_n"))
    all_rules = rules.select("rule_set", "datatype", "above", "below")
    joined = per_value.join(
        broadcast_if_small(all_rules, RULES_MAX_ROWS), "datatype", "inner"
    )
    counted = joined.groupBy("rule_set", "datatype").agg(
        F.sum("_n").alias("_observations"),
        F.sum(
            F.when(extreme_flag(F.col("value"), F.col("above"), F.col("below")), F.col("_n"))
            .otherwise(0)
        ).alias("_extremes"),
    )
    return (
        all_rules.select("rule_set", "datatype")
        .join(counted, ["rule_set", "datatype"], "left")
        .select(
            "rule_set",
            "datatype",
            F.coalesce("_observations", F.lit(0)).cast("bigint").alias("observations"),
            F.coalesce("_extremes", F.lit(0)).cast("bigint").alias("extremes"),
        )
        .withColumn(
            "extreme_share",
            F.when(
                F.col("observations") > 0, F.col("extremes") / F.col("observations")
            ).cast("double"),
        )
    )
