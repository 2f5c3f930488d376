"""Jobs that apply the extreme-value rules to current observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import rules
from stationflow.plans import inputs
from stationflow.plans.loads import store_table
from stationflow.sources.seed import threshold_seed
from stationflow.sources.tables import read_table


def join_rules(spark: SparkSession, root: str) -> DataFrame:
    """Current observations with the standard rule set's bounds attached."""
    return rules.attach_rules(inputs.current(spark, root), inputs.standard_rules(spark, root)).select(
        "station_id", "date", "datatype", "value", "above", "below"
    )


def flag_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Current observations flagged when they breach the standard rules."""
    return rules.flag_extremes(inputs.current(spark, root), inputs.standard_rules(spark, root)).select(
        "station_id", "date", "datatype", "value", "is_extreme"
    )


def extreme_events(spark: SparkSession, root: str) -> DataFrame:
    """The breaching current observations with threshold and condition, stored as the extreme table."""
    return store_table(spark, "extreme_events", "extreme_weather", inputs.events(spark, root))


def rules_preset_compare(spark: SparkSession, root: str) -> DataFrame:
    """How many observations each rule set flags, per datatype."""
    return rules.compare_rule_sets(inputs.values(spark, root), read_table(spark, root, "threshold_rules"))


def reconcile_threshold_sources(spark: SparkSession, root: str) -> DataFrame:
    """Published thresholds against the configured rules: both in one unit, with what each calls extreme."""
    published = threshold_seed(read_table(spark, root, "reference_thresholds"))
    return rules.reconcile_thresholds(inputs.values(spark, root), published, inputs.standard_rules(spark, root))
