"""Declared schemas for every input and published table.

Nothing is inferred: readers apply these schemas so a drifting file fails or
projects predictably instead of changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Input tables.
STATION_DAYS = _schema(
    ("record_id", LongType()),
    ("batch_id", LongType()),
    ("page_offset", IntegerType()),
    ("position", IntegerType()),
    ("requested_station", StringType()),
    ("fetched_at", TimestampType()),
    ("record", MapType(StringType(), StringType(), True)),
)

LANDED_PAGES = _schema(
    ("page_id", LongType()),
    ("requested_station", StringType()),
    ("page_offset", IntegerType()),
    ("landed_at", TimestampType()),
    ("body", StringType()),
)

OBSERVATIONS = _schema(
    ("station_id", StringType()),
    ("date", DateType()),
    ("datatype", StringType()),
    ("value", DoubleType()),
)

STATIONS = _schema(
    ("station_id", StringType()),
    ("location_id", LongType()),
    ("location", StringType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("elevation", DoubleType()),
)

STATION_CURSORS = _schema(
    ("station_id", StringType()),
    ("last_run_date", DateType()),
)

LOCATION_LOOKUP = _schema(
    ("fips_code", StringType()),
    ("state_name", StringType()),
    ("state_abbr", StringType()),
    ("region", StringType()),
)

THRESHOLD_RULES = _schema(
    ("rule_set", StringType()),
    ("datatype", StringType()),
    ("above", DoubleType()),
    ("below", DoubleType()),
    ("unit", StringType()),
)

REFERENCE_THRESHOLDS = _schema(
    ("datatype", StringType()),
    ("threshold", StringType()),
    ("unit", StringType()),
)

INPUT_TABLES = {
    "station_days": STATION_DAYS,
    "landed_pages": LANDED_PAGES,
    "lake_observations": OBSERVATIONS,
    "stations": STATIONS,
    "station_cursors": STATION_CURSORS,
    "location_lookup": LOCATION_LOOKUP,
    "threshold_rules": THRESHOLD_RULES,
    "reference_thresholds": REFERENCE_THRESHOLDS,
}

# Published tables.
EXTREME_EVENTS = _schema(
    ("station_id", StringType()),
    ("date", DateType()),
    ("datatype", StringType()),
    ("value", DoubleType()),
    ("threshold", DoubleType()),
    ("condition", StringType()),
)

WEATHER_SIGNALS = _schema(
    ("station_id", StringType()),
    ("date", DateType()),
    ("datatype", StringType()),
    ("value", DoubleType()),
    ("rolling_avg_7d", DoubleType()),
    ("rolling_avg_30d", DoubleType()),
    ("deviation", DoubleType()),
    ("is_extreme", BooleanType()),
    ("severity_score", DoubleType()),
    ("consecutive_days", IntegerType()),
)

DIM_DATE = _schema(
    ("date_id", IntegerType()),
    ("date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("season", StringType()),
    ("is_weekend", BooleanType()),
)

DIM_LOCATION = _schema(
    ("location_id", LongType()),
    ("fips_code", StringType()),
    ("state_name", StringType()),
    ("state_abbr", StringType()),
    ("region", StringType()),
)

FACT_OBSERVATIONS = _schema(
    ("station_id", StringType()),
    ("observation_id", StringType()),
    ("date_id", IntegerType()),
    ("date", DateType()),
    ("location_id", LongType()),
    ("datatype", StringType()),
    ("value", DoubleType()),
    ("is_extreme", BooleanType()),
)

REJECTED_RECORDS = _schema(
    ("record_id", LongType()),
    ("requested_station", StringType()),
    ("fetched_at", TimestampType()),
    ("reason", StringType()),
    ("raw_date", StringType()),
)

CHECK_RESULT = _schema(
    ("table_name", StringType()),
    ("check_name", StringType()),
    ("columns", StringType()),
    ("severity", StringType()),
    ("failures", LongType()),
    ("status", StringType()),
)

THRESHOLD_SEED = _schema(
    ("datatype", StringType()),
    ("threshold", DoubleType()),
    ("unit", StringType()),
)
