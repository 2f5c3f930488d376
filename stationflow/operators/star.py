"""Star schema: date dimension, location dimension and the observation fact.

The date key is a pure function of the date (yyyyMMdd), so the fact gets its
``date_id`` from its own date rather than from a join with the calendar. The
only join the fact needs is the station register for ``location_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import (
    date_key,
    is_weekend,
    observation_id,
    season,
    second_token,
)
from stationflow.operators.joins import STATIONS_MAX_ROWS, broadcast_if_small
from stationflow.operators.rules import attach_rules, extreme_flag

UNKNOWN_STATE = "Unknown"
UNKNOWN_ABBR = "??"
UNKNOWN_REGION = "Unknown"


def calendar_columns(dates: DataFrame) -> DataFrame:
    """The dimension's columns for a frame with a ``date`` column."""
    d = F.col("date")
    return dates.select(
        date_key(d).alias("date_id"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        season(F.month(d)).alias("season"),
        is_weekend(d).alias("is_weekend"),
    )


def build_dim_date(observations: DataFrame) -> DataFrame:
    """One row per distinct non-null observed date; not a dense calendar."""
    dates = observations.select("date").filter(F.col("date").isNotNull()).distinct()
    return calendar_columns(dates)


def build_dim_location(stations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each registered station's location resolved to state and region.

    ``fips_code`` is the location's second colon-separated token, or the whole
    text. It must equal a lookup code exactly; otherwise, or when null, the row
    falls back to Unknown / ?? / Unknown.
    """
    keyed = stations.select(
        "location_id", second_token(F.col("location")).alias("fips_code")
    )
    states = lookup.select("fips_code", "state_name", "state_abbr", "region")
    joined = keyed.join(broadcast_if_small(states, STATIONS_MAX_ROWS), "fips_code", "left")
    return joined.select(
        "location_id",
        "fips_code",
        F.coalesce("state_name", F.lit(UNKNOWN_STATE)).alias("state_name"),
        F.coalesce("state_abbr", F.lit(UNKNOWN_ABBR)).alias("state_abbr"),
        F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region"),
    )


def build_facts(observations: DataFrame, stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Every current observation with date key, location key, id and extreme flag.

    Null values stay (and are not extreme). ``location_id`` is null for a
    station missing from the register. The row count equals the input's.
    """
    register = stations.select("station_id", "location_id")
    located = observations.join(
        broadcast_if_small(register, STATIONS_MAX_ROWS), "station_id", "left"
    )
    flagged = attach_rules(located, rules)
    return flagged.select(
        "station_id",
        observation_id(F.col("date"), F.col("datatype")).alias("observation_id"),
        date_key(F.col("date")).alias("date_id"),
        "date",
        "location_id",
        "datatype",
        "value",
        extreme_flag(F.col("value"), F.col("above"), F.col("below")).alias("is_extreme"),
    )
