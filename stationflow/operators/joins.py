"""Joins against small tables, broadcast only behind a size check.

Two policies, by where the small side comes from:

- Stored lookup tables (rules, station register, location lookup) are counted
  up to a bound before the join (:func:`broadcast_if_small`); the count reads a
  tiny file, and beyond the bound the hint is withheld.
- Derived small sides (the calendar, computed by an aggregate in the same
  plan) are joined without a hint. Counting them first would run their whole
  upstream plan twice; instead adaptive execution measures the aggregate's
  actual shuffle output at runtime and switches to a broadcast join only when
  it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds under which a stored lookup side is shipped to every executor.
# Rule sets hold one row per datatype; the station register one row per station.
RULES_MAX_ROWS = 10_000
STATIONS_MAX_ROWS = 2_000_000
# A calendar holds one row per day; this is more than 250 years of them.
CALENDAR_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count stops at ``max_rows + 1``, so the check costs at most that many
    rows. Beyond the bound the hint is withheld and Spark (with AQE) chooses a
    shuffle join instead, so a register that outgrows memory still joins.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
