"""Column builders shared by the operators.

Every function returns a ``Column`` made of built-in expressions, so the work
stays inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day the station record can hold; the load cursor defaults to it.
RECORD_START = dt.date(1938, 1, 1)

# Divisor that turns the delivered integer tenths into units (degrees C, mm, m/s).
TENTHS = 10

# Calendar seasons by month, meteorological convention.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def record_date(text: Column) -> Column:
    """The first 10 characters of a timestamp text read strictly as yyyy-MM-dd.

    Null for a missing, shorter, differently formatted or impossible date
    (``2019-02-30``); there is no time-zone shift.
    """
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(_ISO_DATE), head.try_cast("date"))


def tenths_value(text: Column, divisor: int | Column = TENTHS) -> Column:
    """A delivered measurement text as a double in units.

    The text, stripped of surrounding spaces, must be an optionally signed run of
    digits; it is read as an integer and divided once by ``divisor``. Flags such
    as ``T`` or ``M``, blanks, decimals and ``1_000`` give null.
    """
    digits = F.trim(text)
    number = F.when(digits.rlike(_SIGNED_INTEGER), digits.try_cast("bigint"))
    if not isinstance(divisor, Column):
        divisor = F.lit(float(divisor))
    return number.cast("double") / divisor


def second_token(text: Column) -> Column:
    """The text between the first colon and any second one, else the whole text.

    ``GHCND:QX1`` gives ``QX1``; ``QX1`` stays ``QX1``; null stays null.
    """
    return F.coalesce(F.get(F.split(text, ":"), 1), text)


def date_key(date: Column) -> Column:
    """Stable integer key yyyyMMdd for a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def season(month: Column) -> Column:
    """Season name for a month number."""
    expr = None
    for name, months in SEASONS.items():
        cond = month.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def is_weekend(date: Column) -> Column:
    """True on Saturday and Sunday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(date).isin(1, 7)


def observation_id(date: Column, datatype: Column) -> Column:
    """Observation key such as ``2024-01-15_TMAX``; null if either part is null."""
    return F.concat(date.cast("string"), F.lit("_"), datatype)


def decade(year: Column) -> Column:
    """First year of the decade, as bigint: 1938 gives 1930."""
    return (F.floor(year / F.lit(10)) * 10).cast("bigint")


def window_end(start: Column, as_of: Column, years: int = 10) -> Column:
    """Load-window end: the earlier of start + ``years`` - 1 day and the day before as_of.

    ``add_months`` keeps the day of month and clamps to the month's last day.
    """
    return F.least(F.date_sub(F.add_months(start, 12 * years), 1), F.date_sub(as_of, 1))


def not_nan(value: Column) -> Column:
    """True for a non-null value that is not NaN."""
    return value.isNotNull() & ~F.isnan(value)
