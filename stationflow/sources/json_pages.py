"""Decoding landed JSON pages into raw records.

A page body is a JSON array of objects, one per station-day. Each element
becomes one record ``map<string,string>`` keeping every member name; numbers
stay as written, JSON null stays null. Bodies that are not a JSON array
(truncated uploads, stray text) are set aside as rejects, never dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS_TYPE = "array<map<string,string>>"
# Strict JSON: bare NaN or Infinity make a body invalid rather than numeric.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# A number that the parser would write another way, such as 12.50 or 1e5.
REWRITTEN_NUMBER = r"[:\[,]\s*(-0|-?\d+[.eE])"
# What stands before a number, whole strings included, and the number.
UP_TO_NUMBER = r'\G([^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+)(-?\d[\d.eE+-]*+)'

PAGE_COLUMNS = ("page_id", "requested_station", "page_offset", "landed_at")


def _with_numbers_as_written(records: Column) -> Column:
    """``records`` of a valid body, with each number as the body has it.

    The body is read once more with its numbers in quotes. Members that are
    objects or arrays themselves stay as they were read at first.
    """
    quoted = F.from_json(F.regexp_replace("body", UP_TO_NUMBER, '$1"$2"'), RECORDS_TYPE, JSON_OPTIONS)
    chosen = lambda name, value, text: F.when(value.rlike(r"^[\[{]"), value).otherwise(text)
    exact = F.zip_with(records, quoted, lambda record, texts: F.map_zip_with(record, texts, chosen))
    return F.when(F.col("body").rlike(REWRITTEN_NUMBER), exact).otherwise(records)


def _parsed(pages: DataFrame) -> DataFrame:
    """Pages with their records, null unless the whole body is one JSON array.

    The parser stops at the end of the first value and ignores what follows, so
    the body is read as a member of an object and as an element of an array:
    text behind it breaks one or the other.
    """
    member = F.from_json(F.concat(F.lit('{"r":'), "body", F.lit("}")), f"r {RECORDS_TYPE}", JSON_OPTIONS)["r"]
    element = F.get(F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{RECORDS_TYPE}>", JSON_OPTIONS), F.lit(0))
    whole = F.col("body").rlike(r"^\s*\[") & element.isNotNull()
    return pages.select(*PAGE_COLUMNS, "body", F.when(whole, _with_numbers_as_written(member)).alias("_records"))


def decode_pages(pages: DataFrame) -> DataFrame:
    """One row per element of every valid page: page columns, 1-based ordinal, record."""
    return (
        _parsed(pages)
        .filter(F.col("_records").isNotNull())
        .select(*PAGE_COLUMNS, F.posexplode("_records").alias("_pos", "record"))
        .filter(F.col("record").isNotNull())
        .select(
            "page_id",
            (F.col("_pos") + 1).cast("int").alias("ordinal"),
            "requested_station",
            "page_offset",
            "landed_at",
            "record",
        )
    )


def malformed_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a valid JSON array, with the body kept for inspection."""
    return (
        _parsed(pages)
        .filter(F.col("_records").isNull())
        .select(*PAGE_COLUMNS, F.lit("malformed_json").alias("reason"), "body")
    )
