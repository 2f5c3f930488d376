"""Filtering captured pages by dated lists of domains.

A list changes: domains are added at one time and taken off at another. Its
entries become intervals in which a domain is listed, and every capture is
judged by the list as it stood at the moment of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL, without user and port; null without one."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#\s]+)", 1)), F.lit(""))


def _domains(host: Column) -> Column:
    """A host and all domains above it, by dropping labels from the left."""
    labels = F.split(F.rtrim(host, F.lit(".")), r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """``domain, since, until``: when each domain is listed; ``until`` is null while it is.

    ``entries`` has ``domain``, ``dated`` and ``listed`` (false: taken off). An
    entry holds from its time until the domain's next entry; one dated by a day
    holds from the start of that day. Of entries of one time, one that lists
    the domain wins. Rows with nulls are ignored.
    """
    known = entries.where("domain is not null and dated is not null and listed is not null")
    entry = known.groupBy(F.lower("domain").alias("domain"), F.col("dated").cast("timestamp").alias("since")).agg(F.max("listed").alias("listed"))
    until = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return entry.withColumn("until", until).where("listed").select("domain", "since", "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``listed_domain``: the listed domain that a page belongs to, or null.

    ``captures`` has ``url`` and ``fetched_at``; all its columns are kept, but
    for one named ``listed_domain``. A page belongs to its host and to every
    domain above it; of several listed ones the longest is given. Captures
    without a host or a time are never listed.

    Pages of one host and time share their verdict, so it is found once for
    each such pair.
    """
    host, time = host_of(F.col("url")).alias("host"), F.col("fetched_at").cast("timestamp").alias("time")
    keyed = captures.drop("listed_domain").select(host, time, F.struct("*").alias("row"))  # as one column, so that no name of captures clashes
    fetches = keyed.where("host is not null and time is not null").select("host", "time").distinct()
    asked = fetches.withColumn("domain", F.explode(_domains(F.col("host"))))
    active = (F.col("time") >= F.col("since")) & (F.col("until").isNull() | (F.col("time") < F.col("until")))
    listed = asked.join(listed_intervals(entries), "domain").where(active)
    verdicts = listed.groupBy("host", "time").agg(F.max_by("domain", F.length("domain")).alias("listed_domain"))
    return keyed.join(verdicts, ["host", "time"], "left").select("row.*", "listed_domain")


def drop_listed(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` without pages whose domain was listed when they were fetched."""
    return judge_captures(captures, entries).where("listed_domain is null").select(*captures.columns)
