"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two bigint columns ``a`` and ``b``; null ends and self-links
    are ignored. Returns ``node, component`` with one row per linked node; an
    empty table gives an empty table.

    Two alternating steps rewire links towards the smallest neighbour until
    every component is a star around its smallest node, which takes a number of
    steps logarithmic in the longest path. Each step is a shuffle join whose
    result is written out; nothing is gathered on the driver.
    """
    ends = links.where("a is not null and b is not null and a <> b")
    stars = stored(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(), "links")
    state = _state(stars)
    while state[0]:
        stars = stored(_small_star(_large_star(stars)), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.union(stars.select("component", "component").distinct())


def _state(stars: DataFrame) -> tuple:
    """Count and checksum of the links, to see whether a step changed any."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = stars.toDF("node", "other").union(stars.select("component", "node"))
    least = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("node"), F.least("node", "low").alias("component"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("component").alias("low"))
    smaller = stars.join(least, "node").where("component <> low").select(F.col("component").alias("node"), F.col("low").alias("component"))
    return smaller.union(least.select("node", "low")).distinct()
