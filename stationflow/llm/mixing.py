"""Mixing sources to target weights along a curriculum.

Each source has a schedule: how its weight changes from the start to the end of
training. Its integral says how many of the source's words training has taken
by any moment, so its inverse says at which moment a given word of the source
is due. Documents get their positions that way and are sorted by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.running_totals import running_totals
from stationflow.llm.storage import stored

#: How a source's weight runs from the start to the end of training.
EARLY, STEADY, LATE = (1.5, 0.5), (1.0, 1.0), (0.5, 1.5)


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    get ``weights`` in turn by code point, null last, and share the sum of all
    sizes by weight. No target exceeds ``most`` times its source: what is left
    over is shared again by weight until none does. That ends with one price
    per weight, which is found here directly: sources are tried in the order
    in which they fill up, and the first that stays below its limit sets it.

    Adds ``number`` (the source's place), ``weight`` and ``target``. The
    windows run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("number", F.lit(len(weights))) + 1).cast("int"))
    fills = Window.orderBy(F.col("source_size") / F.col("weight"), "number")
    full = F.coalesce(F.sum("source_size").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    rest = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    numbered = sizes.withColumn("number", place).withColumn("weight", weight)
    priced = numbered.withColumn("price", (F.sum("source_size").over(everything) - full) / rest)
    open_price = F.when(F.col("price") * F.col("weight") <= F.col("source_size") * most, F.col("price"))
    final = priced.withColumn("final", F.coalesce(F.max(open_price).over(everything), F.lit(float("inf"))))
    return final.withColumn("target", F.least(F.col("final") * F.col("weight"), F.col("source_size").cast("double") * most)).select(
        "source", "source_size", "number", "weight", "target"
    )


def _due(share):
    """The moment, 0 to 1, at which a share of a source's target has been taken.

    A weight that runs in a line from ``a`` to ``b`` has taken the share
    ``(a t + (b - a) t^2 / 2) / ((a + b) / 2)`` by the moment ``t``; this
    solves for ``t``.
    """
    a, b = F.col("ramp.start"), F.col("ramp.end")
    return share * (a + b) / (a + F.sqrt(a * a + (b * b - a * a) * share))


def mix_documents(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    schedules: tuple[tuple[float, float], ...] = (EARLY, STEADY, LATE),
    most: int = 3,
) -> DataFrame:
    """How often and when training takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored. A document's size is its number of words (null and empty texts:
    0). Weights and schedules are given to the sources in turn; a schedule is
    the relative weight at the start and at the end, above zero, and changes
    only when a source is taken, not how much of it.

    Returns one row per row of ``docs``: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken`` (words taken, repeats counted) and
    ``positions``, the moments from 0 to 1 at which the document is due, at
    most ``most`` of them. The documents of a source are taken in a fixed
    pseudo-random order, again from its first when the target exceeds the
    source, and up to the document whose middle passes the target.
    """
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
        ),
        "document-sizes",
    )
    ramps = F.array(*(F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in schedules))
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), most), "source-targets")
    known = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).withColumn("shuffled", F.xxhash64("doc_id"))
    placed = running_totals(known.select("doc_id", "size", "source_size", "target", "number", "shuffled"), "number", ["shuffled", "doc_id", "size"], "size")
    rounds = F.ceil(F.try_divide(F.col("target") - F.col("before") - F.col("size") / 2, F.col("source_size")))
    times = F.when(F.col("size") > 0, F.greatest(rounds, F.lit(0))).otherwise(0).cast("int")
    starts = F.when(F.col("times") > 0, F.sequence(F.lit(0), F.col("times") - 1)).otherwise(F.array().cast("array<int>"))
    share = lambda n: F.least(F.try_divide(F.col("before") + n * F.col("source_size"), F.col("target")), F.lit(1.0))
    return (
        placed.withColumn("times", times)
        .withColumn("ramp", F.element_at(ramps, (F.pmod("number", F.lit(len(schedules))) + 1).cast("int")))
        .withColumn("positions", F.transform(starts, lambda n: _due(share(n))))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "positions")
    )


def _moments(mixed: DataFrame) -> DataFrame:
    """Every moment at which a document is due; rows without an id can't be placed."""
    return mixed.where("doc_id is not null").select("doc_id", F.explode("positions").alias("position")).distinct()


def with_places(mixed: DataFrame) -> DataFrame:
    """Add ``places``: a document's numbers, from 1, in the order in which training takes all documents.

    ``mixed`` comes from :func:`mix_documents`. All moments are sorted over the
    whole mix, ties by id, and numbered. Documents that aren't taken have no
    places; rows that share an id share them.
    """
    mixed = stored(mixed, "mixed-documents")
    due = _moments(mixed).select(F.lit(0).alias("mix"), "doc_id", "position", F.lit(1).alias("one"))
    numbered = running_totals(due, "mix", ["position", "doc_id"], "one")
    places = numbered.groupBy("doc_id").agg(F.sort_array(F.collect_list((F.col("before") + 1).cast("bigint"))).alias("places"))
    return mixed.join(places, "doc_id", "left").withColumn("places", F.coalesce("places", F.array().cast("array<bigint>")))


def training_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as training takes them: each as often as it is due, sorted by position.

    All columns of ``docs`` are kept. Rows without an id can't be placed and,
    like those that the mix doesn't take, are left out. Rows that share an id
    are taken once per position.
    """
    due = _moments(mix_documents(docs, **options))
    rows = docs.select("doc_id", F.struct("*").alias("row"))  # as one column, so that no name of docs clashes
    return rows.join(due, "doc_id").orderBy("position", "doc_id").select("row.*")
