"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of a group (a source, say) are the leaves of a tree in which runs of
``RUN`` neighbours become one node; the groups' roots, in order, are the leaves
of a last tree. A row's proof is what a reader needs to compute the root from
the row alone: its siblings on every level.

Proofs come from pointer jumping. Every node starts with its siblings and a
pointer to its parent. Joining the nodes with themselves appends the siblings
that the pointed node holds and moves the pointer to where that one points, so
the distance doubles each time, and a tree of ``h`` levels takes about log2(h)
joins. Leaves of one run share the way above it, so they travel as one row and
part only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.running_totals import running_totals
from stationflow.llm.storage import stored
from stationflow.operators.joins import broadcast_if_small

#: Neighbours that become one node.
RUN = 16
#: Pointed nodes of one join that are sent to all executors; each holds a few KB at most.
FEW_NODES = 4096

#: The last tree's name; names of groups never start like it.
_TOP = "top"
_PROOF = "array<struct<before:string,after:string>>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record, as hexadecimal text.

    Each value goes in as its length in UTF-8 bytes, a colon and the value as
    text, so values can't run into each other; null goes in as ``-``.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def root_from(digest: Column | str, proof: Column | str) -> Column:
    """The root that a record's digest and its proof lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda low, level: F.sha2(F.concat(level["before"], low, level["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all siblings of a proof, from the lowest level up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _node(tree: Column | str, level: int, place: Column | str) -> Column:
    return F.concat_ws(" ", F.lit(level).cast("string"), F.col(place).cast("string") if isinstance(place, str) else place.cast("string"), tree)


def _siblings(run: Column, slot: Column) -> Column:
    """The digests of a run before and after one of its places."""
    text, slot = F.array_join(run, ""), slot.cast("int")
    return F.struct(F.substr(text, F.lit(1), slot * 64).alias("before"), F.substr(text, slot * 64 + 65).alias("after"))


def _climb(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees above ``nodes``; return every node's link to its parent, and the roots.

    ``nodes`` has ``tree``, ``place`` (from 0), ``width`` (nodes of its tree on
    this level), ``node``, ``digest`` and ``height`` (levels below it).
    """
    links, roots = [], [nodes.where("width = 1")]
    for level in range(levels):
        runs = stored(
            nodes.where("width > 1")
            .groupBy("tree", F.floor(F.col("place") / RUN).alias("up"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "node", "digest", "height"))).alias("members"), F.first("width").alias("width")),
            "manifest-runs",
        )
        digests = F.col("members.digest")
        # Links start from their own level of every tree, so a name of tree, level and place is unique.
        name = _node("tree", level + 2, "up")
        links.append(runs.select(name.alias("parent"), digests.alias("run"), F.inline("members")).select("node", "parent", "height", F.array(_siblings(F.col("run"), F.col("place") % RUN)).alias("proof")))
        nodes = runs.select(
            "tree", F.col("up").alias("place"), F.ceil(F.col("width") / RUN).alias("width"), name.alias("node"),
            F.sha2(F.array_join(digests, ""), 256).alias("digest"), (F.array_max("members.height") + 1).alias("height"),
        )
        roots.append(nodes.where("width = 1"))
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return links, every


def _levels(width: int) -> int:
    """How often a level of ``width`` nodes shrinks before one node is left."""
    levels = 0
    while width > 1:
        width, levels = -(-width // RUN), levels + 1
    return levels


def _jump(links: DataFrame, levels: int) -> DataFrame:
    """Every node's siblings up to the root, by joins that double the distance."""
    distance = 1
    while distance < levels:
        # A node with a pointer at this distance has at least as many levels below its end.
        ahead = links.where(F.col("height") >= distance).select(F.col("node").alias("parent"), F.col("parent").alias("next"), F.col("proof").alias("rest"))
        longer = links.join(broadcast_if_small(ahead, FEW_NODES), "parent", "left")
        proof = F.concat("proof", F.coalesce("rest", F.array().cast(_PROOF)))
        links = stored(longer.select("node", F.coalesce("next", "parent").alias("parent"), "height", proof.alias("proof")), "manifest-links")
        distance *= 2
    return links


def prove_rows(rows: DataFrame, digest: str, group: str, order: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The dataset's root and every row's way to it.

    ``digest`` names the column with a row's digest (:func:`record_digest`),
    ``group`` the one that splits the rows into trees and ``order`` the one that
    orders them in there; ``carry`` names narrow columns to keep. Groups are
    ordered by their UTF-8 bytes, null first, and a null group is one of its
    own. Rows that tie in ``order`` are ordered by digest, nulls first; repeated
    rows are leaves like any other. An empty table gives an empty table.

    Returns ``order`` and ``carry`` with ``leaf``, ``subroot`` (the group's
    root), ``root`` and ``proof``: per level the digests before and after the
    node's own, as text. A level of a node without siblings has two empty texts.
    """
    tree = F.when(F.col(group).isNull(), F.lit("-")).otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("_key"), F.col(digest).alias("_leaf"), F.struct(F.lit(0).alias("_"), *carry).alias("_kept"), F.lit(1).alias("_one"))
    placed = running_totals(leaves, "tree", ["_key", "_leaf"], "_one")
    member = F.struct(F.col("before").alias("place"), "_leaf", "_key", "_kept")
    runs = stored(placed.groupBy("tree", F.floor(F.col("before") / RUN).alias("place")).agg(F.sort_array(F.collect_list(member)).alias("members")), "manifest-leaves")
    # The last run of a tree tells how many there are.
    widths = stored(runs.groupBy("tree").agg((F.max("place") + 1).alias("width"), F.max_by(F.size("members"), "place").alias("last")), "manifest-groups")
    widest, trees = widths.agg(F.max("width"), F.count("*")).first()
    if not trees:
        widest = 1

    # A tree of one leaf is that leaf, and its run has no level of its own.
    digests = F.col("members._leaf")
    alone = (F.col("width") == 1) & (F.size("members") == 1)
    nodes = runs.join(widths.select("tree", "width"), "tree").select(
        "tree", "place", "width", _node("tree", 1, "place").alias("node"),
        F.when(alone, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"), F.lit(0).alias("height"),
    )
    lower, subroots = _climb(nodes, _levels(widest))
    subroots = stored(subroots, "manifest-subroots")
    ordered = running_totals(subroots.select(F.lit(_TOP).alias("top"), "tree", "node", "digest", "height", F.lit(1).alias("_one")), "top", ["tree"], "_one")
    upper, roots = _climb(ordered.select(F.col("top").alias("tree"), F.col("before").alias("place"), F.lit(trees).cast("bigint").alias("width"), "node", "digest", "height"), _levels(trees))
    root = roots.select("digest").first()

    links = (lower + upper or [nodes.select("node", F.col("node").alias("parent"), "height", F.array().cast(_PROOF).alias("proof")).where("false")])
    every = links[0]
    for more in links[1:]:
        every = every.unionByName(more)
    ways = _jump(stored(every, "manifest-links"), _levels(widest) + _levels(trees))

    known = runs.withColumn("node", _node("tree", 1, "place")).join(ways.select("node", "proof"), "node", "left").join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    run = F.when((F.col("place") > 0) | (F.size("members") > 1), digests)  # null for a leaf that is its whole tree
    out = known.select("subroot", F.coalesce("proof", F.array().cast(_PROOF)).alias("above"), run.alias("run"), F.inline("members"))
    own = F.when(F.col("run").isNull(), F.array().cast(_PROOF)).otherwise(F.array(_siblings(F.col("run"), F.col("place") % RUN)))
    return out.select(
        F.col("_key").alias(order), *(F.col("_kept")[c].alias(c) for c in carry), F.col("_leaf").alias("leaf"), "subroot",
        F.lit(root[0] if root else None).cast("string").alias("root"), F.concat(own, "above").alias("proof"),
    )


def verify_rows(rows: DataFrame, digest: str, received: str, group: str, order: str) -> DataFrame:
    """Check every row as it was received against the manifest of the dataset.

    ``digest`` and ``received`` name the digests of a row as it was published
    and as it came in; the other arguments are those of :func:`prove_rows`.
    Returns ``order``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (see
    :func:`proof_digest`), ``folded_root`` (the root that the received row leads
    to) and ``verified``, whether that is the dataset's root.
    """
    proven = prove_rows(rows, digest, group, order, carry=(received,))
    folded = root_from(received, "proof").alias("folded_root")
    checked = proven.select(order, "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), folded)
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
