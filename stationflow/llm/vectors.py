"""Near-duplicate embeddings by sorted projection passes.

Every pass draws random hyperplanes, gives each vector the bits of the sides it
lies on, and sorts all vectors by these bits read as one long number. Similar
vectors share long prefixes in some of the passes and so come close together,
where a bounded window of neighbours is compared exactly. Links of all passes
together connect the near-duplicate groups. The more alike the vectors of a
label are, the more passes it takes, so passes go on until they connect nothing
new. Links are then counted within the groups, which needs no list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components
from stationflow.llm.storage import stored

#: Bits of a sort key: the hashes that one pass concatenates.
KEY_BITS = 63
#: Groups are compared in blocks of at most this many vectors.
BLOCK = 1024


def _unit(batch: pa.RecordBatch, name: str, dims: int) -> np.ndarray:
    """The vectors of one column as unit rows in double precision."""
    rows = batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _runs(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of rows that are equal in all columns."""
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    edges = [0, *(np.flatnonzero(changed) + 1).tolist(), len(columns[0])]
    return list(zip(edges, edges[1:]))


def _ints(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _sort_keys(passes: int, seed: int, turn: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = _ints(batch, "dims")
            for dims in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == dims))
                if dims not in planes:
                    planes[dims] = np.random.default_rng([seed, dims, turn]).standard_normal((dims, passes * KEY_BITS)).astype(np.float32)
                sides = (_unit(same, "embedding", dims).astype(np.float32) @ planes[dims] > 0).reshape(-1, passes, KEY_BITS)
                values = sides @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))
                keyed = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), passes).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*same.columns, keyed], [*same.schema.names, "keys"])

    return keys


def _window_links(threshold: float, window: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail: pa.RecordBatch | None = None
        for batch in batches:
            fresh = 0
            if tail is not None:
                fresh = tail.num_rows
                batch = pa.Table.from_batches([tail, batch]).combine_chunks().to_batches()[0]
            a, b = [], []
            for start, end in _runs(*(_ints(batch, c) for c in ("pass", "label", "dims"))):
                if end - start < 2 or end <= fresh:
                    continue
                part = batch.slice(start, end - start)
                ids, rows = _ints(part, "id"), _unit(part, "embedding", int(_ints(part, "dims")[0]))
                next_near, nearer = None, None
                for apart in range(1, min(window, len(ids) - 1) + 1):
                    near = np.einsum("ij,ij->i", rows[:-apart], rows[apart:]) >= threshold
                    # A link is left out when both ends are linked to the row after the first.
                    needed = near.copy() if nearer is None else near & ~(next_near[: len(near)] & nearer[1:][: len(near)])
                    if nearer is None:
                        next_near = near
                    nearer = near
                    at = np.flatnonzero(needed)
                    a.append(ids[at])
                    b.append(ids[at + apart])
            tail = batch.slice(max(0, batch.num_rows - window))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return compare


def _count_links(threshold: float):
    def count(members: pa.Table) -> pa.Table:
        ids, copies, own = (members.column(c).to_numpy() for c in ("id", "copies", "own"))
        rows = _unit(members.combine_chunks().to_batches()[0], "embedding", members.column("dims")[0].as_py())
        near = rows @ rows.T >= threshold
        np.fill_diagonal(near, False)
        if own.min() != own.max():
            near &= own[:, None] != own[None, :]  # pairs within a block are counted where it meets itself
        return pa.table({"id": ids, "links": near @ copies})

    return count


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, passes: int = 12, window: int = 64, seed: int = 7) -> DataFrame:
    """Links and groups of vectors with equal labels and cosine ``threshold`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``
    (integer); other columns are ignored. Returns one row per row of
    ``vectors``: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept``
    (true for that vector itself). Cosines are taken in double precision.

    Vectors without a label or id, null, empty or zero vectors, those with null
    or non-finite components and those of other lengths link with nothing.

    Exact copies are merged first, so a vector that makes up a third of the
    table is one row in every pass. Passes are made ``passes`` at a time, at
    least twice, until all of one time connect no further groups. A link is
    missed only if its vectors lie more than ``window`` places apart in every
    pass made and no other links connect them.
    """
    usable = F.expr(
        "vec_id is not null and label is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)"
    )
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
    distinct = stored(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("dims", F.size("embedding")),
        "distinct-vectors",
    )
    groups = _linked_groups(distinct.select("id", "label", "dims", "embedding"), threshold, passes, window, seed)
    members = stored(distinct.join(groups, "id"), "grouped-vectors")
    links = _links_within(members, threshold)
    found = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = rows.where(usable).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _linked_groups(vectors: DataFrame, threshold: float, passes: int, window: int, seed: int) -> DataFrame:
    """``id, component`` of all linked vectors, by passes until a whole turn of them connects nothing new."""
    columns = "id bigint, label bigint, dims int, embedding {}, keys array<bigint>".format(dict(vectors.dtypes)["embedding"])
    groups = None
    for turn in count():
        keyed = vectors.mapInArrow(_sort_keys(passes, seed, turn), columns)
        ordered = (
            keyed.select("id", "label", "dims", "embedding", F.posexplode("keys").alias("pass", "key"))
            .repartitionByRange("pass", "label", "dims", "key", "id")
            .sortWithinPartitions("pass", "label", "dims", "key", "id")
        )
        links = ordered.mapInArrow(_window_links(threshold, window), "a bigint, b bigint")
        if groups is not None:
            named = links.distinct().join(groups.toDF("a", "of_a"), "a", "left").join(groups.toDF("b", "of_b"), "b", "left")
            between = named.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")).where("a <> b")
            fresh = stored(between.distinct(), "further-links")
            if fresh.isEmpty():
                return groups
            links = fresh.union(groups)
        groups = connected_components(links).toDF("id", "component")


def _links_within(members: DataFrame, threshold: float) -> DataFrame:
    """``id, links`` for the members of each component, compared block by block."""
    sizes = stored(members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "group-sizes")
    dealt = (
        members.join(sizes, "component")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("own", "other"))
        .withColumn("second", F.greatest("own", "other"))
    )
    counted = dealt.groupBy("component", "first", "second").applyInArrow(_count_links(threshold), "id bigint, links bigint")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))
