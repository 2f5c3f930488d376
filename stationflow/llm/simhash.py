"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has eight bytes. Two fingerprints that differ in at most ``d``
bits differ in at most ``d`` bytes, so at least ``8 - d`` bytes agree position
by position. An inverted index over positional bytes finds the pairs: single
bytes would give posting lists of 1/256 of all fingerprints, so the index posts
small sets of positions together, chosen so that every pair with enough equal
bytes shares at least one posting. Within a posting list the equal positional
bytes of each pair are counted, pairs that reach the guaranteed minimum are
kept, and their differing bits are checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components
from stationflow.llm.storage import stored

#: Longer posting lists are compared in blocks of this many fingerprints.
BLOCK = 1024


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text; 0 for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space. A bit is
    set when it is set in over half of the shingles' XXH64 hashes (seed 42),
    repeated shingles included.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[k : k + count] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    bits = np.array([np.count_nonzero(hashes & np.uint64(1 << b)) for b in range(64)])
    return sum(1 << b for b in np.flatnonzero(2 * bits > count).tolist())


def _fingerprints(shingle: int):
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist())
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return simhash


def position_sets(distance: int) -> list[int]:
    """Byte masks of which any two fingerprints within ``distance`` bits share one.

    At least ``8 - distance`` positional bytes agree, so at least half of those
    lie in the first or in the last four positions; all sets of that many
    positions within either half therefore suffice.
    """
    if not 0 <= distance < 8:
        raise ValueError("the distance must be 0 to 7 bits")
    together = (8 - distance + 1) // 2
    return [sum(0xFF << (8 * p) for p in chosen) for half in (range(4), range(4, 8)) for chosen in combinations(half, together)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _links_in_list(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a list that are connected within it.

    Each fingerprint is compared with those not reached yet, so a dense list
    needs far fewer comparisons than it has pairs.
    """
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            differ = prints[left] ^ prints[at]
            equal_bytes = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = equal_bytes >= 8 - distance
            near[near] = np.bitwise_count(differ[near]) <= distance
            for other in left[near].tolist():
                yield at, other
                reached.append(other)
            left = left[~near]


def _link_lists(distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                prints = members.values.field("print").to_numpy(zero_copy_only=False).view(np.uint64)
                ids = members.values.field("id").to_numpy(zero_copy_only=False)
                for i, j in _links_in_list(prints, distance):
                    a.append(ids[i])
                    b.append(ids[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return link


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has one row per distinct fingerprint: ``print`` and ``id``, both
    bigint. Not every near pair is returned, but every near pair is connected.
    """
    masks = F.array(*(F.struct(F.lit(n).alias("positions"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bytes")) for n, m in enumerate(position_sets(distance))))
    postings = prints.select("print", "id", F.inline(masks))
    long_lists = stored(postings.groupBy("positions", "bytes").count().where(F.col("count") > BLOCK), "long-lists")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int")
    dealt = (
        postings.join(long_lists, ["positions", "bytes"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    lists = (
        dealt.groupBy("positions", "bytes", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
        .agg(F.collect_list(F.struct("print", "id")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    return lists.mapInArrow(_link_lists(distance), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents
    are linked when their fingerprints differ in at most ``distance`` bits, and
    groups are what such links connect. Returns one row per row of ``docs``:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest document id of the group. Null and empty texts have the
    fingerprint zero and are linked like any other. A row without an id keeps
    its fingerprint, joins the group of that fingerprint and links no others.

    Equal fingerprints are merged before the search, so thousands of copies
    count once.
    """
    prints = stored(docs.select("doc_id", _fingerprints(shingle)("text").alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct.where("id is not null"), distance))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    All columns are kept. Repeated rows of one id count as copies; rows without
    an id are kept, as nothing tells them apart.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle, distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))
