"""Moving a sharded corpus to new shards of equal size with the fewest bytes moved.

Old shards supply bytes and new shards have room for them. A minimum-cost flow
between the two says how much each old shard gives to each new one; staying
costs nothing, moving a byte costs one. The flow is then carried out by ranges
of text hashes, so a document's new shard follows from its text and a small
plan, and equal texts stay together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.running_totals import running_totals
from stationflow.llm.storage import stored
from stationflow.session import new_run_dir

#: A text is a block of its own when its copies hold over 1/8192 of all bytes,
#: so there are fewer than 8192 such blocks however large the corpus.
BLOCKS = 8192
#: Hash ranges of an old shard, the smallest units that the flow moves besides.
RANGES = 4096


def cheapest_flow(supply: list[int], room: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Units from each supplier to each receiver at the least total cost.

    Sends flow along the cheapest path that still has capacity, going back over
    earlier choices where that is cheaper, until all supply is placed. The
    lists have one entry per shard. ``room`` must suffice for ``supply``.
    """
    if sum(supply) > sum(room):
        raise ValueError("the new shards have too little room")
    flow = [[0] * len(room) for _ in supply]
    left, free = list(supply), list(room)
    while any(left):
        reach: dict[tuple[str, int], tuple[float, tuple[str, int] | None]] = {("from", s): (0, None) for s, x in enumerate(left) if x}
        changed = True
        while changed:
            changed = False
            for s in range(len(left)):
                for t in range(len(free)):
                    steps = [(("from", s), ("to", t), cost[s][t])]
                    if flow[s][t]:
                        steps.append((("to", t), ("from", s), -cost[s][t]))
                    for here, there, price in steps:
                        if here in reach and reach[here][0] + price < reach.get(there, (float("inf"),))[0]:
                            reach[there] = (reach[here][0] + price, here)
                            changed = True
        end = min((("to", t) for t, x in enumerate(free) if x and ("to", t) in reach), key=lambda n: reach[n][0])
        path = [end]
        while reach[path[-1]][1] is not None:
            path.append(reach[path[-1]][1])
        path.reverse()
        hops = list(zip(path, path[1:]))
        amount = min([left[path[0][1]], free[end[1]], *(flow[b[1]][a[1]] for a, b in hops if a[0] == "to")])
        for a, b in hops:
            if a[0] == "from":
                flow[a[1]][b[1]] += amount
            else:
                flow[b[1]][a[1]] -= amount
        left[path[0][1]] -= amount
        free[end[1]] -= amount
    return flow


@dataclass(frozen=True)
class ReshardPlan:
    """Where documents go; its size doesn't depend on the corpus."""

    old_shards: int
    #: By old shard: new shards with the hash range at which each one's part ends.
    cuts: dict[int, list[tuple[int, int]]]
    #: New shards of the texts that are blocks of their own, by text hash.
    blocks: dict[int, int]
    #: For texts larger than a shard: new shards with the share of copies at which each one's part ends.
    spread: dict[int, list[tuple[float, int]]]


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")


def _old_shard(text_hash: Column, old_shards: int) -> Column:
    return F.pmod(text_hash, F.lit(old_shards)).cast("int")


def _range(text_hash: Column) -> Column:
    return F.shiftrightunsigned(text_hash, 64 - RANGES.bit_length() + 1).cast("int")


def plan_resharding(docs: DataFrame, old_shards: int, new_shards: int) -> ReshardPlan:
    """Plan the move of ``docs`` from ``old_shards`` to ``new_shards`` of equal bytes.

    Documents lie in old shards by text hash. The first new shards are the old
    ones. One pass sums bytes by text; the driver gets at most ``BLOCKS`` large
    texts and ``RANGES`` sums per old shard.
    """
    texts = stored(docs.select(_text_hash().alias("hash"), _size().alias("size")).groupBy("hash").agg(F.sum("size").alias("bytes")), "text-sizes")
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    large = F.col("bytes") * BLOCKS > total
    ranges = texts.where(~large).groupBy(_old_shard(F.col("hash"), old_shards).alias("old"), _range(F.col("hash")).alias("range")).agg(F.sum("bytes").alias("bytes"))
    small = {(r.old, r.range): r.bytes for r in ranges.collect()}
    free = [total // new_shards + (n < total % new_shards) for n in range(new_shards)]
    blocks, spread, capacity = {}, {}, max(free, default=0)
    for row in sorted(texts.where(large).collect(), key=lambda r: (-r.bytes, r.hash)):
        home = row.hash % old_shards
        if row.bytes > capacity:
            spread[row.hash] = _fill(free, row.bytes)
            continue
        if home >= new_shards or free[home] < row.bytes:
            home = max(range(new_shards), key=lambda n: (free[n], -n))
        blocks[row.hash] = home
        free[home] -= row.bytes
    supply = [sum(small.get((old, r), 0) for r in range(RANGES)) for old in range(old_shards)]
    room = _room(free, sum(supply))
    flow = cheapest_flow(supply, room, [[int(s != t) for t in range(new_shards)] for s in range(old_shards)])
    cuts = {old: _cut([small.get((old, r), 0) for r in range(RANGES)], flow[old]) for old in range(old_shards)}
    return ReshardPlan(old_shards, cuts, blocks, spread)


def _fill(free: list[int], size: int) -> list[tuple[float, int]]:
    """Spread a text's copies over the free room, and give the shares' ends."""
    ends, placed = [], 0
    for shard in sorted(range(len(free)), key=lambda n: -free[n]):
        part = min(max(free[shard], 0), size - placed)
        if part:
            placed += part
            free[shard] -= part
            ends.append((placed / size, shard))
    return [*ends[:-1], (1.0, ends[-1][1])]


def _room(free: list[int], needed: int) -> list[int]:
    """Free room without negative entries, which whole blocks may leave, of the sum ``needed``."""
    room = [max(0, x) for x in free]
    over = sum(room) - needed
    for n in sorted(range(len(room)), key=lambda n: -room[n]):
        taken = min(room[n], max(0, over))
        room[n] -= taken
        over -= taken
    return room


def _cut(sizes: list[int], flow: list[int]) -> list[tuple[int, int]]:
    """Cut an old shard's ranges so that each new shard gets about its flow."""
    parts = [(n, x) for n, x in enumerate(flow) if x] or [(0, 0)]
    ends, passed, due, at = [], 0, 0, 0
    for shard, part in parts[:-1]:
        due += part
        while at < len(sizes) and passed + sizes[at] / 2 <= due:
            passed += sizes[at]
            at += 1
        ends.append((at, shard))
    return [*ends, (len(sizes), parts[-1][0])]


def place_documents(docs: DataFrame, plan: ReshardPlan) -> DataFrame:
    """``docs`` with the column ``shard``, replacing one of that name."""
    text_hash, place = F.col("hash"), _range(F.col("hash"))

    def chosen(value: Column, ends: list[tuple[float, int]]) -> Column:
        shard = F.lit(ends[-1][1])
        for end, target in reversed(ends[:-1]):
            shard = F.when(value < end, target).otherwise(shard)
        return shard

    shard = F.lit(None).cast("int")
    for old, ends in plan.cuts.items():
        shard = F.when(_old_shard(text_hash, plan.old_shards) == old, chosen(place, ends)).otherwise(shard)
    copy = F.pmod(F.xxhash64("row.doc_id"), F.lit(1 << 20)) / (1 << 20)
    for number, ends in plan.spread.items():  # a text larger than a shard: there are fewer of these than shards
        shard = F.when(text_hash == number, chosen(copy, ends)).otherwise(shard)
    blocks = docs.sparkSession.createDataFrame(list(plan.blocks.items()), "hash bigint, block int")
    rows = docs.drop("shard").select(_text_hash().alias("hash"), F.struct("*").alias("row"))  # as one column, so that no name of docs clashes
    return rows.join(F.broadcast(blocks), "hash", "left").select("row.*", F.coalesce("block", shard).alias("shard"))


def reshard(docs: DataFrame, old_shards: int, new_shards: int) -> tuple[DataFrame, str]:
    """Write ``docs`` as ``new_shards`` shards of nearly equal size.

    ``docs`` has ``doc_id`` and ``text``; all columns are written. A document's
    size is its UTF-8 bytes plus one, so null and empty texts count one. Equal
    texts, which old shards hold together, share a new shard too, unless they
    alone are larger than one. Only shards that gain or lose documents are
    affected; when the number of equally filled shards changes, all are.

    Returns the stored documents with ``shard`` and the folder of the shards,
    one subfolder each.
    """
    folder = new_run_dir(docs.sparkSession, "shards")
    placed = place_documents(docs, plan_resharding(docs, old_shards, new_shards))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder), folder


def number_slots(sharded: DataFrame) -> DataFrame:
    """Every stored document's size, checksum and place in its shard, by id.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, which
    counts from 0 without gaps.
    """
    rows = sharded.select(
        "doc_id", _size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", F.lit(1).cast("bigint").alias("one")
    )
    return running_totals(rows, "shard", ["doc_id", "text_crc32"], "one").withColumnRenamed("before", "slot").drop("one")
