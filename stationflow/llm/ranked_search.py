"""Ranked lexical search: the best documents for each query by weighted terms.

The score of a document is a sum over the query's terms, so each term has a
list of its documents by falling impact, and the best sums are found without
reading the lists to their ends (Best Position Algorithm). Lists are read from
the top, a block at a time. Each document that turns up is scored at once, by
looking up its place in all other lists, and those places count as seen. What
is unseen lies behind the first gap of every list, so no unseen document can
score more than the sum of the impacts at these gaps. The search ends when that
is strictly below the k-th best score; an equal one could still hide a tie.

Documents are dealt over tasks. Each task holds the lists of one block of
documents at a time and takes the best scores so far along to the next block,
which ends later searches sooner. The tasks' best are merged at the end.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.storage import stored

#: Bytes of query texts that are searched together, and so sent to every task.
QUERY_BYTES = 16 << 20
#: Documents' terms whose lists a task holds at once; a document is never split.
POSTINGS = 2_000_000
#: Places first read from every list; each further read doubles it.
FIRST_READ = 16
#: How much shorter than average texts are favoured, and the dampening of repeated terms, in per cent.
LENGTH_SHARE, SATURATION = 25, 12

_FOUND = "item_id bigint, doc_id bigint, score bigint"
# Bytes of terms: ASCII letters, lower-cased, digits and all of other characters; the rest ends a term.
_KEPT = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_TERM_BYTES = bytes(b if b in _KEPT else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """A text's terms in order: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass
class Queries:
    """Queries as numbered terms, with how often each holds them."""

    ids: list[int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]
    numbers: dict[bytes, int]


def number_queries(rows: list) -> Queries:
    numbers: dict[bytes, int] = {}
    found = Queries([], [], [], numbers)
    for row in rows:
        counts = Counter(terms_of(row["text"]))
        found.ids.append(row["item_id"])
        found.terms.append(np.array([numbers.setdefault(t, len(numbers)) for t in counts], np.int64))
        found.counts.append(np.array(list(counts.values()), np.int64))
    return found


def _count_terms(numbers: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                counts = Counter(words)
                shared = counts.keys() & numbers.keys()
                sizes.append(len(words))
                terms.append([numbers[t] for t in shared])
                times.append([counts[t] for t in shared])
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, lists), pa.array(times, lists)], ["doc_id", "size", "terms", "times"])

    return count


class ImpactLists:
    """The lists of a block of documents, by term and falling impact."""

    def __init__(self, docs: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray, documents: int, total: int):
        norms = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // total
        owners = np.repeat(np.arange(len(docs)), lengths)
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + SATURATION * norms[owners]))
        order = np.lexsort((-impacts, terms))
        self.docs, self.owners, self.impacts = docs, owners[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        # For every document, in its own order, its terms and their places in the lists.
        self.terms = terms
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        self.slots = np.full(len(weights), -1)

    def _look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The terms of some documents: which of them has it, which term, and its place."""
        lengths = self.offsets[found + 1] - self.offsets[found]
        at = np.arange(lengths.sum()) + np.repeat(self.offsets[found] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        return np.repeat(np.arange(len(found)), lengths), self.terms[at], self.places[at]

    def best(self, terms: np.ndarray, counts: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best of this block and of ``best``, as pairs of minus the score and the document."""
        self.slots[terms] = np.arange(len(terms))
        gaps, ends = self.starts[terms].copy(), self.starts[terms + 1]
        seen = {slot: np.zeros(ends[slot] - gaps[slot] + 1, bool) for slot in np.flatnonzero(gaps < ends).tolist()}
        known = np.zeros(len(self.docs), bool)
        read = FIRST_READ
        while seen:
            limit = int((self.impacts[gaps[list(seen)]] * counts[list(seen)]).sum())
            if limit <= 0 or (len(best) == k and limit < -best[-1][0]):
                break
            turned_up = np.unique(np.concatenate([self.owners[gaps[slot] : min(gaps[slot] + read, ends[slot])] for slot in seen]))
            new = turned_up[~known[turned_up]]
            known[new] = True
            which, term, place = self._look_up(new)
            asked = self.slots[term] >= 0
            which, slot, place = which[asked], self.slots[term[asked]], place[asked]
            scores = np.zeros(len(new), np.int64)
            np.add.at(scores, which, self.impacts[place] * counts[slot])
            if len(best) == k:
                new, scores = new[scores >= -best[-1][0]], scores[scores >= -best[-1][0]]
            best = sorted(best + [(-s, d) for s, d in zip(scores.tolist(), self.docs[new].tolist()) if s > 0])[:k]
            by_slot = np.argsort(slot, kind="stable")
            borders = np.searchsorted(slot[by_slot], np.arange(len(terms) + 1))
            for number in list(seen):
                first = self.starts[terms[number]]
                marks = seen[number]
                marks[place[by_slot[borders[number] : borders[number + 1]]] - first] = True
                gaps[number] += marks[gaps[number] - first :].argmin()  # the last mark is never set
                if gaps[number] == ends[number]:
                    del seen[number]
            read *= 2
        self.slots[terms] = -1
        return best


def _search(queries: Queries, weights: np.ndarray, documents: int, total: int, k: int, postings: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= postings:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
        if waiting:
            yield pa.Table.from_batches(waiting)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
        for block in blocks(batches):
            block = block.combine_chunks()
            column = lambda name: block.column(name).combine_chunks()
            flat = lambda name: column(name).flatten().to_numpy().astype(np.int64)
            lists = ImpactLists(column("doc_id").to_numpy(), column("size").to_numpy(), column("terms").value_lengths().to_numpy(), flat("terms"), flat("times"), weights, documents, total)
            for n, (terms, counts) in enumerate(zip(queries.terms, queries.counts)):
                best[n] = lists.best(terms, counts, k, best[n])
        rows = [(item, doc, -score) for item, found in zip(queries.ids, best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], ["item_id", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, queries: Queries, k: int, postings: int) -> DataFrame:
    """Each query's best documents of every task."""
    counted = stored(docs.mapInArrow(_count_terms(queries.numbers), "doc_id bigint, size bigint, terms array<int>, times array<int>").where("size > 0"), "query-terms")
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(queries.numbers), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of the queries only
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    matching = counted.where(F.size("terms") > 0)
    return matching.mapInArrow(_search(queries, weights, documents, total, k, postings), _FOUND)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, postings: int = POSTINGS) -> DataFrame:
    """The ``k`` best documents for every item, ranked.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Whole texts count, and so do repeated
    terms of an item. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``, with equal scores by ascending id. Documents that share no term
    of weight with an item are left out, so an item without terms, or a null
    text, gives no row. Rows of ``docs`` or ``items`` without an id are ignored;
    repeated rows of a document each take a rank, repeated items are searched
    once, and different texts under one item id are ranked together.

    Items are searched in blocks of about ``QUERY_BYTES`` of text, each with one
    pass over the documents; only a block's terms and their weights are held by
    the driver and sent to the tasks. ``postings`` bounds the lists that a task
    holds at once.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    asked = items.where("item_id is not null").select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES) or 1
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = stored(_search_block(docs, number_queries(rows), k, postings), "found-documents")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
