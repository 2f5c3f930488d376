"""Benchmark items in documents, found by latent semantic retrieval.

Passages of all documents are weighted by TF-IDF and decomposed by a randomised
SVD. In the space of its directions, passages near a benchmark item by cosine
are candidates. For these the longest common subsequence of words says how much
of the item stands in the document, so reworded copies are found as well, and
the item's last sentence, its answer, is checked on its own. Long items are
retrieved by their parts and then compared whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.text_bytes import byte_slices, word_hashes

#: Hash buckets for words, and directions of the latent space.
TERM_BITS, RANK = 14, 64
TERMS = 1 << TERM_BITS
#: Words of a block, and blocks of the short and the long passages.
STEP, SHORT, LONG = 8, 2, 4
#: Items of more words are compared with long passages.
SHORT_ITEM = 24
#: Items of more words are looked for in parts, as a passage holds too little of the whole.
LONG_ITEM = 64
#: Words below this share of the largest term weight are left out of passages,
#: as they stand in texts of any kind.
LEAST_WEIGHT = 0.55
#: Items and parts with fewer telling words than this keep all of theirs.
TELLING = 5
#: Terms of a block that are added up one after the other.
PLACES = 256
#: Passages times items that are compared at once.
CELLS = 1 << 18
#: Rows of the sketch that travel together.
ROWS = 512


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the lower-cased words, with each text's offsets, slice by slice."""
    for data, offsets in byte_slices(pc.utf8_lower(pc.fill_null(texts, ""))):
        yield word_hashes(data, offsets)


def _blocks(bounds: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each block of ``step`` words, and each text's offsets among the blocks."""
    counts = -(-np.diff(bounds) // step)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    return np.repeat(bounds[:-1], counts) + within * step, firsts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, passages = np.zeros(TERMS, np.int64), 0
    for batch in batches:
        for hashes, bounds in _words(batch.column(0)):
            starts, _ = _blocks(bounds, STEP * LONG)
            passage = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
            found = np.sort(passage << TERM_BITS | _terms(hashes))
            found = found[np.diff(found, prepend=-1) > 0]
            counts += np.bincount(found & (TERMS - 1), minlength=TERMS)
            passages += len(starts)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(counts[some], passages))], ["term", "passages"])


def _sums(rows: np.ndarray, terms: np.ndarray, block: np.ndarray, blocks: int) -> np.ndarray:
    """Sum of the terms' rows for each block; ``block`` is sorted.

    Adds the first term of all blocks, then the second of those that have one,
    and so on. Blocks of over ``PLACES`` terms are summed by pieces before.
    """
    sums = np.zeros((blocks, rows.shape[1]), np.float32)
    if not len(terms):
        return sums
    firsts = np.flatnonzero(np.diff(block, prepend=-1))
    sizes = np.diff(np.append(firsts, len(block)))
    if sizes.max() > PLACES:
        begins = (np.arange(len(block)) - np.repeat(firsts, sizes)) % PLACES == 0
        pieces = _sums(rows, terms, np.cumsum(begins) - 1, np.count_nonzero(begins))
        return _sums(pieces, np.arange(len(pieces)), block[begins], blocks)
    order = np.argsort(-sizes, kind="stable")
    firsts, having = firsts[order], np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")
    part = rows[terms[firsts]]
    for place, some in enumerate(having[1:], 1):
        part[:some] += rows[terms[firsts[:some] + place]]
    sums[block[firsts]] = part
    return sums


def _sketch(weights: np.ndarray, probe: np.ndarray):
    """Each task's share of AᵀA times ``probe``, for the passage-term matrix A."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weighted = np.zeros((TERMS, RANK)), (probe * weights[:, None]).astype(np.float32)
        for batch in batches:
            for hashes, bounds in _words(batch.column(0)):
                starts, _ = _blocks(bounds, STEP * LONG)
                terms = _terms(hashes)
                passage = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
                telling = weights[terms] > 0
                terms, passage = terms[telling], passage[telling]
                order = np.argsort(terms.astype(np.uint16), kind="stable")
                total += _sums(_sums(weighted, terms, passage, len(starts)), passage[order], terms[order], TERMS)
        rows = (total * weights[:, None]).astype(np.float32)
        parts = [rows[n : n + ROWS].tobytes() for n in range(0, TERMS, ROWS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "rows"])

    return sketch


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, rows in zip(batch.column("part").to_pylist(), batch.column("rows")):
            sums[part] = sums.get(part, 0) + np.frombuffer(rows.as_buffer(), np.float32).astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "rows"])


def term_weights(docs: DataFrame, items: list[Item]) -> np.ndarray:
    """Inverse passage frequency of every term over all ``docs``; 0 for common ones."""
    counted = docs.select("text").mapInArrow(_count_terms, "term bigint, passages bigint").groupBy("term").agg(F.sum("passages").alias("n")).collect()
    counts = np.zeros(TERMS + 1)
    for row in counted:
        counts[row.term] = row.n  # the last entry, term -1, is the number of passages
    weights = np.log1p(max(counts[-1], 1) / np.maximum(counts[:-1], 1))
    telling = weights >= LEAST_WEIGHT * weights[counts[:-1] > 0].max(initial=0)
    for part in (part for item in items for _, part in item.parts()):
        terms = _terms(part)
        if telling[terms].sum() < TELLING:
            telling = telling.copy()
            telling[terms] = True
    return np.where(telling, weights, 0)


def latent_space(docs: DataFrame, weights: np.ndarray, seed: int = 3) -> np.ndarray:
    """One vector per term that maps passages into the latent space.

    A randomised SVD of the weighted passage-term matrix of all ``docs``: one
    pass multiplies it with random directions, and the small problem that
    remains is solved on the driver. What reaches the driver has the size of
    ``TERMS`` times ``RANK`` whatever the corpus.
    """
    probe = np.random.default_rng(seed).standard_normal((TERMS, RANK))
    parts = docs.select("text").mapInArrow(_sketch(weights, probe), "part int, rows binary")
    summed = parts.repartition("part").mapInArrow(_add_parts, "part int, rows binary").collect()
    image = np.zeros((TERMS, RANK))
    for row in summed:
        image[row.part * ROWS : (row.part + 1) * ROWS] = np.frombuffer(row.rows).reshape(-1, RANK)
    basis, small = np.linalg.qr(image)
    values, turns = np.linalg.eigh(small @ np.linalg.pinv(probe.T @ image) @ small.T)
    kept = values > max(values.max(), 0) * 1e-9
    return (basis @ turns[:, kept] / np.sqrt(values[kept]) * weights[:, None]).astype(np.float32)


@dataclass
class Item:
    """A benchmark item: its words as hashes, all and those of its answer."""

    item_id: int
    words: np.ndarray
    answer: np.ndarray

    def parts(self) -> list[tuple[int, np.ndarray]]:
        """Parts of near equal length, up to ``LONG_ITEM`` words, each with its first word's place."""
        parts = np.array_split(self.words, -(-len(self.words) // LONG_ITEM))
        return list(zip(np.cumsum([0, *map(len, parts[:-1])]).tolist(), parts))


def benchmark_items(benchmark: DataFrame) -> list[Item]:
    """The items of a benchmark that have words; the last sentence is the answer.

    The benchmark is a stated set of questions and is held by every task.
    """
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().collect()
    items = []
    for row in sorted(rows, key=lambda r: (r.item_id, r.text)):
        sentences = [s for s in re.split(r"[.?!]+\s*", row.text) if re.search(r"\w", s)] or [""]
        words, answer = (next(_words(pa.array([t])))[0] for t in (row.text, sentences[-1]))
        if len(words):
            items.append(Item(row.item_id, words, answer))
    return items


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    places: dict[int, int] = {}
    for n, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << n
    full = (1 << len(a)) - 1
    open_places = full
    for word in b:
        if word in places:
            met = open_places & places[word]
            open_places = (open_places + met | open_places - met) & full
    return len(a) - open_places.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _passages(blocks: np.ndarray, width: int, text: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``width`` blocks from each one on, within its text."""
    sums = blocks.copy()
    for apart in range(1, width):
        sums[:-apart] += blocks[apart:] * (text[apart:] == text[:-apart])[:, None]
    return sums


@dataclass
class Wanted:
    """Items and parts that are looked for with passages of ``width`` blocks.

    Term weights are kept for the terms that a part has, in order of the terms:
    those of term t stand from ``begins[t]`` to ``begins[t + 1]``.
    """

    width: int
    parts: list[tuple[Item, int]]
    vectors: np.ndarray
    begins: np.ndarray
    holders: np.ndarray
    shares: np.ndarray

    @staticmethod
    def of(width: int, parts: list[tuple[Item, int, np.ndarray]], weights: np.ndarray, space: np.ndarray) -> Wanted:
        own = [np.unique(terms[weights[terms] > 0]) for _, _, terms in parts]
        shares = np.concatenate([weights[some] / weights[terms].sum() for some, (_, _, terms) in zip(own, parts)])
        terms, holders = np.concatenate(own), np.repeat(np.arange(len(parts)), [len(some) for some in own])
        order = np.argsort(terms, kind="stable")
        vectors = _unit(np.stack([space[terms].sum(axis=0) for _, _, terms in parts]))
        return Wanted(width, [part[:2] for part in parts], vectors, np.searchsorted(terms[order], np.arange(TERMS + 1)), holders[order], shares[order])

    def held(self, terms: np.ndarray, block: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The share of each part's term weight that each passage holds.

        ``terms`` stand in the blocks ``block``, and ``text`` has the text of every block.
        """
        sizes = self.begins[terms + 1] - self.begins[terms]
        entry = np.arange(sizes.sum()) + np.repeat(self.begins[terms] - np.cumsum(sizes) + sizes, sizes)
        cell = np.repeat(block * len(self.parts), sizes) + self.holders[entry]
        shares = np.bincount(cell, self.shares[entry], len(text) * len(self.parts))
        return _passages(shares.reshape(len(text), -1), self.width, text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.35, least_item: float = 0.7, least_answer: float = 0.5) -> Column:
    """A column over ``docs`` with the benchmark items that each text contains.

    Every passage of every text is compared with every item. A leak has at
    least ``least_item`` of the item's words in order, and ``least_answer`` of
    its answer's. Entries are ``item_id``, ``matched`` and ``answer_matched``
    (those shares) and ``word``, near which the item begins; an item is given
    once per text. Null and empty texts, and an empty benchmark, give none.

    Items of over ``LONG_ITEM`` words are retrieved by each of their parts.
    Candidates by cosine that share less than a fifth of the item's or part's
    term weight are dropped before the words of the whole item are compared.
    """
    items = benchmark_items(benchmark)
    weights = term_weights(docs, items)
    space = latent_space(docs, weights)
    parts = [(item, place, _terms(words)) for item in items for place, words in item.parts()]
    by_width = {SHORT: [p for p in parts if len(p[2]) <= SHORT_ITEM], LONG: [p for p in parts if len(p[2]) > SHORT_ITEM]}
    groups = [Wanted.of(width, chosen, weights, space) for width, chosen in by_width.items() if chosen]
    shared = docs.sparkSession.sparkContext.broadcast((space, groups, weights > 0))

    def candidates(wanted: Wanted, passages: np.ndarray, terms: np.ndarray, block: np.ndarray, text: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, first and last word, and part, for each passage near a part."""
        step = max(1, CELLS // len(wanted.parts))
        for at in range(0, len(passages), step):
            near = passages[at : at + step] @ wanted.vectors.T >= cosine
            last = min(at + step + wanted.width - 1, len(text))
            some = slice(*np.searchsorted(block, [at, last]))
            near &= wanted.held(terms[some], block[some] - at, text[at:last])[: len(near)] >= 0.2
            row, part = np.divmod(np.flatnonzero(near), len(wanted.parts))
            row += at
            ends = np.minimum(starts[row] + wanted.width * STEP, bounds[text[row] + 1])
            yield from zip(text[row].tolist(), starts[row].tolist(), ends.tolist(), part.tolist())

    def search(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, dict]]:
        space, groups, telling = shared.value
        starts, firsts = _blocks(bounds, STEP)
        if not len(starts):
            return
        terms, ends = _terms(hashes), np.append(starts[1:], len(hashes))
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
        block, some = np.repeat(np.arange(len(starts)), ends - starts), telling[terms]
        terms, block = terms[some], block[some]
        blocks = _sums(space, terms, block, len(starts))
        seen = set()
        for wanted in groups:
            passages = _unit(_passages(blocks, wanted.width, text))
            for doc, begin, end, number in candidates(wanted, passages, terms, block, text, starts, bounds):
                item, place = wanted.parts[number]
                if (doc, item.item_id) in seen:
                    continue
                region = hashes[max(bounds[doc], begin - len(item.words)) : min(bounds[doc + 1], end + len(item.words))].tolist()
                words = item.words.tolist()
                if sum(map(set(region).__contains__, words)) / len(words) < least_item:
                    continue  # a subsequence can't be longer
                matched = common_subsequence(words, region) / len(words)
                if matched < least_item:
                    continue
                answer = common_subsequence(item.answer.tolist(), region) / max(1, len(item.answer))
                if answer >= least_answer or not len(item.answer):
                    seen.add((doc, item.item_id))
                    yield doc, {"item_id": item.item_id, "matched": matched, "answer_matched": answer, "word": int(max(0, begin - place - bounds[doc]))}

    @F.arrow_udf("array<struct<item_id:bigint,matched:double,answer_matched:double,word:int>>")
    def leaks(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = []
        for hashes, bounds in _words(texts):
            own: list[list[dict]] = [[] for _ in bounds[1:]]
            for doc, leak in search(hashes, bounds):
                own[doc].append(leak)
            found += own
        kind = pa.struct([("item_id", pa.int64()), ("matched", pa.float64()), ("answer_matched", pa.float64()), ("word", pa.int32())])
        return pa.array(found, pa.list_(kind))

    return leaks.asNondeterministic()("text")  # else a filter on the result would search twice


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without those that contain a benchmark item."""
    return docs.where(F.size(find_leaks(docs, benchmark)) == 0)
