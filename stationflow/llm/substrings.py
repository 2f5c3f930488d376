"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the text and cuts it wherever the hash is small. A cut
depends on the few bytes before it and on nothing else, so text inserted
further up moves the chunks behind it but doesn't change them, and a copied
passage falls into the same chunks wherever it stands. Neighbouring chunks that
together have the least words of a passage are then compared by digest across
all documents, so that phrases met by chance in several don't add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stationflow.llm.storage import stored
from stationflow.llm.text_bytes import byte_slices

#: Bytes that a cut depends on.
WINDOW = 16
#: Mean bytes of a chunk.
CHUNK = 26
_GEAR = np.random.default_rng(2024).integers(0, 1 << 16, 256, dtype=np.uint16)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SPANS = "array<struct<start:int,end:int,words:int,first_doc:bigint,removed:boolean>>"


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end, for texts laid end to end; each text's end is one.

    The hash of a place is the sum of the gear values of the last ``WINDOW``
    bytes, each shifted by its distance; it is built by doubling the window.
    Cuts never fall within a UTF-8 character.
    """
    rolled, width = _GEAR[data], 1
    while width < WINDOW:
        rolled[width:] += rolled[:-width] << np.uint16(width)
        width *= 2
    cut = rolled < (1 << 16) // CHUNK
    cut[:-1] &= (data[1:] & 0xC0) != 0x80
    for near in range(min(WINDOW, len(data))):  # the hash there still holds bytes of the text before
        cut[np.minimum(offsets[:-1] + near, len(data) - 1)] = False
    cut[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return np.flatnonzero(cut) + 1


def _least_runs(words: np.ndarray, doc: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First chunk, and the one after the last, of the runs that have just ``least`` words.

    ``words`` has the words before each chunk and in all. From each chunk on
    and back from each chunk there is one such run, if its text has the words;
    so whatever two texts share is covered up to its last whole chunk.
    """
    places = np.arange(len(doc))
    after = np.searchsorted(words, words[:-1] + least)
    before = np.searchsorted(words, words[1:] - least, "right") - 1
    first, last = np.concatenate([places, before]), np.concatenate([after, places + 1])
    fits = (first >= 0) & (last <= len(doc))
    first, last = first[fits], last[fits]
    whole = doc[first] == doc[last - 1]
    return np.divmod(np.unique(first[whole] * (len(doc) + 1) + last[whole]), len(doc) + 1)


def _passages(least: int):
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
            for data, offsets in byte_slices(batch.column("text")):
                own, done = ids[done : done + len(offsets) - 1], done + len(offsets) - 1
                if not len(data):
                    continue
                ends = chunk_ends(data, offsets)
                starts = np.concatenate([[0], ends[:-1]])
                begins = ~_SPACE[data]
                inside = np.concatenate([[False], begins[:-1]])
                inside[offsets[:-1][np.diff(offsets) > 0]] = False  # a text begins with a new word
                words = np.concatenate([[0], np.cumsum(np.add.reduceat(begins & ~inside, starts, dtype=np.int64))])
                doc = np.searchsorted(offsets, starts, "right") - 1
                first, last = _least_runs(words, doc, least)
                text, begin, end = memoryview(data), starts[first], ends[last - 1]
                digests = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(begin.tolist(), end.tolist())), np.uint64, len(first))
                doc = doc[first]
                before = words[np.searchsorted(starts, offsets[doc])]
                places = [x.astype(np.int32) for x in (begin - offsets[doc], end - offsets[doc], words[first] - before, words[last] - before)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (digests.view(np.int64), own[doc], *places)], ["digest", "doc_id", "start", "end", "word", "end_word"])

    return passages


def _merge(docs: pa.Array, passages: pa.Array) -> pa.Array:
    """Join passages that overlap or touch, apart by whether an earlier document has them."""
    parts = passages.flatten()
    start, end, word, end_word, first = (parts.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("start", "end", "word", "end_word", "first_doc"))
    row = np.repeat(np.arange(len(passages)), np.diff(passages.offsets.to_numpy()))
    ids = docs.to_numpy(zero_copy_only=False)
    earlier = first < ids[row]
    edges, at = np.unique(np.concatenate([row << 32 | start, row << 32 | end]), return_inverse=True)
    opens, closes = np.split(at, 2)
    words = np.zeros(len(edges), np.int64)
    words[at] = np.concatenate([word, end_word])

    def covered(some: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(opens[some], minlength=len(edges)) - np.bincount(closes[some], minlength=len(edges))) > 0

    state = covered(np.ones(len(row), bool)).astype(np.int8) + covered(earlier)  # 1: stays, 2: removed
    changes = np.flatnonzero(np.diff(state, prepend=0))
    begin = changes[state[changes] > 0]
    last = changes[np.searchsorted(changes, begin, "right")]
    owner, removed = edges[begin] >> 32, state[begin] == 2
    holder = ids[owner].astype(np.int64)
    np.minimum.at(holder, np.searchsorted(begin, opens[earlier], "right") - 1, first[earlier])
    low = (1 << 32) - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(x, t) for x, t in ((edges[begin] & low, pa.int32()), (edges[last] & low, pa.int32()), (words[last] - words[begin], pa.int32()), (holder, pa.int64()), (removed, pa.bool_()))],
        ["start", "end", "words", "first_doc", "removed"],
    )
    held = np.bincount(owner, minlength=len(passages))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(held)]), pa.int32()), spans)


def repeated_passages(docs: DataFrame, least_words: int = 16) -> DataFrame:
    """Documents that share passages with others, and where these lie.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A passage
    is a run of chunks with ``least_words`` or more that another document has
    too, in the same order; passages that overlap or touch are joined. Chunks lie wholly within what was copied, so at either end a few
    words of a copied passage stay outside: with the defaults all but about one
    in 400 shared passages of over 50 words are found.

    Returns one row per document with such passages: ``doc_id``, ``spans``
    (``start`` and ``end`` in UTF-8 bytes, ``words``, ``first_doc``, the
    smallest id that has the text, and ``removed``: true but in that document)
    and ``removed_words``. Rows without an id, null and empty texts take no
    part; rows that share an id count as one document.
    """
    texts = docs.where("doc_id is not null and text <> ''").select(F.col("doc_id").cast("bigint"), "text")
    passages = texts.mapInArrow(_passages(least_words), "digest bigint, doc_id bigint, start int, end int, word int, end_word int")
    holders = passages.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    repeated = stored(holders.where("first_doc < last_doc").select("digest", "first_doc"), "repeated-digests")
    places = passages.join(repeated, "digest").groupBy("doc_id").agg(F.collect_set(F.struct("start", "end", "word", "end_word", "first_doc")).alias("passages"))
    spans = places.select("doc_id", F.arrow_udf(_merge, _SPANS)("doc_id", "passages").alias("spans"))
    removed = F.aggregate("spans", F.lit(0), lambda total, s: total + F.when(s["removed"], s["words"]).otherwise(0))
    return spans.withColumn("removed_words", removed)


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = []
    for text, removed in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        kept, at = [], 0
        for span in removed or []:
            if text is not None and span["removed"]:
                kept.append(text[at : span["start"]])
                at = span["end"]
        cleaned.append(None if text is None else b"".join([*kept, text[at:]]).decode())
    return pa.array(cleaned, pa.string())


def remove_repeated_passages(docs: DataFrame, least_words: int = 16) -> DataFrame:
    """``docs``, all columns, with each repeated passage left in one document only."""
    spans = stored(repeated_passages(docs, least_words).select(F.col("doc_id").alias("_doc"), "spans"), "repeated-passages")
    joined = docs.join(spans.withColumnRenamed("spans", "_spans"), docs["doc_id"] == F.col("_doc"), "left")
    return joined.withColumn("text", _cut("text", "_spans")).select(*docs.columns)
