"""Token sequences of equal length in Arrow files.

The token ids of all documents, in order, are cut into sequences of one fixed
length. A file holds record batches with two fixed-size-list columns: ``ids``
and ``mask`` (true where ``ids`` holds a token, false on the padding behind a
file's last one). All batches but the last have the same number of rows and
nothing is compressed, so any sequence is a slice of a memory-mapped file. A
second file beside it lists the documents and how many tokens each has.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from stationflow.llm.storage import stored
from stationflow.session import new_run_dir

#: Tokens of a sequence, and sequences of a record batch.
SEQUENCE, BATCH = 2048, 64
#: Words whose ids a worker remembers; beyond that it forgets those it learned first.
REMEMBERED = 400_000
#: Tasks that read files back at most.
READERS = 10_000
#: Control characters that str.split() takes for white space and tokenizers don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space.

    With such a tokenizer a text's ids are those of its words, one after the
    other, so each distinct word is encoded once and then looked up.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED:
            for word in list(islice(self.known, len(words) + REMEMBERED // 4)):
                del self.known[word]
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, self.dtype).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if any(c in text for c in SEPARATORS):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        words = text.split()
        known = self.known
        try:
            return np.frombuffer(b"".join([known[w] for w in words]), self.dtype)
        except KeyError:
            distinct = set(words)
            self.learn([w for w in distinct if w not in known])
            if not distinct <= known.keys():  # the memory was emptied for this text's new words
                self.learn([w for w in distinct if w not in known])
            if not distinct <= known.keys():
                return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
            return np.frombuffer(b"".join([known[w] for w in words]), self.dtype)


def _encoder(path: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder given as a path or as a URI like hdfs://..."""
    if re.match(r"\w+:/", folder):
        folder = re.sub(r"^file:/+", "file:///", folder)
        return pa.fs.FileSystem.from_uri(folder)
    return pa.fs.LocalFileSystem(), folder


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int):
        self.length, self.dtype = length, dtype
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        full = self.length * BATCH
        if self.size >= full:
            ids = np.concatenate(self.waiting)
            cut = self.size // full * full
            for at in range(0, cut, full):
                self._write(ids[at : at + full], full)
            self.waiting, self.size = [ids[cut:].copy()], self.size - cut

    def _write(self, ids: np.ndarray, tokens: int) -> None:
        mask = np.arange(len(ids)) < tokens
        lists = (pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask))
        self.writer.write_batch(pa.RecordBatch.from_arrays(list(lists), schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()


def _write_part(folder: str, tokenizer: str, end_id: int, length: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        files, root = _open_folder(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"  # a repeated task writes files of its own
        end = np.array([end_id], encoder.dtype)
        total = rows = 0
        files.create_dir(root, recursive=True)
        listed = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        with files.open_output_stream(f"{root}/{name}.sequences.arrow") as ids_file, files.open_output_stream(f"{root}/{name}.documents.arrow") as docs_file:
            sequences, documents = SequenceWriter(ids_file, encoder.dtype, length), pa.ipc.new_file(docs_file, listed)
            for batch in batches:
                sizes = []
                for text in batch.column("text"):
                    ids = encoder.encode(text.as_py() or "")
                    sequences.add(ids)
                    sequences.add(end)
                    sizes.append(len(ids) + 1)
                documents.write_batch(pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], schema=listed))
                total, rows = total + sum(sizes), rows + len(sizes)
            sequences.close()
            documents.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "documents": rows, "tokens": total}])

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, order: list[str], length: int = SEQUENCE) -> DataFrame:
    """Encode every text and write the ids, in the order of the columns ``order``.

    ``docs`` has ``doc_id``, ``text`` and the order's columns; null texts count
    as empty. ``tokenizer`` is the path of a file that the tokenizers library
    reads and that drops white space; ``end_id`` follows every document.
    Returns the list of written parts: ``part`` (their order), ``name``,
    ``documents`` and ``tokens``. Only files on that list count: a task that
    was lost or run twice may leave others, which no reader looks at.
    """
    keys = [F.col(c).alias(f"_order{n}") for n, c in enumerate(order)]
    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *keys)
    names = [f"_order{n}" for n in range(len(order))]
    ordered = ordered.repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    written = ordered.mapInArrow(_write_part(folder, tokenizer, end_id, length), "part bigint, name string, documents bigint, tokens bigint")
    return stored(written, "token-parts")


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file, without reading the others."""
    files, name = _open_folder(path)
    source = pa.memory_map(name) if isinstance(files, pa.fs.LocalFileSystem) else files.open_input_file(name)
    batch = pa.ipc.open_file(source).get_batch(number // BATCH)
    ids, mask = (batch.column(c)[number % BATCH].values for c in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def _read_parts(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        for batch in batches:
            for part in batch.to_pylist():
                yield from _documents(files, f"{root}/{part['name']}", part["before"])

    return read


def _documents(files: pa.fs.FileSystem, name: str, start: int) -> Iterator[pa.RecordBatch]:
    """Position, size and checksum of the documents of one part, from its files."""
    with files.open_input_file(f"{name}.sequences.arrow") as ids_file, files.open_input_file(f"{name}.documents.arrow") as docs_file:
        sequences, documents = pa.ipc.open_file(ids_file), pa.ipc.open_file(docs_file)
        chunks = (sequences.get_batch(n) for n in range(sequences.num_record_batches))
        ids = np.empty(0, np.uint32)
        for n in range(documents.num_record_batches):
            batch = documents.get_batch(n)
            sizes, sums = batch.column("n_tokens").to_numpy(), []
            for size in sizes.tolist():
                found = [ids]
                while sum(map(len, found)) < size:
                    chunk = next(chunks)
                    tokens = chunk.column("ids").flatten().to_numpy()
                    found.append(tokens[chunk.column("mask").flatten().to_numpy(zero_copy_only=False)])
                ids = np.concatenate(found) if len(found) > 1 else ids
                sums.append(zlib.crc32(ids[:size].astype("<u4").tobytes()))
                ids = ids[size:]
            starts = start + np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(starts), batch.column("n_tokens"), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """One row per document of the written files.

    Returns ``doc_id``, ``start`` (tokens before it in all parts), ``n_tokens``
    (with the end id) and ``ids_crc32``, the checksum of its ids as
    little-endian 32-bit integers.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))  # one row per file
    readers = min(max(parts.count(), 1), READERS)  # without a number, few rows would end up in one task
    spread = placed.repartitionByRange(readers, "part").select("name", "before")
    return spread.mapInArrow(_read_parts(folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenize_documents(docs: DataFrame, tokenizer: str, end_id: int, order: list[str] | None = None) -> DataFrame:
    """Write ``docs`` as token files to a fresh shared folder and read them back."""
    folder = new_run_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer, end_id, order or ["doc_id"]), folder)
