"""Piece encoding, the dataset manifest and ranked search, against the library and plain Python.

The rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from stationflow.llm import manifest, ranked_search, sentence_pieces

WORDS = "the theory of thermal springs, and others; Straße naïve 日本語 quick-brown fox's 2024 x1 élan".split()
DOCS = "doc_id bigint, text string, source string, rank int, root string, node string, size int"


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str | None]:
    draw = random.Random(4)
    letters = "aetoinshr ▁\n\t.é日 　🙂"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(400)]
    texts += [" ".join(draw.choice(WORDS) for _ in range(draw.randrange(1, 90))) for _ in range(100)]
    return texts + [None, "", " ", "   ", "<s> </s> <unk> <0x41>", "\x00", "a" * 3000, "ab" * 3000, " " * 50 + " ", "word " * 20_000]


def test_piece_ids_and_texts_equal_the_library(spark, model):
    texts = odd_texts()
    docs = spark.createDataFrame([(n, t, None, 1, "x", "y", 2) for n, t in enumerate(texts)], DOCS).repartition(3)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in sentence_pieces.encoded_and_decoded(docs, model).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[n].ids, "<u4").tolist() == ids, text
        assert found[n].decoded == library.decode(ids), text
    assert sentence_pieces.encoded_and_decoded(docs.where("false"), model).count() == 0


def test_forgetting_words_changes_no_ids(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 4)
    codec, library = sentence_pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_file=model)
    for text in filter(None, odd_texts()[-200:]):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and proofs of one tree, built level by level."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for n, place in enumerate(at):
            first = place // 16 * 16
            run = level[first : first + 16]
            proofs[n].append(("".join(run[: place - first]), "".join(run[place - first + 1 :])))
            at[n] = place // 16
        level = [sha(*level[n : n + 16]) for n in range(0, len(level), 16)]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 1, "": 2, "b": 17, "é": 300}, {f"s{n:02}": n % 3 + 1 for n in range(40)}])
def test_manifest_equals_plain_trees(spark, sizes):
    rows = [(n, None if n % 5 == 0 else f"text {n}", s, 1, "x", "y", 2) for n, s in enumerate(s for s, size in sizes.items() for _ in range(size))]
    docs = spark.createDataFrame(rows, DOCS).repartition(4).withColumn("digest", manifest.record_digest("doc_id", "source", "text"))
    found = {r.doc_id: r for r in manifest.prove_rows(docs, "digest", "source", "doc_id").collect()}
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaves = {s: [(r[0], sha(field(r[0]), field(r[2]), field(r[1]))) for r in rows if r[2] == s] for s in sizes}
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_proofs([leaf for _, leaf in leaves[s]]) for s in groups]
    root, above = plain_proofs([subroot for subroot, _ in trees])
    assert len(found) == len(rows)
    for source, (subroot, proofs), rest in zip(groups, trees, above):
        for (n, leaf), proof in zip(leaves[source], proofs):
            got = found[n]
            assert (got.leaf, got.subroot, got.root) == (leaf, subroot, root)
            assert [tuple(level) for level in got.proof] == proof + rest


def test_manifest_finds_altered_rows_and_takes_odd_ones(spark):
    rows = [(n % 50 if n < 60 else None, f"text {n % 50}", "s", 1, "x", "y", 2) for n in range(70)]  # repeated ids, repeated rows and null ids
    docs = spark.createDataFrame(rows, DOCS)
    altered = F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))
    digests = docs.select("doc_id", "source", manifest.record_digest("doc_id", "text").alias("a"), manifest.record_digest("doc_id", altered).alias("b"))
    checked = manifest.verify_rows(digests, "a", "b", "source", "doc_id").collect()
    assert len(checked) == 70 and all(r.verified == (r.doc_id != 7) for r in checked)
    assert manifest.verify_rows(digests.where("false"), "a", "b", "source", "doc_id").count() == 0


def plain_ranks(docs: list, items: list, k: int) -> set[tuple]:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda text: [t.encode().lower() for t in term.findall(text or "")]
    counts = [(d, Counter(terms(text))) for d, text in docs]
    total = sum(c.total() for _, c in counts)
    filled = sum(bool(c) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            norm = 75 + 25 * c.total() * filled // total if total else 0
            scores.append((-sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t in terms(text) if c[t]), doc))
        out |= {(item, n, doc, -score) for n, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize("postings", [200, 2_000_000])
def test_ranked_search_equals_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 2000)
    draw = random.Random(5)
    text = lambda size: " ".join(draw.choice("abcdefghijklmnop") * draw.randrange(1, 4) for _ in range(size))
    texts = [text(draw.randrange(1, 60)) for _ in range(300)]
    texts += [texts[0]] * 40 + [None, "", "...", "É é e", text(20_000)]
    items = [(n, text(draw.randrange(1, 30))) for n in range(60)] + [(90, None), (91, ""), (92, "É, É!"), (93, "unknown"), (94, "A aa AAA")]
    docs = spark.createDataFrame([(n, t, None, 1, "x", "y", 2) for n, t in enumerate(texts)], DOCS).repartition(4)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = ranked_search.search_documents(docs, asked, k=7, postings=postings)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == plain_ranks(list(enumerate(texts)), items, 7)


def test_ranked_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", None, 1, "x", "y", 2), (None, "a", None, 1, "x", "y", 2)], DOCS)
    items = spark.createDataFrame([(1, "a"), (None, "a")], "item_id bigint, text string")
    assert ranked_search.search_documents(docs.where("false"), items).count() == 0
    assert ranked_search.search_documents(docs, items.where("false")).count() == 0
    assert [r.doc_id for r in ranked_search.search_documents(docs, items).collect()] == [1]
