"""Document quality by attention over passages.

A document is a bag of passages and only the whole bag has a label. Every
passage is encoded; a gated attention layer learns how much each one counts;
the weighted sum of the encodings is scored. One page of junk in a long text
can so decide the score, though no passage was ever labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stationflow.llm.text_bytes import byte_slices

#: Bytes of a passage, and hash buckets for its pairs of neighbouring bytes.
PASSAGE, BUCKETS = 1024, 512
#: Labelled documents to learn from at most, and passages of all of them together.
MOST_LABELLED, MOST_PASSAGES = 8000, 1 << 15
#: A document with over one in so many of these passages is scored, but not learned from.
LEAST_DOCUMENTS = 16
HIDDEN, ATTENTION = 24, 12


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and each text's offsets among them.

    A passage is a histogram of its byte pairs, square-rooted so that rare
    pairs count, with how concentrated it is, which tells repetition. Every
    text has at least one passage.
    """
    counts = np.maximum(1, -(-np.diff(offsets) // PASSAGE))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    passage = np.repeat(firsts[:-1], np.diff(offsets)) + place // PASSAGE
    after = np.append(data[1:], 0).astype(np.uint32)
    after[offsets[1:][np.diff(offsets) > 0] - 1] = 0
    pair = ((data.astype(np.uint32) << 8 | after) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    shares = np.bincount(passage * BUCKETS + pair, minlength=firsts[-1] * BUCKETS).reshape(-1, BUCKETS).astype(np.float32)
    lengths = shares.sum(axis=1, keepdims=True)
    shares /= np.maximum(lengths, 1)
    extra = [np.sqrt((shares**2).sum(axis=1, keepdims=True)), shares.max(axis=1, keepdims=True), lengths / PASSAGE]
    return np.hstack([np.sqrt(shares), *extra]).astype(np.float32), firsts


@dataclass
class AttentionModel:
    """Gated attention over passage encodings, with its weights by name."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(seed: int) -> AttentionModel:
        draw = np.random.default_rng(seed).standard_normal
        shapes = {"encode": (BUCKETS + 3, HIDDEN), "encode_bias": (HIDDEN,), "look": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "score": (HIDDEN,), "score_bias": (1,)}
        return AttentionModel({k: (draw(s) * (0 if k.endswith("bias") else s[0] ** -0.5)).astype(np.float32) for k, s in shapes.items()})

    def _forward(self, rows: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        w, counts = self.weights, np.diff(firsts)
        hidden = np.tanh(rows @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(hidden @ w["look"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        energy = (look * gate) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, firsts[:-1]), counts))
        attention = energy / np.repeat(np.add.reduceat(energy, firsts[:-1]), counts)
        pooled = np.add.reduceat(hidden * attention[:, None], firsts[:-1])
        return {"hidden": hidden, "look": look, "gate": gate, "attention": attention, "pooled": pooled, "out": 1 / (1 + np.exp(-(pooled @ w["score"] + w["score_bias"])))}

    def scores(self, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return self._forward(rows, firsts)["out"]

    def gradients(self, rows: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, for every weight."""
        w, f, counts = self.weights, self._forward(rows, firsts), np.diff(firsts)
        error = (f["out"] - labels) / len(labels)
        to_hidden = np.repeat(error[:, None] * w["score"], counts, axis=0)
        worth = (to_hidden * f["hidden"]).sum(axis=1)
        to_energy = f["attention"] * (worth - np.repeat(np.add.reduceat(worth * f["attention"], firsts[:-1]), counts))
        to_look = to_energy[:, None] * w["attend"] * f["gate"] * (1 - f["look"] ** 2)
        to_gate = to_energy[:, None] * w["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
        to_encoding = (to_hidden * f["attention"][:, None] + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - f["hidden"] ** 2)
        return {
            "encode": rows.T @ to_encoding, "encode_bias": to_encoding.sum(axis=0), "look": f["hidden"].T @ to_look, "gate": f["hidden"].T @ to_gate,
            "attend": (f["look"] * f["gate"]).T @ to_energy, "score": f["pooled"].T @ error, "score_bias": error.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 64, rate: float = 0.004, seed: int = 5) -> AttentionModel:
    """Learn from one array of passage features per document (Adam, fixed seed)."""
    model, draw = AttentionModel.new(seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    order = np.empty(0, int)
    for step in range(1, steps + 1):
        if len(order) < batch:
            order = np.concatenate([order, draw.permutation(len(bags))])
        chosen, order = order[:batch], order[batch:]
        firsts = np.concatenate([[0], np.cumsum([len(bags[n]) for n in chosen])])
        for name, slope in model.gradients(np.concatenate([bags[n] for n in chosen]), firsts, labels[chosen]).items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.999 * square[name] + 0.001 * slope**2
            model.weights[name] = (model.weights[name] - rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


@F.arrow_udf(BinaryType())
def _passages(texts: pa.Array) -> pa.Array:
    found = []
    for data, offsets in byte_slices(texts):
        rows, firsts = encode_passages(data, offsets)
        for a, b in zip(firsts, firsts[1:]):
            found.append(rows[a:b].tobytes())
    return pa.array(found, pa.binary())


def held_out() -> Column:
    """True for the quarter of documents that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """A model of ``labels.quality`` (0 or 1), from the texts of ``docs``.

    Learns from labelled documents outside the held out quarter, chosen by
    hash: at most ``MOST_LABELLED``, and no more than have ``MOST_PASSAGES``
    passages together, each with its whole text. Documents with both labels are
    left out. Without any, every score is 0.5.
    """
    agreed = labels.where("quality in (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    labelled = agreed.where("quality = other").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    passages = F.greatest(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / PASSAGE), F.lit(1))
    sized = docs.select("doc_id", passages.alias("passages")).join(F.broadcast(labelled), "doc_id").groupBy("doc_id", "quality").agg(F.sum("passages").alias("passages"))
    so_far = F.sum("passages").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))  # over MOST_LABELLED rows at most
    chosen = sized.where(F.col("passages") <= MOST_PASSAGES // LEAST_DOCUMENTS).withColumn("so_far", so_far).where(F.col("so_far") <= MOST_PASSAGES).select("doc_id", "quality")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", _passages("text").alias("passages")).collect()
    if not rows:
        blank = AttentionModel.new(0)
        return AttentionModel({k: np.zeros_like(v) for k, v in blank.weights.items()})
    rows.sort(key=lambda r: (r.doc_id, r.passages))
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, BUCKETS + 3) for r in rows]
    return fit(bags, np.array([r.quality for r in rows], np.float32))


def quality_score(model: AttentionModel, text: str = "text") -> Column:
    """The score, 0 to 1, of a text column; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.scores(*encode_passages(data, offsets)) for data, offsets in byte_slices(texts)]
        return pa.array(np.concatenate(found or [np.empty(0)]).astype(np.float64))

    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """``docs``, all columns, without those that score below ``least``."""
    return docs.where(quality_score(train_quality(docs, labels)) >= least)
