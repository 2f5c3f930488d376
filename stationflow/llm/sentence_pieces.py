"""SentencePiece encoding and decoding for models of the merge type (BPE).

Merging starts from single characters and joins the best-scored neighbours
until no piece can grow. A row of pieces is the result of that exactly when
every two neighbours in it are: merging the text of both again gives both back.
So a text is encoded from left to right. An automaton (Aho-Corasick) finds all
pieces in it, the longest that is compatible with the piece before is taken,
and where none fits the encoder goes back and tries the next shorter one. What
reaches a position is the only encoding of the text before it, so a position
from which nothing led on has failed for good; a bitfield remembers it.
"""

from __future__ import annotations

import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The character that stands for a space within pieces.
SPACE = "▁"
#: Words, and pairs of pieces, that a worker remembers before it forgets the older half.
REMEMBERED = 1_000_000

_codecs: dict[str, PieceCodec] = {}


class PieceCodec:
    """One model's pieces, with what is needed to encode and decode texts."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(self.model.get_piece_size())
        special = [n for n in every if self.model.is_control(n) or self.model.is_unknown(n) or self.model.is_unused(n)]
        in_bytes = {n: int(self.model.id_to_piece(n)[1:-1], 16) for n in every if self.model.is_byte(n)}
        if len(in_bytes) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        self.byte_ids = {value: n for n, value in in_bytes.items()}
        self.texts = {n: self.model.id_to_piece(n) for n in every if n not in in_bytes and n not in special}
        if any(SPACE in text.lstrip(SPACE) for text in self.texts.values()):
            raise ValueError(f"{path} has pieces that reach over a space")
        self.order = {text: -self.model.get_score(n) for n, text in self.texts.items()}
        self.sizes = {n: len(text) for n, text in self.texts.items()}
        self.reach = max(self.sizes.values())
        merged = {text: n for n, text in self.texts.items() if self.merge(text) == [text]}  # others never come out of merging
        self.automaton = ahocorasick.Automaton()
        for text, n in merged.items():
            self.automaton.add_word(text, n)
        self.automaton.make_automaton()
        #: For every piece the next shorter one that it starts with.
        self.shorter = {n: next((merged[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in merged), None) for text, n in merged.items()}
        shown = {n: bytes([value]) for n, value in in_bytes.items()}
        shown |= {n: text.replace(SPACE, " ").encode() for n, text in self.texts.items()}
        self.shown = [shown.get(n, b"") for n in every]
        self.prefixed = self.model.normalize("a") != "a"
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best score first, then the leftmost."""
        order, never = self.order, np.inf
        parts = list(text)
        ranks = [order.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = order.get(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = order.get(parts[at] + parts[at + 1], never)
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces again gives the same two."""
        a, b = self.texts[left], self.texts[right]
        _forget(self.pairs)
        fits = self.pairs[left, right] = self.merge(a + b) == [a, b]
        return fits

    def _search(self, text: str) -> bytes:
        """The packed ids of a stretch of text that starts where merging can't reach back."""
        sizes, shorter, pairs, matches, reach = self.sizes, self.shorter, self.pairs, self.automaton.iter_long, self.reach
        failed = bytearray(len(text) // 8 + 1)
        done: list[int] = []
        path: list[int] = []
        at = 0
        while at < len(text):
            last, piece = next(matches(text[at : at + reach]), (0, None))
            if piece is None or last + 1 != sizes[piece]:  # an unknown character becomes bytes, and nothing merges with it
                done += path
                done += [self.byte_ids[value] for value in text[at].encode()]
                path = []
                at += 1
                continue
            while True:
                if piece is None:  # nothing leads on from here, so the piece before must be a shorter one
                    failed[at >> 3] |= 1 << (at & 7)
                    piece = path.pop()
                    at -= sizes[piece]
                else:
                    end = at + sizes[piece]
                    if not failed[end >> 3] >> (end & 7) & 1:
                        fits = pairs.get((path[-1], piece)) if path else True
                        if fits or (fits is None and self._compatible(path[-1], piece)):
                            break
                piece = shorter[piece]
            path.append(piece)
            at = end
        done += path
        return struct.pack(f"<{len(done)}I", *done)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers, without begin and end."""
        # No piece has a space behind another character, so merging never
        # crosses into the spaces before a word. Words behind one space are
        # remembered as they are, other stretches with a mark before them.
        first, *words = self.model.normalize(text).split(SPACE)
        known = self.words
        packed = [self._learned(SPACE + first, first)] if first else []
        if "" in words:
            spaces = ""
            for word in words:
                spaces += SPACE
                if word:
                    packed.append(self._learned(SPACE + spaces + word, spaces + word))
                    spaces = ""
            if spaces:
                packed.append(self._learned(SPACE + spaces, spaces))
            return b"".join(packed)
        try:
            packed += [known[word] for word in words]
        except KeyError:
            packed += [known.get(word) or self._learned(word, SPACE + word) for word in words]
        return b"".join(packed)

    def _learned(self, name: str, stretch: str) -> bytes:
        """The packed ids of a stretch, remembered under ``name``."""
        ids = self.words.get(name)
        if ids is None:
            _forget(self.words)
            ids = self.words[name] = self._search(stretch)
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; ids without a text of their own, like begin and end, give none."""
        shown = self.shown
        text = b"".join([shown[n] for n in np.frombuffer(ids, "<u4").tolist()])
        if self.prefixed and text.startswith(b" "):
            text = text[1:]
        return text.decode(errors="replace")


def _forget(memory: dict) -> None:
    """Drop the older half of a full memory."""
    if len(memory) >= REMEMBERED:
        for key in list(memory)[: REMEMBERED // 2]:
            del memory[key]


def _codec(path: str) -> PieceCodec:
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_texts(text: Column | str, path: str) -> Column:
    """Every text's ids, with the model's begin and end ids, as little-endian 32-bit integers.

    The ids are those of the sentencepiece library without sampling, for the
    model file ``path`` (merge type, with pieces for single bytes). Null and
    empty texts have only the begin and end ids. A text of any length is
    encoded whole.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(path)
        begin, end = (struct.pack("<I", n) if n >= 0 else b"" for n in (codec.model.bos_id(), codec.model.eos_id()))
        return pa.array((begin + codec.encode(t.as_py() or "") + end for t in texts), pa.binary())

    return encode(text)


def decode_ids(ids: Column | str, path: str) -> Column:
    """The text of ids that :func:`encode_texts` packed; null stays null."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(path)
        return pa.array((None if i.as_py() is None else codec.decode(i.as_py()) for i in packed), pa.string())

    return decode(ids)


def encoded_and_decoded(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and
    repeated rows stay. An empty table gives an empty table.
    """
    return docs.select("doc_id", encode_texts("text", path).alias("ids")).withColumn("decoded", decode_ids("ids", path))
