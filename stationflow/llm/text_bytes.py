"""Texts of an Arrow column as one array of bytes, for work on whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at once; a longer text is taken alone.
SLICE = 1 << 19

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes in slices of about ``SLICE``, with each text's offsets.

    A null text counts as empty. Offsets have one entry more than texts.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each text's offsets among the words.

    Words are runs of ASCII letters and digits and of non-ASCII characters.
    The hash is that of a polynomial over the word's bytes, taken for all words
    together as the difference of two running sums.
    """
    size = len(data)
    inside = np.concatenate([[False], _WORD[data], [False]])
    border = np.zeros(size + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (border[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (border[1:] | ~inside[2:])) + 1
    if len(_powers[0]) < size + 1:
        for n, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size + 1, factor, np.uint64)
            steps[0] = 1
            _powers[n] = steps.cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers[0][:size])])
    hashes = (sums[ends] - sums[starts]) * _powers[1][starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32)), np.searchsorted(starts, offsets)
