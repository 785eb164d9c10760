"""Words and word runs of many texts at once, as NumPy arrays of hashes.

Texts stay UTF-8 bytes in Arrow's buffers. A word is a run of bytes other than space and 0x09-0x0D;
A-Z count as a-z. Words and runs of words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # of text that is worked on at once; a longer text is worked on alone

_rng = np.random.default_rng(5)
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE[_SPACE] = 0
# Punctuation among the characters of up to three bytes, by code point.
_MARK = np.array([unicodedata.category(chr(c))[0] == "P" for c in range(1 << 16)])
_MARK[[ord(c) for c in string.punctuation]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACE = _rng.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    text: np.ndarray  # place of the word's text among the texts
    hash: np.ndarray
    first: np.ndarray  # place of each text's first word, and the number of words at the end
    begin: np.ndarray  # place of each word's first byte


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of _BASE and of its inverse modulo 2^64, from 0."""
    factors = [np.full(2**bits, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64))]
    for f in factors:
        f[0] = 1
    return tuple(np.multiply.accumulate(f) for f in factors)


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that each holds about SLICE_BYTES of ``column``. Yields the rows, the texts'
    bytes, and the place of each text's first byte in them with the end of the last; NULL is empty."""
    for batch in batches:
        texts = pc.fill_null(pc.cast(batch.column(column), pa.large_binary()), b"")
        starts = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(row, end - row), data[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
            row = end


def split_words(data: np.ndarray, starts: np.ndarray) -> Words:
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = inside[edges]  # a text's first byte never continues the text before
    at = np.flatnonzero(begins)
    if not len(at):
        return Words(at, at.astype(np.uint64), np.zeros(len(starts), np.int64), at)
    power, inverse = _powers(max(20, int(len(data)).bit_length()))
    hashes = mixed(np.add.reduceat(_BYTE[data] * power[:len(data)], at) * inverse[at])
    first = np.searchsorted(at, starts)
    return Words(np.repeat(np.arange(len(starts) - 1), np.diff(first)), hashes, first, at)


def _punctuation(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 texts belong to punctuation marks."""
    marks = _MARK[data] & (data < 128)
    for size, low, high in ((2, 0xC2, 0xE0), (3, 0xE0, 0xF0)):
        lead = np.flatnonzero((data >= low) & (data < high))
        lead = lead[lead <= len(data) - size]
        code = data[lead].astype(np.int64) & (0xFF >> size + 1)
        for k in range(1, size):
            code = code << 6 | data[lead + k] & 0x3F
        lead = lead[_MARK[code]]
        for k in range(size):
            marks[lead + k] = True
    return marks


def without_edge_marks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The texts' bytes with spaces for the punctuation before and after each word. Punctuation within a
    word stays, and so do words of nothing else, such as operators."""
    marks = _punctuation(data)
    border = np.zeros(len(data) + 1, bool)
    border[starts] = True
    begin = np.flatnonzero(marks & (border[:-1] | ~np.append(False, marks[:-1])))
    end = np.flatnonzero(marks & (border[1:] | ~np.append(marks[1:], False))) + 1
    gap = np.append(_SPACE[data], True)
    opens, closes = border[begin] | gap[begin - 1], border[end] | gap[end]
    edge = opens != closes
    change = np.zeros(len(data) + 1, np.int8)
    change[begin[edge]] += 1
    change[end[edge]] -= 1
    return np.where(np.cumsum(change[:-1], dtype=np.int8) > 0, np.uint8(32), data)


def word_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and the place of each run's first word."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.text[:n] == words.text[length - 1:])
    return run_hash([words.hash[at + k] for k in range(length)]), at


def run_hash(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash for a sequence of word hashes, element by element."""
    total = np.full(np.shape(hashes[0]), len(hashes), np.uint64)
    for k, h in enumerate(hashes):
        total += h * _PLACE[k]
    return mixed(total)
