"""Words and word shingles of many texts at once, as numpy arrays.

The operators that run inside Spark's Arrow tasks share these helpers. A batch
of texts is cut into slices of about a megabyte, and each slice is tokenised
and hashed in whole-array steps, so no Python code runs per word and memory
stays bounded by the slice (or by the longest single text).

Words are maximal runs of bytes other than the six ASCII white-space bytes,
with A-Z lower-cased. A word's hash is a 64-bit polynomial over random byte
values, mixed at the end; it depends on the word alone, never on its position
or batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = (9, 10, 11, 12, 13, 32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x1234567))


_FOLDED, _EXACT = _byte_values(True), _byte_values(False)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False
_IS_PLAIN = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1 modulo 2**64, kept for later slices."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets where each begins and ends.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``size`` bytes together."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


@dataclass
class Words:
    """Words of a slice of texts: the text each belongs to, where it starts and
    ends in ``data``, its hash, and per text the range of its words."""

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def part(self, first: int, last: int) -> Words:
        """The words of the texts from ``first`` to before ``last``; ``data`` and places stay those of the slice."""
        bounds = self.bounds[first : last + 1]
        at = slice(bounds[0], bounds[-1])
        return Words(self.data, self.offsets[first : last + 1], self.text[at] - first, self.start[at], self.end[at], self.hash[at], bounds - bounds[0])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; equal spans hash alike."""
    values = (_FOLDED if fold else _EXACT)[data]
    values *= _power_table(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_BASE_INVERSE, len(data) + 1)[start])


def split_words(data: np.ndarray, offsets: np.ndarray, plain: bool = False, word_bytes: np.ndarray | None = None) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``, never across texts.

    With ``plain``, ASCII punctuation separates words as white space does.
    ``word_bytes`` (256 flags) replaces both rules for what belongs to a word.
    """
    offsets = offsets - offsets[0]
    inside = ((_IS_PLAIN if plain else _IS_WORD) if word_bytes is None else word_bytes)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    start = np.flatnonzero(begins)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[tails] = inside[tails]
    end = np.flatnonzero(closes) + 1
    bounds = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    hashes = span_hashes(data, start, end, fold=True) if len(start) else np.zeros(0, np.uint64)
    return Words(data, offsets, text, start, end, hashes, bounds)


def word_slices(column: pa.Array, plain: bool = False) -> Iterator[tuple[int, Words]]:
    """``split_words`` over a whole column, slice by slice, with the first row's index."""
    data, offsets = raw_bytes(column)
    for first, last in slices(offsets):
        yield first, split_words(data[offsets[first] : offsets[last]], offsets[first : last + 1], plain)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and the bounds per text.

    A text with fewer words (but at least one) has one shingle, its whole
    sequence. Texts without words have none.
    """
    n = len(words.hash)
    counts = np.diff(words.bounds)
    out_counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(out_counts)])
    if n == 0:
        return np.zeros(0, np.uint64), bounds
    first = np.repeat(words.bounds[:-1], out_counts) + np.arange(bounds[-1]) - np.repeat(bounds[:-1], out_counts)
    limit = np.repeat(words.bounds[1:], out_counts)
    total = np.zeros(len(first), np.uint64)
    for step in range(size):
        at = first + step
        word = np.where(at < limit, words.hash[np.minimum(at, n - 1)], np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total), bounds
