"""Document fingerprints from improbable features.

Every 64-byte window of a text has an entropy level. Windows at levels that
are rare in the corpus say more about a text than common ones, so the rarest
window of each neighbourhood is selected and hashed into a chain of Bloom
filters, 160 features to a filter. Two texts are as alike as the bits their
filters share beyond what chance would give. A text that keeps half of
another's bytes keeps about half of its features, wherever they stand.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.llm.text_arrays import raw_bytes, slices, span_hashes

WINDOW = 64
LEVELS = 1000
LEAST_POPULAR = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
_FIXED = 1 << 20
_counts = np.arange(WINDOW + 1)
_weight = np.round(_counts * np.log2(np.maximum(_counts, 1)) * _FIXED).astype(np.int64)
_GAIN = np.diff(_weight)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level (0 to LEVELS) of each 64-byte window of ``data``.

    The sum of ``c log c`` over byte counts changes only by the byte that
    enters and the one that leaves, so it is a difference of running sums,
    kept in whole numbers to be exact.
    """
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for step in range(1, WINDOW):
        same = (data[step:] == data[:-step]).view(np.uint8)
        before[step:] += same
        after[:-step] += same
    entered, left = np.cumsum(_GAIN[before]), np.concatenate([[0], np.cumsum(_GAIN[after])])
    total = entered[WINDOW - 1 :] - left[: n - WINDOW + 1]
    most = _weight[WINDOW]
    return (most - total) * LEVELS // most


def _inside(offsets: np.ndarray, length: int, span: int) -> np.ndarray:
    """Whether the ``span`` bytes from each position stay within one text."""
    end = np.repeat(offsets[1:], np.diff(offsets))[:length]
    return np.arange(length) + span <= end


def level_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many windows of all texts lie at each entropy level (LEVELS + 1 numbers)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            data, offsets = raw_bytes(batch.column(0))
            for first, last in slices(offsets):
                levels = entropy_levels(data[offsets[first] : offsets[last]])
                kept = _inside(offsets[first : last + 1] - offsets[first], len(levels), WINDOW)
                total += np.bincount(levels[kept], minlength=LEVELS + 1)
        level = np.flatnonzero(total)
        yield pa.record_batch([pa.array(level), pa.array(total[level])], ["level", "windows"])

    rows = docs.select(text).mapInArrow(count, "level long, windows long").groupBy("level").agg(F.sum("windows").alias("n")).collect()
    counts = np.zeros(LEVELS + 1, np.int64)
    for row in rows:
        counts[row["level"]] = row["n"]
    return counts


def digests(texts: pa.Array, rank: np.ndarray) -> list[str]:
    """The fingerprint of each text; ``rank`` orders entropy levels, rarest first."""
    data, offsets = raw_bytes(texts)
    out: list[str] = []
    for first, last in slices(offsets):
        out += _digest_slice(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], rank)
    return out


def _digest_slice(data: np.ndarray, offsets: np.ndarray, rank: np.ndarray) -> list[str]:
    levels = entropy_levels(data)
    order = (rank[levels] << 40) | np.arange(len(levels))
    lowest = order.copy()
    for step in (1, 2, 4, 8, 16, 32):
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
    whole = _inside(offsets, len(lowest), 2 * WINDOW - 1)
    popular = np.bincount(lowest[whole] & ((1 << 40) - 1), minlength=len(data))
    chosen = np.flatnonzero(popular >= LEAST_POPULAR)
    bounds = np.searchsorted(chosen, offsets)
    places, owners = [chosen], [np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))]
    for i in np.flatnonzero((np.diff(bounds) == 0) & (np.diff(offsets) > 0)):
        end = offsets[i + 1] - WINDOW + 1
        places.append(np.array([offsets[i] if end <= offsets[i] else offsets[i] + np.argmin(order[offsets[i] : end])]))
        owners.append(np.array([i]))
    place, owner = np.concatenate(places), np.concatenate(owners)
    hashes = span_hashes(data, place, np.minimum(place + WINDOW, offsets[owner + 1])) if len(place) else np.zeros(0, np.uint64)
    by_text = np.argsort(owner, kind="stable")
    hashes, bounds = hashes[by_text], np.searchsorted(owner[by_text], np.arange(len(offsets)))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        features = hashes[a:b]
        _, firsts = np.unique(features, return_index=True)
        features = features[np.sort(firsts)]
        bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
        row = np.arange(len(features)) // FILTER_FEATURES
        for part in range(5):
            bits[row, (features >> np.uint64(11 * part)).astype(np.int64) & (FILTER_BITS - 1)] = True
        out.append(f"{len(features)}:{base64.b64encode(np.packbits(bits, axis=1).tobytes()).decode()}")
    return out


def _filters(fingerprint: str) -> tuple[int, np.ndarray]:
    count, _, packed = fingerprint.partition(":")
    return int(count), np.frombuffer(base64.b64decode(packed), np.uint64).reshape(-1, FILTER_BITS // 64)


def likeness(one: str | None, other: str | None) -> float | None:
    """Likeness of two fingerprints from 0 to 1; equal ones give 1, null gives null.

    Each filter of the shorter chain takes its best match in the other; filters
    count by their number of features.
    """
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    (n, a), (m, b) = sorted((_filters(one), _filters(other)), key=lambda x: x[0])
    if not n:
        return 0.0
    bits_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = 0.0
    for i, row in enumerate(a):
        bits_a = int(np.bitwise_count(row).sum())
        chance = bits_a * bits_b / FILTER_BITS
        shared = np.bitwise_count(b & row).sum(axis=1, dtype=np.int64)
        best = ((shared - chance) / np.maximum(np.minimum(bits_a, bits_b) - chance, 1)).max()
        total += min(FILTER_FEATURES, n - i * FILTER_FEATURES) * min(max(best, 0.0), 1.0)
    return total / n


def _ranks(counts: np.ndarray) -> np.ndarray:
    """The place of each entropy level, rarest first."""
    rank = np.empty(LEVELS + 1, np.int64)
    rank[np.argsort(np.where(counts > 0, counts, 0), kind="stable")] = np.arange(LEVELS + 1)
    return rank


def fingerprints(docs: DataFrame, counts: np.ndarray, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text.

    ``counts`` are the corpus's windows by entropy level (``level_counts``); the
    same counts must serve all fingerprints that are to be compared. Null texts
    count as empty, and all empty texts share the fingerprint without features.
    A text shorter than a window has one feature, itself. Other columns pass.
    """
    rank = _ranks(counts)

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array(digests(texts, rank), pa.string())

    return docs.withColumn(out, digest(F.col(text)))


def fingerprint_likeness(one: str | Column, other: str | Column) -> Column:
    """Column of the likeness of two fingerprint columns."""

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    return alike(one, other)


def compared_fingerprint(counts: np.ndarray, text: str, known: str, other: str) -> Column:
    """Column with the ``fingerprint`` of ``text``, its likeness ``near_known`` to the
    fingerprint ``known``, and that of ``known`` to ``other``, ``near_other``.

    One function does all three, so a task needs one Python worker for them.
    """
    rank = _ranks(counts)

    @F.arrow_udf("fingerprint string, near_known double, near_other double")
    def compare(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        prints, one, two = digests(texts, rank), one.to_pylist(), two.to_pylist()
        near = [pa.array([likeness(x, y) for x, y in zip(one, others, strict=True)], pa.float64()) for others in (prints, two)]
        return pa.StructArray.from_arrays([pa.array(prints, pa.string()), *near], ["fingerprint", "near_known", "near_other"])

    return compare(text, known, other)
