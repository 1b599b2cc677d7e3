"""Removal of long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would hold one suffix per byte. Here only
suffixes at anchors are sorted. The anchor of a ``length``-byte string is its
lowest-hashed ``SEED``-byte substring, so two copies of a string have the same
anchor at the same place in them. Neighbouring strings of a text mostly share
their anchor; such a run of strings is one excerpt. Excerpts meet by the hash
of their anchor, and an anchor that occurs once needs no further work.

Excerpts of one anchor are put in suffix order from the anchor onwards by
deep-shallow sorting (multikey quicksort, then blind tries). Common beginnings
of neighbours in that order give how far excerpts agree to the right; within
each range of agreeing excerpts, the same order of their reversed left sides
gives how far they agree to the left. Wherever both add up to ``length``
bytes, the bytes are covered by repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.components import saved
from dimkit.llm.deep_shallow import common_length, sorted_order
from dimkit.llm.members import may_hold, member_filter
from dimkit.llm.text_arrays import raw_bytes, slices, span_hashes

LENGTH = 400
SEED = 100
_PLACE_BITS = 27


def excerpts(data: np.ndarray, offsets: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start, end and anchor position of every excerpt
    of the texts ``data[offsets[i]:offsets[i + 1]]``, and its text."""
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64))
    places = np.arange(n - seed + 1)
    hashes = span_hashes(data, places, places + seed)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    lowest, width, span = (hashes & ~mask) | places.astype(np.uint64), 1, length - seed + 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[: len(lowest) - span + width], lowest[span - width :]) if span > width else lowest
    anchor = (lowest & mask).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= offsets[text + 1]
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])
    edges = np.flatnonzero(change)
    start, stop = edges[:-1], edges[1:]
    start, stop = start[whole[start]], stop[whole[start]]
    end = stop - 1 + length
    return hashes[anchor[start]], span_hashes(data, start, end), start, end, anchor[start], text[start]


def repeated_ranges(strings: list[bytes], anchors: list[int], length: int) -> list[tuple[int, int, int]]:
    """(string, start, end) of bytes covered by ``length``-byte strings that also
    stand in another of ``strings``, for distinct strings aligned at ``anchors``."""
    right = [s[a:] for s, a in zip(strings, anchors, strict=True)]
    left = [s[:a][::-1] for s, a in zip(strings, anchors, strict=True)]
    order = sorted_order(right)
    shared = [common_length(right[a], right[b]) for a, b in zip(order[:-1], order[1:], strict=True)]
    found, stack = [], []
    for at, depth in enumerate([*shared, 0]):
        begin = at
        while stack and stack[-1][1] > depth:
            begin, reach = stack.pop()
            found += _left_matches(order[begin : at + 1], left, anchors, reach, length)
        if depth and (not stack or stack[-1][1] < depth):
            stack.append((begin, depth))
    return found


def _left_matches(group: list[int], left: list[bytes], anchors: list[int], reach: int, length: int) -> list[tuple[int, int, int]]:
    """Ranges for excerpts that agree for ``reach`` bytes from the anchor on."""
    by_left = sorted_order([left[i] for i in group])
    best = [0] * len(group)
    for a, b in zip(by_left[:-1], by_left[1:], strict=True):
        shared = common_length(left[group[a]], left[group[b]])
        best[a], best[b] = max(best[a], shared), max(best[b], shared)
    return [(i, anchors[i] - back, anchors[i] + reach) for i, back in zip(group, best, strict=True) if back + reach >= length]


def _repeated_anchors(texts: DataFrame, length: int, seed: int) -> DataFrame:
    """Hashes of the anchors that occur several times, and whether their excerpts differ."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw_bytes(batch.column(0))
            for first, last in slices(offsets):
                key, content, *_ = excerpts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], length, seed)
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(content.view(np.int64))], ["key", "content"])

    found = texts.select("_text").mapInArrow(scan, "key long, content long").groupBy("key")
    counted = found.agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    return counted.where("n > 1").select("key", (F.col("low") != F.col("high")).alias("mixed"))


def _occurrences(texts: DataFrame, anchors: DataFrame, length: int, seed: int) -> DataFrame:
    """Excerpts at repeated anchors; the bytes come along where excerpts differ,
    once per task for equal ones."""
    spark = texts.sparkSession.sparkContext
    repeated, mixed = (spark.broadcast(member_filter(a, "key")) for a in (anchors, anchors.where("mixed")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            data, offsets = raw_bytes(batch.column(1))
            for first, last in slices(offsets):
                part, ends = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                key, content, start, end, anchor, text = (x[:] for x in excerpts(part, ends, length, seed))
                keep = may_hold(repeated.value, key)
                key, content, start, end, anchor, text = (x[keep].view(np.int64) for x in (key, content, start, end, anchor, text))
                held = []
                for needed, number, a, b in zip(may_hold(mixed.value, key).tolist(), content.tolist(), start.tolist(), end.tolist(), strict=True):
                    held.append(part[a:b].tobytes() if needed and number not in seen else None)
                    seen.add(number)
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(text + first)), pa.array(key), pa.array(content), pa.array(start - ends[text]),
                     pa.array((end - start).astype(np.int32)), pa.array((anchor - start).astype(np.int32)), pa.array(held, pa.binary())],
                    ["row", "key", "content", "start", "size", "anchor", "held"],
                )

    return texts.select("_row", "_text").mapInArrow(
        scan, "row long, key long, content long, start long, size int, anchor int, held binary"
    )


def _covered(contents: DataFrame, length: int) -> DataFrame:
    """Repeated ranges within each distinct excerpt, anchor by anchor."""

    def by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, content, anchors, strings = None, [], [], []

        def ranges() -> pa.RecordBatch:
            found = repeated_ranges(strings, anchors, length) if len(strings) > 1 else []
            columns = [pa.array([content[i] for i, _, _ in found], pa.int64()), *(pa.array([r[c] for r in found], pa.int32()) for c in (1, 2))]
            return pa.record_batch(columns, ["content", "from", "to"])

        out = []
        for batch in batches:
            for k, c, a, s in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if k != key:
                    if len(strings) > 1:
                        out.append(ranges())
                    key, content, anchors, strings = k, [], [], []
                content.append(c)
                anchors.append(a)
                strings.append(s)
            if out:
                yield from pa.Table.from_batches(out).combine_chunks().to_batches()
                out = []
        yield ranges()

    ordered = contents.select("key", "content", "anchor", "held").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(by_anchor, "content long, `from` int, `to` int")


def _cut(text: str, ranges) -> tuple[int, int, int, bytes]:
    """Length, removed bytes, number of removed runs and the rest."""
    data = text.encode()
    kept, at, removed, runs = [], 0, 0, 0
    end = -1
    for a, b in sorted((r["from"], r["to"]) for r in ranges) if ranges is not None else ():
        if a > end:
            kept.append(data[at:a])
            runs += 1
        removed += max(0, b - max(a, end))
        end = max(end, b)
        at = end
    kept.append(data[at:])
    return len(data), removed, runs, b"".join(kept)


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """For each row of ``docs``: its key, ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept``, the UTF-8 bytes left.

    A byte is removed if a ``length``-byte string that covers it also starts
    anywhere else in the corpus, the same text included; strings never cross
    texts and are judged on the input. The rest may break a character. Null
    texts count as empty. Repeated rows are repeats like any other.
    """
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    texts = texts.withColumn("_row", F.xxhash64("_key", "_text"))
    anchors = saved(_repeated_anchors(texts, length, seed), "anchors")
    found = saved(_occurrences(texts, anchors, length, seed), "excerpts")
    found = found.join(anchors.select("key"), "key", "left_semi")
    contents = found.groupBy("content").agg(
        F.count(F.lit(1)).alias("n"), F.max("size").alias("size"), F.max("key").alias("key"), F.max("anchor").alias("anchor"), F.max("held").alias("held")
    )
    contents = saved(contents, "excerpt-contents")
    ranges = _covered(contents.where("held is not null"), length).unionByName(
        contents.where("n > 1").select("content", F.lit(0).alias("from"), F.col("size").alias("to"))
    )
    spans = found.select("row", "content", "start").join(ranges, "content")
    spans = spans.select("row", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    gone = spans.groupBy(F.col("row").alias("_gone")).agg(F.collect_set(F.struct("from", "to")).alias("_ranges"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for whole, removed in parts:
            rows = [_cut(t, r) for t, r in zip(whole, removed, strict=True)]
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(gone, F.col("_row") == F.col("_gone"), "left")
    return joined.select(F.col("_key").alias(key), cut("_text", "_ranges").alias("c")).select(key, "c.*")


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's repeated 400-byte passages: how much goes, and a digest of the rest."""
    cut = drop_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
