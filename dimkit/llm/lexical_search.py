"""Ranked lexical search of many items at once, by maxima sketches of the documents.

A document's terms have impacts: how much each would add to a score, before the
weight of the term in the corpus. Terms are hashed to the coordinates of a short
sketch that keeps the highest impact of each. Weighting the coordinates of an
item's terms then gives a score that the document cannot exceed, and for a
batch of documents and items these bounds are one matrix product. Documents are
scored exactly in descending order of their bounds, until the next bound lies
below the scores already found. Each task keeps the best of its documents; the
few rows of all tasks are ranked at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.llm.text_arrays import Words, word_slices

COORDINATES = 2048
#: Documents whose sketches a task holds at a time.
SKETCHED = 256
BEST = 10
#: Item text that one pass over the documents searches for; more takes more passes.
BLOCK_CHARS = 1_000_000
#: Share by which bounds are raised to cover the rounding of sums in single precision.
_SLACK = np.float32(1 + 1e-3)


class Items:
    """The distinct terms of a block of items, and which terms each item has."""

    def __init__(self, ids: list[int | None], texts: list[str]):
        self.ids = ids
        terms, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, words in word_slices(pa.array(texts, pa.large_string()), plain=True):
            terms.append(words.hash)
            owners.append(words.text + first)
        self.terms, which = np.unique(np.concatenate(terms), return_inverse=True)
        held = np.unique(np.concatenate(owners) * max(len(self.terms), 1) + which)
        self.owner, self.term = held // max(len(self.terms), 1), held % max(len(self.terms), 1)
        self.bounds = np.searchsorted(self.owner, np.arange(len(ids) + 1))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.terms >> np.uint64(44)).astype(np.int64)] = True

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every (text, term) of ``words`` that an item has, as ``text * terms + term`` in order, and its occurrences."""
        at = np.flatnonzero(self.maybe[(words.hash >> np.uint64(44)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.terms, words.hash[at]), len(self.terms) - 1)
        same = self.terms[term] == words.hash[at]
        return np.unique(words.text[at][same] * len(self.terms) + term[same], return_counts=True)


def term_statistics(docs: DataFrame, items) -> tuple[int, int, np.ndarray]:
    """The number of texts with terms, of all their terms, and of texts with each of the items' terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = items.value
        total = np.zeros(len(block.terms) + 2, np.int64)
        for batch in batches:
            for _, words in word_slices(batch.column(0), plain=True):
                found, _ = block.hits(words)
                total[:-2] += np.bincount(found % len(block.terms), minlength=len(block.terms))
                total[-2:] += np.count_nonzero(np.diff(words.bounds)), len(words.hash)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["term", "n"])

    out = np.zeros(len(items.value.terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return int(out[-2]), int(out[-1]), out[:-2]


class Searcher:
    """Finds a task's best documents for each item, slice by slice."""

    def __init__(self, items: Items, texts: int, words: int, frequency: np.ndarray, best: int):
        self.items, self.texts, self.words, self.best = items, texts, words, best
        self.weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
        self.lookup = np.zeros((COORDINATES, len(items.ids)), np.float32)
        place = (items.terms % np.uint64(COORDINATES)).astype(np.int64)
        np.add.at(self.lookup, (place[items.term], items.owner), self.weight[items.term].astype(np.float32))
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.zeros(len(items.ids), np.int64)

    def _impacts(self, occurrences: np.ndarray, text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        size = 10 + 90 * lengths * self.texts // self.words
        return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * size[text])

    def sketches(self, words: Words, lengths: np.ndarray) -> np.ndarray:
        """Per text and coordinate, the highest impact of the terms hashed there."""
        key = (words.text.astype(np.uint64) << np.uint64(48)) | (words.hash & np.uint64((1 << 48) - 1))
        terms, counts = np.unique(key, return_counts=True)
        text = (terms >> np.uint64(48)).astype(np.int64)
        out = np.zeros((len(lengths), COORDINATES), np.float32)
        np.maximum.at(out.reshape(-1), text * COORDINATES + (terms % np.uint64(COORDINATES)).astype(np.int64),
                      self._impacts(counts, text, lengths).astype(np.float32))
        return out

    def add(self, words: Words, ids: np.ndarray) -> None:
        """Rank the texts of ``words``, whose document ids are ``ids``."""
        lengths = np.diff(words.bounds)
        found, occurrences = self.items.hits(words)
        impact = self._impacts(occurrences, found // len(self.items.terms), lengths)
        bounds = self.sketches(words, lengths) @ self.lookup * _SLACK
        text, item = np.nonzero((bounds >= self.least) & (bounds > 0))
        bound = bounds[text, item]
        order = np.lexsort((-bound, item))
        text, item, bound = text[order], item[order], bound[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        begin, end = 0, self.best
        while len(item):
            now = (place >= begin) & (place < end)
            self._keep(item[now], ids[text[now]], self._scores(text[now], item[now], found, impact))
            left = (place >= end) & (bound >= self.least[item])
            text, item, bound, place = text[left], item[left], bound[left], place[left]
            begin, end = end, 4 * end

    def _scores(self, text: np.ndarray, item: np.ndarray, found: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Exact scores of texts for items."""
        first, sizes = self.items.bounds[item], self.items.bounds[item + 1] - self.items.bounds[item]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        term = self.items.term[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        wanted = np.repeat(text, sizes) * len(self.items.terms) + term
        at = np.minimum(np.searchsorted(found, wanted), max(len(found) - 1, 0))
        each = np.where(found[at] == wanted, impact[at], 0) * self.weight[term] if len(found) else np.zeros(len(wanted), np.int64)
        sums = np.concatenate([[0], np.cumsum(each)])
        return sums[ends[1:]] - sums[ends[:-1]]

    def _keep(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        good = (score > 0) & (score >= self.least[item])
        if not good.any():
            return
        item, doc, score = (np.concatenate(x) for x in ((self.item, item[good]), (self.doc, doc[good]), (self.score, score[good])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.best
        self.least[item[place == self.best - 1]] = score[place == self.best - 1]
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]


def _blocks(items: DataFrame, block_chars: int) -> Iterator[Items]:
    """Items in blocks of about ``block_chars`` characters; rows of one id are one item."""
    items = items.where("text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id")
        rows = rows.agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")).orderBy("item_id").collect()
        yield Items([r["item_id"] for r in rows], [r["text"] for r in rows])


def search(docs: DataFrame, items: DataFrame, best: int = BEST, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``best`` highest-scoring documents for each item: ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``, a whole number.

    ``docs`` holds ``doc_id`` and ``text``, ``items`` holds ``item_id`` and
    ``text``. Terms are runs of ASCII letters, digits and characters outside
    ASCII, with A-Z lower-cased. Rare terms weigh more, and repeated ones and
    those of long documents less. Equal scores rank by ascending ``doc_id``.
    Null and empty texts match nothing. Documents with a null id count in the
    corpus but are never listed; rows that share an ``item_id`` are one item
    with the terms of all; repeated documents are ranked each on their own.
    """
    spark = docs.sparkSession
    docs, found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), None
    for block in _blocks(items, block_chars):
        if not len(block.terms):
            continue
        shared = spark.sparkContext.broadcast(block)
        texts, words, frequency = term_statistics(docs, shared)
        if not texts:
            continue

        def rank(batches: Iterator[pa.RecordBatch], shared=shared, statistics=(texts, words, frequency)) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(shared.value, *statistics, best)
            for batch in batches:
                batch = batch.filter(batch.column(0).is_valid())
                ids = batch.column(0).to_numpy()
                for first, words in word_slices(batch.column(1), plain=True):
                    for part in range(0, len(words.offsets) - 1, SKETCHED):
                        some = words.part(part, part + SKETCHED)
                        searcher.add(some, ids[first + part : first + part + len(some.bounds) - 1])
            owners = pa.array(shared.value.ids, pa.int64()).take(pa.array(searcher.item))
            yield pa.record_batch([owners, pa.array(searcher.doc), pa.array(searcher.score)], ["item_id", "doc_id", "score"])

        rows = docs.mapInArrow(rank, "item_id long, doc_id long, score long")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item the most."""
    return search(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
