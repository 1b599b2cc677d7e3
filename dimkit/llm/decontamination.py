"""Benchmark decontamination: documents that contain test items.

Items are short and documents may be very long, so the plain MinHash
similarity of the two is near zero. Containment is searched instead: the
lowest-hashed shingle of an item under one hash function lies in a document
with a probability equal to the share of the item that the document contains.
Items are partitioned by size, and each partition looks up as many of an item's
lowest hashes as make a miss at the wanted containment all but impossible for
every size in it: small items need fewer than large ones. Items with fewer words than a shingle are
looked up whole, among the document's word runs of their length. Candidates are verified by exact shingle
containment over the whole document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.components import saved
from dimkit.llm.text_arrays import mix, shingles, word_slices

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Chance of overlooking an item at exactly the wanted containment.
MISS = 1e-6
#: Item text that one pass over the documents searches for; more takes more passes.
BLOCK_CHARS = 16_000_000


@cache
def lookups(largest: int, containment: float) -> int:
    """How many shingles to look up of items with more than half of ``largest`` and at most ``largest`` shingles.

    A document may lack some shingles of an item and still contain it. That
    all those looked up are among them has a chance of at most ``MISS``.
    """
    sizes = np.arange(largest // 2 + 1, largest + 1)
    missing = np.floor(sizes * (1 - containment) + 1e-9)
    chance, count = np.ones(len(sizes)), 0
    while chance.max() > MISS:
        chance *= np.maximum(missing - count, 0) / np.maximum(sizes - count, 1)
        count += 1
    return count


class ItemIndex:
    """Shingle sets of a block of items, and an index of their minimum hashes."""

    def __init__(self, ids: list[int], texts: list[str | None], size: int, containment: float, plain: bool = False):
        self.ids, self.sets, self.size, self.containment, self.plain = [], [], size, containment, plain
        self.short: dict[int, dict[int, list[int]]] = {}
        for first, words in word_slices(pa.array(texts, pa.large_string()), plain):
            lengths = np.diff(words.bounds)
            for length in np.unique(lengths[(lengths > 0) & (lengths < size)]).tolist():
                whole, bounds = shingles(words, length)
                for i in np.flatnonzero(lengths == length):
                    self.short.setdefault(length, {}).setdefault(int(whole[bounds[i]]), []).append(ids[first + i])
            hashes, bounds = shingles(words, size)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if lengths[i] >= size:
                    self.ids.append(ids[first + i])
                    self.sets.append(np.unique(hashes[a:b]))
        keys, owners = [], []
        for item, members in enumerate(self.sets):
            chosen = self._minima(members)
            keys.append(chosen)
            owners.append(np.full(len(chosen), item))
        keys, owners = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((keys, np.uint64), (owners, np.int64)))
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def _minima(self, members: np.ndarray) -> np.ndarray:
        """The lowest-hashed shingles of an item; the number depends on its size partition (powers of two)."""
        count = lookups(1 << (len(members) - 1).bit_length(), self.containment)
        return members[np.argsort(mix(members + np.uint64(1)))[:count]]

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """Per text, the items it contains with their shared and total shingle counts."""
        out: list[list[dict]] = []
        for _, words in word_slices(texts, self.plain):
            hashes, bounds = shingles(words, self.size)
            hits = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
            low, high = (np.searchsorted(self.keys, hashes[hits], side=x) for x in ("left", "right"))
            hits, low, high = hits[high > low], low[high > low], high[high > low]
            text_of = np.searchsorted(bounds, hits, side="right") - 1
            found: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
            for text in np.unique(text_of):
                at = text_of == text
                items = np.unique(np.concatenate([self.owners[a:b] for a, b in zip(low[at], high[at], strict=True)]))
                whole = np.unique(hashes[bounds[text] : bounds[text + 1]])
                for item in items:
                    members = self.sets[item]
                    place = np.minimum(np.searchsorted(whole, members), len(whole) - 1)
                    shared = int((whole[place] == members).sum())
                    if shared >= self.containment * len(members) - 1e-9:
                        found[text].append({"item_id": self.ids[item], "shared": shared, "shingles": len(members)})
            for length, items in self.short.items():
                hashes, bounds = shingles(words, length)
                hits = np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64)))
                text_of = np.searchsorted(bounds, hits, side="right") - 1
                for text, whole in sorted(set(zip(text_of.tolist(), hashes[hits].tolist(), strict=True))):
                    found[text] += [{"item_id": item, "shared": 1, "shingles": 1} for item in items[whole]]
            out += found
        return out


def _contained(index):
    """A column function that searches texts with a broadcast ``ItemIndex``."""

    @F.pandas_udf("array<struct<item_id:long,shared:int,shingles:int>>")
    def contained(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(index.value.find(pa.array(batch, pa.large_string(), from_pandas=True)), dtype=object)

    return contained


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", out: str = "leaks", size: int = SHINGLE_WORDS,
               containment: float = CONTAINMENT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``out``, an array of the items each text contains: ``item_id``,
    ``shared`` and ``shingles``.

    ``items`` holds ``item_id`` and ``text``. Items are searched in blocks of
    about ``block_chars`` characters. Each block is a pass of its own over the
    documents, stored before the next one begins, so a task holds one block at
    a time while every document meets every item. An item shorter than ``size`` words counts
    as one shingle and is found wherever its words stand in a row. Case does not
    matter. Null or empty texts contain nothing, null or empty items are contained
    in nothing; repeated rows are treated alike and other columns pass through.
    """
    items = items.where("text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    shared = docs.sparkSession.sparkContext
    for block in range(blocks):
        rows = items.where(number == block).select("item_id", F.lower("text").alias("text")).distinct().orderBy("item_id", "text").collect()
        index = ItemIndex([r[0] for r in rows], [r[1] for r in rows], size, containment)
        found = _contained(shared.broadcast(index))(F.lower(text))
        if block:
            docs = saved(docs, "searched-documents")
            found = F.concat(out, found)
        docs = docs.withColumn(out, found)
    return docs


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for every benchmark item that a document contains to at least 80 %."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    leaks = found.select("doc_id", F.explode("leaks").alias("leak"))
    return leaks.select("doc_id", "leak.*", (F.col("leak.shared") / F.col("leak.shingles")).alias("containment"))
