"""Phrases of two to four words that stand together more often than their parts suggest.

Words that are frequent enough are ranked by frequency, and their ranks serve
as ids. Counting adjacent words is then counting pairs of ids, which fall into
square tiles of the id plane: a tile that many pairs hit is counted in place by
a dense array, the others as sorted coordinates. The frequent pairs are ranked
in turn, and two that overlap by a word are a pair of ids again, which makes a
phrase of three words; once more gives four. A phrase is never frequent unless
its parts are, so each step looks only at what the one before it left.

The highest ranks are shared with every task. Symbols beyond them keep their
64-bit hash as id, so nothing is lost however large the vocabulary grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.llm.components import saved
from dimkit.llm.members import may_hold, member_filter
from dimkit.llm.text_arrays import mix, raw_bytes, slices, span_hashes, split_words

LEAST_COUNT = 30
LONGEST = 4
#: A phrase goes if a longer one holds it in at least this share (in percent) of its places.
CONTAINED_PERCENT = 80
PER_LANGUAGE = 2_000
#: Symbols of each length that have a rank, at most; the others are known by their hash.
RANKS = 1 << 20
TILE = 1 << 10
#: Pairs in a tile from which a dense array counts them.
DENSE_PAIRS = TILE * TILE // 8
#: Pairs that a task gathers before it counts them.
BUFFER_PAIRS = 1 << 22
SLICE_BYTES = 1 << 22
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", 10, 11, 12, 13]] = True
_WORD = ~_BREAKS
_WORD[[32, 9]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SIGN = np.uint64(1 << 63)
_NONE = np.int64(2**62)


def _joined(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The key of each pair of keys: a negative number, as all keys are."""
    return (mix(one.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(other.view(np.uint64))) | _SIGN).view(np.int64)


def _lower_cased(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words ``data[start:end]`` as an Arrow column."""
    sizes = end - start
    ends = np.concatenate([[0], np.cumsum(sizes)])
    take = np.repeat(start - ends[:-1], sizes) + np.arange(ends[-1])
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(_LOWER[data[take]].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers).cast(pa.string())


class Sentences:
    """Words of a slice of texts with their keys, and which are followed by another of the same piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        words = split_words(data, offsets, word_bytes=_WORD)
        breaks = np.cumsum(_BREAKS[data])[words.start] if len(words.start) else np.zeros(0, np.int64)
        self.data, self.start, self.end, self.text = data, words.start, words.end, words.text
        self.key = _joined(words.hash.view(np.int64), languages[words.text])
        self.followed = np.zeros(len(self.key), bool)
        self.followed[:-1] = (breaks[1:] == breaks[:-1]) & (words.text[1:] == words.text[:-1])


def _language_keys(languages: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(languages)
    return span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64) if len(data) else np.zeros(len(offsets) - 1, np.int64)


def _sentences(batch: pa.RecordBatch) -> Iterator[tuple[int, Sentences]]:
    data, offsets = raw_bytes(batch.column(1))
    languages = _language_keys(batch.column(0))
    for first, last in slices(offsets, SLICE_BYTES):
        yield first, Sentences(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], languages[first:last])


class Ranks:
    """The ids of frequent symbols: a rank from zero for the most frequent, their key for the others."""

    def __init__(self, symbols: DataFrame, most: int):
        ranked = symbols.orderBy(F.desc("n"), "key").select("key").limit(most).toPandas()["key"].to_numpy(np.int64)
        self.keys = ranked
        self.order = np.argsort(ranked)
        self.sorted = ranked[self.order]
        self.others = member_filter(symbols, "key") if len(ranked) == most else None

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """The id of each key, or ``_NONE`` for keys that are certainly not frequent."""
        if not len(self.sorted):
            return np.full(len(keys), _NONE)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        known = self.sorted[at] == keys
        rest = _NONE if self.others is None else np.where(may_hold(self.others, keys), keys, _NONE)
        return np.where(known, self.order[at], rest)

    def back(self, ids: np.ndarray) -> np.ndarray:
        """The keys that ``ids`` stand for."""
        return np.where(ids >= 0, self.keys[np.maximum(ids, 0)], ids) if len(self.keys) else ids


def count_pairs(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of ids once, with its count."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    ranked = (one >= 0) & (other >= 0)
    a, b = one[ranked], other[ranked]
    side = RANKS // TILE
    tile = (a // TILE) * side + b // TILE
    dense = np.flatnonzero(np.bincount(tile, minlength=1) >= DENSE_PAIRS)
    for t in dense:
        inside = tile == t
        counts = np.bincount((a[inside] % TILE) * TILE + b[inside] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(counts)
        out.append((t // side * TILE + cell // TILE, t % side * TILE + cell % TILE, counts[cell]))
    sparse = ~np.isin(tile, dense) if len(dense) else slice(None)
    cell, counts = np.unique((a[sparse] << 32) | b[sparse], return_counts=True)
    out.append((cell >> 32, cell & 0xFFFFFFFF, counts))
    if not ranked.all():
        a, b = one[~ranked], other[~ranked]
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        out.append((a[first], b[first], np.diff(np.append(first, len(a)))))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs per language; a null word stands for all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, s in _sentences(batch):
                _, at, counts = np.unique(s.key, return_index=True, return_counts=True)
                rows = pa.array(s.text[at] + first)
                yield pa.record_batch([batch.column(0).take(rows), _lower_cased(s.data, s.start[at], s.end[at]), pa.array(counts)], ["lang", "word", "n"])
                totals = np.bincount(s.text, minlength=1)
                texts = np.flatnonzero(totals)
                yield pa.record_batch([batch.column(0).take(pa.array(texts + first)), pa.nulls(len(texts), pa.string()), pa.array(totals[texts])],
                                      ["lang", "word", "n"])

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _with_keys(words: DataFrame) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw_bytes(batch.column(1))
            hashes = span_hashes(data, offsets[:-1], offsets[1:], fold=True) if len(data) else np.zeros(0, np.uint64)
            yield batch.append_column("key", pa.array(_joined(hashes.view(np.int64), _language_keys(batch.column(0)))))

    return words.select("lang", "word", "n").mapInArrow(keyed, "lang string, word string, n long, key long")


def adjacent_symbols(s: Sentences, levels: list[Ranks]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pairs of adjacent symbols of the last of ``levels``: words
    for the first, and for each further one the frequent pairs of the one before."""
    key, some = s.key, np.arange(len(s.key))
    for number, ranks in enumerate(levels, 1):
        ids = np.full(len(key), _NONE)
        ids[some] = ranks.ids(key[some])
        known = ids != _NONE
        some = np.flatnonzero(s.followed[:-1] & known[:-1] & known[1:])
        if number < len(levels):
            key[some] = _joined(ranks.back(ids[some]), ranks.back(ids[some + 1]))
    return ids[some], ids[some + 1]


def pair_counts(docs: DataFrame, levels: list, least: int) -> DataFrame:
    """Adjacent symbols ``a`` and ``b`` of the last of ``levels`` that occur at
    least ``least`` times, their number ``n``, and the ``key`` of their union."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            a, b, n = count_pairs(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held.clear()
            return pa.record_batch([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n"])

        for batch in batches:
            for _, s in _sentences(batch):
                held.append(adjacent_symbols(s, [x.value for x in levels]))
                if sum(len(h[0]) for h in held) >= BUFFER_PAIRS:
                    yield counted()
        if held:
            yield counted()

    last = levels[-1]

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (last.value.back(batch.column(c).to_numpy()) for c in (0, 1))
            yield pa.record_batch([pa.array(a), pa.array(b), batch.column(2), pa.array(_joined(a, b))], ["a", "b", "n", "key"])

    counts = docs.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return counts.mapInArrow(named, "a long, b long, n long, key long")


def phrases(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST,
            ranks: int = RANKS) -> DataFrame:
    """Every phrase of two to ``longest`` words that occurs at least ``least`` times in a language.

    Columns: ``lang``, ``words``, ``n`` (its occurrences), ``firsts`` and
    ``lasts`` (occurrences of its first and last 1, 2, ... words), ``within``
    (occurrences of the most frequent phrase one word longer that holds it, or
    null) and ``total`` (all words of the language). Punctuation and line ends
    separate phrases, and only A-Z is lower-cased. Null texts have no words; a
    null language counts as ``und``. Repeated rows count each time.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = saved(word_counts(docs).where((F.col("n") >= least) | F.col("word").isNull()), "word-counts")
    totals = counted.where("word is null").select("lang", F.col("n").alias("total"))
    none = F.array().cast("array<long>")
    words = _with_keys(counted.where("word is not null"))
    found = [saved(words.select("key", "lang", F.array("word").alias("words"), "n", none.alias("firsts"), none.alias("lasts")), "frequent-words")]
    shared, pairs = [], []
    for _ in range(longest - 1):
        shared.append(spark.sparkContext.broadcast(Ranks(found[-1], ranks)))
        new = saved(pair_counts(docs, shared, least), "phrase-counts")
        a = found[-1].select(F.col("key").alias("a"), "lang", F.col("words").alias("_a"), F.concat("firsts", F.array("n")).alias("firsts"))
        b = found[-1].select(F.col("key").alias("b"), F.element_at("words", -1).alias("_b"), F.concat("lasts", F.array("n")).alias("lasts"))
        joined = new.join(a, "a").join(b, "b").withColumn("words", F.concat("_a", F.array("_b")))
        found.append(saved(joined.select("key", "lang", "words", "n", "firsts", "lasts"), "phrases"))
        pairs.append(new)
    out = None
    for level in range(1, longest):
        longer = found[level]
        if level < longest - 1:
            held = pairs[level].select(F.explode(F.array("a", "b")).alias("key"), "n").groupBy("key").agg(F.max("n").alias("within"))
            longer = longer.join(held, "key", "left")
        else:
            longer = longer.withColumn("within", F.lit(None).cast("long"))
        out = longer if out is None else out.unionByName(longer)
    return out.join(totals, "lang").drop("key")


def collocations(docs: DataFrame, per_language: int = PER_LANGUAGE, contained_percent: int = CONTAINED_PERCENT, **options) -> DataFrame:
    """The ``per_language`` phrases of each language whose parts occur apart the least.

    A phrase is cut where ``2 a / (l + r)`` is lowest, with ``a`` its own
    occurrences and ``l`` and ``r`` those of both parts; ``score`` is that ratio
    in millionths, rounded down. Phrases that mostly occur within a longer one
    are left out. ``options`` are those of ``phrases``.
    """
    wide = "decimal(24,0)"
    known = phrases(docs, **options).where(F.col("within").isNull() | (100 * F.col("within").cast(wide) < contained_percent * F.col("n").cast(wide)))
    cut = F.expr(f"""array_min(transform(sequence(1, size(words) - 1), k -> struct(
        cast(2000000 * cast(n as {wide}) div (cast(firsts[k - 1] as {wide}) + lasts[size(words) - k - 1]) as long) as score,
        k, firsts[k - 1] as l, lasts[size(words) - k - 1] as r)))""")
    scored = known.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "total", cut.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def find_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the corpus."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
