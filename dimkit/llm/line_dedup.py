"""Removal of near-duplicate lines by an exact set-similarity join.

A line is the set of its words. Words are ordered by rarity in the whole
corpus; two lines of Jaccard similarity ``t`` must then share a word among
their first ``n - ceil(t n) + 1`` ones (prefix filter). Lines that share such
a word are compared only if their sizes are close enough (length filter), if
enough words can still follow the shared ones (positional filter), and if a
small parity sketch leaves room for the similarity. Of matching lines only the first
in the corpus, by document id and line number, stays, so one earlier match
settles a line: each line is first verified, on the exact sets, against its
nearest earlier candidate, and only lines that this leaves open meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.components import saved, work_folder
from dimkit.llm.members import may_hold, member_filter, member_filters
from dimkit.llm.names import free_name
from dimkit.llm.text_arrays import mix, raw_bytes, slices, split_words, word_slices

SIMILARITY = Fraction(4, 5)
#: Lines with fewer distinct words are left alone unless the caller sets another bound.
LEAST_WORDS = 5
#: Words are ranked by counts in so many hash buckets, whatever the vocabulary.
_BUCKET_BITS = 14
RARITY_BUCKETS = 1 << _BUCKET_BITS
#: Lines with so many distinct words have a second, wider sketch: they flip most bits
#: of the small one, so that unrelated lines would seem close.
LONG_LINE = 112
_WIDE = 4
#: Groups into which prefix words are dealt at least, and the lines for which there is one more.
LEAST_GROUPS = 4096
_GROUP_NODES = 20_000
#: Prefix words that a task gathers before it deals them, and pairs of lines compared at a time.
_DEALT_ROWS = 1 << 19
_PAIRS = 1 << 18
#: A prefix word of a line: its place ``at`` among the line's words, the line and its sketch.
_ROW = np.dtype([("word", "u4"), ("node", "i8"), ("s1", "u8"), ("s2", "u8"), ("id", "i8"), ("line", "i4"), ("n", "i4"), ("at", "i4")])
#: An odd step that tells a word's sizes apart in one number.
_SIZES = 1_000_003


def _ranked(line: np.ndarray, rank: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The order of words by line, rank and hash.

    All three share one 64-bit sort key, which holds as much of the hash as
    fits. Should two different words still have the same key, they are sorted
    by the whole values.
    """
    bits = int(line[-1]).bit_length() if len(line) else 0
    free = 64 - _BUCKET_BITS - bits
    key = (line.astype(np.uint64) << np.uint64(free + _BUCKET_BITS)) if bits else np.zeros(len(line), np.uint64)
    key |= (rank.astype(np.uint64) << np.uint64(free)) | (hashes >> np.uint64(64 - free))
    order = np.argsort(key)
    key, hashes_in_order = key[order], hashes[order]
    if np.any((key[1:] == key[:-1]) & (hashes_in_order[1:] != hashes_in_order[:-1])):
        return np.lexsort((hashes, rank, line))
    return order


class RecentNodes:
    """Tells which nodes a task meets for the first time, in fixed memory.

    Each node has one place, which a later one may take over. A node whose
    place was taken counts as new again, which costs a repeated row and no more.
    """

    def __init__(self, bits: int = 20):
        self.held = np.zeros(1 << bits, np.int64)
        self.held[0] = 1  # node 1 belongs elsewhere, so this place is free
        self.mask = (1 << bits) - 1

    def first_met(self, nodes: np.ndarray) -> np.ndarray:
        """Whether each of ``nodes`` is new and its first occurrence there."""
        place = nodes & self.mask
        new = np.flatnonzero(self.held[place] != nodes)
        _, first = np.unique(nodes[new], return_index=True)
        out = np.zeros(len(nodes), bool)
        out[new[first]] = True
        self.held[place] = nodes
        return out


class Lines:
    """Word sets of the lines of some texts, each in the order of its words' ``ranks``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray):
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.unique(np.concatenate([offsets, breaks[np.isin(breaks, offsets[1:], invert=True)]]))
        starts = starts if len(starts) > 1 else np.zeros(1, np.int64)
        words = split_words(data, starts)
        self.text = np.searchsorted(offsets, starts[:-1], side="right") - 1
        first = np.searchsorted(starts, offsets[:-1])
        self.number = np.arange(len(starts) - 1) - first[self.text]
        order = _ranked(words.text, ranks[(words.hash & np.uint64(RARITY_BUCKETS - 1)).astype(np.int64)], words.hash)
        hashes, line = words.hash[order], words.text[order]
        kept = np.ones(len(line), bool)
        kept[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
        self.words, self.line = hashes[kept], line[kept]
        self.bounds = np.searchsorted(self.line, np.arange(len(starts)))
        self.sizes = np.diff(self.bounds)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.words), dtype=np.uint64)])
        self.node = mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)

    def wide_sketches(self, lines: np.ndarray) -> np.ndarray:
        """``_WIDE`` further 64-bit words for each of ``lines``, one after the other."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[lines])])
        words = self.words[np.repeat(self.bounds[lines] - ends[:-1], self.sizes[lines]) + np.arange(ends[-1])]
        place = (words >> np.uint64(27)) & np.uint64(64 * _WIDE - 1)
        out = np.zeros((len(lines), _WIDE), np.uint64)
        for part in range(_WIDE):
            bit = np.where(place >> np.uint64(6) == part, np.uint64(1) << (place & np.uint64(63)), np.uint64(0))
            folded = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bit)])
            out[:, part] = folded[ends[1:]] ^ folded[ends[:-1]]
        return out.ravel().view(np.int64)

    def sketches(self) -> list[np.ndarray]:
        """Two 64-bit words per line whose bits flip with every word."""
        place = (self.words >> np.uint64(20)) & np.uint64(127)
        out = []
        for half in (0, 1):
            bit = np.where(place >> np.uint64(6) == half, np.uint64(1) << (place & np.uint64(63)), np.uint64(0))
            folded = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bit)])
            out.append((folded[self.bounds[1:]] ^ folded[self.bounds[:-1]]).view(np.int64))
        return out


def _lines(column: pa.Array, ranks: np.ndarray) -> Iterator[tuple[int, Lines]]:
    data, offsets = raw_bytes(column)
    for first, last in slices(offsets):
        yield first, Lines(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], ranks)


def word_ranks(docs: DataFrame, text: str) -> np.ndarray:
    """The rank of each hash bucket by the number of words of the corpus in it, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            for _, words in word_slices(batch.column(0)):
                total += np.bincount((words.hash & np.uint64(RARITY_BUCKETS - 1)).astype(np.int64), minlength=RARITY_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(RARITY_BUCKETS, np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return np.argsort(np.argsort(out, kind="stable"))


def _prefix(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    return sizes - -(-sizes * similarity.numerator // similarity.denominator) + 1


def line_sets(docs: DataFrame, text: str, ranks: np.ndarray, similarity: Fraction, least_words: int) -> DataFrame:
    """A row for each line with enough words: document, line number, node (one
    number for its word set), size, sketch, and the prefix and any wide sketch
    where its task meets the node for the first time."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = RecentNodes()
        for batch in batches:
            for first, lines in _lines(batch.column(2), ranks):
                use = np.flatnonzero(lines.sizes >= least_words)
                node = lines.node[use]
                new = seen.first_met(node)
                length = np.where(new, _prefix(lines.sizes[use], similarity), 0)
                ends = np.concatenate([[0], np.cumsum(length)])
                take = np.repeat(lines.bounds[use] - ends[:-1], length) + np.arange(ends[-1])
                prefix = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((lines.words[take] >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                is_long = new & (lines.sizes[use] >= LONG_LINE)
                ends = np.concatenate([[0], np.cumsum(is_long * _WIDE)])
                wide = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lines.wide_sketches(use[is_long])))
                rows = pa.array(lines.text[use] + first)
                one, other = lines.sketches()
                yield pa.record_batch(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(lines.number[use], pa.int32()), pa.array(node),
                     pa.array(lines.sizes[use], pa.int32()), pa.array(one[use]), pa.array(other[use]), wide, prefix],
                    ["id", "row", "line", "node", "n", "s1", "s2", "wide", "prefix"],
                )

    return docs.select("_id", "_row", text).mapInArrow(
        build, "id long, row long, line int, node long, n int, s1 long, s2 long, wide array<long>, prefix array<int>"
    )


def _prefix_words(nodes: DataFrame) -> DataFrame:
    return nodes.select("first.id", "first.line", "node", "n", "s1", "s2", "wide", F.posexplode("prefix").alias("at", "word"))


def _dealt(groups: int):
    """An Arrow function that deals the prefix words of nodes into ``groups`` by
    hash: many words' rows in one value, as bytes that compress well."""

    def rows_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        prefix = batch.column("prefix")
        sizes = prefix.value_lengths().fill_null(0).to_numpy()
        node = np.repeat(np.arange(len(sizes)), sizes)
        rows = np.empty(len(node), _ROW)
        rows["word"] = prefix.flatten().to_numpy().view(np.uint32)
        rows["at"] = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        for c in ("id", "line", "node", "n", "s1", "s2"):
            rows[c] = batch.column(c).to_numpy().view(_ROW[c])[node]
        is_long = batch.column("n").to_numpy() >= LONG_LINE
        wide = batch.column("wide").flatten().to_numpy().reshape(-1, _WIDE)
        return rows, wide[(np.cumsum(is_long) - 1)[node[is_long[node]]]]

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        rows, wide = (np.concatenate(x) for x in zip(*parts, strict=True))
        group = rows["word"] % groups
        order = np.argsort(group, kind="stable")
        used, first = np.unique(group[order], return_index=True)
        ends = [*first[1:], len(order)]
        wide = wide[np.argsort(group[rows["n"] >= LONG_LINE], kind="stable")]
        rows = rows[order]
        long_before = np.concatenate([[0], np.cumsum(rows["n"] >= LONG_LINE)])
        plain = rows.view(np.uint8).reshape(-1, _ROW.itemsize)
        return pa.record_batch(
            [pa.array(used.astype(np.int32)), pa.array([plain[i:j].T.tobytes() for i, j in zip(first, ends, strict=True)], pa.binary()),
             pa.array([wide[long_before[i] : long_before[j]].tobytes() for i, j in zip(first, ends, strict=True)], pa.binary())],
            ["group", "rows", "wide"],
        )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append(rows_of(batch))
            if sum(len(rows) for rows, _ in held) >= _DEALT_ROWS:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return deal


def nearest_earlier(nodes: DataFrame, similarity: Fraction) -> DataFrame:
    """For each node ``b`` and prefix word, the earlier node ``a`` with that word
    that passes all filters and whose sketch is nearest, and the number of
    ``others`` that pass.

    Words are dealt into groups by hash, and the rows of a group are sorted by word
    and size, so all lines of a fitting size stand right behind each line. They are
    compared a bounded number of pairs at a time. Half a sketch rules out most
    pairs before any other filter.
    """
    ratio = float(similarity / (1 + similarity))

    def search(rows: np.ndarray, wide: np.ndarray) -> pa.RecordBatch:
        wide_at = np.cumsum(rows["n"] >= LONG_LINE) - 1
        key = (rows["word"].astype(np.int64) << 31) | rows["n"]
        order = np.argsort(key)
        key, wide_at = key[order], wide_at[order]
        ident, line, node, n, s1, s2, at = (rows[c][order] for c in ("id", "line", "node", "n", "s1", "s2", "at"))
        largest = n.astype(np.int64) * similarity.denominator // similarity.numerator
        room = np.minimum(largest - n, 64).astype(np.uint8)
        behind = np.searchsorted(key, key - n + largest, side="right") - np.arange(1, len(key) + 1)
        pairs = np.concatenate([[0], np.cumsum(behind)])
        best, nearest, passed = np.full(len(node), 1 << 30), np.zeros(len(node), np.int64), np.zeros(len(node), np.int32)
        start = 0
        while start < len(key):
            stop = max(start + 1, int(np.searchsorted(pairs, pairs[start] + _PAIRS, side="right")) - 1)
            count = behind[start:stop]
            other = np.arange(pairs[stop] - pairs[start]) + np.repeat(np.arange(start, stop) + 1 - pairs[start:stop] + pairs[start], count)
            close = np.flatnonzero(np.bitwise_count(np.repeat(s1[start:stop], count) ^ s1[other]) <= np.repeat(room[start:stop], count))
            one, other = np.searchsorted(pairs, close + pairs[start], side="right") - 1, other[close]
            start = stop
            total = n[one] + n[other]
            need = total * ratio - 1e-6
            apart = np.bitwise_count(s1[one] ^ s1[other]).astype(np.int64) + np.bitwise_count(s2[one] ^ s2[other])
            fits = (np.minimum(n[one] - at[one], n[other] - at[other]) >= need) & (apart <= total - 2 * need) & (node[one] != node[other])
            both = np.flatnonzero(fits & (n[one] >= LONG_LINE) & (n[other] >= LONG_LINE))
            if len(both):
                flipped = wide[wide_at[one[both]]] ^ wide[wide_at[other[both]]]
                apart[both] = np.maximum(apart[both], np.bitwise_count(flipped).sum(axis=1, dtype=np.int64))
                fits[both] = apart[both] <= (total - 2 * need)[both]
            one, other, apart = one[fits], other[fits], apart[fits]
            same_id, same_line = ident[one] == ident[other], line[one] == line[other]
            ordered = np.where(same_id, np.where(same_line, node[one] < node[other], line[one] < line[other]), ident[one] < ident[other])
            earlier, later = np.where(ordered, one, other), np.where(ordered, other, one)
            np.add.at(passed, later, 1)
            better = np.flatnonzero(apart < best[later])
            better = better[np.argsort(-apart[better], kind="stable")]  # the nearest is written last
            best[later[better]] = apart[better]
            nearest[later[better]] = node[earlier[better]]
        kept = np.flatnonzero(passed)
        return pa.record_batch([pa.array(nearest[kept]), pa.array(node[kept]), pa.array(passed[kept] - 1)], ["a", "b", "others"])

    def joined(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        plain = np.concatenate([rows.reshape(_ROW.itemsize, -1) for rows, _ in held], axis=1)
        return search(np.ascontiguousarray(plain.T).view(_ROW).ravel(), np.concatenate([wide for _, wide in held]).reshape(-1, _WIDE))

    def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        for batch in batches:
            for group, rows, wide in zip(*batch.columns, strict=True):
                if held and group != now:
                    yield joined(held)
                    held = []
                now = group
                held.append((np.frombuffer(rows.as_buffer(), np.uint8), np.frombuffer(wide.as_buffer(), np.uint64)))
        if held:
            yield joined(held)

    groups = max(LEAST_GROUPS, nodes.count() // _GROUP_NODES)
    dealt = nodes.select("first.id", "first.line", "node", "n", "s1", "s2", "wide", "prefix")
    dealt = dealt.mapInArrow(_dealt(groups), "group int, rows binary, wide binary")
    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(by_group, "a long, b long, others int")


def all_earlier(nodes: DataFrame, open_nodes: DataFrame, similarity: Fraction, folder: str) -> DataFrame:
    """Every earlier node ``a`` that passes the filters, for each node ``b`` of ``open_nodes``.

    The words of open nodes are stored first. Of all other nodes, only prefix words
    that an open node of a fitting size has too are looked at again.
    """
    open_words = saved(_prefix_words(nodes.join(open_nodes, nodes["node"] == open_nodes["open"], "left_semi")), "open-line-words", folder)
    sizes = F.sequence(F.ceil(F.col("n") * similarity.numerator / similarity.denominator), F.floor(F.col("n") * similarity.denominator / similarity.numerator))
    wanted = open_words.select("word", F.explode(sizes).alias("size")).select((F.col("word").cast("long") * _SIZES + F.col("size")).alias("place"))
    shared = nodes.sparkSession.sparkContext.broadcast(member_filter(wanted, "place"))

    def with_open_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column(7)
            word = prefix.flatten().to_numpy()
            sizes = prefix.value_lengths().fill_null(0).to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            n = batch.column(3).to_numpy()[row]
            kept = np.flatnonzero(may_hold(shared.value, word.astype(np.int64) * _SIZES + n))
            at = (np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[kept]
            rows = [batch.column(c).take(pa.array(row[kept])) for c in range(7)]
            yield pa.record_batch([*rows, pa.array(at.astype(np.int32)), pa.array(word[kept])], ["id", "line", "node", "n", "s1", "s2", "wide", "at", "word"])

    words = nodes.select("first.id", "first.line", "node", "n", "s1", "s2", "wide", "prefix").mapInArrow(
        with_open_words, "id long, line int, node long, n int, s1 long, s2 long, wide array<long>, at int, word int"
    )
    a, b = words.alias("a"), open_words.alias("b")
    total = F.col("a.n") + F.col("b.n")
    need = total * float(similarity / (1 + similarity)) - 1e-6
    rest = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    apart = F.bit_count(F.col("a.s1").bitwiseXOR(F.col("b.s1"))) + F.bit_count(F.col("a.s2").bitwiseXOR(F.col("b.s2")))
    flipped = F.zip_with("a.wide", "b.wide", lambda x, y: F.coalesce(F.bit_count(x.bitwiseXOR(y)), F.lit(0)))
    apart = F.greatest(apart, F.aggregate(flipped, F.lit(0), lambda so_far, bits: so_far + bits))
    fits = (F.least("a.n", "b.n") >= need) & (rest >= need) & (apart <= total - 2 * need)
    order = [F.struct(*[F.col(f"{side}.{c}") for c in ("id", "line", "node")]) for side in "ab"]
    pairs = a.join(b, (F.col("a.word") == F.col("b.word")) & (order[0] < order[1]) & fits)
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def verified_lines(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, text: str, similarity: Fraction, folder: str) -> DataFrame:
    """Those ``pairs`` whose exact word sets are similar enough. The sets are
    built again from the documents where the lines concerned stand first."""
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "wanted-lines", folder)
    spark, owners = docs.sparkSession.sparkContext, nodes.join(wanted, "node", "left_semi").select("first.row", "node")
    rows, bitmap = (spark.broadcast(x) for x in member_filters(owners, "row", "node"))
    unranked = np.arange(RARITY_BUCKETS)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = RecentNodes()
        for batch in batches:
            chosen = np.flatnonzero(may_hold(rows.value, batch.column(0).to_numpy()))
            for _, lines in _lines(batch.column(1).take(pa.array(chosen)), unranked):
                at = np.flatnonzero(may_hold(bitmap.value, lines.node) & (lines.sizes > 0))
                at = at[seen.first_met(lines.node[at])]
                node = lines.node[at]
                sets = [np.sort(lines.words[lines.bounds[i] : lines.bounds[i + 1]]).tobytes() for i in at]
                yield pa.record_batch([pa.array(node), pa.array(sets, pa.binary())], ["node", "words"])

    sets = docs.select("_row", text).mapInArrow(rebuild, "node long, words binary").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    sets = saved(sets, "line-words", folder)
    rows.destroy()
    bitmap.destroy()
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("words").alias("one")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("words").alias("other")), "b").select("a", "b", "one", "other")
    return both.mapInArrow(similar_sets(similarity), "a long, b long")


def similar_sets(similarity: Fraction):
    """An Arrow function that keeps the pairs (columns 0, 1) whose sorted sets of
    64-bit hashes (columns 2, 3) have at least the given Jaccard similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i in range(batch.num_rows):
                one, other = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint64) for c in (2, 3))
                total = len(one) + len(other)
                shared = total - len(np.union1d(one, other))
                if similarity.denominator * shared >= similarity.numerator * (total - shared):
                    kept.append(i)
            yield batch.select([0, 1]).take(pa.array(kept, pa.int64()))

    return compare


def _without(text: Column, removed: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(removed, i))
    return F.when(removed.isNull(), text).otherwise(F.array_join(lines, "\n"))


def _repeated(lines: DataFrame, source: DataFrame, text: str, similarity: Fraction, folder: str) -> DataFrame:
    """The numbers of the lines to remove, for each row that has any."""
    nodes = lines.groupBy("node").agg(
        F.min(F.struct("id", "line", "row")).alias("first"), F.max("n").alias("n"), F.max("s1").alias("s1"), F.max("s2").alias("s2"),
        F.max("wide").alias("wide"), F.max("prefix").alias("prefix"),
    )
    nodes = saved(nodes, "nodes", folder)
    near = saved(nearest_earlier(nodes, similarity), "nearest", folder)
    later = verified_lines(near.select("a", "b").distinct(), source, nodes, text, similarity, folder).select("b").distinct()
    later = saved(later, "later", folder)
    left = near.where("others > 0").select("b").distinct().join(later, "b", "left_anti").withColumnRenamed("b", "open")
    left = saved(left, "open", folder)
    if not left.isEmpty():
        more = saved(all_earlier(nodes, left, similarity, folder), "pairs", folder)
        later = later.unionByName(verified_lines(more, source, nodes, text, similarity, folder).select("b").distinct())
    first, later = nodes.select("node", "first"), later.withColumnRenamed("b", "node")
    fate = first.join(later.withColumn("later", F.lit(True)), "node", "left")
    gone = lines.select("node", "id", "row", "line").join(fate, "node")
    gone = gone.where(F.col("later").isNotNull() | (F.struct("id", "line", "row") != F.col("first")))
    return gone.groupBy(F.col("row").alias("_gone")).agg(F.collect_set("line").alias("_lines"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: Fraction = SIMILARITY,
                        least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the lines that resemble an earlier line of the corpus, and
    with ``removed_lines``, their number.

    Lines resemble each other if the Jaccard similarity of their word sets is at
    least ``similarity``; an earlier line counts even if it is removed itself.
    Every document stays, if need be with an empty text. Null and empty texts
    stay as they are. Rows that repeat both key and text are one document and
    keep the same lines. Other columns pass through; if one is named
    ``removed_lines``, the number is ``removed_lines_``.
    """
    placed = docs.withColumn("_row", F.xxhash64(key, text))
    source = placed.select(F.col(key).cast("long").alias("_id"), "_row", text)
    with work_folder(docs.sparkSession, "line-dedup") as folder:
        lines = saved(line_sets(source, text, word_ranks(docs, text), similarity, least_words), "lines", folder)
        gone = saved(_repeated(lines, source, text, similarity, folder), "repeated-lines")
    joined = placed.join(gone, F.col("_row") == F.col("_gone"), "left")
    joined = joined.withColumn(text, _without(F.col(text), F.col("_lines")))
    return joined.withColumn(free_name(docs, "removed_lines"), F.coalesce(F.size("_lines"), F.lit(0))).drop("_row", "_gone", "_lines")


def deduplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that resemble an earlier one, however short."""
    return drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"), least_words=1)
