"""Groups of near-duplicate documents by an exact n-gram Jaccard join.

A document is the set of its word shingles. Each set is folded into a parity
sketch: the hash range is cut into blocks, and a shingle flips one bit of its
block. A block has so many bits that it is known by their XOR-hash alone, so
different blocks hardly ever look alike. A shingle in only one of two sets changes at most one
block, so the number of differing blocks never exceeds the symmetric
difference. Sets of Jaccard similarity ``t`` differ in at most
``(1 - t) / (1 + t)`` of their joint size; with more blocks than that, two
similar sets agree in at least one whole block (the pigeonhole principle).
Joining on blocks therefore misses no similar pair. Blocks without shingles
say nothing and are left out wherever enough others remain to keep the
principle. The number of blocks is fixed per band of set sizes, and every set
also uses the layout of the band below its own, because similar sets lie in
the same or in adjacent bands.

Equal sets are one node from the start. Within a shared block, nodes are
compared with the block's first node and with their predecessor, not in all
pairs; only blocks that then still span several groups have their remaining
pairs compared, after a longer sketch has ruled out most of them. Every link
is verified on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dimkit.llm.components import connected_components, saved
from dimkit.llm.line_dedup import similar_sets
from dimkit.llm.members import may_hold, member_filter
from dimkit.llm.text_arrays import mix, shingles, word_slices

#: 64-bit words of the sketches of small sets; larger sets have about a bit for each shingle.
SKETCH_WORDS = 16


class Layouts:
    """Bands of set sizes and the number of sketch blocks in each."""

    def __init__(self, similarity: Fraction):
        self.similarity = similarity
        self.starts = [1]

    def band(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(int(self.starts[-1] / self.similarity) + 1)
        return int(np.searchsorted(self.starts, size, side="right")) - 1

    def most_apart(self, band: int) -> int:
        """The largest symmetric difference of two similar sets that share the band's layout."""
        largest = self.starts[band + 1] - 1
        return int(largest * (1 - self.similarity) / self.similarity)

    def keys(self, unique: np.ndarray) -> np.ndarray:
        """Join keys of a set (sorted hashes): the filled blocks of its two layouts.

        If no more blocks are filled than may differ, the empty ones count too:
        then two such sets still agree in a block that both of them name.
        """
        band = self.band(len(unique))
        folded = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(unique))])
        found = []
        for layout in (band, band - 1):
            apart = self.most_apart(layout) if layout >= 0 else 0
            if apart:
                blocks = apart + 1 + -(-apart // 8)
                edges = np.arange(1, blocks, dtype=np.uint64) * np.uint64((1 << 64) // blocks)
                at = np.concatenate([[0], np.searchsorted(unique, edges), [len(unique)]])
                place = np.arange(blocks, dtype=np.uint64) + np.uint64(layout << 40)
                keys = mix((folded[at[1:]] ^ folded[at[:-1]]) + mix(place))
                filled = at[1:] > at[:-1]
                found.append(keys[filled] if filled.sum() > apart else keys)
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, words in word_slices(column):
        hashes, bounds = shingles(words, size)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])


def _node(unique: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(unique).sum(dtype=np.uint64) + np.uint64(len(unique))], np.uint64)).view(np.int64)[0])


def _sketch(unique: np.ndarray) -> np.ndarray:
    """Parity of the shingles at each place; a sketch of half the size is the XOR of its halves."""
    places = 64 * max(SKETCH_WORDS, 1 << max(0, len(unique) // 64 - 1).bit_length())
    bits = np.bincount((unique >> np.uint64(6)).astype(np.int64) & (places - 1), minlength=places) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def document_sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per row of ``docs``: its key, set size, node and sketch. Copies met again
    in the same task carry no sketch a second time."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            counts, nodes, sketches = [], [], []
            for unique in _sets(batch.column(1), size):
                counts.append(len(unique))
                nodes.append(_node(unique) if len(unique) else None)
                sketches.append(_sketch(unique) if len(unique) and nodes[-1] not in seen else None)
                seen.add(nodes[-1])
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
                                  ["id", "n", "node", "sketch"])

    return docs.select(F.col(key).cast("long").alias("id"), text).mapInArrow(build, "id long, n long, node long, sketch array<long>")


def sketch_blocks(docs: DataFrame, text: str, size: int, similarity: Fraction) -> DataFrame:
    """Each node with the join keys of its sketch blocks. They take more room
    than all else here, so they go straight to the shuffle and are never stored."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layouts, seen = Layouts(similarity), set()
        for batch in batches:
            nodes, keys = [], []
            for unique in _sets(batch.column(0), size):
                node = _node(unique) if len(unique) else None
                if node is not None and node not in seen:
                    seen.add(node)
                    keys.append(layouts.keys(unique).view(np.int64))
                    nodes.append(np.full(len(keys[-1]), node))
            if nodes:
                yield pa.record_batch([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(keys))], ["node", "key"])

    return docs.select(text).mapInArrow(build, "node long, key long")


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, key: str, text: str, size: int, similarity: Fraction) -> DataFrame:
    """Those of the node ``pairs`` whose exact sets are similar enough.

    The sets are built again from one document of each node concerned.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    owners = nodes.join(wanted, "node", "left_semi")
    bitmap = docs.sparkSession.sparkContext.broadcast(member_filter(owners, "owner"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy()
            texts = batch.column(1).take(pa.array(np.flatnonzero(may_hold(bitmap.value, ids))))
            sets = [s for s in _sets(texts, size) if len(s)]
            yield pa.record_batch([pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "members"])

    members = docs.select(F.col(key).cast("long"), text).mapInArrow(rebuild, "node long, members binary")
    members = saved(members.join(wanted, "node", "left_semi").dropDuplicates(["node"]), "sets")
    bitmap.destroy()
    both = pairs.join(members.select(F.col("node").alias("a"), F.col("members").alias("one")), "a")
    both = both.join(members.select(F.col("node").alias("b"), F.col("members").alias("other")), "b")
    return both.select("a", "b", "one", "other").mapInArrow(similar_sets(similarity), "a long, b long")


def _difference(one: Column, other: Column) -> Column:
    """Differing bits of two sketches: at most the symmetric difference of the sets.

    Sets of close sizes have sketches of equal size or one of twice the other's.
    """

    def folded(x: Column, y: Column) -> Column:
        halves = F.slice(x, F.lit(1), F.size(y)), F.slice(x, F.size(y) + 1, F.size(y))
        return F.when(F.size(x) > F.size(y), F.zip_with(*halves, lambda a, b: a.bitwiseXOR(b))).otherwise(x)

    bits = F.zip_with(folded(one, other), folded(other, one), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0)))


def _may_link(one: str, other: str, similarity: Fraction) -> Column:
    """Whether the sizes and sketches of two nodes leave room for a link."""
    most = (F.col(f"{one}.n") + F.col(f"{other}.n")) * float((1 - similarity) / (1 + similarity)) + 1e-6
    apart = _difference(F.col(f"{one}.sketch"), F.col(f"{other}.sketch"))
    return (F.abs(F.col(f"{one}.n") - F.col(f"{other}.n")) <= most) & (apart <= most)


def near_duplicate_groups(docs: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5), key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """For each row of ``docs``: ``id``, the size ``n`` of its shingle set and
    ``component``, the smallest id reachable over links.

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``similarity``. A text with fewer words is one
    shingle; a null or empty text has none and links with nothing. Repeated
    rows each get a result row. Keys must be whole numbers, and ``similarity``
    above one half.
    """
    sets = saved(document_sets(docs, key, text, size), "document-sets")
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("id").alias("owner"), F.max("n").alias("n"), F.max("sketch").alias("sketch"))
    nodes = saved(nodes, "nodes")
    placed = sketch_blocks(docs, text, size, similarity)
    by_key = Window.partitionBy("key").orderBy("node")
    seen = placed.withColumn("before", F.lag("node").over(by_key)).withColumn("first", F.min("node").over(by_key))
    shared = saved(seen.where("before <> node"), "shared-blocks")
    pairs = shared.select(F.explode(F.array("first", "before")).alias("a"), F.col("node").alias("b"))
    pairs = saved(pairs.distinct(), "pairs")
    likely = pairs.join(nodes.alias("l"), F.col("a") == F.col("l.node")).join(nodes.alias("r"), F.col("b") == F.col("r.node"))
    likely = saved(likely.where(_may_link("l", "r", similarity)).select("a", "b"), "likely-pairs")
    links = saved(_verified(likely, docs, nodes, key, text, size, similarity), "verified")
    groups = connected_components(links)

    members = shared.select("key", "node").unionByName(shared.select("key", F.col("first").alias("node")).distinct()).distinct()
    grouped = saved(members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped-blocks")
    split = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("c"))
    open_blocks = split.where("low <> high and c > 3").select("key")
    left = saved(grouped.join(open_blocks, "key", "left_semi").join(nodes.select("node", "n", "sketch"), "node"), "open-blocks")
    one, other = left.alias("l"), left.alias("r")
    near = (F.col("l.key") == F.col("r.key")) & (F.col("l.node") < F.col("r.node")) & (F.col("l.component") != F.col("r.component"))
    more = one.join(other, near & _may_link("l", "r", similarity)).select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()
    more = saved(more.join(pairs, ["a", "b"], "left_anti"), "pairs")
    if not more.isEmpty():
        links = links.unionByName(_verified(more, docs, nodes, key, text, size, similarity))
        groups = connected_components(links)

    found = sets.select("id", "n", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = found.where("component is not null").groupBy(F.col("component").alias("c")).agg(F.min("id").alias("lowest"))
    return found.join(lowest, F.col("component") == F.col("c"), "left").select("id", "n", F.coalesce("lowest", "id").alias("component"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of 3-word shingles and its group at similarity 0.9."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    groups = near_duplicate_groups(docs, size=3, similarity=Fraction(9, 10))
    return groups.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5), key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest key.

    Documents that resemble no other stay, those without words included. Rows
    that repeat both key and text are one document.
    """
    groups = saved(near_duplicate_groups(docs, size, similarity, key, text), "groups")
    gone = groups.where("id <> component").select(F.col("id").alias("_gone")).distinct()
    kept = docs.join(gone, F.col(key) == F.col("_gone"), "left_anti")
    repeated = groups.where("id is not null").groupBy("id").count().where("count > 1").select(F.col("id").alias("_again"))
    if repeated.isEmpty():
        return kept
    again = F.col(key) == F.col("_again")
    return kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates([key, text]))
