"""Token ids of a corpus in compressed bit or byte planes.

Ids are cut into blocks of a fixed size. A block's ids are transposed, so that
equal positions of all ids (one byte or one bit of each) stand together in a
plane, and each plane is compressed with zstandard: the upper planes of small
ids are nearly constant and take next to no room.

A stored corpus is a folder of two Parquet tables. ``chunks`` holds the planes;
a chunk is a run of whole documents in ascending id order, so any chunk can be
read alone. ``index`` says which ids and documents each chunk holds and where
it begins in the whole corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimkit.llm.text_arrays import SLICE_BYTES, raw_bytes, slices, span_hashes
from dimkit.sources.store import fresh_location

BLOCK_IDS = 1 << 16
#: Whole documents are gathered into a chunk until it holds so many ids.
CHUNK_IDS = 1 << 19
#: Distinct words whose ids a task remembers (some 50 bytes each).
REMEMBERED = 2_000_000
_CHUNK = "part int, chunk int, start long, n_ids long, docs array<long>, sizes array<long>, planes array<binary>"
_BLANKS = np.zeros(256, bool)
_BLANKS[[9, 10, 13, 32]] = True
_SOLID = np.zeros(256, bool)
_SOLID[33:127] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True


def to_planes(ids: np.ndarray, plane_bits: int = 8, block: int = BLOCK_IDS) -> list[bytes]:
    """Compressed planes of 32-bit ``ids``, block after block, each from the lowest plane up."""
    pack, out = zstandard.ZstdCompressor(level=3), []
    for at in range(0, len(ids), block):
        rows = ids[at : at + block].astype("<u4").view(np.uint8).reshape(-1, 4)
        if plane_bits == 1:
            planes = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1)
        else:
            planes = rows.T
        out += [pack.compress(p.tobytes()) for p in planes]
    return out


def from_planes(planes: list[bytes], count: int, block: int = BLOCK_IDS) -> np.ndarray:
    """The ``count`` ids that ``to_planes`` turned into ``planes``."""
    unpack, blocks = zstandard.ZstdDecompressor(), -(-count // block)
    per_block, out = len(planes) // max(blocks, 1), np.zeros(count, np.uint32)
    for number in range(blocks):
        n = min(block, count - number * block)
        rows = np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes[number * per_block :][:per_block]])
        if per_block == 32:
            rows = np.packbits(np.unpackbits(rows, axis=1, count=n).T, axis=1, bitorder="little").T
        out[number * block :][:n] = np.ascontiguousarray(rows.T).view("<u4")[:, 0]
    return out


class Encoder:
    """A tokenizer that encodes each distinct word once and remembers its ids.

    Byte-level tokenizers split texts into words before they look for tokens,
    and those splits include every end of a letter run and every blank after
    something else. A text's ids are therefore those of the pieces between
    such places. Other tokenizers get whole texts.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        known = json.loads(spec)
        before, added = known.get("pre_tokenizer") or {}, known.get("added_tokens") or []
        self.added = [t["content"].encode() for t in added]
        self.by_word = (
            known.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not before.get("add_prefix_space") and not any(t["lstrip"] or t["rstrip"] for t in added)
        )
        self._forget()

    def _forget(self) -> None:
        self.known, self.place, self.size, self.ids = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.uint32))

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces begin that are encoded alone."""
        begins = np.zeros(len(data) + 1, bool)
        if self.by_word:
            letter, follows = _LETTERS[data], data[:-1] == 0xC3
            letter[1:] |= follows & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
            begins[1:-1] = (letter[:-1] & ~_LETTERS[data[1:]] & (data[1:] < 128)) | (_BLANKS[data[1:]] & _SOLID[data[:-1]])
            whole = data.tobytes()
            for token in self.added:  # stand as one piece where a text spells them out
                at = whole.find(token)
                while at >= 0:
                    begins[at + 1 : at + len(token)] = False
                    at = whole.find(token, at + 1)
        begins[offsets[:-1]] = True
        return np.flatnonzero(begins[:-1])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of each text's ids."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        start = self._starts(data, offsets)
        end = np.append(start[1:], len(data))
        words, first, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) + len(words) > REMEMBERED or not self.by_word:
            self._forget()
        at = np.searchsorted(self.known, words)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != words) if len(self.known) else np.arange(len(words))
        if len(new):
            whole = data.tobytes()
            texts = [whole[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.known = np.insert(self.known, at[new], words[new])
            self.place = np.insert(self.place, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.size = np.insert(self.size, at[new], sizes)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
            at = np.searchsorted(self.known, words)
        each, place = self.size[at][which], self.place[at][which]
        before = np.concatenate([[0], np.cumsum(each)])
        take = np.repeat(place - before[:-1], each) + np.arange(before[-1])
        return self.ids[take], np.diff(before[np.searchsorted(start, offsets)])


def _chunks(spec, end_id: int, plane_bits: int, chunk_ids: int):
    """An Arrow function from ordered documents (part, id, text) to chunk rows."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        encoder, start, number = Encoder(spec.value), 0, 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def chunk(part: int) -> pa.RecordBatch:
            nonlocal start, number, held
            docs, sizes = pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held])
            ids = np.concatenate([h[2] for h in held])
            row = [[part], [number], [start], [len(ids)], [docs.to_pylist()], [sizes], [to_planes(ids, plane_bits)]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            start, number, held = start + len(ids), number + 1, []
            return pa.record_batch([pa.array(x, t) for x, t in zip(row, types, strict=True)], [c.split()[0] for c in _CHUNK.split(", ")])

        part = 0
        for batch in batches:
            data, offsets = raw_bytes(batch.column(2))
            for first, last in slices(offsets, min(SLICE_BYTES, 2 * chunk_ids)):
                part = batch.column(0)[first].as_py()
                ids, sizes = encoder.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                ids = np.insert(ids, np.cumsum(sizes), np.uint32(end_id))
                held.append((batch.column(1).slice(first, last - first), sizes + 1, ids))
                if sum(len(h[2]) for h in held) >= chunk_ids:
                    yield chunk(part)
        if held:
            yield chunk(part)

    return build


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text",
                    plane_bits: int = 8, chunk_ids: int = CHUNK_IDS) -> None:
    """Store the token ids of all texts below the new folder ``path``, in ascending ``key`` order.

    ``tokenizer`` is the file of a tokenizer of the ``tokenizers`` library,
    readable where this function is called. No special tokens are added but
    ``end_id`` after each document. ``plane_bits`` is 8 for byte planes or 1 for
    bit planes; chunks hold at least ``chunk_ids`` ids where a task has so many. Null and empty texts have their end id alone, documents with a
    null key come first, repeated rows are stored as often as they occur, and an
    empty table gives empty files. Other columns are not stored.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    ordered = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    ordered = ordered.repartitionByRange("_id").sortWithinPartitions("_id", "_text").select(F.spark_partition_id().alias("part"), "_id", "_text")
    chunks = ordered.mapInArrow(_chunks(spec, end_id, plane_bits, chunk_ids), _CHUNK)
    chunks.write.option("compression", "none").parquet(f"{path}/chunks")
    stored = spark.read.schema(_CHUNK).parquet(f"{path}/chunks")
    totals = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()  # one row per task
    ends = np.cumsum([r["n"] for r in totals], dtype=np.int64).tolist()
    begins = spark.createDataFrame([(r["part"], e - r["n"]) for r, e in zip(totals, ends, strict=True)], "part int, _begin long")
    index = stored.select("part", "chunk", "start", "n_ids", F.size("docs").alias("n_docs"), F.col("docs")[0].alias("first_doc"),
                          F.element_at("docs", -1).alias("last_doc"))
    index = index.join(F.broadcast(begins), "part").withColumn("start", F.col("start") + F.col("_begin")).drop("_begin")
    index.write.parquet(f"{path}/index")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (32-bit little-endian numbers) of each stored document."""
    index = spark.read.parquet(f"{path}/index")
    begins = index.groupBy("part").agg(F.min("start").alias("_begin"))  # one row per task that wrote
    chunks = spark.read.schema(_CHUNK).parquet(f"{path}/chunks").join(F.broadcast(begins), "part")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, count, docs, sizes, planes = (batch.column(c)[row] for c in range(5))
                ids, sizes = from_planes(planes.as_py(), count.as_py()), sizes.values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes)])
                binary = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids.tobytes())])
                for first, last in slices(ends * 4):
                    yield pa.record_batch([docs.values.slice(first, last - first), pa.array(start.as_py() + ends[first:last]),
                                           binary.slice(first, last - first).cast(pa.binary())], ["doc_id", "start", "ids"])

    columns = [(F.col("start") + F.col("_begin")).alias("start"), "n_ids", "docs", "sizes", "planes"]
    return chunks.select(*columns).mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_id_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from their stored form."""
    path = fresh_location(spark, "token-ids")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    write_token_ids(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = read_token_ids(spark, path)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
