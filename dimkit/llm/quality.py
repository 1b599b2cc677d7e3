"""Quality scores from a factorization machine over words, structure and metadata.

Features are hashed words, binned statistics of the text's structure (symbols,
capitals, repetition, word and line lengths) and binned metadata columns.
Pairwise weights let, say, heavy repetition count differently in short lists
and in prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm import factorization as fm
from dimkit.llm.names import free_name
from dimkit.llm.text_arrays import mix, word_slices

INPUTS = ["text", "n_chars"]
BINS = 20
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"!#$%&*+/<=>@[]^_`{|}~\\")] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def structure_statistics(words) -> np.ndarray:
    """Per text, numbers from 0 to 1 that describe its form (0 for empty texts)."""
    texts = len(words.offsets) - 1
    size = np.maximum(np.diff(words.offsets), 1)
    count = np.maximum(np.diff(words.bounds), 1)
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    order = np.lexsort((words.hash, words.text))
    first = np.ones(len(order), bool)
    first[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (words.text[order][1:] != words.text[order][:-1])
    distinct = np.bincount(words.text[order][first], minlength=texts)
    ends_odd = _SYMBOLS[words.data[words.end - 1]] if len(words.end) else np.zeros(0, bool)
    lines = _per_text(words.data == 10, words.offsets) + 1
    return np.column_stack([
        _per_text(_SYMBOLS[words.data], words.offsets) / size,
        _per_text(_CAPITALS[words.data], words.offsets) / size,
        _per_text(ends_odd, words.bounds) / count,
        _per_text(same, words.bounds) / count,
        distinct / count,
        np.minimum(_per_text(words.end - words.start, words.bounds) / count / 20, 1),
        np.minimum(np.log2(count / lines + 1) / 16, 1),
    ])


def quality_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of each whole text, its structure bins and its metadata bins."""
    keep = (1 << fm.FEATURE_BITS) - 1
    metadata = [np.log2(np.nan_to_num(batch.column(c).to_pandas().to_numpy(float), nan=0.0).clip(0) + 1) / 32
                for c in batch.schema.names if c not in ("text", "_label")]
    indices, values, ends = [], [], [np.zeros(1, np.int64)]
    for first, words in word_slices(batch.column("text")):
        texts = len(words.offsets) - 1
        index, value, bounds = fm.distinct_features(words.hash & np.uint64(keep), words.text, texts)
        numbers = np.column_stack([structure_statistics(words), *[m[first : first + texts] for m in metadata]])
        bins = np.minimum((np.sqrt(numbers.clip(0, 1)) * BINS).astype(np.int64), BINS)
        bins = (mix(bins + np.arange(bins.shape[1]) * 1000 + 77) & np.uint64(keep)).astype(np.int64)
        width = bins.shape[1]
        indices.append(np.insert(index, np.repeat(bounds[1:], width), bins.ravel()))
        values.append(np.insert(value, np.repeat(bounds[1:], width), 0.5))
        ends.append(bounds[1:] + width * np.arange(1, texts + 1) + ends[-1][-1])
    if not indices:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(1, np.int64)
    return np.concatenate(indices), np.concatenate(values), np.concatenate(ends)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out`` and ``score``, the probability of good quality.

    ``docs`` needs ``doc_id``, ``text`` and the metadata column ``n_chars``.
    Only documents outside the held-out fifth teach the model. Null texts score
    as empty ones; null metadata counts as zero. Other columns pass through; where
    one has the name of a result, the result's name ends in an underscore.
    """
    known = docs.where(~fm.held_out())
    model = fm.learn(known, labels.where(~fm.held_out()), "quality", quality_features, INPUTS)
    return fm.score(docs.withColumn(free_name(docs, "held_out"), fm.held_out()), model, quality_features, INPUTS, out=free_name(docs, "score"))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and verdict (kept at a score of at least 0.3) of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    scored = quality_scores(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
