"""Toxicity scores from a factorization machine over hashed terms.

Pairwise weights let the model tell an insult aimed at a group from the same
words apart, which a purely additive model cannot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm import factorization as fm
from dimkit.llm.names import free_name
from dimkit.llm.text_arrays import span_hashes, word_slices

#: Bytes of a word's beginning that form a second term, shared by inflected forms.
STEM_BYTES = 5
INPUTS = ["text"]


def toxicity_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and word beginnings of each whole text, hashed."""
    parts, ends = [], [np.zeros(1, np.int64)]
    keep = np.uint64((1 << fm.FEATURE_BITS) - 1)
    for _, words in word_slices(batch.column("text")):
        stems = span_hashes(words.data, words.start, np.minimum(words.end, words.start + STEM_BYTES), fold=True)
        number = np.concatenate([words.hash & keep, (stems >> np.uint64(20)) & keep])
        index, value, bounds = fm.distinct_features(number, np.concatenate([words.text, words.text]), len(words.offsets) - 1)
        parts.append((index, value))
        ends.append(bounds[1:] + ends[-1][-1])
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(1, np.int64)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), np.concatenate(ends)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out`` and ``score``, the probability that a text is toxic.

    Only documents outside the held-out fifth teach the model. Null and empty
    texts have no terms and get the model's base rate. Repeated rows get equal
    scores. Other columns pass through; where one has the name of a result, the
    result's name ends in an underscore.
    """
    known = docs.where(~fm.held_out())
    model = fm.learn(known, labels.where(~fm.held_out()), "toxic", toxicity_features, INPUTS)
    return fm.score(docs.withColumn(free_name(docs, "held_out"), fm.held_out()), model, toxicity_features, INPUTS, out=free_name(docs, "score"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and verdict (score of at least one half) of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    scored = toxicity_scores(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
