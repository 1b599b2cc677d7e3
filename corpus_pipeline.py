"""Cleans a text corpus in stages and mixes its sources.

Each stage takes the documents that the one before it kept and returns a table
with the same columns. Stages are written out and read back in between, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.components import saved
from dimkit.llm.decontamination import find_items
from dimkit.llm.line_dedup import drop_repeated_lines
from dimkit.llm.mixing import mix_sources
from dimkit.llm.names import free_name
from dimkit.llm.near_duplicates import drop_near_duplicates
from dimkit.llm.toxicity import toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below one half for toxicity."""
    scored = toxicity_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col(free_name(docs, "score")) < 0.5).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that resemble an earlier one, however short."""
    cleaned = drop_repeated_lines(docs, least_words=1)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Texts without words, such as copies that lost all their lines, are one
    group: only the one with the smallest id stays.
    """
    blank = ~F.coalesce("text", F.lit("")).rlike(r"[^\t-\r ]")
    first = docs.where(blank).agg(F.min("doc_id")).first()[0]
    return drop_near_duplicates(docs).where(~blank | F.col("doc_id").eqNullSafe(F.lit(first)))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = free_name(docs, "leaks")
    found = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), out=leaks)
    return found.where(F.size(leaks) == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents, repeated or thinned so that all sources weigh the same."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
