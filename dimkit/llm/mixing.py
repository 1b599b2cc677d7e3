"""Mixing sources to target weights by Poisson replication.

Each document is repeated a number of times drawn from a Poisson distribution
whose mean is the repetition rate its source needs to reach its target share.
The draw inverts the distribution at a uniform number hashed from the document
and a seed, so it needs no coordination between tasks and gives the same mix
on every run and after a lost executor. A source above its target is thinned,
one below is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A higher mean is drawn as a sum of Poisson numbers of at most this mean each,
#: which keeps the table of probabilities short.
LARGEST_MEAN = 500
#: Up to so many sources, their rates (a few hundred bytes each) are broadcast.
BROADCAST_SOURCES = 10_000


def poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... as far as they differ from one."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add)["sums"])


def uniform(*columns: str | Column, seed: int = 0) -> Column:
    """A number in [0, 1) that the columns' values and the seed determine."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) * F.lit(2.0**-53)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", key: str = "doc_id",
                seed: int = 17, size: float = 1.0) -> DataFrame:
    """Repeat or drop rows of ``docs`` so that each source reaches its target
    share, and shuffle the result.

    ``weights`` holds ``source`` and ``weight`` (any positive scale); without it
    all sources weigh the same. Sources it does not name, or names with a null
    or non-positive weight, are left out. The result is expected to hold ``size``
    times the rows of ``docs``. Null sources form a source of their own, rows
    that are exact repeats get equal counts, and an empty table stays empty.
    All columns pass through.
    """
    rows = docs.groupBy(F.col(source).alias("_source")).agg(F.count(F.lit(1)).alias("_rows"))
    if weights is None:
        rows = rows.withColumn("_weight", F.lit(1.0))
    else:
        given = weights.groupBy(F.col("source").alias("_given")).agg(F.sum("weight").cast("double").alias("_weight"))
        rows = rows.join(given, F.col("_source").eqNullSafe(F.col("_given"))).where("_weight > 0").drop("_given")
    total = docs.select(source).count()
    whole, sources = rows.agg(F.sum("_weight"), F.count(F.lit(1))).first()
    mean = F.lit(size * total) * F.col("_weight") / F.lit(whole or 1.0) / F.col("_rows")
    parts = F.greatest(F.ceil(mean / LARGEST_MEAN).cast("int"), F.lit(1))
    steps = rows.select("_source", parts.alias("_parts"), poisson_steps(mean / parts).alias("_steps"))
    steps = F.broadcast(steps) if sources <= BROADCAST_SOURCES else steps
    drawn = docs.join(steps, F.col(source).eqNullSafe(F.col("_source")))
    first = F.size(F.filter("_steps", lambda p: p <= uniform(F.col(key), F.col("text"), seed=seed)))

    def drawn_part(total: Column, part: Column) -> Column:
        return total + F.size(F.filter("_steps", lambda p: p <= uniform(F.col(key), F.col("text"), part, seed=seed)))

    copies = F.when(F.col("_parts") == 1, first).otherwise(F.aggregate(F.sequence(F.lit(2), F.col("_parts")), first, drawn_part))
    counted = drawn.withColumn("_copies", copies).where("_copies > 0")
    repeated = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    placed = repeated.withColumn("_place", F.xxhash64(key, "text", "_copy", F.lit(seed + 1)))
    return placed.repartition("_place").sortWithinPartitions("_place").select(*docs.columns)


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, repeated so that every source has an equal share, in random order."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
