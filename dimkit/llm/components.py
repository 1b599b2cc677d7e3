"""Connected components of very large sparse graphs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.sources.store import fresh_location


def saved(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """``df`` written to the cluster's shared work folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what led to them. With ``folder``, the table is written below that one.
    """
    path = f"{folder}/{label}-{uuid.uuid4().hex[:12]}" if folder else fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder for tables that are needed only within the ``with`` block, removed after it."""
    folder = fresh_location(spark, label)
    yield folder
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``edges``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one it sees, then its smaller neighbours. The
    graph stays as sparse as it was, and each round halves distances, so long
    chains need few rounds. A node with very many neighbours is reduced to a
    minimum before any shuffle. Each step and the result are stored, so that no
    later query plans and runs the ones before it again.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    links, before = saved(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy(F.col("u").alias("x")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(low, F.col("u") == F.col("x")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = saved(large.where("u <> v").distinct(), "links")
        low = large.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
        joined = large.join(low, F.col("u") == F.col("x"))
        small = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(joined.select("u", F.col("m").alias("v")))
        links = saved(small.where("u <> v").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    groups = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return saved(groups.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()), "components")
