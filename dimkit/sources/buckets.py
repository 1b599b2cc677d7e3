"""Stored tables that are renewed bucket by bucket.

Rows are spread over buckets by a hash of their key. A merge reads and writes only
the buckets that hold one of its keys; the files of all others stay as they are, and
readers take each bucket from the newest commit that wrote it.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from dimkit.sources.store import TableStore

DEFAULT_BUCKETS = 16


class BucketedTable:
    """Table ``name`` of ``store``, bucketed by ``key``.

    The first commit settles the number of buckets: choose it so that one bucket is a
    small part of the table yet fills some files. No column may be called ``v`` or
    ``_bucket``, the names of the table's folders.
    """

    def __init__(self, store: TableStore, name: str, key: str, buckets: int = DEFAULT_BUCKETS):
        self.store, self.name, self.key = store, name, key
        first = store.commits(name)[:1]
        self.buckets = first[0]["meta"]["buckets"] if first else buckets

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def bucket(self) -> Column:
        """The bucket of a row that has the key column."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold a key of ``rows``."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())  # at most one row per bucket

    def write(self, rows: DataFrame, renewed: list[int] | None = None, meta: dict | None = None, add: bool = False) -> None:
        """Make ``rows`` the content of the ``renewed`` buckets (None: of all), or ``add`` them to what is there.

        Large buckets are written by several tasks.
        """
        about = {"buckets": self.buckets, "renewed": renewed, "added": add, "schema": rows.schema.json()}
        placed = rows.withColumn("_bucket", self.bucket()).hint("rebalance", "_bucket")
        self.store.write(self.name, placed, {**(meta or {}), **about}, ["_bucket"])

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The table, or only some of its buckets, in one scan of the folders that count."""
        wanted = set(range(self.buckets) if buckets is None else buckets)
        commits = self.store.commits(self.name)
        live = []
        for commit in reversed(commits):
            renewed = commit["meta"]["renewed"]
            held = wanted if renewed is None else wanted & set(renewed)
            if held:
                live.append((commit["path"], sorted(held)))
            if not commit["meta"]["added"]:
                wanted = wanted - held
        schema = StructType.fromJson(json.loads(commits[-1]["meta"]["schema"]))
        if not live:
            return self.store.spark.createDataFrame([], schema)
        folders = StructType(schema.fields).add("v", StringType()).add("_bucket", IntegerType())
        rows = self.store.spark.read.schema(folders).option("basePath", f"{self.store.root}/{self.name}/data").parquet(*[p for p, _ in live])
        counts = reduce(or_, [(F.col("v") == path.rsplit("v=", 1)[1]) & F.col("_bucket").isin(held) for path, held in live])
        return rows.where(counts).select(*schema.fieldNames())
