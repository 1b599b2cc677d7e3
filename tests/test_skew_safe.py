"""Skew-safe (chunked) versioning equals one window per key."""

from __future__ import annotations

import datetime as dt
import random

from dimkit.plans import investor_feed, status
from dimkit.plans.warehouse import Warehouse
from tests.conftest import data_dir


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_random_feed_with_a_hot_key(spark):
    rng = random.Random(11)
    rows = []
    start = dt.datetime(2020, 1, 1)
    # Made-up feed: key 1 is hot (spans years, many unchanged months); values
    # come from a tiny domain with NULLs so repeats and NULL moves are common.
    for key, n in ((1, 3000), (2, 40), (3, 5), (4, 1)):
        for i in range(n):
            day = (start + dt.timedelta(days=rng.randint(0, 1500))).date()
            rows.append((
                key, f"Investor {key}", rng.choice(["a@x.example", None]), rng.choice(["NY", "NJ", None]),
                rng.choice(["Pending", "Accredited"]) if rng.random() < 0.05 else "Accredited",
                day, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i + 10000 * key),
            ))
    schema = "investor_id bigint, full_name string, email string, state string, accreditation string, changed_at date, received_at timestamp_ntz"
    feed = spark.createDataFrame(rows, schema)
    _same(investor_feed.type2_history(feed, skew_safe=True), investor_feed.type2_history(feed, skew_safe=False))


def test_status_history_paths_agree(spark):
    staged = Warehouse(spark, data_dir("odd")).stage_status_updates
    _same(status.history_from_feed(staged, skew_safe=True), status.history_from_feed(staged, skew_safe=False))


def test_hot_keys_are_cut_into_slices(spark):
    from pyspark.sql import functions as F

    from dimkit.operators.rows import adaptive_chunks, chunked_previous, chunked_running_max
    from dimkit.operators.scd import chunked_versions

    rng = random.Random(5)
    # Made-up events: key 1 is hot, keys 2..40 are small.
    rows = [(1, i, rng.choice(["A", "B", None])) for i in range(5000)]
    rows += [(k, i, rng.choice(["A", "B"])) for k in range(2, 41) for i in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v string")
    chunks = adaptive_chunks(df, "k", "t", chunk_rows=400)
    per_key = {r.k: r.c for r in chunks.groupBy("k").agg(F.count_distinct("_chunk").alias("c")).collect()}
    assert per_key[1] >= 10 and all(c == 1 for k, c in per_key.items() if k != 1)
    small = chunked_versions(df, "k", "t", ["v"], chunk_rows=400).drop("_chunk")
    whole = chunked_versions(df, "k", "t", ["v"], chunk=F.lit(0)).drop("_chunk")
    _same(small, whole)
    from pyspark.sql import Window

    w = Window.partitionBy("k").orderBy("t")
    want_prev = df.withColumn("p", F.lag("v").over(w)).select("k", "t", "p")
    got_prev = chunked_previous(df, "k", "t", "v", None, "p", chunk_rows=400).select("k", "t", "p")
    _same(got_prev, want_prev)
    want_max = df.withColumn("m", F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1))).select("k", "t", "m")
    got_max = chunked_running_max(df, "k", "t", "t", None, "m", chunk_rows=400).select("k", "t", "m")
    _same(got_max, want_max)
