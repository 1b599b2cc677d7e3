"""Keys cut into slices: even slices, one exchange of whole rows, versions carried forward."""

from __future__ import annotations

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from dimkit.operators.rows import latest_by_max
from dimkit.operators.scd import chunked_versions
from dimkit.operators.slices import cut_points, latest_versions, with_slices
from dimkit.plans import investor_feed
from tests.conftest import data_dir


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_bunched_in_one_week_still_spread(spark):
    rng = random.Random(3)
    start = dt.datetime(2010, 1, 1)
    # Made-up events: key 1 has one row a month for years, then 6,000 rows in one week.
    rows = [(1, start + dt.timedelta(days=30 * i)) for i in range(150)]
    rows += [(1, dt.datetime(2023, 5, 1) + dt.timedelta(seconds=rng.randrange(7 * 86_400))) for _ in range(6000)]
    rows += [(k, start + dt.timedelta(days=k)) for k in range(2, 200)] + [(1, None)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz")
    sliced = with_slices(df, cut_points(df, "k", "t", 500), "k", "t")
    sizes = {r["_chunk"]: r["count"] for r in sliced.where("k = 1").groupBy("_chunk").count().collect()}
    assert len(sizes) > 12 and max(sizes.values()) < 2000
    assert [r["_chunk"] for r in sliced.where("k = 1 AND t IS NULL").collect()] == [max(sizes)]
    assert sliced.where("k > 1 AND _chunk <> 0").count() == 0


def test_versions_of_a_hot_key_with_repeated_instants(spark):
    rng = random.Random(8)
    # Made-up deliveries: few instants, so most have several rows and the last to arrive counts.
    rows = [(k, rng.randrange(900), i, rng.choice(["A", "B", None])) for k, n in ((None, 3000), (1, 4000), (2, 50)) for i in range(n)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, arrived bigint, v string")
    cut = chunked_versions(df, "k", "t", ["v"], arrival="arrived", chunk_rows=300)
    whole = chunked_versions(df, "k", "t", ["v"], arrival="arrived")
    assert cut.exceptAll(whole).count() == 0 and whole.exceptAll(cut).count() == 0
    assert whole.count() > 500


def test_histories_exchange_whole_rows_once(spark):
    feed = investor_feed._feed(spark, data_dir("sf0.001"))
    assert investor_feed.type2_history(feed)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    rows = feed.withColumn("investor_id", F.when(F.col("investor_id") % 3 == 0, 3).otherwise(F.col("investor_id")))
    history = chunked_versions(rows, "investor_id", "changed_at", ["state"], arrival="received_at", chunk_rows=200)
    plan = _final_plan(history).split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_latest_versions_equal_a_search_per_event(spark):
    rng = random.Random(4)
    keys = [None, 1, 1, 1, 2, 3, 4]
    # Made-up versions (one per key and start) and events; key 1 is hot, key 4 has no versions.
    versions = sorted({(k, rng.randrange(2000)) for k in (1, 1, 1, 2, 3) for _ in range(300)}) + [(None, 5), (2, None)]
    versions = [(k, s, f"{k}-{s}" if s is None or s % 7 else None) for k, s in versions]
    events = [(i, rng.choice(keys), rng.choice([None, *range(0, 2100, 3)])) for i in range(5000)]
    v = spark.createDataFrame(versions, "k bigint, s bigint, name string")
    e = spark.createDataFrame(events, "id bigint, k bigint, at bigint")
    starts = {k: sorted((s, n) for kk, s, n in versions if kk == k and s is not None) for k in (1, 2, 3, 4)}
    for same in (True, False):
        want = {}
        for i, k, at in events:
            of_key = starts.get(k, []) if at is not None else []
            at_or_before = (bisect.bisect_right if same else bisect.bisect_left)([s for s, _ in of_key], at) if of_key else 0
            want[i] = of_key[at_or_before - 1][1] if at_or_before else None
        for chunk_rows in (300, 10**6):
            got = latest_versions(e, "k", "at", v, "s", ["name"], same_instant=same, chunk_rows=chunk_rows).collect()
            assert len(got) == len(events) and {r["id"]: r["name"] for r in got} == want


def test_inputs_of_a_lookup_are_computed_once(spark):
    # Made-up events of one large key; their sums stand for any costly input.
    events = spark.range(3000).selectExpr("id % 1500 AS id", "1L AS k", "id % 1500 AS at").groupBy("id", "k", "at").count()
    versions = spark.range(0, 1500, 10).selectExpr("1L AS k", "id AS s", "cast(id AS string) AS name")
    for chunk_rows in (200, 10**6):
        found = latest_versions(events, "k", "at", versions, "s", ["name"], chunk_rows=chunk_rows)
        assert found.where("name = cast(id - id % 10 AS string)").count() == 1500
        assert "HashAggregate" not in _final_plan(found)


def test_rows_of_a_cut_history_are_computed_once(spark):
    rows = spark.range(3000).selectExpr("id % 1500 AS t", "1L AS k").groupBy("k", "t").count().withColumn("v", F.floor(F.col("t") / 10))
    versions = chunked_versions(rows, "k", "t", ["v"], chunk_rows=200)
    assert versions.count() == 150
    assert "HashAggregate" not in _final_plan(versions)


def test_version_keys_compute_the_current_transactions_once(spark):
    found = investor_feed.cash_flow_investor_version_keys(spark, data_dir("sf0.001"))
    assert "SortAggregate" not in _final_plan(found)


def test_the_lookup_carries_key_and_time_of_an_event_once(spark):
    events = spark.createDataFrame([(1, 7, 20), (2, 7, 5), (3, None, 9), (4, 8, None)], "id int, k long, at long")
    versions = spark.createDataFrame([(7, 10, "a")], "k long, s long, name string")
    found = latest_versions(events, "k", "at", versions, "s", ["name"])
    assert "_event:struct<id:int>" in _final_plan(found)
    assert sorted(map(tuple, found.collect())) == [(1, 7, 20, "a"), (2, 7, 5, None), (3, None, 9, None), (4, 8, None, None)]


def test_version_keys_are_not_sorted_with_the_transactions(spark):
    found = investor_feed.cash_flow_investor_version_keys(spark, data_dir("sf0.001"))
    scanned = _final_plan(found).split("ReadSchema: ")[1].split("\n")[0]
    assert "_version:struct<" in scanned
    assert "investor_version_key" not in scanned


def test_columns_that_are_not_asked_for_are_not_shuffled_with_the_latest_rows(spark):
    rows = spark.range(4).selectExpr("id % 2 AS k", "id AS at", "concat('n', id) AS name", "id * 3 AS other")
    found = latest_by_max(rows, "k", ["at"], columns=["name"])
    assert sorted(map(tuple, found.collect())) == [(0, "n2"), (1, "n3")]
    assert "other" not in _final_plan(found)
