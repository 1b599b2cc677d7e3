"""Approximate aggregates within their stated error, and referral chains
against a brute-force walk."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dimkit.operators.graph import chain_roots
from dimkit.operators.sketches import heavy_hitters
from dimkit.plans import dashboards, nav
from dimkit.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_heavy_hitters_report_exactly_the_frequent_values(spark):
    rng = random.Random(7)
    # Made-up skewed ids: one value holds a third of the rows.
    values = [1] * 3000 + [2] * 150 + [3] * 85 + [rng.randint(10, 5000) for _ in range(5765)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(7)
    got = {r.value: r.n for r in heavy_hitters(df, "v", 0.01).collect()}
    non_null = [v for v in values if v is not None]
    exact = {v: non_null.count(v) for v in set(non_null)}
    want = {v: c for v, c in exact.items() if c >= 0.01 * len(non_null)}
    assert got == want


def test_approx_distinct_within_five_percent(spark):
    src = data_dir("sf0.01")
    cur = Warehouse(spark, src).current_transactions
    exact = {r.fund_id: r.n for r in cur.where("fund_id is not null").groupBy("fund_id").agg(F.count_distinct("investor_id").alias("n")).collect()}
    approx = {r.fund_id: r.approx_investors for r in dashboards.approx_distinct_investors_df(cur).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[f] - exact[f]) <= max(1, 0.05 * exact[f]) for f in exact)


def test_approx_quantiles_are_within_rank_tolerance(spark):
    monthly = nav.monthly_nav_df(Warehouse(spark, data_dir("sf0.01")).stage_nav_monthly)
    values: dict = {}
    for r in monthly.collect():
        values.setdefault(r.month, []).append(r.nav)
    for r in nav.approx_nav_quantiles_by_month_df(monthly).collect():
        vals = sorted(values[r.month])
        assert r.funds == len(vals)
        for q, got in ((0.5, r.p50_nav), (0.9, r.p90_nav)):
            import math

            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


def _walk(parents: dict, node):
    seen, cur, depth = {node}, node, 0
    while True:
        p = parents.get(cur)
        if p is None or p not in parents:
            return cur, depth, p is not None
        if p in seen:
            return None, None, False
        seen.add(p)
        cur, depth = p, depth + 1


def test_chain_roots_match_brute_force(spark):
    # Made-up referral links: a long chain, a cycle, a self-link, a chain into a
    # cycle, and dangling referrers.
    links = {i: i - 1 for i in range(1, 150)}
    links[0] = None
    links.update({200: 201, 201: 202, 202: 200, 300: 300, 301: 202, 400: 9999, 401: 400, 402: None})
    rows = [(k, v) for k, v in links.items()]
    df = spark.createDataFrame(rows, "id bigint, parent bigint")
    got = {r.id: (r.root, r.depth, r.root_parent is not None) for r in chain_roots(df, "id", "parent").collect()}
    for node in links:
        root, depth, dangling = _walk(links, node)
        assert got[node][0] == root and got[node][1] == depth
        if root is not None:
            assert got[node][2] == dangling


def test_referral_chain_roots_on_investors(spark):
    out = dashboards.referral_chain_roots(spark, data_dir("odd"))
    inv = Warehouse(spark, data_dir("odd")).stage_investors
    assert out.count() == inv.count()
    parents = {r.investor_id: r.referred_by_investor_id for r in inv.collect()}
    for r in out.collect():
        root, depth, dangling = _walk(parents, r.investor_id)
        assert (r.root_investor_id, r.depth) == (root, depth)
        assert r.dangling == (dangling if root is not None else False)
