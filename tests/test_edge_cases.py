"""Edge cases of the generic operators and the warehouse rules, on small rows
built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimkit.operators.rows import rows_after_high_water, update_from, upsert
from dimkit.operators.star import calendar, date_bounds, role_play, top_group
from dimkit.plans import reports, warehouse

D = dt.date
TXN = "transaction_id bigint, investor_id bigint, fund_id bigint, txn_date date, txn_type string, amount bigint, _loaded_at timestamp_ntz"


def test_high_water_filter_is_strict_and_lookback_reloads_once(spark):
    target = spark.createDataFrame([(1, D(2024, 1, 10))], "id bigint, d date")
    source = spark.createDataFrame([(2, D(2024, 1, 10)), (3, D(2024, 1, 11)), (4, D(2024, 1, 9))], "id bigint, d date")
    assert sorted(r.id for r in rows_after_high_water(source, target, "d").collect()) == [3]
    wide = rows_after_high_water(source, target, "d", F.expr("INTERVAL 1 DAY"))
    assert sorted(r.id for r in wide.collect()) == [2, 3]
    empty = target.limit(0)
    assert rows_after_high_water(source, empty, "d").count() == 3
    # Re-loading the wider window through an upsert adds no duplicates.
    merged = upsert(upsert(target, wide, "id"), wide, "id")
    assert sorted(r.id for r in merged.collect()) == [1, 2, 3]


def test_upsert_by_order_and_update_from(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 5)], "k bigint, v string, t bigint")
    batch = spark.createDataFrame([(1, "old", 4), (2, "new", 6), (3, "c", 1)], "k bigint, v string, t bigint")
    got = {r.k: r.v for r in upsert(target, batch, "k", ["t"]).collect()}
    assert got == {1: "a", 2: "new", 3: "c"}
    src = spark.createDataFrame([(2, "x")], "k bigint, v string")
    upd = {r.k: r.v for r in update_from(target, src, "k", {"v": F.col("_src_v")}).collect()}
    assert upd == {1: "a", 2: "x"}


def test_calendar_bounds_with_empty_inputs(spark):
    one = spark.createDataFrame([(D(2024, 1, 6),), (D(2024, 1, 8),)], "d date")
    none = spark.createDataFrame([], "d date")
    cal = calendar(date_bounds([(one, "d"), (none, "d")])).collect()
    assert [r.date_day for r in cal] == [D(2024, 1, 6), D(2024, 1, 7), D(2024, 1, 8)]
    sunday = [r for r in cal if r.date_day == D(2024, 1, 7)][0]
    assert sunday.day_of_week == 0 and sunday.is_weekend and sunday.date_key == 20240107
    assert calendar(date_bounds([(none, "d"), (none, "d")])).count() == 0


def test_top_group_ties_go_to_the_first_name_with_null_last(spark):
    df = spark.createDataFrame([(1, "B", 5), (1, "A", 5), (1, None, 5), (2, None, 9), (2, "Z", 1)], "k bigint, g string, v bigint")
    got = {r.k: (r.g, r.total) for r in top_group(df, "k", "g", "v").collect()}
    assert got == {1: ("A", 5), 2: (None, 9)}


def test_dedupe_then_latest_keeps_b_for_a_b_a(spark):
    t = dt.datetime(2024, 1, 1, 12)
    raw = spark.createDataFrame(
        [(1, 7, "A", t, "s"), (2, 7, "B", t, "s"), (3, 7, "A", t, "s")],
        "update_id bigint, investor_id bigint, status string, updated_at timestamp_ntz, source string",
    )
    deduped = warehouse.dedupe_status_df(warehouse.stage_status_df(raw))
    assert sorted(r.update_id for r in deduped.collect()) == [1, 2]
    assert warehouse.latest_status_df(deduped).first().status == "B"


def test_reports_treat_missing_categories_and_unknown_funds(spark):
    tx = spark.createDataFrame(
        [(1, 10, 100, D(2024, 1, 1), "subscription", 500, dt.datetime(2024, 1, 2)),
         (2, 10, 999, D(2024, 1, 3), "fee", 7, dt.datetime(2024, 1, 4))], TXN)
    inv = spark.createDataFrame([(10, "Ann", "Lee", " ny ", D(2020, 1, 1), "organic", None)],
                                "investor_id bigint, first_name string, last_name string, state string, signup_date date, referral_source string, referred_by_investor_id bigint")
    funds = spark.createDataFrame([(100, "F", "Art", "Note", "M", 2020, D(2020, 1, 1))],
                                  "fund_id bigint, fund_name string, asset_class string, structure string, manager string, vintage_year int, inception_date date")
    status = spark.createDataFrame([], "investor_id bigint, status string, updated_at timestamp_ntz, update_id bigint")
    signed = warehouse.signed_transactions_df(tx)
    summary = reports.investor_summary_df(warehouse.stage_investors_df(inv), signed, status).first()
    assert (summary.committed, summary.called, summary.fees, summary.state) == (500, 0, 7, "NY")
    raw_status = spark.createDataFrame([], "update_id bigint, investor_id bigint, status string, updated_at timestamp_ntz, source string")
    legacy = reports.legacy_investor_report_df(inv, tx, funds, raw_status).first()
    assert legacy.called is None and legacy.committed == 500
    fact = warehouse.fct_cash_flow_df(signed, warehouse.dim_investor_df(warehouse.stage_investors_df(inv)),
                                      warehouse.dim_fund_df(funds), calendar(date_bounds([(tx, "txn_date")])))
    keys = {r.transaction_id: r.fund_key for r in fact.collect()}
    assert keys[1] is not None and keys[2] is None


def test_role_play_prefixes_each_role(spark):
    cal = calendar(date_bounds([(spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 10),)], "d date"), "d")]))
    fact = spark.createDataFrame([(1, D(2024, 1, 6), D(2024, 1, 8)), (2, D(2024, 1, 6), D(2025, 1, 1))], "id bigint, trade date, settle date")
    out = {r.id: r for r in role_play(fact, cal, {"trade": "trade", "settle": "settle"}, {"date_key": "_key", "is_weekend": "_weekend"}).collect()}
    assert out[1].trade_key == 20240106 and out[1].trade_weekend and out[1].settle_key == 20240108
    assert out[2].settle_key is None and out[2].settle_weekend is None


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from dimkit.plans import checks, investor_feed, status
    from tests.conftest import data_dir

    src = data_dir("sf0.001")

    def snapshot():
        return (
            status.status_durations(spark, src).agg(F.sum("days_in_status")).first()[0],
            sorted(r.scd_id for r in status.investor_status_snapshot(spark, src).collect()),
            sorted(r.scd_id for r in status.investor_status_snapshot_by_timestamp(spark, src).collect()),
            investor_feed.feed_change_detection(spark, src).count(),
            [tuple(r) for r in checks.source_freshness(spark, src).orderBy("source").collect()],
        )

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
