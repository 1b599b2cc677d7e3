"""Physical plans: shuffles, pushdown, pruning and the absence of Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimkit.operators.scd import as_of
from dimkit.plans import checks, investor_feed, nav, reports, status, warehouse
from dimkit.sources.store import TableStore
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> int:
    return _plan(df).count("Exchange ")


def test_single_window_histories_shuffle_once(spark):
    src = data_dir("sf0.001")
    feed = investor_feed._feed(spark, src)
    assert _exchanges(investor_feed.type2_history(feed, skew_safe=False)) == 1
    staged = warehouse.Warehouse(spark, src).stage_status_updates
    assert _exchanges(status.history_from_feed(staged, skew_safe=False)) == 1


def test_filters_and_columns_reach_the_scan(spark):
    src = data_dir("sf0.001")
    q = warehouse.stage_transactions(spark, src).where(F.col("txn_date") > dt.date(2024, 1, 1)).select("transaction_id")
    plan = _plan(q)
    assert "PushedFilters: [IsNotNull(txn_date), GreaterThan(txn_date,2024-01-01)]" in plan
    assert "ReadSchema: struct<transaction_id:bigint,txn_date:date>" in plan


def test_as_of_on_a_stored_history_pushes_its_range(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("h", investor_feed.type2_history(investor_feed._feed(spark, data_dir("sf0.001"))))
    plan = _plan(as_of(store.read("h"), dt.date(2023, 9, 1)))
    assert "LessThanOrEqual(valid_from,2023-09-01)" in plan


def test_report_plans_run_without_python(spark):
    src = data_dir("sf0.001")
    for q in (
        reports.investor_summary(spark, src), reports.legacy_investor_report(spark, src),
        reports.report_reconciliation(spark, src), reports.fund_cash_flow_summary(spark, src),
        investor_feed.scd_type2_dimension(spark, src), status.investor_status_history(spark, src),
        status.status_counts_by_month_end(spark, src), nav.nav_monthly_returns(spark, src),
        checks.orphan_key_check(spark, src), warehouse.warehouse_tests(spark, src),
    ):
        plan = _plan(q)
        assert not any(node in plan for node in PYTHON_NODES), plan[:500]


def test_bounded_fund_master_is_broadcast(spark):
    plan = _plan(reports.fund_cash_flow_summary(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
