"""Commitments, statements and fund multiples equal their reference SQL."""

from __future__ import annotations

import pytest

from dimkit.plans import positions
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (positions.fct_commitment_lifecycle, positions.FCT_COMMITMENT_LIFECYCLE_SQL),
    (positions.fund_performance_benchmark, positions.FUND_PERFORMANCE_BENCHMARK_SQL),
    (positions.investor_capital_statement, positions.INVESTOR_CAPITAL_STATEMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    path = data_dir(scale)
    assert_same(query(spark, path), duck(path), sql)


def test_milestones_sort_the_days_once(spark):
    signed = spark.createDataFrame([(1, 2, "subscription", None, 5, -5)], "investor_id long, fund_id long, txn_type string, txn_date date, amount long, cash_flow long")
    plan = positions.commitment_lifecycle_df(signed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") >= 1 and plan.count("Sort [") == 1, plan
