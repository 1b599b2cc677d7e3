"""Distinct investors in every grouping of the cash-flow cube."""

from __future__ import annotations

from dimkit.plans.dashboards import cash_flow_cube_df


def test_investors_count_once_in_every_grouping(spark):
    # Made-up facts: investor a acts in two years and classes, b in one, the third is unknown; one fund and one date too.
    facts = [("a", "f", 1), ("a", "g", 1), ("a", "f", 2), ("b", "f", 1), (None, "f", 1), ("a", None, None), ("b", "f", 1)]
    fact = spark.createDataFrame([(*r, 10, -10) for r in facts], "investor_key string, fund_key string, date_key int, amount long, cash_flow long")
    investors = spark.createDataFrame([("a", "NY"), ("b", None)], "investor_key string, state string")
    funds = spark.createDataFrame([("f", "Art"), ("g", "Notes")], "fund_key string, asset_class string")
    cube = cash_flow_cube_df(fact, investors, funds, spark.createDataFrame([(1, 2020), (2, 2021)], "date_key int, year int"))
    rows = {tuple(r)[:6]: (r["transactions"], r["cash_flow"], r["investors"]) for r in cube.collect()}
    assert rows[False, False, False, None, None, None] == (7, -70, 2)
    assert rows[True, False, False, 2020, None, None] == (5, -50, 2) and rows[True, False, False, None, None, None] == (1, -10, 1)
    assert rows[False, True, False, None, "Art", None] == (5, -50, 2) and rows[False, True, True, None, "Art", "NY"] == (2, -20, 1)
    assert rows[False, False, True, None, None, "NY"] == (4, -40, 1) and rows[False, False, True, None, None, None] == (3, -30, 1)
    assert rows[True, True, True, 2020, "Notes", "NY"] == (1, -10, 1)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Expand") < plan.index("Window")  # only the summed cells are expanded, above the windows
