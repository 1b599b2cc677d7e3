"""The risk panel: features and labels of planted histories, worked out by hand."""

from __future__ import annotations

import datetime as dt

from dimkit.plans.risk import panel


def test_panel_sums_periods_and_looks_ahead(spark):
    day, at = dt.date, dt.datetime
    investors = spark.createDataFrame([(1,), (2,), (None,)], "investor_id long")
    # Made-up transactions: investor 1 paid in January and April 2020, investor 2 never.
    signed = spark.createDataFrame(
        [(1, day(2020, 1, 5), "fee", 7, -7), (1, day(2020, 1, 31), "distribution", 30, 30), (1, day(2020, 4, 1), "capital_call", 100, -100)],
        "investor_id long, txn_date date, txn_type string, amount long, cash_flow long",
    )
    history = spark.createDataFrame(
        [(1, "Accredited", at(2020, 1, 1), at(2020, 3, 10)), (1, "Pending", at(2020, 3, 10), at(2020, 3, 20)), (1, "Suspended", at(2020, 3, 20), None)],
        "investor_id long, status string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    months = [at(2020, m, 1) for m in range(1, 8)]
    df = panel(investors, signed, history, months)
    rows = {(r["investor_id"], r["t"].month): r for r in df.collect()}
    assert len(rows) == 14
    assert [rows[1, m]["net_3m"] for m in range(1, 8)] == [0, 23, 23, 23, -100, -100, -100]
    assert [rows[1, m]["n_12m"] for m in range(1, 8)] == [0, 2, 2, 2, 3, 3, 3]
    assert [rows[1, m]["label"] for m in range(1, 8)] == [1, 1, 1, 0, 0, 0, 0]
    assert [rows[1, m]["status_at_t"] for m in (1, 3, 4)] == ["Accredited", "Accredited", "Suspended"]
    assert [rows[1, m]["versions_so_far"] for m in (1, 4)] == [1, 3] and rows[1, 4]["days_in_status"] == 12
    assert rows[2, 7]["status_at_t"] == "(none)" and rows[2, 7]["n_total"] == 0
    assert "hashpartitioning(investor_id, t" not in df._jdf.queryExecution().executedPlan().toString()
