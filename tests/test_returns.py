"""Rates of return with planted answers, and fund multiples worked out by hand."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from dimkit.plans.positions import fund_performance_df
from dimkit.plans.returns import _root, money_weighted_return_df, rate_of_return


@pytest.mark.parametrize(
    ("years", "value", "rate"),
    [
        ([0, 1], [-100, 110], 0.10),
        ([0, 1, 2], [-100, 0, 121], 0.10),
        ([0, 1], [-100, 100], 0.0),
        ([0, 1], [-100, 50], -0.5),
        ([0, 0], [-100, 100], None),  # every rate solves it
        ([0, 1], [100, 100], None),
        ([0, 1], [-1, 1000], None),  # only beyond 10,000 %
        ([0, 1, 2], [-100, 230, -132], 0.10),  # 10 % and 20 % both solve it
        ([0, 1, 2], [-10_000, 20_020, -10_020.0096], 0.0008),  # 0.08 % and 0.12 %
    ],
)
def test_planted_rates(years, value, rate):
    got = rate_of_return(np.array(years, float), np.array(value, float))
    assert got == (rate if rate is None else pytest.approx(rate, abs=1e-6))


def test_roots_need_few_looks():
    looks = []

    def worth(s: float) -> float:
        looks.append(s)
        return -100 + 60 * np.exp(-s) + 61 * np.exp(-7 * s)

    for low, high in ((-0.02, 0.15), (-4.0, 4.0)):
        looks.clear()
        root = _root(worth, low, high)
        assert len(looks) <= 40 and abs(worth(root)) < 1e-9


def test_returns_count_cash_and_holdings(spark):
    day = datetime.date
    signed = spark.createDataFrame(
        [(1, day(2023, 12, 31), -60), (1, day(2023, 12, 31), -40), (1, day(2026, 1, 1), 999), (1, None, 5), (2, day(2024, 1, 1), 0),
         (None, day(2024, 1, 1), 7), (3, day(2024, 12, 31), -100), (3, day(2025, 12, 31), 150), (4, day(2025, 12, 31), -8)],
        "investor_id long, txn_date date, cash_flow long",
    )
    entries = spark.createDataFrame(
        [(1, 7, day(2024, 1, 3), 10), (1, 7, day(2024, 1, 4), None), (1, 8, day(2024, 1, 3), 5), (1, None, day(2024, 1, 3), 5), (1, 7, day(2026, 1, 3), 90)],
        "investor_id long, fund_id long, entry_date date, units long",
    )
    nav = spark.createDataFrame([(7, day(2024, 1, 1), 1.0), (7, day(2025, 6, 1), 14.4)], "fund_id long, month date, nav double")
    got = {r["investor_id"]: r for r in money_weighted_return_df(signed, entries, nav).collect()}
    assert set(got) == {1, 3, 4}
    years = (day(2025, 12, 31) - day(2023, 12, 31)).days / 365
    assert (got[1]["net_cash"], got[1]["holdings_value"]) == (-100, pytest.approx(144.0))
    assert got[1]["annual_return"] == pytest.approx(1.44 ** (1 / years) - 1)
    assert got[3]["annual_return"] == pytest.approx(0.5) and got[4]["annual_return"] is None


def test_fund_multiples_count_redemptions(spark):
    funds = spark.createDataFrame([(1, 2020), (2, 2020), (3, None)], "fund_id long, vintage_year int")
    signed = spark.createDataFrame(
        [(1, "capital_call", 100), (1, "distribution", 30), (1, "redemption", 20), (1, "fee", 9), (2, "capital_call", 200), (2, "redemption", 300),
         (3, "subscription", 50), (3, "distribution", 1)],
        "fund_id long, txn_type string, amount long",
    )
    entries = spark.createDataFrame([(1, 5), (1, 5), (2, 3), (2, -3)], "fund_id long, units long")
    nav = spark.createDataFrame([(1, 2.5)], "fund_id long, nav_per_unit double")
    got = {r["fund_id"]: tuple(r)[2:] for r in fund_performance_df(funds, signed, entries, nav).collect()}
    assert got == {1: (100, 50, 25.0, 0.5, 0.25, 0.75, 2, 3), 2: (200, 300, 0.0, 1.5, 0.0, 1.5, 2, 1)}
