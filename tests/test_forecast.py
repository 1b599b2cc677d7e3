"""Forecast of capital calls: finds a planted trend, and never looks past its start."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimkit.plans import forecast
from tests.conftest import data_dir

SCHEMA = "fund_id long, txn_date date, txn_type string, amount long"


def _halving(spark, last_year: int):
    """Made-up calls: 400 funds call half as much every year, all of it in the second and fourth quarter."""
    rows = [
        (fund, dt.date(year, month, 20), "capital_call", (fund + 1) * 2 ** (2030 - year))
        for fund in range(400) for year in range(2022, last_year + 1) for month in (5, 11)
    ]
    odd = [(None, dt.date(2024, 5, 1), "capital_call", 10**9), (1, None, "capital_call", 10**9), (1, dt.date(2024, 5, 1), "fee", 10**9),
           (1, dt.date(2024, 5, 1), "capital_call", None)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_planted_trend_is_found_and_later_rows_are_not_used(spark):
    full = {(r.fund_id, r.quarter): r for r in forecast.call_forecast(_halving(spark, 2025)).collect()}
    assert len(full) == 400 * 8
    error = sum(abs(r.forecast - r.actual) for r in full.values() if r.actual is not None)
    plain = sum(abs(r.naive - r.actual) for r in full.values() if r.actual is not None)
    assert error < 0.2 * plain
    assert all((r.actual is None) == (r.quarter.year == 2026) for r in full.values())
    for key, r in {(r.fund_id, r.quarter): r for r in forecast.call_forecast(_halving(spark, 2024)).collect()}.items():
        assert key[1].year == 2025 and r.forecast == full[key].forecast and r.actual == 0


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_back_test_is_about_as_good_as_the_plain_guess_or_better(spark, name):
    out = forecast.fund_call_forecast(spark, data_dir(name))
    r = out.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("error"), F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("plain"),
        F.count_if(F.col("forecast").isNull() | (F.col("forecast") < 0)).alias("bad"), F.count(F.lit(1)).alias("rows"),
    ).first()
    assert r.rows and not r.bad and r.error <= 1.05 * r.plain
    assert out.select("fund_id", "quarter").distinct().count() == r.rows
