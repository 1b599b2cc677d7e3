"""Money-weighted returns of investors.

The return is the yearly rate at which all of an investor's cash flows, and the
value of what is still held, are worth nothing together.
"""

from __future__ import annotations

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.plans.nav import monthly_nav_df
from dimkit.plans.positions import unit_entries
from dimkit.plans.warehouse import Warehouse

AS_OF = datetime.date(2025, 12, 31)
LOWEST, HIGHEST = -0.99, 100.0
#: Rates at which the worth of the flows is looked at first, evenly spaced in log(1 + r) on both sides of 0.
_BELOW = np.linspace(np.log1p(LOWEST), 0, 401)
_GRID = np.concatenate([_BELOW, np.linspace(0, np.log1p(HIGHEST), 401)[1:]])


def _root(worth, low: float, high: float) -> float:
    """Where ``worth`` crosses zero between two places at which its signs differ.

    Ridders' method: like halving it never leaves the two places, but it needs about
    a dozen looks instead of eighty.
    """
    at_low, at_high, found = worth(low), worth(high), low
    for _ in range(80):
        middle = (low + high) / 2
        at_middle = worth(middle)
        spread = np.sqrt(max(at_middle * at_middle - at_low * at_high, 0.0))
        if spread == 0 or at_middle == 0:
            return middle
        before, found = found, middle + (middle - low) * (at_middle if at_low > at_high else -at_middle) / spread
        at_found = worth(found)
        if at_found == 0 or abs(found - before) <= 1e-13:
            break
        if (at_found > 0) != (at_middle > 0):
            low, at_low, high, at_high = middle, at_middle, found, at_found
        elif (at_found > 0) != (at_low > 0):
            high, at_high = found, at_found
        else:
            low, at_low = found, at_found
    return float(found)


def rate_of_return(years: np.ndarray, value: np.ndarray) -> float | None:
    """The rate ``r`` nearest 0 with ``sum(value / (1 + r) ** years) = 0``.

    Rates lie between -99 % and 10,000 %. None if no such rate solves it, or
    every one does. Between two looked-at rates a turning point is searched
    too, so solutions that lie close together are found.
    """
    years, which = np.unique(years, return_inverse=True)
    value = np.bincount(which, value)
    if not value.any():
        return None
    value = value / np.abs(value).max()

    def worth(s: float) -> float:
        return float(value @ np.exp(-s * years))

    def slope(s: float) -> float:
        return float((-years * value) @ np.exp(-s * years))

    levels, slopes = np.zeros(len(_GRID)), np.zeros(len(_GRID))
    for at in range(0, len(years), 512):
        each = np.exp(-np.outer(_GRID, years[at : at + 512])) * value[at : at + 512]
        levels += each.sum(axis=1)
        slopes -= each @ years[at : at + 512]
    found = _GRID[1:-1][levels[1:-1] == 0].tolist()
    for i in np.flatnonzero((levels[:-1] * levels[1:] < 0) | ((slopes[:-1] * slopes[1:] < 0) & (levels[:-1] * levels[1:] > 0))):
        low, high = _GRID[i], _GRID[i + 1]
        if levels[i] * levels[i + 1] < 0:
            found.append(_root(worth, low, high))
            continue
        turn = _root(slope, low, high)
        if worth(turn) == 0:
            found.append(turn)
        elif worth(turn) * levels[i] < 0:
            found += [_root(worth, low, turn), _root(worth, turn, high)]
    return min(np.expm1(found).tolist(), key=abs) if found else None


def money_weighted_return_df(signed: DataFrame, entries: DataFrame, monthly_nav: DataFrame, as_of: datetime.date = AS_OF) -> DataFrame:
    """``net_cash``, ``holdings_value`` and ``annual_return`` of every investor with a cash flow.

    Flows are summed by day first, so what one investor brings to a task is
    bounded by the days of the period, however many transactions it has.
    """
    day = F.lit(as_of)
    flows = signed.where("investor_id is not null and cash_flow <> 0").where(F.col("txn_date") <= day)
    flows = flows.groupBy("investor_id", "txn_date").agg(F.sum("cash_flow").alias("value"))
    flows = flows.groupBy("investor_id").agg(
        F.sum("value").alias("net_cash"), F.min("txn_date").alias("first"), F.collect_list(F.struct("txn_date", "value")).alias("flows")
    )
    units = entries.where("investor_id is not null and fund_id is not null").where(F.col("entry_date") <= day)
    units = units.groupBy("investor_id", "fund_id").agg(F.sum("units").alias("units"))
    nav = monthly_nav.where(F.col("month") <= day).groupBy("fund_id").agg(F.max_by("nav", "month").alias("nav"))
    held = units.join(nav, "fund_id").groupBy("investor_id").agg(F.sum(F.col("units") * F.col("nav")).alias("held"))
    both = flows.join(held, "investor_id", "left").withColumn("holdings_value", F.coalesce("held", F.lit(0.0)))
    years = F.transform("flows", lambda x: F.date_diff(x["txn_date"], F.col("first")) / F.lit(365.0))
    worth = F.transform("flows", lambda x: x["value"].cast("double"))

    @F.arrow_udf("double")
    def solve(years: pa.Array, value: pa.Array) -> pa.Array:
        return pa.array([rate_of_return(y.values.to_numpy(), v.values.to_numpy()) for y, v in zip(years, value, strict=True)], pa.float64())

    rate = solve(F.concat(years, F.array(F.date_diff(day, "first") / F.lit(365.0))), F.concat(worth, F.array("holdings_value")))
    return both.select("investor_id", "net_cash", "holdings_value", rate.alias("annual_return"))


def investor_money_weighted_return(spark: SparkSession, source_dir: str, as_of: datetime.date = AS_OF) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return money_weighted_return_df(wh.signed_transactions, unit_entries(spark, source_dir), monthly_nav_df(wh.stage_nav_monthly), as_of)
