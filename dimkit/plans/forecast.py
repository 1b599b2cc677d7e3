"""Forecast of each fund's capital calls, with a back-test over the last full year.

The plain guess for a quarter is a fourth of what the fund called in the year before.
Funds call less as they age and not evenly over a year, so the guess for each of the
four quarters is scaled by one factor, learnt from how the same guess did a year
earlier. The factor is the one with the least total absolute error over all funds: the
median of called over guessed, weighted by the guess. With few funds that median is
mostly chance, so it is drawn towards 1, the plain guess.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.plans.warehouse import Warehouse

#: The back-test and the forecast each start on one of these days.
STARTS = (datetime.date(2025, 1, 1), datetime.date(2026, 1, 1))
#: Funds that it takes for a learnt factor to count as much as the plain guess.
PRIOR_FUNDS = 50


def call_forecast(current_txns: DataFrame, starts: tuple[datetime.date, ...] = STARTS) -> DataFrame:
    """Expected calls per fund and quarter in the year after each start.

    Only earlier transactions count for a start. ``actual`` is NULL from the last start
    on, as that year is still to come. Transactions are summed per fund and quarter
    first; all further work is on these few rows.
    """
    known = current_txns.where(F.col("fund_id").isNotNull() & F.col("txn_date").isNotNull() & (F.col("txn_type") == "capital_call"))
    calls = known.groupBy("fund_id", F.trunc("txn_date", "quarter").alias("quarter")).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("called"))
    start = F.explode(F.array(*[F.lit(s) for s in starts])).alias("start")
    # How many quarters after the start: -8 to -5 is the year before last, 0 to 3 the year to forecast.
    ahead = F.floor(F.months_between("quarter", "start") / 3).cast("int")
    near = calls.select("*", start).withColumn("_ahead", ahead).where("_ahead BETWEEN -8 AND 3")

    def year(first: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_ahead").between(first, first + 3), F.col("called"))), F.lit(0)) / 4

    def quarters(first: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(F.col("_ahead") == q, F.col("called"))), F.lit(0)) for q in range(first, first + 4)])

    funds = near.groupBy("start", "fund_id").agg(
        year(-8).alias("_guess_before"), quarters(-4).alias("_before"), year(-4).alias("naive"), quarters(0).alias("_after"),
        F.count_if(F.col("_ahead").between(-4, -1)).alias("_recent"),
    )
    past = funds.where("_guess_before > 0").select("start", "_guess_before", F.posexplode("_before").alias("_q", "_called"))
    weight = F.greatest(F.round("_guess_before"), F.lit(1)).cast("bigint")
    learnt = F.percentile(F.col("_called") / F.col("_guess_before"), 0.5, weight)
    funds_seen = F.count(F.lit(1))
    factors = past.groupBy("start", "_q").agg(((learnt * funds_seen + PRIOR_FUNDS) / (funds_seen + PRIOR_FUNDS)).alias("_factor"))
    ahead_rows = funds.where("_recent > 0").select("start", "fund_id", "naive", F.posexplode("_after").alias("_q", "_called"))
    forecast = F.greatest(F.lit(0.0), F.col("naive") * F.coalesce("_factor", F.lit(1.0)))
    return ahead_rows.join(factors, ["start", "_q"], "left").select(
        "fund_id", F.add_months("start", F.col("_q") * 3).alias("quarter"),
        F.when(F.col("start") < F.lit(max(starts)), F.col("_called")).alias("actual"), "naive", forecast.alias("forecast"),
    )


def fund_call_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return call_forecast(Warehouse(spark, source_dir).current_transactions)
