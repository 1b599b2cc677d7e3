"""What investors hold and what funds return: commitments, statements, multiples.

Cash comes from the signed transactions, units from the unit register, values
from monthly NAV. All jobs first reduce their rows to one per investor, fund
and day or quarter, so an investor or fund with very many rows never reaches
one task whole.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from dimkit.plans.nav import LATEST_FUND_NAV_SQL, MONTHLY_NAV_SQL, latest_fund_nav_df, monthly_nav_df
from dimkit.plans.warehouse import SIGNED_TRANSACTIONS_SQL, STAGED_FUNDS_SQL, Warehouse, store_table
from dimkit.sources.raw import read_table, source_path

UNIT_REGISTER_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("entry_id", "investor_id", "fund_id")]
    + [StructField("entry_date", DateType()), StructField("units", LongType())]
)
STATEMENT_END = datetime.date(2025, 12, 31)


def unit_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unit register with each entry once."""
    return read_table(spark, source_path(source_dir, "unit_register"), UNIT_REGISTER_SCHEMA).dropDuplicates(["entry_id"])


def _total(of: str, *types: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("txn_type").isin(*types), F.col(of))), F.lit(0))


def _value(units: str, nav: str) -> Column:
    """Units times NAV; no units are worth nothing, with or without a NAV."""
    return F.when(F.col(units) == 0, F.lit(0.0)).otherwise(F.col(units) * F.col(nav))


def commitment_lifecycle_df(signed: DataFrame) -> DataFrame:
    """One row per investor's commitment to a fund with the first date of each milestone.

    Running totals take in whole days. A milestone once reached stays; one not
    reached is NULL. All windows share one order, so a task sorts its days once.
    """
    pair = ["investor_id", "fund_id"]
    known = signed.where(" and ".join(f"{c} is not null" for c in [*pair, "txn_date"]))
    first = {name: F.min(F.when(F.col("txn_type") == kind, F.col("txn_date"))).alias(name)
             for name, kind in (("committed_on", "subscription"), ("first_called_on", "capital_call"), ("first_distributed_on", "distribution"))}
    days = known.groupBy(*pair, "txn_date").agg(
        _total("amount", "subscription").alias("subscribed"), _total("amount", "capital_call").alias("called"),
        F.coalesce(F.sum("cash_flow"), F.lit(0)).alias("cash"), *first.values(),
    )
    by_day = Window.partitionBy(*pair).orderBy("txn_date")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *pair, "txn_date", *first, F.sum("subscribed").over(whole).alias("committed"), F.sum("called").over(so_far).alias("called"),
        F.sum("cash").over(so_far).alias("cash"), F.min("first_called_on").over(whole).alias("call_start"),
    )
    days = days.withColumn("lowest", F.min("cash").over(earlier))
    fully = (F.col("txn_date") >= F.col("call_start")) & (F.col("called") >= F.col("committed"))
    back = (F.col("cash") >= 0) & (F.col("lowest") < 0)
    out = days.groupBy(*pair).agg(
        F.max("committed").alias("committed"), F.min("committed_on").alias("committed_on"), F.min("first_called_on").alias("first_called_on"),
        F.min(F.when(fully, F.col("txn_date"))).alias("fully_called_on"), F.min("first_distributed_on").alias("first_distributed_on"),
        F.min(F.when(back, F.col("txn_date"))).alias("paid_back_on"),
    )
    return out.where("committed_on is not null")


def fund_performance_df(stg_funds: DataFrame, signed: DataFrame, entries: DataFrame, latest_nav: DataFrame) -> DataFrame:
    """Value multiples of every fund that called capital, ranked among funds of its vintage year."""
    cash = signed.groupBy("fund_id").agg(_total("amount", "capital_call").alias("called"), _total("amount", "distribution", "redemption").alias("returned"))
    units = entries.groupBy("fund_id").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    funds = stg_funds.select("fund_id", "vintage_year").join(cash.where("called > 0"), "fund_id")
    funds = funds.join(units, "fund_id", "left").join(latest_nav.select("fund_id", "nav_per_unit"), "fund_id", "left")
    funds = funds.withColumn("units", F.coalesce("units", F.lit(0))).withColumn("residual_value", _value("units", "nav_per_unit"))
    funds = funds.withColumn("dpi", F.col("returned") / F.col("called")).withColumn("rvpi", F.col("residual_value") / F.col("called"))
    funds = funds.withColumn("tvpi", F.col("dpi") + F.col("rvpi"))
    peers = Window.partitionBy("vintage_year")
    ranked = funds.withColumn("peers", F.count("tvpi").over(peers))
    higher = F.rank().over(peers.orderBy(F.col("tvpi").desc_nulls_last())) - 1
    quartile = F.when(F.col("tvpi").isNotNull(), 1 + F.floor(4 * higher / F.col("peers"))).cast("int")
    return ranked.select("fund_id", "vintage_year", "called", "returned", "residual_value", "dpi", "rvpi", "tvpi", "peers", quartile.alias("quartile"))


def quarterly_nav_df(monthly: DataFrame, end: datetime.date) -> DataFrame:
    """Per fund and quarter up to ``end``: the latest NAV by the quarter's end and by its start."""
    held = monthly.where(F.col("month") <= F.lit(end)).groupBy("fund_id", F.trunc("month", "quarter").alias("quarter"))
    held = held.agg(F.max_by("nav", "month").alias("nav"))
    by_fund, last = Window.partitionBy("fund_id").orderBy("quarter"), F.trunc(F.lit(end), "quarter")
    held = held.withColumn("until", F.coalesce(F.add_months(F.lead("quarter").over(by_fund), -3), last))
    filled = held.select("fund_id", F.explode(F.expr("sequence(quarter, until, interval 3 months)")).alias("quarter"), "nav")
    return filled.withColumn("opening_nav", F.lag("nav").over(by_fund))


def capital_statement_df(signed: DataFrame, entries: DataFrame, monthly_nav: DataFrame, end: datetime.date = STATEMENT_END) -> DataFrame:
    """Quarterly account of every investor and fund up to ``end``.

    A quarter has a row if anything happened in it or units were held at its
    start. A value is NULL if units are held and the fund has no NAV yet.
    """
    pair = ["investor_id", "fund_id"]

    def quarterly(rows: DataFrame, day: str, **sums: Column) -> DataFrame:
        rows = rows.where(F.col(day) <= F.lit(end)).where("investor_id is not null and fund_id is not null")
        return rows.groupBy(*pair, F.trunc(day, "quarter").alias("quarter")).agg(*[c.alias(n) for n, c in sums.items()])

    cash = quarterly(signed, "txn_date", paid=_total("amount", "capital_call", "fee"), received=_total("amount", "distribution", "redemption"))
    moved = quarterly(entries, "entry_date", change=F.coalesce(F.sum("units"), F.lit(0)))
    active = cash.unionByName(moved, allowMissingColumns=True).groupBy(*pair, "quarter").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("paid", "received", "change")]
    )
    by_pair, last = Window.partitionBy(*pair).orderBy("quarter"), F.trunc(F.lit(end), "quarter")
    active = active.withColumn("units", F.sum("change").over(by_pair))
    until = F.coalesce(F.add_months(F.lead("quarter").over(by_pair), -3), last)
    active = active.withColumn("until", F.when(F.col("units") != 0, until).otherwise(F.col("quarter")))
    rows = active.withColumn("at", F.explode(F.expr("sequence(quarter, until, interval 3 months)")))
    acted = F.col("at") == F.col("quarter")
    rows = rows.select(
        *pair, F.col("at").alias("quarter"), "units", *[F.when(acted, F.col(c)).otherwise(0).alias(c) for c in ("paid", "received", "change")]
    ).withColumn("opening_units", F.col("units") - F.col("change"))
    valued = rows.join(quarterly_nav_df(monthly_nav, end), ["fund_id", "quarter"], "left")
    valued = valued.withColumn("opening_value", _value("opening_units", "opening_nav")).withColumn("closing_value", _value("units", "nav"))
    gain = F.col("closing_value") - F.col("opening_value") + F.col("received") - F.col("paid")
    return valued.select(*pair, "quarter", "units", "opening_value", "paid", "received", "closing_value", gain.alias("gain"))


def fct_commitment_lifecycle(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build and store the commitment fact; returns the stored table."""
    fact = commitment_lifecycle_df(Warehouse(spark, source_dir).signed_transactions)
    return store_table(spark, "fct_commitment_lifecycle", fact, target)


def fund_performance_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    latest = latest_fund_nav_df(monthly_nav_df(wh.stage_nav_monthly))
    return fund_performance_df(wh.stage_funds, wh.signed_transactions, unit_entries(spark, source_dir), latest)


def investor_capital_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return capital_statement_df(wh.signed_transactions, unit_entries(spark, source_dir), monthly_nav_df(wh.stage_nav_monthly))


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

FCT_COMMITMENT_LIFECYCLE_SQL = f"""
WITH s AS (SELECT * FROM ({SIGNED_TRANSACTIONS_SQL}) WHERE investor_id IS NOT NULL AND fund_id IS NOT NULL AND txn_date IS NOT NULL),
c AS (SELECT investor_id, fund_id, coalesce(sum(amount) FILTER (txn_type = 'subscription'), 0) AS committed,
             min(txn_date) FILTER (txn_type = 'subscription') AS committed_on,
             min(txn_date) FILTER (txn_type = 'capital_call') AS first_called_on,
             min(txn_date) FILTER (txn_type = 'distribution') AS first_distributed_on
      FROM s GROUP BY ALL),
r AS (SELECT investor_id, fund_id, txn_date,
             sum(CASE WHEN txn_type = 'capital_call' THEN coalesce(amount, 0) ELSE 0 END) OVER w AS called,
             sum(coalesce(cash_flow, 0)) OVER w AS cash
      FROM s WINDOW w AS (PARTITION BY investor_id, fund_id ORDER BY txn_date)),
below AS (SELECT investor_id, fund_id, min(txn_date) AS below_on FROM r WHERE cash < 0 GROUP BY ALL)
SELECT c.investor_id, c.fund_id, CAST(committed AS BIGINT) AS committed, committed_on, first_called_on,
       min(txn_date) FILTER (txn_date >= first_called_on AND called >= committed) AS fully_called_on,
       first_distributed_on, min(txn_date) FILTER (cash >= 0 AND txn_date > below_on) AS paid_back_on
FROM c JOIN r USING (investor_id, fund_id) LEFT JOIN below USING (investor_id, fund_id)
WHERE committed_on IS NOT NULL GROUP BY ALL
"""

UNIT_ENTRIES_SQL = "SELECT DISTINCT entry_id, investor_id, fund_id, entry_date, units FROM unit_register"

FUND_PERFORMANCE_BENCHMARK_SQL = f"""
WITH f AS (
  SELECT f.fund_id, f.vintage_year, c.called, c.returned,
         CASE WHEN coalesce(u.units, 0) = 0 THEN 0.0 ELSE u.units * n.nav_per_unit END AS residual_value
  FROM ({STAGED_FUNDS_SQL}) f
  JOIN (SELECT fund_id, CAST(coalesce(sum(amount) FILTER (txn_type = 'capital_call'), 0) AS BIGINT) AS called,
               CAST(coalesce(sum(amount) FILTER (txn_type IN ('distribution', 'redemption')), 0) AS BIGINT) AS returned
        FROM ({SIGNED_TRANSACTIONS_SQL}) GROUP BY fund_id) c ON c.fund_id = f.fund_id AND c.called > 0
  LEFT JOIN (SELECT fund_id, CAST(sum(units) AS BIGINT) AS units FROM ({UNIT_ENTRIES_SQL}) GROUP BY fund_id) u ON u.fund_id = f.fund_id
  LEFT JOIN ({LATEST_FUND_NAV_SQL}) n ON n.fund_id = f.fund_id),
m AS (SELECT *, returned / called AS dpi, residual_value / called AS rvpi, returned / called + residual_value / called AS tvpi FROM f)
SELECT fund_id, vintage_year, called, returned, residual_value, dpi, rvpi, tvpi,
       (SELECT count(p.tvpi) FROM m p WHERE p.vintage_year IS NOT DISTINCT FROM m.vintage_year) AS peers,
       CASE WHEN tvpi IS NOT NULL THEN CAST(1 + 4 * (SELECT count(*) FROM m p WHERE p.vintage_year IS NOT DISTINCT FROM m.vintage_year AND p.tvpi > m.tvpi)
         // (SELECT count(p.tvpi) FROM m p WHERE p.vintage_year IS NOT DISTINCT FROM m.vintage_year) AS INTEGER) END AS quartile
FROM m
"""

INVESTOR_CAPITAL_STATEMENT_SQL = f"""
WITH q AS (SELECT CAST(x AS DATE) AS quarter FROM generate_series(DATE '2015-01-01', DATE '2025-10-01', INTERVAL 3 MONTH) t(x)),
acts AS (
  SELECT investor_id, fund_id, txn_date AS d, 0 AS units,
         CASE WHEN txn_type IN ('capital_call', 'fee') THEN coalesce(amount, 0) ELSE 0 END AS paid,
         CASE WHEN txn_type IN ('distribution', 'redemption') THEN coalesce(amount, 0) ELSE 0 END AS received
  FROM ({SIGNED_TRANSACTIONS_SQL})
  UNION ALL SELECT investor_id, fund_id, entry_date, coalesce(units, 0), 0, 0 FROM ({UNIT_ENTRIES_SQL})),
a AS (SELECT investor_id, fund_id, CAST(date_trunc('quarter', d) AS DATE) AS quarter, sum(units) AS units, sum(paid) AS paid, sum(received) AS received
      FROM acts WHERE investor_id IS NOT NULL AND fund_id IS NOT NULL AND d <= DATE '2025-12-31' GROUP BY ALL),
g AS (SELECT p.investor_id, p.fund_id, q.quarter, a.quarter IS NOT NULL AS acted, coalesce(a.paid, 0) AS paid, coalesce(a.received, 0) AS received,
             coalesce(sum(a.units) OVER w, 0) AS units, coalesce(sum(a.units) OVER w, 0) - coalesce(a.units, 0) AS opening_units
      FROM (SELECT DISTINCT investor_id, fund_id FROM a) p CROSS JOIN q LEFT JOIN a USING (investor_id, fund_id, quarter)
      WINDOW w AS (PARTITION BY p.investor_id, p.fund_id ORDER BY q.quarter)),
n AS ({MONTHLY_NAV_SQL}),
fq AS (SELECT f.fund_id, q.quarter, (SELECT max_by(nav, month) FROM n WHERE n.fund_id = f.fund_id AND n.month < q.quarter + INTERVAL 3 MONTH) AS nav,
              (SELECT max_by(nav, month) FROM n WHERE n.fund_id = f.fund_id AND n.month < q.quarter) AS opening_nav
       FROM (SELECT DISTINCT fund_id FROM n) f CROSS JOIN q),
v AS (SELECT g.*, CASE WHEN opening_units = 0 THEN 0.0 ELSE opening_units * opening_nav END AS opening_value,
             CASE WHEN units = 0 THEN 0.0 ELSE units * nav END AS closing_value
      FROM g LEFT JOIN fq USING (fund_id, quarter) WHERE acted OR opening_units <> 0)
SELECT investor_id, fund_id, quarter, CAST(units AS BIGINT) AS units, opening_value, CAST(paid AS BIGINT) AS paid,
       CAST(received AS BIGINT) AS received, closing_value, closing_value - opening_value + received - paid AS gain
FROM v
"""
