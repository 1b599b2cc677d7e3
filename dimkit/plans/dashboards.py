"""Referral chains and approximate dashboards over transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.operators.graph import chain_roots
from dimkit.operators.sketches import heavy_hitters
from dimkit.plans.warehouse import (
    CURRENT_TRANSACTIONS_SQL,
    DIM_DATE_SQL,
    DIM_FUND_SQL,
    DIM_INVESTOR_SQL,
    FCT_CASH_FLOW_SQL,
    Warehouse,
    stored_cash_flow_star,
)


def referral_chain_roots_df(stg_investors: DataFrame) -> DataFrame:
    """Each investor's chain of referrers followed to its origin.

    ``dangling`` marks a chain whose last investor names a referrer that is
    not an investor. Chains that revisit an investor get NULL root and depth.
    """
    roots = chain_roots(stg_investors.select("investor_id", "referred_by_investor_id"), "investor_id", "referred_by_investor_id")
    return roots.select(
        "investor_id",
        F.col("root").alias("root_investor_id"),
        F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("root_parent").isNotNull(), F.lit(False)).alias("dangling"),
    )


def approx_distinct_investors_df(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct investors per fund.

    With a relative standard deviation of 1%, the allowed 5% error is five
    standard deviations; each fund keeps a fixed-size sketch, merged map-side.
    """
    return current.where(F.col("fund_id").isNotNull()).groupBy("fund_id").agg(
        F.approx_count_distinct("investor_id", rsd).alias("approx_investors")
    )


def approx_top_investors_df(current: DataFrame, phi: float = 0.01) -> DataFrame:
    """Investors holding at least ``phi`` of the rows with an investor."""
    hh = heavy_hitters(current, "investor_id", phi)
    return hh.select(F.col("value").alias("investor_id"), F.col("n").alias("est_transactions"))


def cash_flow_cube_df(fact: DataFrame, dim_investor: DataFrame, dim_fund: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Cash flow for every combination of year, asset class and state, with all subtotals.

    ``by_*`` tell which columns a row is grouped by, so a NULL attribute is not
    mistaken for a subtotal. Facts are first summed per investor, asset class and
    year. An investor is then marked once in each year, once in each asset class and
    once at all, so its distinct count in any grouping is a sum of marks, as an investor
    has one state. Only the sums per year, asset class and state, which are few, are
    expanded to the eight groupings.
    """
    measures = ["transactions", "amount", "cash_flow"]
    placed = fact.join(dim_date.select("date_key", "year"), "date_key", "left").join(dim_fund.select("fund_key", "asset_class"), "fund_key", "left")
    sums = placed.groupBy("investor_key", "asset_class", "year").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"), F.sum("cash_flow").alias("cash_flow")
    )
    by_year = Window.partitionBy("investor_key").orderBy("year", "asset_class")
    by_class = Window.partitionBy("investor_key").orderBy("asset_class", "year")
    known = F.col("investor_key").isNotNull()

    def first_of(column: str, by: Window) -> Column:
        before = F.lag(F.struct(column)).over(by)
        return (known & (before.isNull() | ~before[column].eqNullSafe(F.col(column)))).cast("bigint")

    marked = sums.select(
        "*", known.cast("bigint").alias("in_both"), first_of("year", by_year).alias("in_year"), first_of("asset_class", by_class).alias("in_class"),
        (known & (F.row_number().over(by_year) == 1)).cast("bigint").alias("in_all"),
    )
    marks = ["in_both", "in_year", "in_class", "in_all"]
    cells = marked.join(dim_investor.select("investor_key", "state"), "investor_key", "left")
    cells = cells.groupBy("year", "asset_class", "state").agg(*[F.sum(c).alias(c) for c in [*measures, *marks]])
    yearly, classed = F.grouping("year") == 0, F.grouping("asset_class") == 0
    investors = F.when(yearly & classed, F.sum("in_both")).when(yearly, F.sum("in_year")).when(classed, F.sum("in_class")).otherwise(F.sum("in_all"))
    cube = cells.cube("year", "asset_class", "state").agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in ("year", "asset_class", "state")],
        F.sum("transactions").alias("transactions"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("amount", "cash_flow")],
        F.coalesce(investors, F.lit(0)).alias("investors"),
    )
    return cube.select("by_year", "by_asset_class", "by_state", F.col("year").cast("int").alias("year"), "asset_class", "state",
                       F.coalesce("transactions", F.lit(0)).alias("transactions"), "amount", "cash_flow", "investors")


def cash_flow_cube(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The cube over the stored star schema; tables missing in ``target`` are built first."""
    star = stored_cash_flow_star(spark, source_dir, target)
    return cash_flow_cube_df(star["fct_cash_flow"], star["dim_investor"], star["dim_fund"], star["dim_date"])


def referral_chain_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    return referral_chain_roots_df(Warehouse(spark, source_dir).stage_investors)


def approx_distinct_investors_per_fund(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_investors_df(Warehouse(spark, source_dir).current_transactions)


def approx_top_investors_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_investors_df(Warehouse(spark, source_dir).current_transactions)


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

REFERRAL_CHAIN_ROOTS_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT investor_id FROM investors WHERE investor_id IS NOT NULL),
links AS (
  SELECT i.investor_id, CASE WHEN p.investor_id IS NOT NULL THEN i.referred_by_investor_id END AS parent,
         i.referred_by_investor_id AS raw_parent
  FROM investors i LEFT JOIN ids p ON i.referred_by_investor_id = p.investor_id
  WHERE i.investor_id IS NOT NULL
),
walk(start, node, depth, path, cycle) AS (
  SELECT investor_id, investor_id, 0, [investor_id], false FROM links
  UNION ALL
  SELECT w.start, l.parent, w.depth + 1, list_append(w.path, l.parent), list_contains(w.path, l.parent)
  FROM walk w JOIN links l ON w.node = l.investor_id
  WHERE l.parent IS NOT NULL AND NOT w.cycle
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start ORDER BY depth DESC) AS rn FROM walk) WHERE rn = 1
)
SELECT last.start AS investor_id,
       CASE WHEN NOT last.cycle THEN last.node END AS root_investor_id,
       CASE WHEN NOT last.cycle THEN CAST(last.depth AS INTEGER) END AS depth,
       CASE WHEN last.cycle THEN false ELSE l.raw_parent IS NOT NULL END AS dangling
FROM last JOIN links l ON last.node = l.investor_id
"""

APPROX_TOP_INVESTORS_BY_VOLUME_SQL = f"""
WITH c AS (SELECT investor_id FROM ({CURRENT_TRANSACTIONS_SQL}) WHERE investor_id IS NOT NULL)
SELECT investor_id, count(*) AS est_transactions FROM c
GROUP BY investor_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM c)
"""

CASH_FLOW_CUBE_SQL = f"""
WITH f AS (
  SELECT d.year, u.asset_class, i.state, c.amount, c.cash_flow, c.investor_key
  FROM ({FCT_CASH_FLOW_SQL}) c
  LEFT JOIN ({DIM_DATE_SQL}) d ON c.date_key = d.date_key
  LEFT JOIN ({DIM_FUND_SQL}) u ON c.fund_key = u.fund_key
  LEFT JOIN ({DIM_INVESTOR_SQL}) i ON c.investor_key = i.investor_key
)
SELECT grouping(year) = 0 AS by_year, grouping(asset_class) = 0 AS by_asset_class, grouping(state) = 0 AS by_state,
       CAST(year AS INTEGER) AS year, asset_class, state, count(*) AS transactions,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount, CAST(coalesce(sum(cash_flow), 0) AS BIGINT) AS cash_flow,
       count(DISTINCT investor_key) AS investors
FROM f GROUP BY CUBE (year, asset_class, state)
"""
