"""Monthly NAV: a semi-additive periodic snapshot.

NAV per unit may be averaged over time or summed across funds within one
month, never summed across months. Every query starts from the monthly value
of a fund: the mean of the month's distinct non-NULL reports, so exact
repeats count once and a restatement is averaged with the original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.columns import month_start
from dimkit.operators.star import monthly_value
from dimkit.plans.warehouse import Warehouse


def monthly_nav_df(stg_nav: DataFrame) -> DataFrame:
    """``fund_id, month, nav``: one value per fund and month that has one."""
    return monthly_value(stg_nav, "fund_id", "as_of_month", "nav_per_unit", month="month", out="nav")


def fund_nav_average_df(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("nav").alias("avg_nav"),
        F.min("nav").alias("min_nav"),
        F.max("nav").alias("max_nav"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def monthly_nav_total_by_asset_class_df(monthly: DataFrame, stg_funds: DataFrame) -> DataFrame:
    """Per month and asset class: funds, total and average NAV within the month."""
    funds = stg_funds.select("fund_id", "asset_class")
    return (
        monthly.join(funds, "fund_id", "inner")
        .groupBy("month", "asset_class")
        .agg(F.count(F.lit(1)).alias("funds"), F.sum("nav").alias("nav_total"))
        .withColumn("nav_avg", F.col("nav_total") / F.col("funds"))
    )


def latest_fund_nav_df(monthly: DataFrame) -> DataFrame:
    latest = monthly.groupBy("fund_id").agg(F.max_by(F.struct("month", "nav"), "month").alias("_l"))
    return latest.select("fund_id", F.col("_l.month").alias("as_of_month"), F.col("_l.nav").alias("nav_per_unit"))


def nav_monthly_returns_df(monthly: DataFrame) -> DataFrame:
    """Month-over-month return where the calendar month before also has a NAV.

    A self-join on ``(fund, month - 1)`` rather than ``lag``, so a gap never
    pairs a month with an older one.
    """
    prev = monthly.select("fund_id", F.add_months("month", 1).alias("month"), F.col("nav").alias("prev_nav"))
    return monthly.join(prev, ["fund_id", "month"], "inner").select(
        "fund_id", "month", "nav", "prev_nav", (F.col("nav") / F.col("prev_nav") - 1).alias("ret")
    )


def nav_month_gaps_df(stg_nav: DataFrame) -> DataFrame:
    """Months strictly between a fund's first and last reported month with no row.

    The candidate months of a fund are generated from its own bounds (at most
    a few hundred per fund) and anti-joined with the months it reported.
    """
    months = stg_nav.select("fund_id", month_start("as_of_month").alias("month")).distinct()
    bounds = months.groupBy("fund_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    span = bounds.select(
        "fund_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("missing_month")
    )
    return span.join(months, (span.fund_id == months.fund_id) & (span.missing_month == months.month), "left_anti")


def nav_restatement_check_df(stg_nav: DataFrame) -> DataFrame:
    return (
        stg_nav.groupBy("fund_id", month_start("as_of_month").alias("month"))
        .agg(
            F.count_distinct("nav_per_unit").alias("distinct_values"),
            F.min("nav_per_unit").alias("min_nav"),
            F.max("nav_per_unit").alias("max_nav"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where("distinct_values > 1")
    )


def approx_nav_quantiles_by_month_df(monthly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of fund NAV per month.

    ``percentile_approx`` keeps a mergeable quantile sketch per month, so the
    work is one partial aggregation; with ``accuracy`` 10,000 the rank error
    is at most funds / 10,000.
    """
    return monthly.groupBy("month").agg(
        F.count(F.lit(1)).alias("funds"),
        F.percentile_approx("nav", [0.5, 0.9], accuracy).alias("_q"),
    ).select("month", "funds", F.col("_q")[0].alias("p50_nav"), F.col("_q")[1].alias("p90_nav"))


def fund_nav_drawdown_df(monthly: DataFrame) -> DataFrame:
    """Peak-to-trough decline of each fund's monthly NAV.

    Per fund: the peak monthly NAV so far at its latest month, the latest
    NAV, the current drawdown (latest / running peak - 1) and the worst
    drawdown over its history with the month it happened (the earliest such
    month on ties). A running maximum per fund over at most a few hundred
    months, then one aggregation.
    """
    w = Window.partitionBy("fund_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dd = monthly.select("fund_id", "month", "nav", F.max("nav").over(w).alias("peak")).withColumn(
        "drawdown", F.col("nav") / F.col("peak") - 1
    )
    return dd.groupBy("fund_id").agg(
        F.max_by(F.struct("month", "nav", "peak", "drawdown"), "month").alias("_last"),
        F.min_by(F.struct("drawdown", "month"), F.struct("drawdown", "month")).alias("_worst"),
    ).select(
        "fund_id",
        F.col("_last.month").alias("last_month"),
        F.col("_last.nav").alias("last_nav"),
        F.col("_last.peak").alias("peak_nav"),
        F.col("_last.drawdown").alias("current_drawdown"),
        F.col("_worst.drawdown").alias("max_drawdown"),
        F.col("_worst.month").alias("max_drawdown_month"),
    )


# --- jobs -------------------------------------------------------------------

def _monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_nav_df(Warehouse(spark, source_dir).stage_nav_monthly)


def fund_nav_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return fund_nav_average_df(_monthly(spark, source_dir))


def monthly_nav_total_by_asset_class(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return monthly_nav_total_by_asset_class_df(monthly_nav_df(wh.stage_nav_monthly), wh.stage_funds)


def latest_fund_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_fund_nav_df(_monthly(spark, source_dir))


def nav_monthly_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return nav_monthly_returns_df(_monthly(spark, source_dir))


def nav_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return nav_month_gaps_df(Warehouse(spark, source_dir).stage_nav_monthly)


def nav_restatement_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return nav_restatement_check_df(Warehouse(spark, source_dir).stage_nav_monthly)


def fund_nav_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return fund_nav_drawdown_df(_monthly(spark, source_dir))


def approx_nav_quantiles_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_nav_quantiles_by_month_df(_monthly(spark, source_dir))



# --- reference SQL (DuckDB dialect, over views named after the sources) -----

MONTHLY_NAV_SQL = """
SELECT fund_id, month, avg(nav_per_unit) AS nav
FROM (SELECT DISTINCT fund_id, CAST(date_trunc('month', as_of_month) AS DATE) AS month, nav_per_unit
      FROM nav_monthly WHERE nav_per_unit IS NOT NULL)
GROUP BY fund_id, month
"""

FUND_NAV_AVERAGE_SQL = f"""
SELECT fund_id, count(*) AS months, avg(nav) AS avg_nav, min(nav) AS min_nav, max(nav) AS max_nav,
       min(month) AS first_month, max(month) AS last_month
FROM ({MONTHLY_NAV_SQL}) GROUP BY fund_id
"""

MONTHLY_NAV_TOTAL_BY_ASSET_CLASS_SQL = f"""
SELECT m.month, f.asset_class, count(*) AS funds, sum(m.nav) AS nav_total, sum(m.nav) / count(*) AS nav_avg
FROM ({MONTHLY_NAV_SQL}) m JOIN funds f ON m.fund_id = f.fund_id
GROUP BY m.month, f.asset_class
"""

LATEST_FUND_NAV_SQL = f"""
SELECT fund_id, month AS as_of_month, nav AS nav_per_unit
FROM (SELECT *, row_number() OVER (PARTITION BY fund_id ORDER BY month DESC) AS rn FROM ({MONTHLY_NAV_SQL}))
WHERE rn = 1
"""

NAV_MONTHLY_RETURNS_SQL = f"""
SELECT a.fund_id, a.month, a.nav, b.nav AS prev_nav, a.nav / b.nav - 1 AS ret
FROM ({MONTHLY_NAV_SQL}) a JOIN ({MONTHLY_NAV_SQL}) b
  ON a.fund_id = b.fund_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

NAV_MONTH_GAPS_SQL = """
WITH m AS (SELECT DISTINCT fund_id, CAST(date_trunc('month', as_of_month) AS DATE) AS month FROM nav_monthly),
b AS (SELECT fund_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY fund_id),
s AS (SELECT fund_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM b)
SELECT s.fund_id, s.missing_month FROM s
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.fund_id = s.fund_id AND m.month = s.missing_month)
"""

NAV_RESTATEMENT_CHECK_SQL = """
SELECT fund_id, CAST(date_trunc('month', as_of_month) AS DATE) AS month,
       count(DISTINCT nav_per_unit) AS distinct_values, min(nav_per_unit) AS min_nav,
       max(nav_per_unit) AS max_nav, count(*) AS rows
FROM nav_monthly GROUP BY 1, 2 HAVING count(DISTINCT nav_per_unit) > 1
"""

FUND_NAV_DRAWDOWN_SQL = f"""
WITH d AS (
  SELECT fund_id, month, nav, max(nav) OVER w AS peak, nav / max(nav) OVER w - 1 AS drawdown
  FROM ({MONTHLY_NAV_SQL})
  WINDOW w AS (PARTITION BY fund_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fund_id ORDER BY month DESC) AS rn FROM d) WHERE rn = 1
), worst AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fund_id ORDER BY drawdown, month) AS rn FROM d) WHERE rn = 1
)
SELECT l.fund_id, l.month AS last_month, l.nav AS last_nav, l.peak AS peak_nav, l.drawdown AS current_drawdown,
       w.drawdown AS max_drawdown, w.month AS max_drawdown_month
FROM last l JOIN worst w ON l.fund_id = w.fund_id
"""
