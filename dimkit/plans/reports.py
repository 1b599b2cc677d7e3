"""Investor and fund reports over the warehouse.

Every report aggregates before it joins: transactions are reduced per
investor (or fund, or month) with partial aggregation, which also absorbs the
hot institutional investor map-side, and only then meet the small side.
Joins to the fund master carry no broadcast hint: Spark broadcasts it when
its measured size is under the broadcast threshold (re-checked at run time
by adaptive execution) and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.columns import (
    clean_code,
    full_name,
    month_start,
    signed_cash_flow,
    sum_only_where,
    sum_where,
    surrogate_key,
)
from dimkit.operators.quality import reconcile
from dimkit.operators.rows import latest_by_max
from dimkit.operators.star import role_play, top_group
from dimkit.plans.warehouse import (
    CURRENT_TRANSACTIONS_SQL,
    LATEST_STATUS_SQL,
    SIGNED_TRANSACTIONS_SQL,
    Warehouse,
)
from dimkit.sources.store import store_at


def investor_summary_df(stg_investors: DataFrame, signed: DataFrame, latest_status: DataFrame) -> DataFrame:
    """The refactored per-investor report, largest commitment first.

    One grouped pass computes every measure (conditional sums instead of one
    scan per measure); missing categories add 0.
    """
    per_investor = (
        signed.where(F.col("investor_id").isNotNull())
        .groupBy("investor_id")
        .agg(
            sum_where(F.col("txn_type") == "subscription", "amount").alias("committed"),
            sum_where(F.col("txn_type") == "capital_call", "amount").alias("called"),
            sum_where(F.col("txn_type") == "distribution", "amount").alias("distributed"),
            sum_where(F.col("txn_type") == "fee", "amount").alias("fees"),
            F.sum("cash_flow").alias("net_cash"),
            F.count_distinct("fund_id").alias("fund_count"),
        )
    )
    inv = stg_investors.select("investor_id", F.col("full_name").alias("investor"), "state")
    status = latest_status.select("investor_id", F.col("status").alias("current_status"))
    return (
        per_investor.join(inv, "investor_id", "inner")
        .join(status, "investor_id", "left")
        .where(F.col("committed") > 0)
        .select(
            "investor_id", "investor", "state", "committed", "called", "distributed",
            "fees", "net_cash", "fund_count", "current_status",
        )
    )


def order_by_commitment(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("committed").desc_nulls_last(), F.col("investor_id").asc())


def top_distribution_asset_class_df(current: DataFrame, stg_funds: DataFrame) -> DataFrame:
    """Per investor, the asset class that paid it the most in distributions.

    Ties go to the alphabetically first class, NULL class last.
    """
    dist = current.where((F.col("txn_type") == "distribution") & F.col("investor_id").isNotNull()).join(
        stg_funds.select("fund_id", "asset_class"), "fund_id", "inner"
    )
    top = top_group(dist, "investor_id", "asset_class", "amount", out_value="distributed")
    return top.select("investor_id", F.col("asset_class").alias("top_asset_class"), "distributed")


def legacy_investor_report_df(investors: DataFrame, current: DataFrame, funds: DataFrame, raw_status: DataFrame) -> DataFrame:
    """The legacy report from raw tables.

    Category sums are NULL when the investor has no transaction of that type,
    the status comes from the raw (not de-duplicated) feed, and the report
    adds the top asset class by distributions.
    """
    per_investor = (
        current.where(F.col("investor_id").isNotNull())
        .groupBy("investor_id")
        .agg(
            sum_only_where(F.col("txn_type") == "subscription", "amount").alias("committed"),
            sum_only_where(F.col("txn_type") == "capital_call", "amount").alias("called"),
            sum_only_where(F.col("txn_type") == "distribution", "amount").alias("distributed"),
            sum_only_where(F.col("txn_type") == "fee", "amount").alias("fees"),
            F.sum(signed_cash_flow("txn_type", "amount")).alias("net_cash"),
            F.count_distinct("fund_id").alias("fund_count"),
        )
    )
    status = latest_by_max(
        raw_status.select("investor_id", "status", "updated_at", "update_id"), "investor_id", ["updated_at", "update_id"]
    ).select("investor_id", F.col("status").alias("current_status"))
    top = top_distribution_asset_class_df(current, funds).select("investor_id", "top_asset_class")
    inv = investors.select(
        "investor_id",
        full_name("first_name", "last_name").alias("investor"),
        clean_code("state").alias("st"),
    )
    return (
        inv.join(per_investor, "investor_id", "inner")
        .where(F.col("committed") > 0)
        .join(status, "investor_id", "left")
        .join(top, "investor_id", "left")
        .select(
            "investor_id", "investor", "st", "committed", "called", "distributed", "fees",
            "net_cash", "current_status", "fund_count", "top_asset_class",
        )
    )


def report_reconciliation_df(summary: DataFrame, legacy: DataFrame) -> DataFrame:
    measures = {
        "investor": "investor",
        "state": "st",
        "committed": "committed",
        "called": "called",
        "distributed": "distributed",
        "fees": "fees",
        "net_cash": "net_cash",
        "fund_count": "fund_count",
        "current_status": "current_status",
    }
    return reconcile(summary, legacy, "investor_id", measures, "summary_value", "legacy_value")


def top_committed_df(summary: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest commitments, ties to the lower id, ranked from 1.

    ``limit`` after ``orderBy`` keeps only ``k`` rows per task before the
    merge, so the numbering window sees at most ``k`` rows.
    """
    top = summary.orderBy(F.col("committed").desc_nulls_last(), F.col("investor_id").asc()).limit(k)
    w = Window.orderBy(F.col("committed").desc_nulls_last(), F.col("investor_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "investor_id", "investor", "committed")


def investor_fund_commitments_df(signed: DataFrame) -> DataFrame:
    return (
        signed.where(F.col("investor_id").isNotNull() & F.col("fund_id").isNotNull())
        .groupBy("investor_id", "fund_id")
        .agg(
            sum_where(F.col("txn_type") == "subscription", "amount").alias("committed"),
            sum_where(F.col("txn_type") == "capital_call", "amount").alias("called"),
            sum_where(F.col("txn_type") == "distribution", "amount").alias("distributed"),
            sum_where(F.col("txn_type") == "fee", "amount").alias("fees"),
            F.sum("cash_flow").alias("net_cash"),
            F.count(F.lit(1)).alias("transactions"),
        )
        .select(
            "investor_id", "fund_id", "committed", "called", "distributed", "fees", "net_cash",
            (F.col("committed") - F.col("called")).alias("unfunded"), "transactions",
        )
    )


def fund_cash_flow_summary_df(signed: DataFrame, stg_funds: DataFrame) -> DataFrame:
    per_fund = (
        signed.where(F.col("fund_id").isNotNull())
        .groupBy("fund_id")
        .agg(
            sum_where(F.col("txn_type") == "subscription", "amount").alias("committed"),
            sum_where(F.col("txn_type") == "capital_call", "amount").alias("called"),
            sum_where(F.col("txn_type") == "distribution", "amount").alias("distributed"),
            sum_where(F.col("txn_type") == "fee", "amount").alias("fees"),
            F.sum("cash_flow").alias("net_cash"),
            F.count_distinct("investor_id").alias("investors"),
        )
    )
    return per_fund.join(stg_funds.select("fund_id", "fund_name", "asset_class"), "fund_id", "left").select(
        "fund_id", "fund_name", "asset_class", "committed", "called", "distributed", "fees", "net_cash", "investors"
    )


def monthly_cash_flow_by_asset_class_df(signed: DataFrame, stg_funds: DataFrame) -> DataFrame:
    """Monthly net cash, calls and distributions per asset class.

    Aggregated per (month, fund) first, so the join to the fund master sees
    one row per fund-month instead of one per transaction.
    """
    per_fund_month = (
        signed.where(F.col("txn_date").isNotNull())
        .groupBy(month_start("txn_date").alias("month"), "fund_id")
        .agg(
            F.sum("cash_flow").alias("net_cash"),
            F.sum(F.when(F.col("txn_type") == "capital_call", F.col("amount"))).alias("called"),
            F.sum(F.when(F.col("txn_type") == "distribution", F.col("amount"))).alias("distributed"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    with_class = per_fund_month.join(stg_funds.select("fund_id", "asset_class"), "fund_id", "left")
    return with_class.groupBy("month", "asset_class").agg(
        F.coalesce(F.sum("net_cash"), F.lit(0)).cast("bigint").alias("net_cash"),
        F.coalesce(F.sum("called"), F.lit(0)).cast("bigint").alias("called"),
        F.coalesce(F.sum("distributed"), F.lit(0)).cast("bigint").alias("distributed"),
        F.sum("transactions").cast("bigint").alias("transactions"),
    )


def fund_investor_counts_df(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("fund_id").isNotNull())
        .groupBy("fund_id")
        .agg(
            F.count_distinct("investor_id").alias("investors"),
            F.count_distinct(F.when(F.col("txn_type") == "subscription", F.col("investor_id"))).alias("committed_investors"),
        )
    )


def vintage_cash_flow_summary_df(signed: DataFrame, stg_funds: DataFrame) -> DataFrame:
    per_fund = signed.groupBy("fund_id").agg(
        F.sum(F.when(F.col("txn_type") == "capital_call", F.col("amount"))).alias("called"),
        F.sum(F.when(F.col("txn_type").isin("distribution", "redemption"), F.col("amount"))).alias("returned"),
        F.sum(F.when(F.col("txn_type") == "fee", F.col("amount"))).alias("fees"),
    )
    joined = per_fund.join(stg_funds.select("fund_id", "vintage_year", "asset_class"), "fund_id", "inner")
    g = joined.groupBy("vintage_year", "asset_class").agg(
        F.coalesce(F.sum("called"), F.lit(0)).cast("bigint").alias("called"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("returned"),
        F.coalesce(F.sum("fees"), F.lit(0)).cast("bigint").alias("fees"),
    )
    return g.withColumn(
        "dpi", F.when(F.col("called") != 0, F.col("returned").cast("double") / F.col("called").cast("double"))
    )


def investor_cumulative_cash_flow_df(signed: DataFrame) -> DataFrame:
    """Daily and running net cash per investor.

    Rows are reduced per (investor, day) before the window, so the running
    sum of even the largest investor sorts at most one row per day.
    """
    daily = (
        signed.where(F.col("investor_id").isNotNull() & F.col("txn_date").isNotNull())
        .groupBy("investor_id", "txn_date")
        .agg(
            F.sum(F.coalesce(F.col("cash_flow"), F.lit(0))).alias("day_net"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    w = Window.partitionBy("investor_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "investor_id", "txn_date", "day_net", F.sum("day_net").over(w).alias("cumulative_net"), "transactions"
    )


def referral_summary_df(stg_investors: DataFrame, signed: DataFrame) -> DataFrame:
    """Per referrer: referrals and what the referred investors committed (one level)."""
    committed = (
        signed.where((F.col("txn_type") == "subscription") & F.col("investor_id").isNotNull())
        .groupBy("investor_id")
        .agg(F.sum("amount").alias("_committed"))
    )
    referred = stg_investors.where(F.col("referred_by_investor_id").isNotNull()).select(
        "investor_id", "referred_by_investor_id"
    )
    per_referrer = (
        referred.join(committed, "investor_id", "left")
        .groupBy(F.col("referred_by_investor_id").alias("referrer_id"))
        .agg(
            F.count(F.lit(1)).alias("referred"),
            F.coalesce(F.sum("_committed"), F.lit(0)).cast("bigint").alias("referred_committed"),
        )
    )
    known = stg_investors.select(F.col("investor_id").alias("_known_id")).where(F.col("_known_id").isNotNull()).distinct()
    return per_referrer.join(known, F.col("referrer_id") == F.col("_known_id"), "left").select(
        "referrer_id",
        F.col("_known_id").isNotNull().alias("referrer_known"),
        "referred",
        "referred_committed",
    )


def signup_cohort_cash_flow_df(stg_investors: DataFrame, signed: DataFrame) -> DataFrame:
    per_investor = signed.where(F.col("investor_id").isNotNull()).groupBy("investor_id").agg(
        F.sum(F.when(F.col("txn_type") == "subscription", F.col("amount"))).alias("_committed"),
        F.sum("cash_flow").alias("_net"),
    )
    inv = stg_investors.select("investor_id", month_start("signup_date").alias("cohort"))
    return (
        inv.join(per_investor.withColumn("_active", F.lit(True)), "investor_id", "left")
        .groupBy("cohort")
        .agg(
            F.count(F.lit(1)).alias("investors"),
            F.count_if(F.col("_active").isNotNull()).alias("active_investors"),
            F.coalesce(F.sum("_committed"), F.lit(0)).cast("bigint").alias("committed"),
            F.coalesce(F.sum("_net"), F.lit(0)).cast("bigint").alias("net_cash"),
        )
    )


def cash_flow_date_roles_df(signed: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The calendar role-played as trade date and load date on each transaction."""
    base = signed.select("transaction_id", "txn_date", F.to_date("_loaded_at").alias("load_date"))
    attrs = {"date_key": "_date_key", "day_of_week": "_day_of_week", "is_weekend": "_is_weekend"}
    played = role_play(base, dim_date, {"txn": "txn_date", "load": "load_date"}, attrs)
    return played.select(
        "transaction_id",
        "txn_date_key",
        "txn_day_of_week",
        "txn_is_weekend",
        "load_date",
        "load_date_key",
        "load_day_of_week",
        "load_is_weekend",
        F.datediff("load_date", "txn_date").cast("int").alias("load_lag_days"),
    )


def investor_fund_keys_df(current: DataFrame) -> DataFrame:
    return current.groupBy("investor_id", "fund_id").agg(F.count(F.lit(1)).alias("transactions")).select(
        "investor_id", "fund_id", surrogate_key(["investor_id", "fund_id"]).alias("pair_key"), "transactions"
    )


def fund_commitment_pacing_df(signed: DataFrame) -> DataFrame:
    """How fast each fund draws down what investors committed.

    Per fund and month with transactions: that month's commitments and
    calls, their running totals, and the paid-in ratio (cumulative called over
    cumulative committed; NULL while nothing is committed). Transactions are
    reduced per (fund, month) before the running window, so the window sees
    one row per month.
    """
    t = F.col("txn_type")
    monthly = (
        signed.where(F.col("fund_id").isNotNull() & F.col("txn_date").isNotNull())
        .groupBy("fund_id", month_start("txn_date").alias("month"))
        .agg(
            F.coalesce(F.sum(F.when(t == "subscription", F.col("amount"))), F.lit(0)).cast("bigint").alias("committed"),
            F.coalesce(F.sum(F.when(t == "capital_call", F.col("amount"))), F.lit(0)).cast("bigint").alias("called"),
        )
    )
    w = Window.partitionBy("fund_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paced = monthly.select(
        "fund_id", "month", "committed", "called",
        F.sum("committed").over(w).alias("cumulative_committed"),
        F.sum("called").over(w).alias("cumulative_called"),
    )
    return paced.withColumn(
        "paid_in_ratio",
        F.when(F.col("cumulative_committed") != 0,
               F.col("cumulative_called").cast("double") / F.col("cumulative_committed").cast("double")),
    )


# --- jobs -------------------------------------------------------------------

def investor_summary(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build and store the refactored investor report; returns it ordered."""
    wh = Warehouse(spark, source_dir)
    store = store_at(spark, target, "reports")
    store.write("investor_summary", investor_summary_df(wh.stage_investors, wh.signed_transactions, wh.latest_investor_status))
    return order_by_commitment(store.read("investor_summary"))


def legacy_investor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return legacy_investor_report_df(wh.raw.investors, wh.current_transactions, wh.raw.funds, wh.raw.status_updates)


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    summary = investor_summary_df(wh.stage_investors, wh.signed_transactions, wh.latest_investor_status)
    legacy = legacy_investor_report_df(wh.raw.investors, wh.current_transactions, wh.raw.funds, wh.raw.status_updates)
    return report_reconciliation_df(summary, legacy)


def top_distribution_asset_class(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return top_distribution_asset_class_df(wh.current_transactions, wh.stage_funds)


def top_committed_investors(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return top_committed_df(investor_summary_df(wh.stage_investors, wh.signed_transactions, wh.latest_investor_status), k)


def investor_fund_commitments(spark: SparkSession, source_dir: str) -> DataFrame:
    return investor_fund_commitments_df(Warehouse(spark, source_dir).signed_transactions)


def fund_cash_flow_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return fund_cash_flow_summary_df(wh.signed_transactions, wh.stage_funds)


def monthly_cash_flow_by_asset_class(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return monthly_cash_flow_by_asset_class_df(wh.signed_transactions, wh.stage_funds)


def fund_investor_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fund_investor_counts_df(Warehouse(spark, source_dir).current_transactions)


def vintage_cash_flow_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return vintage_cash_flow_summary_df(wh.signed_transactions, wh.stage_funds)


def investor_cumulative_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return investor_cumulative_cash_flow_df(Warehouse(spark, source_dir).signed_transactions)


def referral_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return referral_summary_df(wh.stage_investors, wh.signed_transactions)


def signup_cohort_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return signup_cohort_cash_flow_df(wh.stage_investors, wh.signed_transactions)


def cash_flow_date_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return cash_flow_date_roles_df(wh.signed_transactions, wh.dim_date)


def fund_commitment_pacing(spark: SparkSession, source_dir: str) -> DataFrame:
    return fund_commitment_pacing_df(Warehouse(spark, source_dir).signed_transactions)


def investor_fund_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return investor_fund_keys_df(Warehouse(spark, source_dir).current_transactions)


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

INVESTOR_SUMMARY_SQL = f"""
WITH a AS (
  SELECT investor_id,
         sum(CASE WHEN txn_type = 'subscription' THEN amount ELSE 0 END) AS committed,
         sum(CASE WHEN txn_type = 'capital_call' THEN amount ELSE 0 END) AS called,
         sum(CASE WHEN txn_type = 'distribution' THEN amount ELSE 0 END) AS distributed,
         sum(CASE WHEN txn_type = 'fee' THEN amount ELSE 0 END) AS fees,
         sum(cash_flow) AS net_cash,
         count(DISTINCT fund_id) AS fund_count
  FROM ({SIGNED_TRANSACTIONS_SQL}) WHERE investor_id IS NOT NULL GROUP BY investor_id
)
SELECT a.investor_id, i.first_name || ' ' || i.last_name AS investor, upper(trim(i.state, ' ')) AS state,
       CAST(committed AS BIGINT) AS committed, CAST(called AS BIGINT) AS called,
       CAST(distributed AS BIGINT) AS distributed, CAST(fees AS BIGINT) AS fees,
       CAST(net_cash AS BIGINT) AS net_cash, CAST(fund_count AS BIGINT) AS fund_count,
       l.status AS current_status
FROM a JOIN investors i ON a.investor_id = i.investor_id
LEFT JOIN ({LATEST_STATUS_SQL}) l ON a.investor_id = l.investor_id
WHERE committed > 0
"""

TOP_DISTRIBUTION_ASSET_CLASS_SQL = f"""
WITH t AS (
  SELECT c.investor_id, f.asset_class, sum(c.amount) AS total
  FROM ({CURRENT_TRANSACTIONS_SQL}) c JOIN funds f ON c.fund_id = f.fund_id
  WHERE c.txn_type = 'distribution' AND c.investor_id IS NOT NULL
  GROUP BY c.investor_id, f.asset_class
)
SELECT investor_id, asset_class AS top_asset_class, CAST(total AS BIGINT) AS distributed
FROM (
  SELECT *, row_number() OVER (PARTITION BY investor_id ORDER BY total DESC NULLS LAST, asset_class ASC NULLS LAST) AS rn
  FROM t
) WHERE rn = 1
"""

LEGACY_INVESTOR_REPORT_SQL = f"""
WITH c AS ({CURRENT_TRANSACTIONS_SQL}),
a AS (
  SELECT investor_id,
         sum(CASE WHEN txn_type = 'subscription' THEN amount END) AS committed,
         sum(CASE WHEN txn_type = 'capital_call' THEN amount END) AS called,
         sum(CASE WHEN txn_type = 'distribution' THEN amount END) AS distributed,
         sum(CASE WHEN txn_type = 'fee' THEN amount END) AS fees,
         sum(CASE WHEN txn_type IN ('capital_call', 'fee') THEN -amount
                  WHEN txn_type IN ('distribution', 'redemption') THEN amount ELSE 0 END) AS net_cash,
         count(DISTINCT fund_id) AS fund_count
  FROM c WHERE investor_id IS NOT NULL GROUP BY investor_id
),
s AS (
  SELECT investor_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY investor_id ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM investor_status_updates
  ) WHERE rn = 1
),
t AS ({TOP_DISTRIBUTION_ASSET_CLASS_SQL})
SELECT i.investor_id, i.first_name || ' ' || i.last_name AS investor, upper(trim(i.state, ' ')) AS st,
       CAST(a.committed AS BIGINT) AS committed, CAST(a.called AS BIGINT) AS called,
       CAST(a.distributed AS BIGINT) AS distributed, CAST(a.fees AS BIGINT) AS fees,
       CAST(a.net_cash AS BIGINT) AS net_cash, s.status AS current_status,
       CAST(a.fund_count AS BIGINT) AS fund_count, t.top_asset_class
FROM investors i JOIN a ON i.investor_id = a.investor_id
LEFT JOIN s ON i.investor_id = s.investor_id
LEFT JOIN t ON i.investor_id = t.investor_id
WHERE a.committed > 0
"""

INVESTOR_FUND_COMMITMENTS_SQL = f"""
SELECT investor_id, fund_id,
       CAST(sum(CASE WHEN txn_type = 'subscription' THEN amount ELSE 0 END) AS BIGINT) AS committed,
       CAST(sum(CASE WHEN txn_type = 'capital_call' THEN amount ELSE 0 END) AS BIGINT) AS called,
       CAST(sum(CASE WHEN txn_type = 'distribution' THEN amount ELSE 0 END) AS BIGINT) AS distributed,
       CAST(sum(CASE WHEN txn_type = 'fee' THEN amount ELSE 0 END) AS BIGINT) AS fees,
       CAST(sum(cash_flow) AS BIGINT) AS net_cash,
       CAST(sum(CASE WHEN txn_type = 'subscription' THEN amount ELSE 0 END)
            - sum(CASE WHEN txn_type = 'capital_call' THEN amount ELSE 0 END) AS BIGINT) AS unfunded,
       count(*) AS transactions
FROM ({SIGNED_TRANSACTIONS_SQL})
WHERE investor_id IS NOT NULL AND fund_id IS NOT NULL
GROUP BY investor_id, fund_id
"""

FUND_CASH_FLOW_SUMMARY_SQL = f"""
WITH a AS (
  SELECT fund_id,
         sum(CASE WHEN txn_type = 'subscription' THEN amount ELSE 0 END) AS committed,
         sum(CASE WHEN txn_type = 'capital_call' THEN amount ELSE 0 END) AS called,
         sum(CASE WHEN txn_type = 'distribution' THEN amount ELSE 0 END) AS distributed,
         sum(CASE WHEN txn_type = 'fee' THEN amount ELSE 0 END) AS fees,
         sum(cash_flow) AS net_cash,
         count(DISTINCT investor_id) AS investors
  FROM ({SIGNED_TRANSACTIONS_SQL}) WHERE fund_id IS NOT NULL GROUP BY fund_id
)
SELECT a.fund_id, f.fund_name, f.asset_class, CAST(committed AS BIGINT) AS committed,
       CAST(called AS BIGINT) AS called, CAST(distributed AS BIGINT) AS distributed,
       CAST(fees AS BIGINT) AS fees, CAST(net_cash AS BIGINT) AS net_cash, investors
FROM a LEFT JOIN funds f ON a.fund_id = f.fund_id
"""

MONTHLY_CASH_FLOW_BY_ASSET_CLASS_SQL = f"""
SELECT CAST(date_trunc('month', s.txn_date) AS DATE) AS month, f.asset_class,
       CAST(coalesce(sum(s.cash_flow), 0) AS BIGINT) AS net_cash,
       CAST(coalesce(sum(CASE WHEN s.txn_type = 'capital_call' THEN s.amount END), 0) AS BIGINT) AS called,
       CAST(coalesce(sum(CASE WHEN s.txn_type = 'distribution' THEN s.amount END), 0) AS BIGINT) AS distributed,
       count(*) AS transactions
FROM ({SIGNED_TRANSACTIONS_SQL}) s LEFT JOIN funds f ON s.fund_id = f.fund_id
WHERE s.txn_date IS NOT NULL
GROUP BY 1, 2
"""

FUND_INVESTOR_COUNTS_SQL = f"""
SELECT fund_id, count(DISTINCT investor_id) AS investors,
       count(DISTINCT CASE WHEN txn_type = 'subscription' THEN investor_id END) AS committed_investors
FROM ({CURRENT_TRANSACTIONS_SQL}) WHERE fund_id IS NOT NULL GROUP BY fund_id
"""

VINTAGE_CASH_FLOW_SUMMARY_SQL = f"""
WITH g AS (
  SELECT f.vintage_year, f.asset_class,
         coalesce(sum(CASE WHEN s.txn_type = 'capital_call' THEN s.amount END), 0) AS called,
         coalesce(sum(CASE WHEN s.txn_type IN ('distribution', 'redemption') THEN s.amount END), 0) AS returned,
         coalesce(sum(CASE WHEN s.txn_type = 'fee' THEN s.amount END), 0) AS fees
  FROM ({SIGNED_TRANSACTIONS_SQL}) s JOIN funds f ON s.fund_id = f.fund_id
  GROUP BY 1, 2
)
SELECT vintage_year, asset_class, CAST(called AS BIGINT) AS called, CAST(returned AS BIGINT) AS returned,
       CAST(fees AS BIGINT) AS fees,
       CASE WHEN called <> 0 THEN CAST(returned AS DOUBLE) / CAST(called AS DOUBLE) END AS dpi
FROM g
"""

INVESTOR_CUMULATIVE_CASH_FLOW_SQL = f"""
WITH d AS (
  SELECT investor_id, txn_date, sum(coalesce(cash_flow, 0)) AS day_net, count(*) AS transactions
  FROM ({SIGNED_TRANSACTIONS_SQL})
  WHERE investor_id IS NOT NULL AND txn_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT investor_id, txn_date, CAST(day_net AS BIGINT) AS day_net,
       CAST(sum(day_net) OVER (PARTITION BY investor_id ORDER BY txn_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_net,
       transactions
FROM d
"""

REFERRAL_SUMMARY_SQL = f"""
WITH c AS (
  SELECT investor_id, sum(amount) AS committed
  FROM ({SIGNED_TRANSACTIONS_SQL}) WHERE txn_type = 'subscription' AND investor_id IS NOT NULL
  GROUP BY investor_id
), r AS (
  SELECT i.referred_by_investor_id AS referrer_id, count(*) AS referred,
         coalesce(sum(c.committed), 0) AS referred_committed
  FROM investors i LEFT JOIN c ON i.investor_id = c.investor_id
  WHERE i.referred_by_investor_id IS NOT NULL
  GROUP BY 1
)
SELECT referrer_id, referrer_id IN (SELECT investor_id FROM investors) AS referrer_known,
       referred, CAST(referred_committed AS BIGINT) AS referred_committed
FROM r
"""

SIGNUP_COHORT_CASH_FLOW_SQL = f"""
WITH p AS (
  SELECT investor_id, sum(CASE WHEN txn_type = 'subscription' THEN amount END) AS committed,
         sum(cash_flow) AS net
  FROM ({SIGNED_TRANSACTIONS_SQL}) WHERE investor_id IS NOT NULL GROUP BY investor_id
)
SELECT CAST(date_trunc('month', i.signup_date) AS DATE) AS cohort, count(*) AS investors,
       count(p.investor_id) AS active_investors,
       CAST(coalesce(sum(p.committed), 0) AS BIGINT) AS committed,
       CAST(coalesce(sum(p.net), 0) AS BIGINT) AS net_cash
FROM investors i LEFT JOIN p ON i.investor_id = p.investor_id
GROUP BY 1
"""

INVESTOR_FUND_KEYS_SQL = f"""
SELECT investor_id, fund_id,
       md5(coalesce(CAST(investor_id AS VARCHAR), '_null_') || '-' || coalesce(CAST(fund_id AS VARCHAR), '_null_')) AS pair_key,
       count(*) AS transactions
FROM ({CURRENT_TRANSACTIONS_SQL}) GROUP BY investor_id, fund_id
"""

TOP_COMMITTED_INVESTORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY committed DESC, investor_id) AS INTEGER) AS rank,
       investor_id, investor, committed
FROM ({INVESTOR_SUMMARY_SQL})
ORDER BY committed DESC, investor_id
LIMIT 100
"""

CASH_FLOW_DATE_ROLES_SQL = f"""
WITH d AS (
  SELECT min(x) AS lo, max(x) AS hi
  FROM (SELECT txn_date AS x FROM transactions UNION ALL SELECT as_of_month FROM nav_monthly)
), s AS ({SIGNED_TRANSACTIONS_SQL})
SELECT transaction_id,
       CASE WHEN txn_date BETWEEN lo AND hi THEN CAST(strftime(txn_date, '%Y%m%d') AS INTEGER) END AS txn_date_key,
       CASE WHEN txn_date BETWEEN lo AND hi THEN CAST(dayofweek(txn_date) AS INTEGER) END AS txn_day_of_week,
       CASE WHEN txn_date BETWEEN lo AND hi THEN dayofweek(txn_date) IN (0, 6) END AS txn_is_weekend,
       CAST(_loaded_at AS DATE) AS load_date,
       CASE WHEN CAST(_loaded_at AS DATE) BETWEEN lo AND hi
            THEN CAST(strftime(CAST(_loaded_at AS DATE), '%Y%m%d') AS INTEGER) END AS load_date_key,
       CASE WHEN CAST(_loaded_at AS DATE) BETWEEN lo AND hi
            THEN CAST(dayofweek(CAST(_loaded_at AS DATE)) AS INTEGER) END AS load_day_of_week,
       CASE WHEN CAST(_loaded_at AS DATE) BETWEEN lo AND hi
            THEN dayofweek(CAST(_loaded_at AS DATE)) IN (0, 6) END AS load_is_weekend,
       CAST(CAST(_loaded_at AS DATE) - txn_date AS INTEGER) AS load_lag_days
FROM s, d
"""

FUND_COMMITMENT_PACING_SQL = f"""
WITH m AS (
  SELECT fund_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
         CAST(coalesce(sum(CASE WHEN txn_type = 'subscription' THEN amount END), 0) AS BIGINT) AS committed,
         CAST(coalesce(sum(CASE WHEN txn_type = 'capital_call' THEN amount END), 0) AS BIGINT) AS called
  FROM ({SIGNED_TRANSACTIONS_SQL}) WHERE fund_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT *, CAST(sum(committed) OVER w AS BIGINT) AS cumulative_committed,
         CAST(sum(called) OVER w AS BIGINT) AS cumulative_called
  FROM m WINDOW w AS (PARTITION BY fund_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT fund_id, month, committed, called, cumulative_committed, cumulative_called,
       CASE WHEN cumulative_committed <> 0 THEN CAST(cumulative_called AS DOUBLE) / cumulative_committed END
         AS paid_in_ratio
FROM c
"""


def _reconciliation_sql() -> str:
    measures = [
        ("investor", "investor"), ("state", "st"), ("committed", "committed"), ("called", "called"),
        ("distributed", "distributed"), ("fees", "fees"), ("net_cash", "net_cash"),
        ("fund_count", "fund_count"), ("current_status", "current_status"),
    ]
    diffs = "\nUNION ALL\n".join(
        f"SELECT s.investor_id, '{m}' AS measure, CAST(s.{m} AS VARCHAR) AS summary_value, "
        f"CAST(l.{lc} AS VARCHAR) AS legacy_value FROM s JOIN l ON s.investor_id = l.investor_id "
        f"WHERE s.{m} IS DISTINCT FROM l.{lc}"
        for m, lc in measures
    )
    return f"""
WITH s AS ({INVESTOR_SUMMARY_SQL}), l AS ({LEGACY_INVESTOR_REPORT_SQL})
{diffs}
UNION ALL
SELECT coalesce(s.investor_id, l.investor_id), 'row',
       CASE WHEN s.investor_id IS NOT NULL THEN 'present' END,
       CASE WHEN l.investor_id IS NOT NULL THEN 'present' END
FROM s FULL OUTER JOIN l ON s.investor_id = l.investor_id
WHERE s.investor_id IS NULL OR l.investor_id IS NULL
"""


REPORT_RECONCILIATION_SQL = _reconciliation_sql()
