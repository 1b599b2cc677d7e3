"""How each fund's quarterly cash flow has moved since the books closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.columns import sum_where
from dimkit.plans.warehouse import SIGNED_TRANSACTIONS_SQL, STAGED_TRANSACTIONS_SQL, Warehouse, signed_transactions_df

#: A quarter's books close this many days after it ends.
CLOSE_DAYS = 15


def restatements_since_close(deliveries: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Per fund and quarter: the cash flow as reported at the close, late transactions,
    later corrections, and the cash flow as known now.

    A delivery holds until the next one of its transaction, so it was reported if it was
    in force when its own quarter closed. One window over each transaction's deliveries
    tells that for all quarters at once.
    """
    w = Window.partitionBy("transaction_id")
    in_time = w.orderBy("_loaded_at")
    quarter = F.trunc("txn_date", "quarter")
    versions = signed_transactions_df(deliveries).select(
        "fund_id", quarter.alias("quarter"), F.coalesce("cash_flow", F.lit(0)).alias("cash"), "_loaded_at",
        F.lead("_loaded_at").over(in_time).alias("_next"), F.min("_loaded_at").over(w).alias("_first"),
        F.date_add(F.add_months(quarter, 3), close_days).cast("timestamp_ntz").alias("_close"),
    ).where("quarter IS NOT NULL AND NOT _next <=> _loaded_at")  # copies of a delivery count once
    now = F.col("_next").isNull()
    at_close = (F.col("_loaded_at") < F.col("_close")) & (now | (F.col("_next") >= F.col("_close")))
    late = now & (F.col("_first") >= F.col("_close"))
    sums = versions.where(now | at_close).groupBy("fund_id", "quarter").agg(
        sum_where(at_close, "cash").alias("reported"), sum_where(late, "cash").alias("late"),
        sum_where(now, "cash").alias("current"), F.count_if(late).alias("late_transactions"),
    )
    corrected = F.col("current") - F.col("reported") - F.col("late")
    return sums.select("fund_id", "quarter", "reported", "late", corrected.alias("corrected"), "current", "late_transactions")


def quarter_close_restatements(spark: SparkSession, source_dir: str, close_days: int = CLOSE_DAYS) -> DataFrame:
    return restatements_since_close(Warehouse(spark, source_dir).stage_transactions, close_days)


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

# Every quarter is closed by itself: the transactions are rebuilt from what had been delivered by then.

QUARTER_CLOSE_RESTATEMENTS_SQL = f"""
WITH now AS (SELECT *, date_trunc('quarter', txn_date) AS q FROM ({SIGNED_TRANSACTIONS_SQL}) WHERE txn_date IS NOT NULL),
quarters AS (SELECT DISTINCT date_trunc('quarter', txn_date) AS q FROM transactions WHERE txn_date IS NOT NULL),
closes AS (SELECT q, CAST(q + INTERVAL 3 MONTH + INTERVAL 15 DAY AS TIMESTAMP) AS close FROM quarters),
known AS (
  SELECT c.q, t.transaction_id, max(t._loaded_at) AS _loaded_at FROM closes c JOIN transactions t ON t._loaded_at < c.close GROUP BY ALL
),
signed AS (
  SELECT DISTINCT transaction_id, _loaded_at, fund_id, txn_date,
         CASE WHEN txn_type IN ('capital_call', 'fee') THEN -amount WHEN txn_type IN ('distribution', 'redemption') THEN amount ELSE 0 END AS cash
  FROM ({STAGED_TRANSACTIONS_SQL})
),
reported AS (
  SELECT s.fund_id, k.q, s.cash FROM known k JOIN signed s USING (transaction_id, _loaded_at) WHERE date_trunc('quarter', s.txn_date) = k.q
),
late AS (
  SELECT n.fund_id, n.q, n.cash_flow AS cash FROM now n JOIN closes c ON c.q = n.q
  WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = n.transaction_id AND t._loaded_at < c.close)
),
parts AS (
  SELECT fund_id, q, cash AS r, 0 AS l, 0 AS c, 0 AS n FROM reported
  UNION ALL SELECT fund_id, q, 0, cash, 0, 1 FROM late
  UNION ALL SELECT fund_id, q, 0, 0, cash_flow, 0 FROM now
)
SELECT fund_id, CAST(q AS DATE) AS quarter, CAST(coalesce(sum(r), 0) AS BIGINT) AS reported, CAST(coalesce(sum(l), 0) AS BIGINT) AS late,
       CAST(coalesce(sum(c), 0) - coalesce(sum(r), 0) - coalesce(sum(l), 0) AS BIGINT) AS corrected,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS current, CAST(sum(n) AS BIGINT) AS late_transactions
FROM parts GROUP BY fund_id, q
"""
