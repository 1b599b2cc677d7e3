"""Data-quality reports over the staged sources and the transaction fact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.columns import ASSET_CLASSES, STATUSES, TXN_TYPES
from dimkit.operators.quality import freshness, grain_violations, null_profile
from dimkit.plans.warehouse import CURRENT_TRANSACTIONS_SQL, FCT_CASH_FLOW_SQL, STAGING, Warehouse, assert_grain
from dimkit.sources.store import store_at

DEFAULT_NOW = datetime(2026, 11, 1)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys_df(rel: dict[str, DataFrame], checks: list[tuple[str, str]]) -> DataFrame:
    """Non-NULL key values on more than one row, per checked column."""
    return _union([
        rel[r].where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").select(F.lit(r).alias("relation"), F.lit(c).alias("column_name"), "value", "n")
        for r, c in checks
    ])


def accepted_values_df(rel: dict[str, DataFrame], checks) -> DataFrame:
    """Distinct non-NULL values outside the allowed list, with their row count."""
    return _union([
        rel[r].where(F.col(c).isNotNull() & ~F.col(c).isin(*values))
        .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(r).alias("relation"), F.lit(c).alias("column_name"), "value", "n")
        for r, c, values in checks
    ])


def orphan_keys_df(rel: dict[str, DataFrame], checks) -> DataFrame:
    """Distinct non-NULL foreign-key values with no parent, with the child rows carrying them.

    Children are counted per value before the anti-join, so the join sees
    one row per distinct value.
    """
    parts = []
    for child, col, parent, field in checks:
        counts = rel[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        keys = rel[parent].select(F.col(field).alias("_pk")).where(F.col("_pk").isNotNull())
        parts.append(
            counts.join(keys, counts["value"] == keys["_pk"], "left_anti").select(
                F.lit(child).alias("relation"), F.lit(col).alias("column_name"), "value", "n"
            )
        )
    return _union(parts)


def quarantine_df(current: DataFrame, stg_investors: DataFrame, stg_funds: DataFrame) -> DataFrame:
    """Every current transaction with the sorted names of the rules it fails.

    Rules: ``bad_type``, ``unknown_investor``, ``unknown_fund``,
    ``null_amount``. The investor lookup is a left join against distinct ids;
    Spark picks broadcast or sort-merge for the fund lookup by its size.
    """
    inv = stg_investors.select(F.col("investor_id").alias("_inv")).where(F.col("_inv").isNotNull()).distinct()
    fund = stg_funds.select(F.col("fund_id").alias("_fund")).where(F.col("_fund").isNotNull()).distinct()
    j = current.join(inv, current["investor_id"] == inv["_inv"], "left").join(
        fund, current["fund_id"] == fund["_fund"], "left"
    )
    rules = F.array(
        F.when(F.col("txn_type").isNull() | ~F.col("txn_type").isin(*TXN_TYPES), F.lit("bad_type")),
        F.when(F.col("_inv").isNull(), F.lit("unknown_investor")),
        F.when(F.col("_fund").isNull(), F.lit("unknown_fund")),
        F.when(F.col("amount").isNull(), F.lit("null_amount")),
    )
    reasons = F.array_sort(F.filter(rules, lambda r: r.isNotNull()))
    return j.select(*current.columns, reasons.alias("reasons"))


def split_quarantine(current: DataFrame, stg_investors: DataFrame, stg_funds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: together they hold each current transaction once."""
    checked = quarantine_df(current, stg_investors, stg_funds)
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    bad = checked.where(F.size("reasons") > 0).select("transaction_id", "_loaded_at", "reasons")
    return clean, bad


# --- jobs -------------------------------------------------------------------

def duplicate_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    rel = {n: getattr(wh, n) for n in ("stage_investors", "stage_funds", "stage_transactions")}
    return duplicate_keys_df(rel, [
        ("stage_investors", "investor_id"),
        ("stage_funds", "fund_id"),
        ("stage_transactions", "transaction_id"),
    ])


def null_value_check(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return _union([null_profile(getattr(wh, name), name) for name in STAGING])


def accepted_values_check(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    rel = {n: getattr(wh, n) for n in ("stage_funds", "stage_transactions", "stage_status_updates")}
    return accepted_values_df(rel, [
        ("stage_funds", "asset_class", ASSET_CLASSES),
        ("stage_transactions", "txn_type", TXN_TYPES),
        ("stage_status_updates", "status", STATUSES),
    ])


def orphan_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    rel = {n: getattr(wh, n) for n in STAGING}
    rel["investor_feed"] = wh.raw.investor_feed
    return orphan_keys_df(rel, [
        ("stage_transactions", "investor_id", "stage_investors", "investor_id"),
        ("stage_status_updates", "investor_id", "stage_investors", "investor_id"),
        ("investor_feed", "investor_id", "stage_investors", "investor_id"),
        ("stage_investors", "referred_by_investor_id", "stage_investors", "investor_id"),
        ("stage_transactions", "fund_id", "stage_funds", "fund_id"),
        ("stage_nav_monthly", "fund_id", "stage_funds", "fund_id"),
    ])


def cash_flow_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids that the fact's lookups fanned out: an empty table, since
    any such id fails the step with ``GrainError``."""
    fact = Warehouse(spark, source_dir).fct_cash_flow
    assert_grain(fact, ["transaction_id"], "fct_cash_flow")
    return grain_violations(fact, ["transaction_id"])


def transaction_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean and quarantined transactions; returns the quarantine table."""
    wh = Warehouse(spark, source_dir)
    clean, bad = split_quarantine(wh.current_transactions, wh.stage_investors, wh.stage_funds)
    store = store_at(spark, target, "quarantine")
    store.write("transactions_clean", clean)
    store.write("transactions_quarantine", bad)
    return store.read("transactions_quarantine")


def source_freshness(spark: SparkSession, source_dir: str, now: datetime = DEFAULT_NOW,
                     warn_after_hours: float = 24.0) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    parts = [
        freshness(wh.raw.transactions, "_loaded_at", now, warn_after_hours).select(F.lit("transactions").alias("source"), "*"),
        freshness(wh.raw.investor_feed, "received_at", now, warn_after_hours).select(F.lit("investor_feed").alias("source"), "*"),
    ]
    return _union(parts)


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

DUPLICATE_KEY_CHECK_SQL = """
SELECT 'stage_investors' AS relation, 'investor_id' AS column_name, investor_id AS value, count(*) AS n
FROM investors WHERE investor_id IS NOT NULL GROUP BY investor_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_funds', 'fund_id', fund_id, count(*) FROM funds WHERE fund_id IS NOT NULL
GROUP BY fund_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_transactions', 'transaction_id', transaction_id, count(*) FROM transactions
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

ACCEPTED_VALUES_CHECK_SQL = """
SELECT 'stage_funds' AS relation, 'asset_class' AS column_name, asset_class AS value, count(*) AS n
FROM funds WHERE asset_class IS NOT NULL AND asset_class NOT IN
  ('Real Estate', 'Private Credit', 'Private Equity', 'Art', 'Legal Finance', 'Short-Term Notes')
GROUP BY asset_class
UNION ALL
SELECT 'stage_transactions', 'txn_type', txn_type, count(*) FROM transactions
WHERE txn_type IS NOT NULL AND txn_type NOT IN ('subscription', 'capital_call', 'distribution', 'redemption', 'fee')
GROUP BY txn_type
UNION ALL
SELECT 'stage_status_updates', 'status', status, count(*) FROM investor_status_updates
WHERE status IS NOT NULL AND status NOT IN ('Pending', 'Accredited', 'Non-Accredited', 'Suspended')
GROUP BY status
"""

ORPHAN_KEY_CHECK_SQL = """
SELECT 'stage_transactions' AS relation, 'investor_id' AS column_name, investor_id AS value, count(*) AS n
FROM transactions WHERE investor_id IS NOT NULL AND investor_id NOT IN (SELECT investor_id FROM investors)
GROUP BY investor_id
UNION ALL
SELECT 'stage_status_updates', 'investor_id', investor_id, count(*) FROM investor_status_updates
WHERE investor_id IS NOT NULL AND investor_id NOT IN (SELECT investor_id FROM investors) GROUP BY investor_id
UNION ALL
SELECT 'investor_feed', 'investor_id', investor_id, count(*) FROM investor_feed
WHERE investor_id IS NOT NULL AND investor_id NOT IN (SELECT investor_id FROM investors) GROUP BY investor_id
UNION ALL
SELECT 'stage_investors', 'referred_by_investor_id', referred_by_investor_id, count(*) FROM investors
WHERE referred_by_investor_id IS NOT NULL AND referred_by_investor_id NOT IN (SELECT investor_id FROM investors)
GROUP BY referred_by_investor_id
UNION ALL
SELECT 'stage_transactions', 'fund_id', fund_id, count(*) FROM transactions
WHERE fund_id IS NOT NULL AND fund_id NOT IN (SELECT fund_id FROM funds) GROUP BY fund_id
UNION ALL
SELECT 'stage_nav_monthly', 'fund_id', fund_id, count(*) FROM nav_monthly
WHERE fund_id IS NOT NULL AND fund_id NOT IN (SELECT fund_id FROM funds) GROUP BY fund_id
"""

SOURCE_FRESHNESS_SQL = """
SELECT source, max_loaded_at,
       (epoch_us(TIMESTAMP '2026-11-01 00:00:00') - epoch_us(max_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMP '2026-11-01 00:00:00') - epoch_us(max_loaded_at)) / 3600000000.0 > 24
            THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT 'transactions' AS source, max(_loaded_at) AS max_loaded_at FROM transactions
  UNION ALL SELECT 'investor_feed', max(received_at) FROM investor_feed
)
"""

CASH_FLOW_GRAIN_CHECK_SQL = f"""
SELECT transaction_id, count(*) AS n FROM ({FCT_CASH_FLOW_SQL}) GROUP BY transaction_id HAVING count(*) > 1
"""

TRANSACTION_QUARANTINE_SQL = f"""
SELECT transaction_id, _loaded_at, reasons FROM (
  SELECT c.transaction_id, c._loaded_at,
         list_sort(list_filter([
           CASE WHEN c.txn_type IS NULL OR c.txn_type NOT IN ('subscription', 'capital_call', 'distribution', 'redemption', 'fee')
                THEN 'bad_type' END,
           CASE WHEN i.investor_id IS NULL THEN 'unknown_investor' END,
           CASE WHEN f.fund_id IS NULL THEN 'unknown_fund' END,
           CASE WHEN c.amount IS NULL THEN 'null_amount' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM ({CURRENT_TRANSACTIONS_SQL}) c
  LEFT JOIN (SELECT DISTINCT investor_id FROM investors) i ON c.investor_id = i.investor_id
  LEFT JOIN (SELECT DISTINCT fund_id FROM funds) f ON c.fund_id = f.fund_id
) WHERE len(reasons) > 0
"""

NULL_VALUE_CHECK_SQL = """
WITH t AS (SELECT * FROM transactions), i AS (SELECT * FROM investors)
SELECT relation, column_name, null_rows, total_rows FROM (
  SELECT 'stage_investors' AS relation, column_name, null_rows, (SELECT count(*) FROM investors) AS total_rows FROM (
    UNPIVOT (SELECT count(*) - count(investor_id) AS investor_id, count(*) - count(first_name) AS first_name,
                    count(*) - count(last_name) AS last_name,
                    count(*) - count(first_name || ' ' || last_name) AS full_name,
                    count(*) - count(state) AS state, count(*) - count(signup_date) AS signup_date,
                    count(*) - count(referral_source) AS referral_source,
                    count(*) - count(referred_by_investor_id) AS referred_by_investor_id FROM investors)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
  UNION ALL
  SELECT 'stage_funds', column_name, null_rows, (SELECT count(*) FROM funds) FROM (
    UNPIVOT (SELECT count(*) - count(fund_id) AS fund_id, count(*) - count(fund_name) AS fund_name,
                    count(*) - count(asset_class) AS asset_class, count(*) - count(structure) AS structure,
                    count(*) - count(manager) AS manager, count(*) - count(vintage_year) AS vintage_year,
                    count(*) - count(inception_date) AS inception_date FROM funds)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
  UNION ALL
  SELECT 'stage_transactions', column_name, null_rows, (SELECT count(*) FROM transactions) FROM (
    UNPIVOT (SELECT count(*) - count(transaction_id) AS transaction_id, count(*) - count(investor_id) AS investor_id,
                    count(*) - count(fund_id) AS fund_id, count(*) - count(txn_date) AS txn_date,
                    count(*) - count(txn_type) AS txn_type, count(*) - count(amount) AS amount,
                    count(*) - count(_loaded_at) AS _loaded_at FROM transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
  UNION ALL
  SELECT 'stage_nav_monthly', column_name, null_rows, (SELECT count(*) FROM nav_monthly) FROM (
    UNPIVOT (SELECT count(*) - count(fund_id) AS fund_id, count(*) - count(as_of_month) AS as_of_month,
                    count(*) - count(nav_per_unit) AS nav_per_unit FROM nav_monthly)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
  UNION ALL
  SELECT 'stage_status_updates', column_name, null_rows, (SELECT count(*) FROM investor_status_updates) FROM (
    UNPIVOT (SELECT count(*) - count(update_id) AS update_id, count(*) - count(investor_id) AS investor_id,
                    count(*) - count(status) AS status, count(*) - count(updated_at) AS updated_at,
                    count(*) - count(source) AS source_system FROM investor_status_updates)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
)
"""
