"""The transaction fact stored by month, refreshed and corrected month by month.

Each refresh compares the stored fact with the new one and writes only the
months whose rows differ. A month is read from the newest commit that wrote it,
so the files of all other months stay as they are, and a stopped refresh
changes nothing.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimkit.functions.columns import month_start, signed_cash_flow
from dimkit.operators.rows import update_from
from dimkit.plans.warehouse import (
    FCT_CASH_FLOW_SQL,
    Warehouse,
    current_transactions_df,
    fct_cash_flow_df,
    signed_transactions_df,
    stored_dimensions,
)
from dimkit.sources.raw import values
from dimkit.sources.store import TableStore, store_at

TABLE = "fct_cash_flow_monthly"
#: Deliveries loaded before this instant make up the first stored fact.
CUTOFF = datetime.datetime(2026, 1, 1)
#: Misspelt transaction types and what they stand for.
TYPE_CORRECTIONS = [("Capital_Call", "capital_call"), (" fee", "fee"), ("DISTRIBUTION", "distribution")]


def _named(month: datetime.date | None) -> str:
    return month.isoformat() if month else ""


def stored_months(store: TableStore, schema: StructType) -> DataFrame | None:
    """The stored fact with its ``month``, or None if nothing is stored yet.

    Every commit lists the months that it replaced; older rows of these months
    are skipped by their partition.
    """
    parts, replaced = [], set()
    for commit in reversed(store.commits(TABLE)):
        rows = store.spark.read.schema(schema).parquet(commit["path"])
        name = F.coalesce(F.col("month").cast("string"), F.lit(""))
        parts.append(rows.where(~name.isin(sorted(replaced))) if replaced else rows)
        months = commit["meta"]["months"]
        if months is None:
            break
        replaced.update(months)
    return reduce(DataFrame.unionByName, parts) if parts else None


def _month_states(fact: DataFrame, prefix: str) -> DataFrame:
    """Per month the rows, the cash flow, and a sum of row hashes that any differing row changes."""
    digest = F.sum(F.xxhash64(*[c for c in fact.columns if c != "month"], *[F.col(c).isNull() for c in fact.columns]).cast("decimal(38,0)"))
    return fact.groupBy("month").agg(
        F.count(F.lit(1)).alias(f"{prefix}rows"), F.coalesce(F.sum("cash_flow"), F.lit(0)).alias(f"{prefix}cash"), digest.alias(f"{prefix}digest")
    )


def refresh_months(store: TableStore, fact: DataFrame) -> DataFrame:
    """Make the stored fact equal ``fact`` by replacing only the months that differ.

    Returns a row per month with rows before or after: ``transactions`` and
    ``cash_flow`` afterwards, and whether the month ``changed``. Undated rows
    form the month NULL.
    """
    fact = fact.withColumn("month", month_start("txn_date"))
    before = stored_months(store, fact.schema)
    if before is None:
        store.write(TABLE, fact.repartition("month", F.pmod(F.xxhash64("transaction_id"), F.lit(8))), {"months": None}, ["month"])
        after = _month_states(stored_months(store, fact.schema), "")
        return after.select("month", F.col("rows").alias("transactions"), F.col("cash").alias("cash_flow"), F.lit(True).alias("changed"))
    old, new = _month_states(before, "old_").withColumnRenamed("month", "old_month"), _month_states(fact, "")
    both = new.join(old, F.col("month").eqNullSafe(F.col("old_month")), "full")
    states = both.select(
        F.coalesce("month", "old_month").alias("month"), F.coalesce("rows", F.lit(0)).alias("transactions"), F.coalesce("cash", F.lit(0)).alias("cash_flow"),
        (~(F.col("rows").eqNullSafe(F.col("old_rows")) & F.col("digest").eqNullSafe(F.col("old_digest")))).alias("changed"),
    )
    months = states.collect()  # a row per calendar month
    changed = sorted(_named(m["month"]) for m in months if m["changed"])
    if changed:
        renewed = fact.where(F.coalesce(F.col("month").cast("string"), F.lit("")).isin(changed))
        store.write(TABLE, renewed.repartition("month", F.pmod(F.xxhash64("transaction_id"), F.lit(8))), {"months": changed}, ["month"])
    return store.spark.createDataFrame(months, states.schema)


def correct_types(store: TableStore, fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Give stored rows with a ``wrong`` type the ``right`` one, and sign their cash flow anew.

    Only months with such a row are written again. ``corrections`` holds each
    wrong type once and is small. Without a stored fact, ``fact`` is stored first.
    Returns a row per updated row with its old and new values.
    """
    schema = fact.withColumn("month", month_start("txn_date")).schema
    if not store.exists(TABLE):
        refresh_months(store, fact)
    stored = stored_months(store, schema)
    # Sent to every task: exchanged by type, most of the fact would land in a few tasks.
    wrong = F.broadcast(corrections.select(F.col("wrong").alias("txn_type"), "right"))
    renewed = update_from(stored, wrong, "txn_type", {"cash_flow": signed_cash_flow("_src_right"), "txn_type": "_src_right"})
    name = F.coalesce(F.col("month").cast("string"), F.lit(""))
    touched = sorted(r[0] for r in stored.join(wrong, "txn_type", "left_semi").select(name).distinct().collect())  # calendar months
    if touched:
        rows = renewed.where(name.isin(touched)).repartition("month", F.pmod(F.xxhash64("transaction_id"), F.lit(8)))
        store.write(TABLE, rows, {"months": touched}, ["month"])
    changed = stored.join(wrong, "txn_type")  # files of earlier commits stay, so this still reads the old rows
    return changed.select(
        "transaction_id", F.col("txn_type").alias("old_txn_type"), F.col("right").alias("new_txn_type"), "amount",
        F.col("cash_flow").alias("old_cash_flow"), signed_cash_flow("right").alias("new_cash_flow"),
    )


def cash_flow_type_corrections(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Correct misspelt transaction types in the stored fact and report each change.

    Called again with the same ``target``, it finds nothing left to correct.
    """
    corrections = values(spark, "wrong string, right string", TYPE_CORRECTIONS)
    wh = Warehouse(spark, source_dir)
    fact = fct_cash_flow_df(wh.signed_transactions, *stored_dimensions(wh))
    return correct_types(store_at(spark, target, "monthly-fact"), fact, corrections)


def partitioned_fact_refresh(spark: SparkSession, source_dir: str, target: str | None = None, cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """Store the fact of all deliveries before ``cutoff`` unless ``target`` holds
    one, then refresh it with all deliveries; returns the state of every month."""
    wh, store = Warehouse(spark, source_dir), store_at(spark, target, "warehouse")
    dimensions = stored_dimensions(wh)
    if not store.exists(TABLE):
        early = wh.stage_transactions.where(F.col("_loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
        signed = signed_transactions_df(current_transactions_df(early))
        refresh_months(store, fct_cash_flow_df(signed, *dimensions))
    return refresh_months(store, fct_cash_flow_df(wh.signed_transactions, *dimensions))


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

_EARLY_SQL = FCT_CASH_FLOW_SQL.replace("FROM transactions", "FROM (SELECT * FROM transactions WHERE _loaded_at < TIMESTAMP '2026-01-01')")

PARTITIONED_FACT_REFRESH_SQL = f"""
WITH after AS (SELECT *, CAST(date_trunc('month', txn_date) AS DATE) AS month FROM ({FCT_CASH_FLOW_SQL})),
before AS (SELECT *, CAST(date_trunc('month', txn_date) AS DATE) AS month FROM ({_EARLY_SQL})),
differing AS (SELECT month FROM (FROM after EXCEPT ALL FROM before) UNION SELECT month FROM (FROM before EXCEPT ALL FROM after)),
months AS (SELECT month FROM after UNION SELECT month FROM before)
SELECT m.month, count(a.transaction_id) AS transactions, CAST(coalesce(sum(a.cash_flow), 0) AS BIGINT) AS cash_flow,
       EXISTS (SELECT 1 FROM differing d WHERE d.month IS NOT DISTINCT FROM m.month) AS changed
FROM months m LEFT JOIN after a ON a.month IS NOT DISTINCT FROM m.month GROUP BY m.month
"""

CASH_FLOW_TYPE_CORRECTIONS_SQL = f"""
SELECT transaction_id, f.txn_type AS old_txn_type, c.new AS new_txn_type, amount, cash_flow AS old_cash_flow,
       CASE WHEN c.new = 'distribution' THEN amount ELSE -amount END AS new_cash_flow
FROM ({FCT_CASH_FLOW_SQL}) f
JOIN (VALUES ('Capital_Call', 'capital_call'), (' fee', 'fee'), ('DISTRIBUTION', 'distribution')) c(old, new) ON f.txn_type = c.old
"""
