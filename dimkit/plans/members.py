"""An investor dimension that is complete when transactions arrive before their investor.

An investor known only from transactions becomes a placeholder member. Once the CRM
feed tells about it, the member is filled in place and keeps its key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.columns import natural_key_hash, ntz
from dimkit.operators.rows import latest_by_max, upsert
from dimkit.plans.investor_feed import ARRIVAL, ATTRS, KEY, ORDER, SCD_TYPE1_SQL
from dimkit.sources.buckets import BucketedTable
from dimkit.sources.raw import read_source
from dimkit.sources.store import store_at

TABLE = "dim_investor_members"
#: Rows that arrived before this instant make up the first stored dimension.
CUTOFF = datetime(2022, 1, 1)


def members_of(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """One member per investor named in either input, with the attributes of its
    latest change; placeholders have none and no ``received_at``."""
    told = latest_by_max(feed.select(KEY, *ATTRS, ORDER, ARRIVAL).where(F.col(KEY).isNotNull()), KEY, [ORDER, ARRIVAL])
    named = transactions.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return told.unionByName(named.join(told, KEY, "left_anti"), allowMissingColumns=True)


def update_members(table: BucketedTable, transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Bring newly arrived rows into the stored dimension; returns every member and its ``change``.

    Only the buckets that hold an investor of the new rows are written again. The
    latest change of an investor wins whatever the order of arrival, so the same rows
    can come again without effect.
    """
    arrived = members_of(transactions, feed)
    if not table.exists():
        table.write(arrived.limit(0))
    before = table.read()
    touched = table.touched(transactions.select(KEY).union(feed.select(KEY)).where(F.col(KEY).isNotNull()))
    table.write(upsert(table.read(touched), arrived, KEY, [ORDER, ARRIVAL]), touched)
    old = before.select(F.col(KEY).alias("_id"), F.col(ARRIVAL).isNull().alias("_placeholder"), F.struct(*ATTRS).alias("_attrs"))
    after = table.read().withColumn("is_placeholder", F.col(ARRIVAL).isNull())
    change = (
        F.when(F.col("_id").isNull(), "new")
        .when(F.col("_placeholder") & ~F.col("is_placeholder"), "filled")
        .when(~F.struct(*ATTRS).eqNullSafe(F.col("_attrs")), "changed")
        .otherwise("unchanged")
    )
    return after.join(old, F.col(KEY) == F.col("_id"), "left").select(
        natural_key_hash(KEY).alias("investor_key"), KEY, *ATTRS, "is_placeholder", change.alias("change")
    )


def dim_investor_inferred_members(spark: SparkSession, source_dir: str, target: str | None = None, cutoff: datetime = CUTOFF) -> DataFrame:
    """Store the dimension of all rows that arrived before ``cutoff``, unless ``target``
    holds one, then update it with the rows that arrived since."""
    transactions, feed = read_source(spark, source_dir, "transactions"), read_source(spark, source_dir, "investor_feed")
    table = BucketedTable(store_at(spark, target, "members"), TABLE, KEY)
    if not table.exists():
        table.write(members_of(transactions.where(F.col("_loaded_at") < ntz(cutoff)), feed.where(F.col(ARRIVAL) < ntz(cutoff))))
    return update_members(table, transactions.where(F.col("_loaded_at") >= ntz(cutoff)), feed.where(F.col(ARRIVAL) >= ntz(cutoff)))


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

def _members_sql(until: str) -> str:
    known = SCD_TYPE1_SQL.replace("FROM investor_feed", f"FROM (SELECT * FROM investor_feed WHERE received_at < {until})")
    return f"""
SELECT i.investor_id, t.full_name, t.email, t.state, t.accreditation, t.investor_id IS NULL AS is_placeholder
FROM (SELECT investor_id FROM transactions WHERE _loaded_at < {until}
      UNION SELECT investor_id FROM investor_feed WHERE received_at < {until}) i
LEFT JOIN ({known}) t ON i.investor_id = t.investor_id WHERE i.investor_id IS NOT NULL
"""


DIM_INVESTOR_INFERRED_MEMBERS_SQL = f"""
SELECT md5(CAST(a.investor_id AS VARCHAR)) AS investor_key, a.*,
       CASE WHEN b.investor_id IS NULL THEN 'new' WHEN b.is_placeholder AND NOT a.is_placeholder THEN 'filled'
            WHEN (a.full_name, a.email, a.state, a.accreditation) IS DISTINCT FROM (b.full_name, b.email, b.state, b.accreditation)
            THEN 'changed' ELSE 'unchanged' END AS change
FROM ({_members_sql("TIMESTAMP '9999-01-01'")}) a
LEFT JOIN ({_members_sql("TIMESTAMP '2022-01-01'")}) b ON a.investor_id = b.investor_id
"""
