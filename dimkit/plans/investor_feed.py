"""Investor dimensions of every SCD type, built from the CRM change feed.

The feed sends a full row image per change; a later delivery for the same
day wins. The key is ``investor_id``, versions are ordered by ``changed_at``,
``email``, ``state`` and ``accreditation`` are tracked and ``full_name`` is
carried without opening versions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.operators.rows import chunked_running_max, detect_changes, latest_by_max
from dimkit.functions.columns import OPEN_END, ntz, version_key
from dimkit.operators.scd import (
    as_of,
    chunked_versions,
    current_rows,
    reduce_per_instant,
    scd0,
    scd1,
    scd2,
    scd2_merge,
    scd3,
    scd4_history,
    scd6,
)
from dimkit.operators.slices import latest_versions
from dimkit.plans.warehouse import CURRENT_TRANSACTIONS_SQL, Warehouse, current_transactions_df, store_table
from dimkit.sources.buckets import BucketedTable
from dimkit.sources.raw import read_source
from dimkit.sources.store import TableStore, store_at

KEY = "investor_id"
ORDER = "changed_at"
ARRIVAL = "received_at"
TRACKED = ["email", "state", "accreditation"]
ATTRS = ["full_name", "email", "state", "accreditation"]
VERSION_KEY = "investor_version_key"

# Default boundaries of the incremental batch: rows received in [cutoff, batch_end).
DEFAULT_CUTOFF = datetime(2024, 1, 1)
DEFAULT_BATCH_END = datetime(2024, 4, 1)
DEFAULT_AS_OF = date(2023, 9, 1)


def reduced_feed(feed: DataFrame) -> DataFrame:
    """One row per (investor, day): the latest delivery.

    A partial aggregation keyed by investor and day, so no investor's whole
    history meets in one task.
    """
    return latest_by_max(feed.select(KEY, *ATTRS, ORDER, ARRIVAL), [KEY, ORDER], [ARRIVAL]).drop(ARRIVAL)



def type2_history(feed: DataFrame, skew_safe: bool = True) -> DataFrame:
    """Type 2 history of the feed.

    By default an investor with very many rows is cut into slices
    (``chunked_versions``), which takes one count of the feed's keys beforehand;
    ``skew_safe=False`` skips that count and uses one window per investor.
    """
    if skew_safe:
        rows = feed.select(KEY, *ATTRS, ORDER, ARRIVAL)
        versions = chunked_versions(rows, KEY, ORDER, TRACKED, open_end=F.lit(OPEN_END).cast("date"), arrival=ARRIVAL)
        versions = versions.withColumn(VERSION_KEY, version_key(KEY, "valid_from"))
    else:
        per_day = reduce_per_instant(feed.select(KEY, *ATTRS, ORDER, ARRIVAL), KEY, ORDER, ARRIVAL).drop(ARRIVAL)
        versions = scd2(per_day, KEY, ORDER, TRACKED, carried=["full_name"], version_key_col=VERSION_KEY)
    return versions.select(VERSION_KEY, KEY, *ATTRS, "valid_from", "valid_to", "is_current")


def feed_batch(feed: DataFrame, cutoff: datetime, batch_end: datetime) -> DataFrame:
    return feed.where((F.col(ARRIVAL) >= ntz(cutoff)) & (F.col(ARRIVAL) < ntz(batch_end)))


def received_before(feed: DataFrame, cutoff: datetime) -> DataFrame:
    return feed.where(F.col(ARRIVAL) < ntz(cutoff))


def merge_batch(history: DataFrame, batch_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge raw batch rows into Type 2 history; returns ``(merged, late)``."""
    batch = reduced_feed(batch_feed)
    return scd2_merge(history, batch, KEY, ORDER, TRACKED, carried=["full_name"], version_key_col=VERSION_KEY,
                      skew_safe=True)


def feed_out_of_order_rows_df(feed: DataFrame) -> DataFrame:
    """Rows that arrived after a newer change of the same investor had arrived.

    Copies share ``received_at``, so rows are made distinct first; the running
    maximum of ``changed_at`` over strictly earlier arrivals is then one
    window pass.
    """
    rows = feed.select(KEY, ORDER, ARRIVAL).distinct()
    with_max = chunked_running_max(rows, KEY, ARRIVAL, ORDER, None, "overtaken_by")
    return with_max.where(F.col("overtaken_by") > F.col(ORDER)).select(KEY, ORDER, ARRIVAL, "overtaken_by")


def version_keys_for_transactions(current_txns: DataFrame, history: DataFrame) -> DataFrame:
    """Point-in-time lookup of the version in force on each transaction's date."""
    found = ["state", "accreditation", "valid_from", "valid_to"]
    looked_up = latest_versions(current_txns.select("transaction_id", KEY, "txn_date"), KEY, "txn_date", history, "valid_from", found)
    # The key is made from the version's start here: as text it would be most of what is sorted.
    values = {VERSION_KEY: version_key(KEY, "valid_from"), "state": F.col("state"), "accreditation": F.col("accreditation")}
    in_force = F.col("txn_date") < F.col("valid_to")
    return looked_up.select("transaction_id", KEY, "txn_date", *[F.when(in_force, v).alias(c) for c, v in values.items()])


# --- jobs -------------------------------------------------------------------

def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "investor_feed")


def type2_table(store: TableStore) -> BucketedTable:
    """The stored Type 2 history, in buckets of investors."""
    return BucketedTable(store, "dim_investor_type2", KEY)


def scd_type0_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    dim = scd0(reduced_feed(_feed(spark, source_dir)), KEY, ORDER, TRACKED, carried=["full_name"])
    return store_table(spark, "dim_investor_type0", dim, target, "scd")


def scd_type1_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    dim = scd1(reduced_feed(_feed(spark, source_dir)), KEY, ORDER, ATTRS)
    return store_table(spark, "dim_investor_type1", dim, target, "scd")


def scd_type2_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    table = type2_table(store_at(spark, target, "scd"))
    table.write(type2_history(_feed(spark, source_dir)))
    return table.read()


def scd_type2_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_rows(type2_history(_feed(spark, source_dir))).select(
        KEY, VERSION_KEY, *ATTRS, "valid_from"
    )


def scd_type2_as_of(spark: SparkSession, source_dir: str, at: date = DEFAULT_AS_OF) -> DataFrame:
    return as_of(type2_history(_feed(spark, source_dir)), at).select(
        KEY, VERSION_KEY, *ATTRS, "valid_from", "valid_to"
    )


def merge_into_history(table: BucketedTable, batch_feed: DataFrame, meta: dict | None = None) -> DataFrame:
    """Merge a raw feed batch into the stored history; returns the merged table.

    Only the buckets that hold an investor of the batch are read and written again,
    in new files, so a stopped merge changes nothing. Late rows go to the side table
    ``<history>_late``. Merging the same batch again leaves the history as it is.
    """
    touched = table.touched(batch_feed)
    merged, late = merge_batch(table.read(touched), batch_feed)
    table.store.write(f"{table.name}_late", late)
    table.write(merged, touched, meta)
    return table.read()


def scd_type2_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    batch_end: datetime = DEFAULT_BATCH_END,
    target: str | None = None,
) -> DataFrame:
    """History from rows received before ``cutoff``, merged with the rows
    received in ``[cutoff, batch_end)``.

    A history that ``target`` already holds is kept and only merged with the
    batch. A batch that it was merged with before changes nothing, neither the
    history nor the table of late rows.
    """
    feed = _feed(spark, source_dir)
    table = type2_table(store_at(spark, target, "scd"))
    if not table.exists():
        table.write(type2_history(received_before(feed, cutoff)))
    batch = f"{cutoff.isoformat()}/{batch_end.isoformat()}"
    if any(c["meta"].get("batch") == batch for c in table.store.commits(table.name)):
        return table.read()
    return merge_into_history(table, feed_batch(feed, cutoff, batch_end), meta={"batch": batch})


def feed_change_detection(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    batch_end: datetime = DEFAULT_BATCH_END,
) -> DataFrame:
    feed = _feed(spark, source_dir)
    current = current_rows(type2_history(received_before(feed, cutoff)))
    batch = feed_batch(feed, cutoff, batch_end).distinct()
    return detect_changes(batch, current, KEY, TRACKED, kind_col="change_kind").select(
        KEY, *ATTRS, ORDER, ARRIVAL, "change_kind"
    )


def scd_type3_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    dim = scd3(reduced_feed(_feed(spark, source_dir)), KEY, ORDER, ["state", "accreditation"], carried=["full_name"])
    return store_table(spark, "dim_investor_type3", dim, target, "scd")


def scd_type4_current(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    dim = scd1(reduced_feed(_feed(spark, source_dir)), KEY, ORDER, ATTRS)
    return store_table(spark, "dim_investor_type4_current", dim, target, "scd")


def append_type4_history(store: TableStore, feed: DataFrame, table: str = "dim_investor_type4_history") -> DataFrame:
    """Append the deliveries that the log does not hold yet.

    A delivery is known by its investor and arrival, so another investor's row
    of the same instant is kept. Existing rows are never rewritten, and a
    re-run appends nothing.
    """
    rows = feed.select(KEY, *ATTRS, ORDER, ARRIVAL)
    if store.exists(table):
        held = store.read(table).select(F.col(KEY).alias("_k"), F.col(ARRIVAL).alias("_a")).distinct()
        rows = rows.join(held, F.col(KEY).eqNullSafe(F.col("_k")) & F.col(ARRIVAL).eqNullSafe(F.col("_a")), "left_anti")
    store.append(table, rows)
    return store.read(table)


def scd_type4_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    store = store_at(spark, target, "scd")
    log = append_type4_history(store, _feed(spark, source_dir))
    return scd4_history(log, KEY, ORDER, ATTRS)


def scd_type6_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    dim = scd6(reduced_feed(_feed(spark, source_dir)), KEY, ORDER, TRACKED, ["state", "accreditation"], skew_safe=True)
    return store_table(spark, "dim_investor_type6", dim, target, "scd")


def cash_flow_investor_version_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    current = current_transactions_df(wh.stage_transactions, [KEY, "txn_date"])
    return version_keys_for_transactions(current, type2_history(wh.raw.investor_feed))


def feed_out_of_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_out_of_order_rows_df(_feed(spark, source_dir))


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

REDUCED_FEED_SQL = """
SELECT investor_id, full_name, email, state, accreditation, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY investor_id, changed_at ORDER BY received_at DESC) AS rn
      FROM investor_feed)
WHERE rn = 1
"""

SCD_TYPE0_SQL = f"""
SELECT investor_id, full_name, email AS original_email, state AS original_state,
       accreditation AS original_accreditation, changed_at AS first_seen_date
FROM (SELECT *, row_number() OVER (PARTITION BY investor_id ORDER BY changed_at) AS rn FROM ({REDUCED_FEED_SQL}))
WHERE rn = 1
"""

SCD_TYPE1_SQL = f"""
SELECT investor_id, full_name, email, state, accreditation, changed_at AS last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY investor_id ORDER BY changed_at DESC) AS rn FROM ({REDUCED_FEED_SQL}))
WHERE rn = 1
"""

def type2_versions_sql(rows_sql: str) -> str:
    """Type 2 versioning over rows holding one row per investor and day."""
    return f"""
WITH r AS ({rows_sql}),
l AS (
  SELECT *, row_number() OVER w AS n, lag(email) OVER w AS pe, lag(state) OVER w AS ps,
         lag(accreditation) OVER w AS pa
  FROM r WINDOW w AS (PARTITION BY investor_id ORDER BY changed_at)
),
v AS (
  SELECT * FROM l
  WHERE n = 1 OR pe IS DISTINCT FROM email OR ps IS DISTINCT FROM state OR pa IS DISTINCT FROM accreditation
)
SELECT md5(CAST(investor_id AS VARCHAR) || '-' || strftime(changed_at, '%Y-%m-%d')) AS investor_version_key,
       investor_id, full_name, email, state, accreditation, changed_at AS valid_from,
       coalesce(lead(changed_at) OVER w, DATE '9999-12-31') AS valid_to,
       lead(changed_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY investor_id ORDER BY changed_at)
"""


SCD_TYPE2_SQL = type2_versions_sql(REDUCED_FEED_SQL)

SCD_TYPE2_CURRENT_SQL = f"""
SELECT investor_id, investor_version_key, full_name, email, state, accreditation, valid_from
FROM ({SCD_TYPE2_SQL}) WHERE is_current
"""

SCD_TYPE2_AS_OF_SQL = f"""
SELECT investor_id, investor_version_key, full_name, email, state, accreditation, valid_from, valid_to
FROM ({SCD_TYPE2_SQL}) WHERE valid_from <= DATE '2023-09-01' AND DATE '2023-09-01' < valid_to
"""

SCD_TYPE3_SQL = f"""
SELECT investor_id, full_name, state AS current_state, ps AS prior_state,
       accreditation AS current_accreditation, pa AS prior_accreditation, changed_at AS last_updated
FROM (
  SELECT *, lag(state) OVER w AS ps, lag(accreditation) OVER w AS pa,
         row_number() OVER (PARTITION BY investor_id ORDER BY changed_at DESC) AS rn
  FROM ({REDUCED_FEED_SQL}) WINDOW w AS (PARTITION BY investor_id ORDER BY changed_at)
) WHERE rn = 1
"""

SCD_TYPE4_HISTORY_SQL = """
SELECT investor_id, full_name, email, state, accreditation, changed_at AS version_date FROM investor_feed
"""

SCD_TYPE6_SQL = f"""
WITH h AS ({SCD_TYPE2_SQL})
SELECT h.investor_id, h.state AS historical_state, c.state AS current_state,
       h.accreditation AS historical_accreditation, c.accreditation AS current_accreditation,
       h.valid_from, h.valid_to, h.is_current
FROM h JOIN (SELECT investor_id, state, accreditation FROM h WHERE is_current) c ON h.investor_id = c.investor_id
"""

FEED_OUT_OF_ORDER_ROWS_SQL = """
WITH d AS (SELECT DISTINCT investor_id, changed_at, received_at FROM investor_feed)
SELECT a.investor_id, a.changed_at, a.received_at, max(b.changed_at) AS overtaken_by
FROM d a JOIN d b ON a.investor_id = b.investor_id AND b.received_at < a.received_at
GROUP BY a.investor_id, a.changed_at, a.received_at
HAVING max(b.changed_at) > a.changed_at
"""

CASH_FLOW_INVESTOR_VERSION_KEYS_SQL = f"""
SELECT c.transaction_id, c.investor_id, c.txn_date, h.investor_version_key, h.state, h.accreditation
FROM ({CURRENT_TRANSACTIONS_SQL}) c
LEFT JOIN ({SCD_TYPE2_SQL}) h
  ON c.investor_id = h.investor_id AND h.valid_from <= c.txn_date AND c.txn_date < h.valid_to
"""

FEED_CHANGE_DETECTION_SQL = (
    f"""
WITH h AS ({SCD_TYPE2_SQL.replace("FROM investor_feed", "FROM (SELECT * FROM investor_feed WHERE received_at < TIMESTAMP '2024-01-01 00:00:00')")}),
c AS (SELECT investor_id, email, state, accreditation FROM h WHERE is_current),
b AS (SELECT DISTINCT * FROM investor_feed
      WHERE received_at >= TIMESTAMP '2024-01-01 00:00:00' AND received_at < TIMESTAMP '2024-04-01 00:00:00')
SELECT b.investor_id, b.full_name, b.email, b.state, b.accreditation, b.changed_at, b.received_at,
       CASE WHEN c.investor_id IS NULL THEN 'new' ELSE 'changed' END AS change_kind
FROM b LEFT JOIN c ON b.investor_id = c.investor_id
WHERE c.investor_id IS NULL OR b.email IS DISTINCT FROM c.email OR b.state IS DISTINCT FROM c.state
   OR b.accreditation IS DISTINCT FROM c.accreditation
"""
)

_BEFORE_CUTOFF = "(SELECT * FROM investor_feed WHERE received_at < TIMESTAMP '2024-01-01 00:00:00')"
_BATCH = (
    "(SELECT * FROM investor_feed WHERE received_at >= TIMESTAMP '2024-01-01 00:00:00'"
    " AND received_at < TIMESTAMP '2024-04-01 00:00:00')"
)

SCD_TYPE2_INCREMENTAL_MERGE_SQL = f"""
WITH h AS ({type2_versions_sql(REDUCED_FEED_SQL.replace("FROM investor_feed", "FROM " + _BEFORE_CUTOFF))}),
b AS ({REDUCED_FEED_SQL.replace("FROM investor_feed", "FROM " + _BATCH)}),
o AS (SELECT investor_id, valid_from FROM h WHERE is_current),
on_time AS (
  SELECT b.* FROM b LEFT JOIN o ON b.investor_id = o.investor_id
  WHERE o.valid_from IS NULL OR b.changed_at > o.valid_from
),
seeds AS (
  SELECT investor_id, full_name, email, state, accreditation, valid_from AS changed_at FROM h WHERE is_current
  UNION ALL
  SELECT investor_id, full_name, email, state, accreditation, changed_at FROM on_time
)
SELECT * FROM h WHERE NOT is_current
UNION ALL
SELECT * FROM ({type2_versions_sql("SELECT * FROM seeds")})
"""
