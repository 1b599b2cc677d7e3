"""Accreditation status: event-time history, snapshots and derived reports.

The feed is de-duplicated first (lowest ``update_id`` per investor, status
and instant); of conflicting statuses at one instant the latest arrival then
wins. Versions open where the status differs null-safely from the previous
one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.columns import ntz
from dimkit.operators.rows import chunked_previous, drop_unchanged, latest_by_max
from dimkit.operators.scd import (
    as_of,
    chunked_versions,
    reduce_per_instant,
    replay_check_snapshots,
    replay_timestamp_snapshots,
    snapshot_after,
    snapshot_check,
    snapshot_timestamp,
)
from dimkit.operators.slices import latest_versions, stored
from dimkit.plans.warehouse import (
    CURRENT_TRANSACTIONS_SQL,
    DEDUPED_STATUS_SQL,
    Warehouse,
    current_transactions_df,
    dedupe_status_df,
)
from dimkit.sources.store import TableStore, store_at

KEY = "investor_id"

# First and last monthly snapshot run of the status snapshot.
FIRST_RUN = datetime(2019, 2, 1)
LAST_RUN = datetime(2026, 1, 1)
DEFAULT_AT = datetime(2023, 9, 1)
DURATION_END = datetime(2026, 1, 1)


def month_starts(first: datetime, last: datetime) -> list[datetime]:
    """Every first-of-month instant from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while datetime(y, m, 1) <= last:
        out.append(datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def status_history_df(deduped: DataFrame) -> DataFrame:
    """Event-time Type 2 history of status per investor.

    The reduction per instant, the change filter and the closing ``lead``
    share one window partitioning and one sort.
    """
    per_instant = reduce_per_instant(
        deduped.select(KEY, "status", "updated_at", "update_id"), KEY, "updated_at", "update_id"
    )
    changes = drop_unchanged(per_instant, KEY, ["updated_at"], ["status"])
    w = Window.partitionBy(KEY).orderBy(F.col("updated_at").asc_nulls_last())
    nxt = F.lead("updated_at").over(w)
    return changes.select(
        KEY,
        "status",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "update_id",
    )


def _first_month_start_at_or_after(ts: Column) -> Column:
    start = F.date_trunc("MONTH", ts).cast("timestamp_ntz")
    return F.when(ts == start, start).otherwise(F.add_months(start, 1).cast("timestamp_ntz"))


def status_counts_at_month_starts(history: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Investors per status at each month start in ``runs``.

    Instead of testing every version against every month, each version adds
    +1 at the first month start it covers and -1 at the first one it no
    longer covers; deltas before the first month fold into it. A running sum
    over the (status, month) grid, which is tiny, gives the counts. The work
    on versions is one partial aggregation.
    """
    first, last = ntz(runs[0]), ntz(runs[-1])
    starts = history.select("status", _first_month_start_at_or_after(F.col("valid_from")).alias("m"), F.lit(1).alias("d"))
    ends = history.where(F.col("valid_to").isNotNull()).select(
        "status", _first_month_start_at_or_after(F.col("valid_to")).alias("m"), F.lit(-1).alias("d")
    )
    deltas = (
        starts.unionByName(ends)
        .where(F.col("m") <= last)
        .select("status", F.greatest(F.col("m"), first).alias("as_of"), "d")
        .groupBy("status", "as_of")
        .agg(F.sum("d").alias("d"))
    )
    months = F.array(*[ntz(r) for r in runs])
    grid = deltas.select("status").distinct().select("status", F.explode(months).alias("as_of"))
    d = deltas.select(F.col("status").alias("_s"), F.col("as_of").alias("_t"), "d")
    w = Window.partitionBy("status").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = grid.join(d, grid["status"].eqNullSafe(d["_s"]) & (grid["as_of"] == d["_t"]), "left").select(
        "as_of", "status", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w).cast("bigint").alias("investors")
    )
    return counted.where(F.col("investors") > 0)


def status_transition_matrix_df(history: DataFrame) -> DataFrame:
    """Transitions between consecutive versions; the previous version is found
    slice by slice for an investor with very many rows (``chunked_previous``)."""
    pairs = chunked_previous(history.select(KEY, "valid_from", "status"), KEY, "valid_from", "status", None, "from_status")
    return (
        pairs.where(F.col("from_status_exists"))
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct(KEY).alias("investors"))
    )


def status_durations_df(history: DataFrame, end_at: datetime = DURATION_END) -> DataFrame:
    end = F.coalesce(F.col("valid_to"), ntz(end_at))
    # Wall-clock difference of the two local timestamps, free of any time zone.
    micros = F.timestamp_diff("MICROSECOND", F.col("valid_from"), end)
    return history.groupBy(KEY, "status").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.sum(micros) / F.lit(86_400_000_000.0)).alias("days_in_status"),
    )


def status_at_transaction_df(current_txns: DataFrame, history: DataFrame) -> DataFrame:
    """The status in force at the end of each transaction's date: that of the latest
    version that starts before the midnight that ends the day."""
    tx = current_txns.where(F.col(KEY).isNotNull() & F.col("txn_date").isNotNull()).select(
        "transaction_id", KEY, "txn_date", F.date_add("txn_date", 1).cast("timestamp_ntz").alias("_end")
    )
    versions = history.select(KEY, "valid_from", F.col("status").alias("status_at_txn"))
    return latest_versions(tx, KEY, "_end", versions, "valid_from", ["status_at_txn"], same_instant=False).drop("_end")


def unaccredited_commitments_df(current_txns: DataFrame, history: DataFrame) -> DataFrame:
    """Commitments that investors made while they were not accredited, per such period.

    A period is a longest run of versions whose status is not exactly Accredited. The
    periods are themselves a Type 2 history, of the one yes-or-no value, so a
    subscription finds its period by the same lookup as its status.
    """
    unaccredited = (~F.col("status").eqNullSafe("Accredited")).alias("_unaccredited")
    periods = chunked_versions(history.select(KEY, F.col("valid_from").alias("_at"), unaccredited), KEY, "_at", ["_unaccredited"])
    periods = periods.withColumn("unaccredited_from", F.col("valid_from")).withColumnRenamed("valid_to", "accredited_at")
    made = current_txns.where((F.col("txn_type") == "subscription") & F.col(KEY).isNotNull() & F.col("txn_date").isNotNull())
    made = made.select(KEY, "fund_id", "txn_date", "amount", F.date_add("txn_date", 1).cast("timestamp_ntz").alias("_end"))
    found = ["_unaccredited", "unaccredited_from", "accredited_at"]
    placed = latest_versions(made, KEY, "_end", periods, "valid_from", found, same_instant=False).where("_unaccredited")
    return placed.groupBy(KEY, "unaccredited_from", "accredited_at").agg(
        F.count(F.lit(1)).alias("commitments"), F.coalesce(F.sum("amount"), F.lit(0)).alias("committed"),
        F.count_distinct("fund_id").alias("funds"), F.min("txn_date").alias("first_committed_on"),
    )


def source_at(deduped: DataFrame, run_ts: datetime) -> DataFrame:
    """The snapshot's source at ``run_ts``: per investor, the latest
    de-duplicated row strictly before it (by ``updated_at``, then ``update_id``)."""
    before = deduped.where(F.col("updated_at") < ntz(run_ts))
    return latest_by_max(before.select(KEY, "status", "updated_at", "update_id"), KEY, ["updated_at", "update_id"]).select(
        KEY, "status", "updated_at"
    )


class SnapshotRunner:
    """Runs a status snapshot one run at a time into a stored table.

    Each ``run(run_ts)`` reads the last committed snapshot, applies one
    snapshot step and commits the result tagged with its run time. A run
    already committed is skipped, so re-running it changes nothing, and
    ``run_all`` resumes after a stop from the last completed run. ``backfill``
    applies all runs of an empty table in one pass, and ``after`` reads the table
    as any completed run left it.
    """

    def __init__(self, spark: SparkSession, deduped: DataFrame, store: TableStore,
                 table: str = "investor_status_snapshot", strategy: str = "check"):
        if strategy not in ("check", "timestamp"):
            raise ValueError("strategy is 'check' or 'timestamp'")
        self.spark, self.deduped, self.store, self.table, self.strategy = spark, deduped, store, table, strategy

    def completed(self) -> list[datetime]:
        """The runs that the stored table includes, in order."""
        return [datetime.fromisoformat(r) for c in self.store.commits(self.table) for r in c["meta"]["runs"]]

    def backfill(self, runs: Sequence[datetime]) -> None:
        """Apply ``runs`` to a table that does not exist yet, in one pass over the feed."""
        rows = snapshot_history(self.deduped, runs, self.strategy)
        self.store.write(self.table, rows, meta={"runs": [r.isoformat() for r in runs]})

    def after(self, run_ts: datetime) -> DataFrame:
        """The snapshot table as the completed run at ``run_ts`` left it."""
        if run_ts not in self.completed():
            raise ValueError(f"no completed run at {run_ts}")
        return snapshot_after(self.store.read(self.table), run_ts, self.strategy)

    def run(self, run_ts: datetime) -> bool:
        """Apply one run; returns False when it was already committed."""
        done = self.completed()
        if done and run_ts <= done[-1]:
            return False
        previous = self.store.read(self.table) if done else None
        source = source_at(self.deduped, run_ts)
        if self.strategy == "check":
            nxt = snapshot_check(previous, source, KEY, ["status"], run_ts)
        else:
            nxt = snapshot_timestamp(previous, source, KEY, "updated_at")
        cols = ["scd_id", KEY, "status", "updated_at", "valid_from", "valid_to"]
        self.store.write(self.table, nxt.select(*cols), meta={"runs": [run_ts.isoformat()]})
        return True

    def run_all(self, runs: Sequence[datetime]) -> DataFrame:
        for r in runs:
            self.run(r)
        return self.store.read(self.table)


def snapshot_history(deduped: DataFrame, runs: Sequence[datetime], strategy: str = "check") -> DataFrame:
    """The snapshot table after every run in ``runs``, computed in one pass.

    Equal to ``SnapshotRunner.run_all`` (each run's source only changes where
    new events fall before it), without one job per run.
    """
    if strategy == "check":
        out = replay_check_snapshots(deduped, KEY, "updated_at", "update_id", ["status"], ["status", "updated_at"], runs)
    else:
        out = replay_timestamp_snapshots(deduped, KEY, "updated_at", "update_id", ["status", "updated_at"], runs)
    return out.select("scd_id", KEY, "status", "updated_at", "valid_from", "valid_to")


# --- jobs -------------------------------------------------------------------

def _deduped(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dedupe_status_updates


def history_from_feed(staged: DataFrame, skew_safe: bool = True) -> DataFrame:
    """Status history straight from the staged feed.

    By default the feed is de-duplicated by a partial aggregation, and an investor
    with very many rows is cut into slices (``chunked_versions``) that spread over
    many tasks. ``skew_safe=False`` hash-partitions by investor
    once and runs every step in that one partitioning (one shuffle).
    """
    if not skew_safe:
        return status_history_df(dedupe_status_df(staged.repartition(KEY)))
    deduped = dedupe_status_df(staged).select(KEY, "status", "updated_at", "update_id")
    versions = chunked_versions(
        deduped.withColumn("_arrival", F.col("update_id")), KEY, "updated_at", ["status"], arrival="_arrival"
    )
    return versions.select(KEY, "status", "valid_from", "valid_to", "is_current", "update_id")


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_from_feed(Warehouse(spark, source_dir).stage_status_updates)


def investor_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir)


def _snapshot(spark: SparkSession, source_dir: str, strategy: str, target: str | None) -> DataFrame:
    runs = month_starts(FIRST_RUN, LAST_RUN)
    store = store_at(spark, target, "snapshots")
    table = "investor_status_snapshot" if strategy == "check" else "investor_status_snapshot_by_timestamp"
    runner = SnapshotRunner(spark, _deduped(spark, source_dir), store, table, strategy)
    if not runner.completed():
        runner.backfill(runs)
    return runner.run_all(runs)


def investor_status_snapshot(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Status snapshot (check strategy) after the monthly runs 2019-02 .. 2026-01.

    The backfill is computed in one pass. ``SnapshotRunner`` over the same
    ``target`` reads the table as each of the runs left it, and continues from
    the last one run by run.
    """
    return _snapshot(spark, source_dir, "check", target)


def investor_status_snapshot_by_timestamp(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _snapshot(spark, source_dir, "timestamp", target)


def snapshot_as_of_status(spark: SparkSession, source_dir: str, at: datetime = DEFAULT_AT) -> DataFrame:
    snap = snapshot_history(_deduped(spark, source_dir), month_starts(FIRST_RUN, LAST_RUN), "check")
    return as_of(snap, ntz(at)).select(KEY, "status", "updated_at", "scd_id")


def status_counts_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_counts_at_month_starts(_history(spark, source_dir), month_starts(FIRST_RUN, LAST_RUN))


def status_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_transition_matrix_df(_history(spark, source_dir))


def status_durations(spark: SparkSession, source_dir: str, end_at: datetime = DURATION_END) -> DataFrame:
    return status_durations_df(_history(spark, source_dir), end_at)


def cash_flow_status_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    current = current_transactions_df(wh.stage_transactions, [KEY, "txn_date"])
    return status_at_transaction_df(current, history_from_feed(wh.stage_status_updates))


def unaccredited_commitments(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    history = stored(history_from_feed(wh.stage_status_updates), "status-history")  # its periods take several passes
    current = current_transactions_df(wh.stage_transactions, [KEY, "fund_id", "txn_date", "txn_type", "amount"])
    return unaccredited_commitments_df(current, history)


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

STATUS_HISTORY_SQL = f"""
WITH p AS (
  SELECT investor_id, status, updated_at, update_id
  FROM (SELECT *, row_number() OVER (PARTITION BY investor_id, updated_at ORDER BY update_id DESC) AS rn
        FROM ({DEDUPED_STATUS_SQL}))
  WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS n, lag(status) OVER w AS prev
  FROM p WINDOW w AS (PARTITION BY investor_id ORDER BY updated_at)
), v AS (SELECT * FROM l WHERE n = 1 OR prev IS DISTINCT FROM status)
SELECT investor_id, status, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current, update_id
FROM v WINDOW w AS (PARTITION BY investor_id ORDER BY updated_at)
"""

STATUS_TRANSITION_MATRIX_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT investor_id) AS investors
FROM (
  SELECT investor_id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS n
  FROM ({STATUS_HISTORY_SQL}) WINDOW w AS (PARTITION BY investor_id ORDER BY valid_from)
) WHERE n > 1
GROUP BY from_status, to_status
"""

STATUS_DURATIONS_SQL = f"""
SELECT investor_id, status, count(*) AS versions,
       sum(epoch_us(coalesce(valid_to, TIMESTAMP '2026-01-01 00:00:00')) - epoch_us(valid_from)) / 86400000000.0
         AS days_in_status
FROM ({STATUS_HISTORY_SQL}) GROUP BY investor_id, status
"""

STATUS_COUNTS_BY_MONTH_END_SQL = f"""
WITH t AS (SELECT unnest(generate_series(TIMESTAMP '2019-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS as_of)
SELECT t.as_of, h.status, count(*) AS investors
FROM t JOIN ({STATUS_HISTORY_SQL}) h ON h.valid_from <= t.as_of AND (h.valid_to IS NULL OR t.as_of < h.valid_to)
GROUP BY t.as_of, h.status
"""

CASH_FLOW_STATUS_AS_OF_SQL = f"""
SELECT transaction_id, investor_id, txn_date, status_at_txn FROM (
  SELECT c.transaction_id, c.investor_id, c.txn_date, h.status AS status_at_txn,
         row_number() OVER (PARTITION BY c.transaction_id ORDER BY h.valid_from DESC NULLS LAST) AS rn
  FROM ({CURRENT_TRANSACTIONS_SQL}) c
  LEFT JOIN ({STATUS_HISTORY_SQL}) h
    ON c.investor_id = h.investor_id AND h.valid_from < CAST(c.txn_date + INTERVAL 1 DAY AS TIMESTAMP)
  WHERE c.investor_id IS NOT NULL AND c.txn_date IS NOT NULL
) WHERE rn = 1
"""

STATUS_SNAPSHOT_SQL = f"""
WITH e AS (
  SELECT *, CAST(date_trunc('month', updated_at) + INTERVAL 1 MONTH AS TIMESTAMP) AS nxt
  FROM ({DEDUPED_STATUS_SQL})
), b AS (
  SELECT *, CASE WHEN nxt < TIMESTAMP '2019-02-01' THEN TIMESTAMP '2019-02-01' ELSE nxt END AS run
  FROM e WHERE nxt <= TIMESTAMP '2026-01-01'
), r AS (
  SELECT investor_id, run, status, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY investor_id, run ORDER BY updated_at DESC, update_id DESC) AS rn FROM b
  ) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS n, lag(status) OVER w AS prev
  FROM r WINDOW w AS (PARTITION BY investor_id ORDER BY run)
), v AS (SELECT * FROM l WHERE n = 1 OR prev IS DISTINCT FROM status)
SELECT md5(CAST(investor_id AS VARCHAR) || '-' || strftime(run, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       investor_id, status, updated_at, run AS valid_from,
       lead(run) OVER (PARTITION BY investor_id ORDER BY run) AS valid_to
FROM v
"""

STATUS_SNAPSHOT_BY_TIMESTAMP_SQL = f"""
WITH e AS (
  SELECT *, CAST(date_trunc('month', updated_at) + INTERVAL 1 MONTH AS TIMESTAMP) AS nxt
  FROM ({DEDUPED_STATUS_SQL})
), b AS (
  SELECT *, CASE WHEN nxt < TIMESTAMP '2019-02-01' THEN TIMESTAMP '2019-02-01' ELSE nxt END AS run
  FROM e WHERE nxt <= TIMESTAMP '2026-01-01'
), r AS (
  SELECT investor_id, run, status, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY investor_id, run ORDER BY updated_at DESC, update_id DESC) AS rn FROM b
  ) WHERE rn = 1
)
SELECT md5(CAST(investor_id AS VARCHAR) || '-' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       investor_id, status, updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY investor_id ORDER BY run) AS valid_to
FROM r
"""

SNAPSHOT_AS_OF_STATUS_SQL = f"""
SELECT investor_id, status, updated_at, scd_id FROM ({STATUS_SNAPSHOT_SQL})
WHERE valid_from <= TIMESTAMP '2023-09-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2023-09-01 00:00:00' < valid_to)
"""

UNACCREDITED_COMMITMENTS_SQL = f"""
WITH h AS (SELECT *, status IS NOT DISTINCT FROM 'Accredited' AS ok FROM ({STATUS_HISTORY_SQL})),
-- Versions of one period have the same number of accredited versions before them.
n AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY investor_id ORDER BY valid_from) AS period FROM h),
t AS (
  SELECT c.*, n.period, n.ok, row_number() OVER (PARTITION BY transaction_id ORDER BY n.valid_from DESC) AS rn
  FROM ({CURRENT_TRANSACTIONS_SQL}) c
  JOIN n ON c.investor_id = n.investor_id AND n.valid_from < CAST(c.txn_date + INTERVAL 1 DAY AS TIMESTAMP)
  WHERE c.txn_type = 'subscription'
),
p AS (
  SELECT investor_id, period, min(valid_from) AS unaccredited_from, arg_max(struct_pack(v := valid_to), valid_from).v AS accredited_at
  FROM n WHERE NOT ok GROUP BY investor_id, period
)
SELECT t.investor_id, unaccredited_from, accredited_at, count(*) AS commitments, CAST(coalesce(sum(amount), 0) AS BIGINT) AS committed,
       count(DISTINCT fund_id) AS funds, min(txn_date) AS first_committed_on
FROM t JOIN p ON t.investor_id = p.investor_id AND t.period = p.period WHERE rn = 1 AND NOT ok
GROUP BY t.investor_id, unaccredited_from, accredited_at
"""
