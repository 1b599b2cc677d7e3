"""Streaming maintenance of the warehouse from its delivery streams.

Each job reads a source table as a file stream and keeps its result in a
``TableStore`` below a target folder, with the stream's checkpoint beside it.
Results are exact whatever the micro-batch split: late rows are placed by
their event time, repeats change nothing, and a restart resumes from the
checkpoint without loss or double counting.

Storage pattern: a history is a table bucketed by entity, of which a micro-batch
renews only the buckets it touches. State per transaction is an append-only log of
replacement rows tagged with the micro-batch id; readers take the newest rows per
key, and every ``compact_every`` batches the log is rewritten as one compact version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.columns import date_key, month_start, natural_key_hash
from dimkit.operators.rows import latest_by_max
from dimkit.plans.investor_feed import type2_history
from dimkit.plans.status import history_from_feed
from dimkit.plans.warehouse import (
    SIGNED_TRANSACTIONS_SQL,
    signed_transactions_df,
    stage_funds_df,
    stage_investors_df,
    stage_status_df,
    stage_transactions_df,
)
from dimkit.sources.buckets import BucketedTable
from dimkit.sources.raw import read_source
from dimkit.sources.store import TableStore, fresh_location
from dimkit.streaming.runner import (
    committed_epochs,
    last_epoch,
    run_available,
    source_stream,
    version_before_epoch,
)

DEFAULT_COMPACT_EVERY = 20


def _appends_since_full(store: TableStore, table: str) -> int:
    n = 0
    for c in reversed(store.commits(table)):
        if not c["meta"].get("_append"):
            break
        n += 1
    return n


def _append_or_compact(store: TableStore, table: str, rows: DataFrame, epoch: int,
                       compact: Callable[[DataFrame], DataFrame], every: int) -> None:
    """Append ``rows`` for this micro-batch, or fold the log into one version."""
    if store.exists(table) and _appends_since_full(store, table) + 1 >= every:
        store.write(table, compact(store.read(table).unionByName(rows)), meta={"epoch": epoch})
    else:
        store.append(table, rows, meta={"epoch": epoch})


# --- cash-flow fact ---------------------------------------------------------

class CashFlowFactStream:
    """The transaction fact kept as an upsert log of deliveries.

    Each micro-batch appends the latest delivery per ``transaction_id`` it
    saw; the fact is the latest delivery per transaction over the log (the
    greatest ``_loaded_at`` wins, so late or replayed deliveries land right),
    with surrogate keys looked up at read time.
    """

    LOG = "cash_flow_deliveries"

    def __init__(self, store: TableStore, compact_every: int = DEFAULT_COMPACT_EVERY):
        self.store, self.compact_every = store, compact_every

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return latest_by_max(df, "transaction_id", ["_loaded_at"])

    def handle(self, batch: DataFrame, epoch: int) -> None:
        if epoch <= last_epoch(self.store, self.LOG):
            return
        rows = self._latest(stage_transactions_df(batch))
        _append_or_compact(self.store, self.LOG, rows, epoch, self._latest, self.compact_every)

    def current(self) -> DataFrame:
        return self._latest(self.store.read(self.LOG))

    def fact(self, investors: DataFrame, funds: DataFrame) -> DataFrame:
        signed = signed_transactions_df(self.current())
        inv = stage_investors_df(investors).select(
            F.col("investor_id").alias("_iid"), natural_key_hash("investor_id").alias("investor_key")
        )
        fund = stage_funds_df(funds).select(F.col("fund_id").alias("_fid"), natural_key_hash("fund_id").alias("fund_key"))
        return (
            signed.join(inv, signed["investor_id"] == inv["_iid"], "left")
            .join(fund, signed["fund_id"] == fund["_fid"], "left")
            .select(
                "transaction_id", "investor_key", "fund_key", date_key("txn_date").alias("date_key"),
                "txn_date", "txn_type", "amount", "cash_flow",
            )
        )


# --- re-versioned histories (status, investor Type 2) -----------------------

class ReversionedHistory:
    """A stored per-entity history, kept right by every micro-batch.

    Raw rows go to a log. For every entity in the batch the history is rebuilt
    from all its logged rows, so a late row splits or merges versions exactly as a
    full rebuild would. Log and history are bucketed by entity: a batch reads and
    renews only the buckets of its entities, and the history table holds nothing
    but the versions, so any reader can use it.
    """

    def __init__(self, store: TableStore, key: str, log_table: str, history_table: str,
                 stage: Callable[[DataFrame], DataFrame], rebuild: Callable[[DataFrame], DataFrame]):
        self.store, self.key, self.stage, self.rebuild = store, key, stage, rebuild
        self.log, self.history = BucketedTable(store, log_table, key), BucketedTable(store, history_table, key)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        if epoch in committed_epochs(self.store, self.history.name):
            return
        if epoch not in committed_epochs(self.store, self.log.name):
            self.log.write(self.stage(batch), meta={"epoch": epoch}, add=True)
        entities = batch.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        touched = self.log.touched(entities)
        rows = self.rebuild(self.log.read(touched).join(entities, self.key, "left_semi"))
        if self.history.exists():
            rows = rows.unionByName(self.history.read(touched).join(entities, self.key, "left_anti"))
        self.history.write(rows, touched, {"epoch": epoch})

    def current(self) -> DataFrame:
        return self.history.read()


def status_history_stream(store: TableStore) -> ReversionedHistory:
    return ReversionedHistory(store, "investor_id", "status_feed_log", "status_history", stage_status_df, history_from_feed)


def investor_scd2_stream(store: TableStore) -> ReversionedHistory:
    return ReversionedHistory(store, "investor_id", "investor_feed_log", "investor_type2", lambda df: df, type2_history)


# --- monthly net cash with retractions --------------------------------------

class MonthlyNetCashStream:
    """Monthly net cash per fund, corrected in place as deliveries supersede
    each other.

    Per-transaction state (the latest delivery's month, fund and cash flow)
    is an upsert log. For each micro-batch the newer deliveries are compared
    with the state as of the previous batch: the old contribution is
    retracted and the new one added, so a correction can move money between
    months. The aggregate table is small (months x funds) and is rewritten
    per batch, tagged with the batch id; a replayed batch is skipped, and a
    batch that stopped between its two commits is recomputed from the state
    version before it.
    """

    STATE = "net_cash_transactions"
    AGG = "monthly_net_cash"

    def __init__(self, store: TableStore, compact_every: int = DEFAULT_COMPACT_EVERY):
        self.store, self.compact_every = store, compact_every

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return latest_by_max(df, "transaction_id", ["_loaded_at"])

    @staticmethod
    def _contribution(df: DataFrame, sign: int) -> DataFrame:
        return df.where(F.col("month").isNotNull()).select(
            "month",
            "fund_id",
            (F.lit(sign) * F.coalesce(F.col("cash_flow"), F.lit(0))).cast("bigint").alias("net"),
            (F.lit(sign).cast("bigint") * F.col("cash_flow").isNotNull().cast("bigint")).alias("nn"),
            F.lit(sign).cast("bigint").alias("n"),
        )

    def handle(self, batch: DataFrame, epoch: int) -> None:
        if epoch in committed_epochs(self.store, self.AGG):
            return
        new = self._latest(
            signed_transactions_df(stage_transactions_df(batch)).select(
                "transaction_id", month_start("txn_date").alias("month"), "fund_id", "cash_flow", "_loaded_at"
            )
        )
        prev_version = version_before_epoch(self.store, self.STATE, epoch)
        if epoch not in committed_epochs(self.store, self.STATE):
            _append_or_compact(self.store, self.STATE, new, epoch, self._latest, self.compact_every)
        if prev_version is None:
            old = new.limit(0)
        else:
            old = self._latest(self.store.read(self.STATE, prev_version)).join(
                new.select("transaction_id"), "transaction_id", "left_semi"
            )
        o = old.select(*[F.col(c).alias(f"o_{c}") for c in old.columns])
        pair = new.join(o, new["transaction_id"] == o["o_transaction_id"], "left")
        newer = pair.where(F.col("o_transaction_id").isNull() | (F.col("_loaded_at") > F.col("o__loaded_at")))
        added = self._contribution(newer.select("month", "fund_id", "cash_flow"), 1)
        retracted = self._contribution(
            newer.where(F.col("o_transaction_id").isNotNull()).select(
                F.col("o_month").alias("month"), F.col("o_fund_id").alias("fund_id"), F.col("o_cash_flow").alias("cash_flow")
            ),
            -1,
        )
        prev_agg_version = version_before_epoch(self.store, self.AGG, epoch)
        parts = added.unionByName(retracted)
        if prev_agg_version is not None:
            parts = parts.unionByName(self.store.read(self.AGG, prev_agg_version))
        agg = parts.groupBy("month", "fund_id").agg(F.sum("net").alias("net"), F.sum("nn").alias("nn"), F.sum("n").alias("n"))
        self.store.write(self.AGG, agg.where(F.col("n") != 0), meta={"epoch": epoch})

    def current(self) -> DataFrame:
        agg = self.store.read(self.AGG)
        return agg.select(
            "month",
            "fund_id",
            F.when(F.col("nn") > 0, F.col("net")).cast("bigint").alias("net_cash"),
            F.col("n").cast("bigint").alias("transactions"),
        )


# --- de-duplication ---------------------------------------------------------

class StatusDedupeStream:
    """One row per investor, status and instant: the one with the lowest ``update_id``.

    A micro-batch is reduced to its lowest row per key, and only keys that are
    new, or whose id is lower than the one kept, are appended. The order in
    which files or batches arrive therefore does not matter.
    """

    TABLE = "status_updates"
    KEYS = ("investor_id", "status", "updated_at")

    def __init__(self, store: TableStore, compact_every: int = DEFAULT_COMPACT_EVERY):
        self.store, self.compact_every = store, compact_every

    def _lowest(self, df: DataFrame) -> DataFrame:
        return latest_by_max(df, self.KEYS, ["update_id"], smallest=True)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        if epoch in committed_epochs(self.store, self.TABLE):
            return
        new = self._lowest(stage_status_df(batch))
        if self.store.exists(self.TABLE):
            kept = self.store.read(self.TABLE).select(*[F.col(c).alias(f"_{c}") for c in (*self.KEYS, "update_id")])
            same = F.col("_update_id") <= F.col("update_id")
            for c in self.KEYS:
                same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
            new = new.join(kept, same, "left_anti")
        _append_or_compact(self.store, self.TABLE, new, epoch, self._lowest, self.compact_every)

    def current(self) -> DataFrame:
        return self._lowest(self.store.read(self.TABLE))


# --- jobs -------------------------------------------------------------------

def _location(spark: SparkSession, target: str | None, label: str) -> str:
    return target or fresh_location(spark, label)


def stream_cash_flow_fact(spark: SparkSession, source_dir: str, target: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    loc = _location(spark, target, "stream-cash-flow")
    job = CashFlowFactStream(TableStore(spark, f"{loc}/tables"))
    run_available(source_stream(spark, source_dir, "transactions", max_files_per_trigger), job.handle, f"{loc}/checkpoint")
    return job.fact(read_source(spark, source_dir, "investors"), read_source(spark, source_dir, "funds"))


def stream_status_history(spark: SparkSession, source_dir: str, target: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    loc = _location(spark, target, "stream-status-history")
    job = status_history_stream(TableStore(spark, f"{loc}/tables"))
    run_available(source_stream(spark, source_dir, "investor_status_updates", max_files_per_trigger), job.handle,
                  f"{loc}/checkpoint")
    return job.current()


def stream_investor_scd2(spark: SparkSession, source_dir: str, target: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    loc = _location(spark, target, "stream-investor-scd2")
    job = investor_scd2_stream(TableStore(spark, f"{loc}/tables"))
    run_available(source_stream(spark, source_dir, "investor_feed", max_files_per_trigger), job.handle,
                  f"{loc}/checkpoint")
    return job.current()


def stream_monthly_net_cash(spark: SparkSession, source_dir: str, target: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    loc = _location(spark, target, "stream-net-cash")
    job = MonthlyNetCashStream(TableStore(spark, f"{loc}/tables"))
    run_available(source_stream(spark, source_dir, "transactions", max_files_per_trigger), job.handle,
                  f"{loc}/checkpoint")
    return job.current()


def stream_status_dedupe(spark: SparkSession, source_dir: str, target: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    loc = _location(spark, target, "stream-status-dedupe")
    job = StatusDedupeStream(TableStore(spark, f"{loc}/tables"))
    run_available(source_stream(spark, source_dir, "investor_status_updates", max_files_per_trigger), job.handle,
                  f"{loc}/checkpoint")
    return job.current()


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

MONTHLY_NET_CASH_SQL = f"""
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, fund_id,
       CAST(sum(cash_flow) AS BIGINT) AS net_cash, count(*) AS transactions
FROM ({SIGNED_TRANSACTIONS_SQL}) WHERE txn_date IS NOT NULL GROUP BY 1, 2
"""
