"""Incremental load of the cash-flow fact behind a high-water date mark.

At each run the candidates are the deliveries loaded since the previous run.
With ``mark`` the target's latest ``txn_date`` (NULL while the target is
empty), a candidate is admitted when the mark is NULL or its date is after
``mark - lookback_days``; admitted rows upsert by ``transaction_id``, the
latest load winning. Everything else is skipped for good and reported as a
late arrival.

``HighWaterLoader`` runs one load at a time into stored tables (resumable,
idempotent). ``replay_high_water_load`` computes the state after a whole
series of runs in one pass; it is exact for ``lookback_days == 0`` (the mark
then never decreases) and is what the backfill uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.columns import ntz, signed_cash_flow
from dimkit.operators.rows import latest_by_max
from dimkit.operators.scd import run_bucket
from dimkit.plans.status import month_starts
from dimkit.plans.warehouse import STAGED_TRANSACTIONS_SQL, Warehouse
from dimkit.sources.store import TableStore, store_at

FIRST_RUN = datetime(2019, 2, 1)
LAST_RUN = datetime(2026, 7, 1)
KEY = "transaction_id"
COLS = ["transaction_id", "investor_id", "fund_id", "txn_date", "txn_type", "amount", "_loaded_at"]


def _admitted(mark, lookback_days: int):
    threshold = F.date_sub(mark, lookback_days) if lookback_days else mark
    return mark.isNull() | (F.col("txn_date").isNotNull() & (F.col("txn_date") > threshold))


def target_after(history: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """The loaded fact as the run at ``run_ts`` left it (None: the last run).

    ``history`` holds every admitted delivery with the run that admitted it. A
    later run's delivery replaces those of earlier runs.
    """
    rows = history if run_ts is None else history.where(F.col("admitted_run") <= ntz(run_ts))
    return latest_by_max(rows, KEY, ["admitted_run"]).select(*COLS, signed_cash_flow().alias("cash_flow"))


class HighWaterLoader:
    """One incremental run at a time into ``<store>/<table>`` and ``<table>_late``.

    ``run(run_ts)`` loads the deliveries with ``_loaded_at`` in
    ``[previous run, run_ts)``. Each run only appends the deliveries that it
    admits, marked with the run, so no stored row is ever written again and
    ``after`` can read the fact as any run left it. A run at or before the last
    committed one is skipped, so re-running adds no duplicates; ``run_all``
    resumes after a stop from the last completed run. ``backfill`` applies all
    runs to an empty store in one pass.
    """

    def __init__(self, staged: DataFrame, store: TableStore, table: str = "fct_cash_flow_incremental",
                 lookback_days: int = 0):
        self.staged, self.store, self.table, self.lookback_days = staged.select(*COLS), store, table, lookback_days

    def completed(self) -> list[datetime]:
        """The runs that the stored fact includes, in order."""
        return [datetime.fromisoformat(r) for c in self.store.commits(self.table) for r in c["meta"]["runs"]]

    def backfill(self, runs: Sequence[datetime]) -> None:
        """Apply ``runs`` to an empty store in one pass; there must be no lookback."""
        if self.lookback_days:
            raise ValueError("a load with a lookback is applied run by run")
        history, late = replay_high_water_history(self.staged, runs)
        meta = {"runs": [r.isoformat() for r in runs]}
        self.store.write(f"{self.table}_late", late, meta=meta)
        self.store.write(self.table, history, meta=meta)

    def after(self, run_ts: datetime) -> DataFrame:
        """The fact as the completed run at ``run_ts`` left it."""
        if run_ts not in self.completed():
            raise ValueError(f"no completed run at {run_ts}")
        return target_after(self.store.read(self.table), run_ts)

    def run(self, run_ts: datetime) -> bool:
        """Apply one run; returns False when it was already committed."""
        done = self.completed()
        if done and run_ts <= done[-1]:
            return False
        cand = self.staged.where(F.col("_loaded_at") < ntz(run_ts))
        if done:
            cand = cand.where(F.col("_loaded_at") >= ntz(done[-1]))
            mark = target_after(self.store.read(self.table)).agg(F.max("txn_date")).scalar()
        else:
            mark = F.lit(None).cast("date")
        ok, meta = _admitted(mark, self.lookback_days), {"runs": [run_ts.isoformat()]}
        late_table = f"{self.table}_late"
        if not any(run_ts.isoformat() in c["meta"]["runs"] for c in self.store.commits(late_table)):
            self.store.append(late_table, cand.where(~ok).select(*COLS, ntz(run_ts).alias("run_at"), mark.alias("mark")), meta=meta)
        admitted = latest_by_max(cand.where(ok), KEY, ["_loaded_at"])
        self.store.append(self.table, admitted.select(*COLS, ntz(run_ts).alias("admitted_run")), meta=meta)
        return True

    def run_all(self, runs: Sequence[datetime]) -> tuple[DataFrame, DataFrame]:
        for r in runs:
            self.run(r)
        return target_after(self.store.read(self.table)), self.store.read(f"{self.table}_late")


def _marks_for_zero_lookback(candidates: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """The mark in force at each run when ``lookback_days`` is 0.

    A delivery wins its run unless a later delivery of the same transaction
    in that run is admitted too. While the mark is NULL everything is
    admitted, so the winners are the last deliveries and the next mark is
    their greatest date (``a0``). Otherwise NULL dates are never admitted and
    the winner of a chain is its last delivery dated after the mark: each
    dated delivery wins for marks in ``[L, U)``, ``U`` its date and ``L`` the
    greatest date among later dated deliveries of its transaction in the run.
    Deliveries with no ``L`` reduce per run to one maximum ``a``; only those
    with a finite ``L`` and ``U > a`` can lift the mark above ``a``. Of those
    with the same run and ``L`` only the greatest ``U`` matters, so the summary
    has at most one row per run and calendar day, whatever the feed holds, and
    the recurrence ``mark' = max(mark, max{U : L <= mark < U})`` runs over it on
    the Spark driver, one step per run.
    """
    by_load = Window.partitionBy("_run", KEY).orderBy(F.col("_loaded_at").desc())
    later = by_load.rowsBetween(Window.unboundedPreceding, -1)
    base = candidates.select(
        "_run",
        "txn_date",
        F.row_number().over(by_load).alias("_rn"),
        F.max("txn_date").over(later).alias("_later_max"),
    ).persist()
    try:
        per_run = base.groupBy("_run").agg(
            F.max(F.when(F.col("_rn") == 1, F.col("txn_date"))).alias("a0"),
            F.max(F.when(F.col("_later_max").isNull(), F.col("txn_date"))).alias("a"),
        )
        first_mark, top = {}, {}
        for r in per_run.collect():
            first_mark[r["_run"]], top[r["_run"]] = r["a0"], r["a"]
        extra = (
            base.where(F.col("_later_max").isNotNull() & (F.col("txn_date") > F.col("_later_max")))
            .join(per_run.select("_run", "a"), "_run")
            .where(F.col("txn_date") > F.col("a"))
            .groupBy("_run", F.col("_later_max").alias("lo"))
            .agg(F.max("txn_date").alias("hi"))
        )
        ranges: dict[datetime, list[tuple[date, date]]] = {}
        for r in extra.collect():
            ranges.setdefault(r["_run"], []).append((r["lo"], r["hi"]))
    finally:
        base.unpersist()
    marks, mark = [], None
    for run in runs:
        marks.append((run, mark))
        if mark is None:
            best = first_mark.get(run)
        else:
            best = top.get(run)
            for lo, hi in ranges.get(run, []):
                if lo <= mark < hi and (best is None or hi > best):
                    best = hi
        if best is not None and (mark is None or best > mark):
            mark = best
    spark = candidates.sparkSession
    return spark.createDataFrame(marks, "_run timestamp_ntz, mark date")


def replay_high_water_history(staged: DataFrame, runs: Sequence[datetime]) -> tuple[DataFrame, DataFrame]:
    """Every delivery that a run of ``runs`` admits and keeps, with that run as
    ``admitted_run``, and the late rows, with no lookback.

    Candidates are assigned to their run by a JVM-side bucket lookup; the
    per-run marks (one small row per run, broadcast) decide admission; one
    aggregation keeps the latest admitted delivery per transaction and run.
    """
    cand = staged.select(*COLS).withColumn("_run", run_bucket(F.col("_loaded_at"), runs)).where(F.col("_run").isNotNull())
    marks = _marks_for_zero_lookback(cand, runs)
    tagged = cand.join(F.broadcast(marks), "_run", "inner")
    ok = _admitted(F.col("mark"), 0)
    admitted = tagged.where(ok).select(*COLS, F.col("_run").alias("admitted_run"))
    late = tagged.where(~ok).select(*COLS, F.col("_run").alias("run_at"), "mark")
    return latest_by_max(admitted, [KEY, "admitted_run"], ["_loaded_at"]).select(*COLS, "admitted_run"), late


def replay_high_water_load(staged: DataFrame, runs: Sequence[datetime]) -> tuple[DataFrame, DataFrame]:
    """Target and late rows after every run in ``runs`` with no lookback."""
    history, late = replay_high_water_history(staged, runs)
    return target_after(history), late


def _load(spark: SparkSession, source_dir: str, lookback_days: int, target: str | None) -> tuple[DataFrame, DataFrame]:
    """Bring the stored fact up to the last run.

    A store without completed runs is filled in one pass when there is no
    lookback; otherwise only the runs that it lacks are applied, so a repeated
    or resumed call never undoes a run.
    """
    runs = month_starts(FIRST_RUN, LAST_RUN)
    store = store_at(spark, target, "incremental")
    loader = HighWaterLoader(Warehouse(spark, source_dir).stage_transactions, store, lookback_days=lookback_days)
    if not lookback_days and not loader.completed():
        loader.backfill(runs)
    return loader.run_all(runs)


def incremental_cash_flow_load(spark: SparkSession, source_dir: str, lookback_days: int = 0,
                               target: str | None = None) -> DataFrame:
    """The incrementally loaded fact after the monthly runs 2019-02 .. 2026-07."""
    return _load(spark, source_dir, lookback_days, target)[0]


def late_arriving_transactions(spark: SparkSession, source_dir: str, lookback_days: int = 0,
                               target: str | None = None) -> DataFrame:
    """Deliveries the incremental load skipped, with the run and mark that skipped them."""
    return _load(spark, source_dir, lookback_days, target)[1]


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY r) AS k, r
FROM (SELECT unnest(generate_series(TIMESTAMP '2019-02-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS r)
"""

_MARKS_SQL = f"""
WITH RECURSIVE runs AS ({_RUNS_SQL}),
c AS (
  SELECT s.*, (SELECT min(r) FROM runs WHERE runs.r > s._loaded_at) AS run FROM ({STAGED_TRANSACTIONS_SQL}) s
),
m(k, run, mark) AS (
  SELECT 1, (SELECT r FROM runs WHERE k = 1), CAST(NULL AS DATE)
  UNION ALL
  SELECT m.k + 1, (SELECT r FROM runs WHERE runs.k = m.k + 1),
         (SELECT CASE WHEN m.mark IS NULL THEN max(w.txn_date)
                      ELSE greatest(m.mark, coalesce(max(w.txn_date), m.mark)) END
          FROM (SELECT txn_date, row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC) AS rn
                FROM c WHERE c.run = m.run AND (m.mark IS NULL OR c.txn_date > m.mark)) w
          WHERE w.rn = 1)
  FROM m WHERE m.k < (SELECT count(*) FROM runs)
)
SELECT c.*, m.mark, coalesce(m.mark IS NULL OR c.txn_date > m.mark, false) AS admitted FROM c JOIN m ON c.run = m.run
"""

INCREMENTAL_CASH_FLOW_LOAD_SQL = f"""
SELECT transaction_id, investor_id, fund_id, txn_date, txn_type, amount, _loaded_at,
       CASE WHEN txn_type IN ('capital_call', 'fee') THEN -amount
            WHEN txn_type IN ('distribution', 'redemption') THEN amount ELSE 0 END AS cash_flow
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC) AS rn
  FROM ({_MARKS_SQL}) WHERE admitted
) WHERE rn = 1
"""

LATE_ARRIVING_TRANSACTIONS_SQL = f"""
SELECT transaction_id, investor_id, fund_id, txn_date, txn_type, amount, _loaded_at, run AS run_at, mark
FROM ({_MARKS_SQL}) WHERE NOT admitted
"""
