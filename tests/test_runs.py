"""Run-by-run jobs against their one-pass backfills, and the laws of each run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimkit.plans import incremental, status
from dimkit.plans.warehouse import Warehouse
from dimkit.sources.store import TableStore
from tests.conftest import data_dir


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_runner_equals_backfill_and_resumes(spark, scratch):
    deduped = Warehouse(spark, data_dir("sf0.001")).dedupe_status_updates
    runs = status.month_starts(status.FIRST_RUN, status.LAST_RUN)[:10]
    for strategy in ("check", "timestamp"):
        store = TableStore(spark, f"{scratch}/{strategy}")
        first = status.SnapshotRunner(spark, deduped, store, strategy=strategy)
        for r in runs[:4]:
            assert first.run(r)
        # A new runner over the same store resumes after the last completed run.
        resumed = status.SnapshotRunner(spark, deduped, TableStore(spark, store.root), strategy=strategy)
        assert not resumed.run(runs[3])
        table = resumed.run_all(runs)
        _same(table, status.snapshot_history(deduped, runs, strategy))
        backfilled = status.SnapshotRunner(spark, deduped, TableStore(spark, f"{scratch}/{strategy}-at-once"), strategy=strategy)
        backfilled.backfill(runs)
        assert backfilled.completed() == resumed.completed() == runs
        for version, r in enumerate(runs[:7:2]):
            _same(backfilled.after(r), store.read(first.table, 2 * version + 1) if r < runs[4] else resumed.after(r))
        assert not backfilled.run(runs[-1]) and backfilled.run(status.month_starts(status.FIRST_RUN, status.LAST_RUN)[10])
        assert table.where(F.col("valid_to").isNull()).groupBy("investor_id").count().where("count > 1").count() == 0


def test_incremental_runner_equals_backfill(spark, scratch):
    staged = Warehouse(spark, data_dir("sf0.001")).stage_transactions
    runs = incremental.month_starts(incremental.FIRST_RUN, incremental.LAST_RUN)[:14]
    loader = incremental.HighWaterLoader(staged, TableStore(spark, scratch))
    target, late = loader.run_all(runs)
    assert not loader.run(runs[-1])
    want_target, want_late = incremental.replay_high_water_load(staged, runs)
    _same(target, want_target)
    _same(late, want_late)
    assert target.groupBy("transaction_id").count().where("count > 1").count() == 0
    # Each run's state is readable after a backfill too, and equals a load that stopped there.
    backfilled = incremental.HighWaterLoader(staged, TableStore(spark, f"{scratch}/at-once"))
    backfilled.backfill(runs)
    for at in (0, 5, 13):
        _same(backfilled.after(runs[at]), incremental.replay_high_water_load(staged, runs[: at + 1])[0])
        _same(backfilled.after(runs[at]), loader.after(runs[at]))
    with pytest.raises(ValueError, match="no completed run"):
        backfilled.after(incremental.LAST_RUN)


def test_every_candidate_is_admitted_or_late(spark):
    staged = Warehouse(spark, data_dir("sf0.001")).stage_transactions
    runs = incremental.month_starts(incremental.FIRST_RUN, incremental.LAST_RUN)
    target, late = incremental.replay_high_water_load(staged, runs)
    candidates = staged.where(F.col("_loaded_at") < F.lit(runs[-1]))
    late_rows = late.drop("run_at", "mark")
    admitted = candidates.exceptAll(late_rows)
    assert candidates.count() == admitted.count() + late_rows.count()
    assert target.count() == admitted.select("transaction_id").distinct().count()


def test_larger_lookback_never_adds_late_rows(spark, scratch):
    staged = Warehouse(spark, data_dir("sf0.001")).stage_transactions
    runs = incremental.month_starts(incremental.FIRST_RUN, incremental.LAST_RUN)[:8]
    _, late0 = incremental.HighWaterLoader(staged, TableStore(spark, f"{scratch}/a")).run_all(runs)
    _, late30 = incremental.HighWaterLoader(staged, TableStore(spark, f"{scratch}/b"), lookback_days=30).run_all(runs)
    assert late30.drop("mark").exceptAll(late0.drop("mark")).count() == 0
