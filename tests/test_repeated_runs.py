"""Calling a job again keeps what later runs added, and arrival order does not matter."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimkit.operators.rows import chunked_previous
from dimkit.plans import incremental, investor_feed, status
from dimkit.plans.warehouse import GrainError, Warehouse, assert_grain
from dimkit.sources.store import TableStore
from dimkit.streaming import jobs
from tests.conftest import data_dir


def test_hot_key_ordered_by_time_over_years(spark):
    start = F.lit("2019-01-01 00:00:00").cast("timestamp_ntz")
    rows = spark.range(260_000).select(
        F.lit(1).alias("k"), (start + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("id") * 13).cast("int"))).alias("t"), F.col("id").alias("v")
    )
    out = chunked_previous(rows, "k", "t", "v", None, "before")
    wrong = out.where(~F.col("before").eqNullSafe(F.when(F.col("v") > 0, F.col("v") - 1)))
    assert out.count() == 260_000 and wrong.count() == 0


def test_snapshot_job_keeps_later_runs(spark, scratch):
    src = data_dir("sf0.001")
    status.investor_status_snapshot(spark, src, target=scratch)
    deduped = Warehouse(spark, src).dedupe_status_updates
    later = dt.datetime(2026, 2, 1)
    assert status.SnapshotRunner(spark, deduped, TableStore(spark, scratch)).run(later)
    status.investor_status_snapshot(spark, src, target=scratch)
    assert status.SnapshotRunner(spark, deduped, TableStore(spark, scratch)).completed()[-1] == later


def test_incremental_job_keeps_later_runs(spark, scratch):
    src = data_dir("sf0.001")
    first = incremental.incremental_cash_flow_load(spark, src, target=scratch).count()
    later = dt.datetime(2026, 8, 1)
    staged = Warehouse(spark, src).stage_transactions
    assert incremental.HighWaterLoader(staged, TableStore(spark, scratch)).run(later)
    assert incremental.incremental_cash_flow_load(spark, src, target=scratch).count() >= first
    assert incremental.HighWaterLoader(staged, TableStore(spark, scratch)).completed()[-1] == later


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (0, 0, 0)])
def test_status_dedupe_ignores_arrival_order(spark, tmp_path, scratch, order):
    # Made-up status rows: one key with many rows, spread over three deliveries.
    folder = tmp_path / "investor_status_updates.parquet"
    folder.mkdir()
    at = dt.datetime(2024, 1, 1, 9)
    for part, age in enumerate(order):
        ids = list(range(part * 20 + 1, part * 20 + 21))[::-1]
        table = pa.table({
            "update_id": pa.array(ids, pa.int64()), "investor_id": pa.array([7] * 20, pa.int64()), "status": ["Pending"] * 20,
            "updated_at": pa.array([at] * 20, pa.timestamp("us")), "source": ["crm_sync"] * 20,
        })
        path = folder / f"part-{part}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + age, 1_700_000_000 + age))
    kept = jobs.stream_status_dedupe(spark, str(tmp_path), target=scratch, max_files_per_trigger=1).collect()
    assert [r["update_id"] for r in kept] == [1]


def test_fanned_out_fact_fails_the_grain_check(spark):
    with pytest.raises(GrainError):
        assert_grain(spark.createDataFrame([(1,), (1,), (2,)], "transaction_id long"), ["transaction_id"], "fact")


def test_type2_merge_keeps_a_stored_history(spark, scratch):
    src = data_dir("sf0.001")
    stored = investor_feed.scd_type2_dimension(spark, src, target=scratch).count()
    first = investor_feed.scd_type2_incremental_merge(spark, src, target=scratch)
    assert first.count() == stored
    late = TableStore(spark, scratch).commits("dim_investor_type2_late")
    again = investor_feed.scd_type2_incremental_merge(spark, src, target=scratch)
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()
    assert TableStore(spark, scratch).commits("dim_investor_type2_late") == late
