"""Streaming jobs: equal to their batch queries whatever the micro-batch split,
and across a stop and restart on the same checkpoint."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimkit.plans import investor_feed, status
from dimkit.plans.warehouse import Warehouse
from dimkit.streaming import jobs
from tests.conftest import data_dir

ORDER = {"transactions": "_loaded_at", "investor_status_updates": "update_id", "investor_feed": "received_at"}


def _land(src: str, dest: str, parts: range) -> None:
    """Copy each streamed table into a folder of files in arrival order; the
    masters are copied whole. ``parts`` picks which of 4 slices to land."""
    os.makedirs(dest, exist_ok=True)
    for name in ("investors", "funds"):
        target = os.path.join(dest, f"{name}.parquet")
        if not os.path.exists(target):
            pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), target)
    for name, order in ORDER.items():
        table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(order)
        folder = os.path.join(dest, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        n = table.num_rows
        for i in parts:
            lo, hi = i * n // 4, (i + 1) * n // 4
            pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))


def _same(a, b):
    a = a.select(*b.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _batch(spark, src):
    wh = Warehouse(spark, src)
    signed = wh.signed_transactions
    net = (
        signed.where(F.col("txn_date").isNotNull())
        .groupBy(F.trunc("txn_date", "month").alias("month"), "fund_id")
        .agg(F.sum("cash_flow").alias("net_cash"), F.count(F.lit(1)).alias("transactions"))
    )
    return {
        "stream_cash_flow_fact": wh.fct_cash_flow,
        "stream_status_history": status.investor_status_history(spark, src),
        "stream_investor_scd2": investor_feed.type2_history(wh.raw.investor_feed),
        "stream_status_dedupe": wh.dedupe_status_updates,
        "stream_monthly_net_cash": net,
    }


@pytest.mark.parametrize(
    "name",
    ["stream_cash_flow_fact", "stream_status_history", "stream_investor_scd2", "stream_status_dedupe", "stream_monthly_net_cash"],
)
def test_stream_survives_restart_and_equals_batch(spark, tmp_path, scratch, name):
    src = data_dir("sf0.001")
    dest = str(tmp_path / "landing")
    job = getattr(jobs, name)
    # First run sees half of the deliveries, one file per micro-batch.
    _land(src, dest, range(0, 2))
    job(spark, dest, target=scratch, max_files_per_trigger=1)
    # More deliveries land; the restarted run continues from its checkpoint.
    _land(src, dest, range(2, 4))
    result = job(spark, dest, target=scratch, max_files_per_trigger=1)
    _same(result, _batch(spark, src)[name])
    # Running again with nothing new changes nothing.
    again = job(spark, dest, target=scratch, max_files_per_trigger=1)
    _same(again, result)


def test_stream_dedupe_keeps_lowest_update_id_within_a_batch(spark, tmp_path, scratch):
    import datetime as dt

    import pyarrow as pa

    t = dt.datetime(2024, 1, 1, 9)
    # Made-up status rows: the same investor, status and instant arrive twice in
    # one file, the higher update_id first; a different status at that instant stays.
    table = pa.table({
        "update_id": pa.array([5, 3, 4], pa.int64()),
        "investor_id": pa.array([7, 7, 7], pa.int64()),
        "status": ["Accredited", "Accredited", "Pending"],
        "updated_at": pa.array([t, t, t], pa.timestamp("us")),
        "source": ["crm_sync", "kyc_provider", "crm_sync"],
    })
    folder = tmp_path / "landing" / "investor_status_updates.parquet"
    folder.mkdir(parents=True)
    pq.write_table(table, str(folder / "part-000.parquet"))
    out = jobs.stream_status_dedupe(spark, str(tmp_path / "landing"), target=scratch)
    assert sorted(r.update_id for r in out.collect()) == [3, 4]
