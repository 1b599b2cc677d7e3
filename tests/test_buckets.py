"""Tables renewed bucket by bucket: what is untouched keeps its files."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque

from pyspark.sql import functions as F

from dimkit.plans import investor_feed, lots, members
from dimkit.sources.buckets import BucketedTable
from dimkit.sources.store import TableStore
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def _files(df):
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_only_touched_buckets_are_written_again(spark, scratch):
    table = BucketedTable(TableStore(spark, scratch), "t", "k", buckets=4)
    table.write(spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("x")))
    one = spark.range(7, 8).select(F.col("id").alias("k"), F.lit("new").alias("x"))
    touched = table.touched(one)
    others = [b for b in range(4) if b not in touched]
    before = _files(table.read(others))
    table.write(one, touched)
    again = BucketedTable(TableStore(spark, scratch), "t", "k", buckets=9)  # the stored number of buckets holds
    assert _files(again.read(others)) == before
    assert [r.x for r in again.read(touched).collect()] == ["new"]
    again.write(one, add=True)
    assert again.read().where("k = 7").count() == 2 and again.read(others).count() == table.read(others).count()
    again.write(one.limit(0))
    assert again.read().count() == 0


def test_merge_leaves_files_of_other_investors_alone(spark, scratch):
    feed = investor_feed._feed(spark, data_dir("sf0.001"))
    table = investor_feed.type2_table(TableStore(spark, scratch))
    table.write(investor_feed.type2_history(feed))
    # Made-up change of one investor, later than all others.
    change = feed.orderBy("investor_id", "received_at").limit(1).withColumns(
        {"state": F.lit("ZZ"), "changed_at": F.lit(dt.date(2026, 1, 1)), "received_at": F.lit("2026-01-02").cast("timestamp_ntz")})
    touched = table.touched(change)
    others = [b for b in range(table.buckets) if b not in touched]
    before = _files(table.read(others))
    merged = investor_feed.merge_into_history(table, change)
    assert len(touched) == 1 and _files(table.read(others)) == before
    rebuilt = investor_feed.type2_history(feed.unionByName(change))
    assert merged.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(merged).isEmpty()


def test_placeholder_members_are_filled_in_place(spark, scratch):
    for name in ("sf0.01", "odd"):
        src, target = data_dir(name), f"{scratch}/{name}"
        first = members.dim_investor_inferred_members(spark, src, target=target)
        assert_same(first, duck(src), members.DIM_INVESTOR_INFERRED_MEMBERS_SQL)
        again = members.dim_investor_inferred_members(spark, src, target=target)
        assert [r[0] for r in again.select("change").distinct().collect()] == ["unchanged"]


def _first_in_first_out(entries):
    """Each cancellation takes units from a queue of lots."""
    out, open_lots = [], defaultdict(deque)
    for e in sorted(entries, key=lambda e: (e["entry_date"], e["entry_id"])):
        queue, units = open_lots[e["investor_id"], e["fund_id"]], e["units"]
        if units > 0:
            queue.append([e["entry_id"], units])
        while units < 0 and queue:
            taken = min(-units, queue[0][1])
            out.append((e["entry_id"], queue[0][0], taken))
            units += taken
            queue[0][1] -= taken
            if not queue[0][1]:
                queue.popleft()
        if units < 0:
            out.append((e["entry_id"], None, -units))
    return out


def test_lots_equal_a_queue_of_lots(spark):
    schema = "entry_id long, investor_id long, fund_id long, entry_date date, units long"
    day = dt.date(2024, 1, 1)
    # Made-up register: cancels before any lot, over-cancels, ties on a day, a null.
    units = [-5, 10, 10, -10, -4, -20, 7, 3, -10, -1, 6, -6, 0, 8, -3]
    made_up = [(i, 1, 1, day + dt.timedelta(i // 2), u) for i, u in enumerate(units)] + [(99, 1, 1, None, -3)]
    nav = spark.createDataFrame([(1, day, 2.0)], "fund_id long, month date, nav double")
    got = lots.lot_disposals(spark.createDataFrame(made_up, schema), nav).collect()
    entries = {r[0]: dict(zip(("entry_id", "investor_id", "fund_id", "entry_date", "units"), r)) for r in made_up if None not in r}
    key = lambda r: (r[0], r[1] or -1)
    assert sorted([(r.disposal_id, r.lot_id, r.units) for r in got], key=key) == sorted(_first_in_first_out(entries.values()), key=key)
    assert all(r.gain == 0 if r.lot_id is not None else r.gain is None for r in got)
    for name in ("sf0.01", "odd"):
        src = data_dir(name)
        register = {r.entry_id: r.asDict() for r in spark.read.parquet(f"{src}/unit_register.parquet").dropna().collect()}
        got = [(r.disposal_id, r.lot_id, r.units) for r in lots.unit_lot_disposals(spark, src).collect()]
        assert got and sorted(got, key=key) == sorted(_first_in_first_out(register.values()), key=key)
