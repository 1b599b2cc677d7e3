"""Pairs of cash and register entries equal a search transaction by transaction."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from dimkit.plans import register_match
from dimkit.plans.positions import unit_entries
from dimkit.plans.warehouse import Warehouse
from tests.conftest import data_dir


def _one_by_one(cash, entries):
    free = defaultdict(list)
    for e in sorted((e for e in entries if None not in tuple(e)), key=lambda e: (e.entry_date, e.entry_id)):
        if e.units:
            free[e.investor_id, e.fund_id, e.units > 0].append(e)
    pairs, alone = set(), {e.entry_id for e in entries}
    kinds = {"capital_call": True, "redemption": False}
    cash = [t for t in cash if t.txn_type in kinds]
    for t in sorted(cash, key=lambda t: (t.txn_date or dt.date.max, t.transaction_id)):
        near = free[t.investor_id, t.fund_id, kinds[t.txn_type]] if t.txn_date else []
        entry = next((e for e in near if 0 <= (e.entry_date - t.txn_date).days <= 5), None)
        if entry:
            near.remove(entry)
            alone.discard(entry.entry_id)
        pairs.add((t.transaction_id, entry and entry.entry_id))
    return pairs | {(None, e) for e in alone}


def _check(cash, register):
    got = register_match.reconcile(cash, register).collect()
    want = _one_by_one(cash.collect(), register.collect())
    assert len(got) == len(want) and {(r.transaction_id, r.entry_id) for r in got} == want
    for r in got:
        assert r.outcome == ("no cash" if r.transaction_id is None else "no entry" if r.entry_id is None else "paired")
    return {r.outcome for r in got}


def test_busy_position_with_ties_and_nulls(spark):
    pick = random.Random(5)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(pick.randrange(60))
    # Made-up rows: many on the same days for few positions, some without a date, fund or units.
    cash = [(i, pick.choice([1, 1, 1, 2, None]), pick.choice([1, 1, None]), pick.choice([day(), day(), day(), None]),
             pick.choice(["capital_call", "redemption", "fee"]), 5) for i in range(600)]
    entries = [(i, pick.choice([1, 1, 1, 2, None]), pick.choice([1, 1, None]), pick.choice([day(), day(), day(), None]),
                pick.choice([3, -3, 0, None, 4])) for i in range(500)]
    outcomes = _check(
        spark.createDataFrame(cash, "transaction_id long, investor_id long, fund_id long, txn_date date, txn_type string, amount long"),
        spark.createDataFrame(entries, "entry_id long, investor_id long, fund_id long, entry_date date, units long"),
    )
    assert outcomes == {"paired", "no entry", "no cash"}


def test_sample_tables(spark):
    for name in ("sf0.01", "odd"):
        src = data_dir(name)
        _check(Warehouse(spark, src).current_transactions, unit_entries(spark, src))
