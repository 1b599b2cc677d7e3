"""Slowly changing dimensions on a small hand-written feed.

The feed, the batch and every name and address in them are made up for the
test. Expected version keys are MD5 digests of ``id-valid_from``.
"""

from __future__ import annotations

import datetime as dt

import pytest

from dimkit.operators.scd import as_of, current_rows, scd2_merge
from dimkit.plans.investor_feed import (
    ATTRS,
    KEY,
    ORDER,
    TRACKED,
    VERSION_KEY,
    merge_batch,
    reduced_feed,
    type2_history,
)
from dimkit.operators.scd import scd0, scd1, scd3, scd6

D = dt.date
SCHEMA = "investor_id bigint, full_name string, email string, state string, accreditation string, changed_at date, received_at timestamp_ntz"


def _feed(spark, rows):
    out = []
    for i, (inv, email, state, acc, day) in enumerate(rows):
        out.append((inv, f"Investor {inv}", email, state, acc, day, dt.datetime(2025, 6, 1) + dt.timedelta(minutes=i)))
    return spark.createDataFrame(out, SCHEMA)


# Made-up change feed: three investors, seven rows.
FEED = [
    (1, "a@old.example", "NY", "Pending", D(2023, 1, 10)),
    (1, "a@old.example", "NY", "Accredited", D(2023, 6, 1)),
    (1, "a@new.example", "NJ", "Accredited", D(2024, 2, 15)),
    (2, "b@x.example", "CA", "Accredited", D(2023, 3, 5)),
    (2, "b@x.example", "CA", "Suspended", D(2024, 1, 20)),
    (2, "b@x.example", "CA", "Accredited", D(2024, 9, 9)),
    (3, "c@x.example", "TX", "Accredited", D(2023, 11, 11)),
]
# Made-up later batch for the merge.
BATCH = [
    (1, "a@new.example", "NJ", "Suspended", D(2025, 1, 5)),
    (3, "c@x.example", "TX", "Accredited", D(2025, 1, 5)),
    (4, "d@x.example", "FL", "Pending", D(2025, 1, 5)),
]


@pytest.fixture
def feed(spark):
    return _feed(spark, FEED)


def test_type2_golden_rows(feed):
    h = {r[VERSION_KEY]: r for r in type2_history(feed).collect()}
    expected = {
        "8c82e8cfd549c89ff48da83ba708a23e": (1, "Pending", D(2023, 1, 10), D(2023, 6, 1)),
        "2e19aba761182857637672f77475a70a": (1, "Accredited", D(2023, 6, 1), D(2024, 2, 15)),
        "2d43b9aa7cad694eeef77aedf873c13c": (1, "Accredited", D(2024, 2, 15), D(9999, 12, 31)),
        "5e7cb8a969a4d133bc0c39f12ee1348c": (2, "Accredited", D(2023, 3, 5), D(2024, 1, 20)),
        "c618ffd32adf01ab412b4d3b02ad54fd": (2, "Suspended", D(2024, 1, 20), D(2024, 9, 9)),
        "6dea397920afbf5fa4a7c37bbb103993": (2, "Accredited", D(2024, 9, 9), D(9999, 12, 31)),
        "018c8034431c6f77df95aa89773cb609": (3, "Accredited", D(2023, 11, 11), D(9999, 12, 31)),
    }
    assert set(h) == set(expected)
    for k, (inv, acc, vf, vt) in expected.items():
        r = h[k]
        assert (r.investor_id, r.accreditation, r.valid_from, r.valid_to) == (inv, acc, vf, vt)
        assert r.is_current == (vt == D(9999, 12, 31))


def test_merge_golden_rows(spark, feed):
    merged, late = merge_batch(type2_history(feed), _feed(spark, BATCH))
    rows = {r[VERSION_KEY]: r for r in merged.collect()}
    assert len(rows) == 9 and sum(r.is_current for r in rows.values()) == 4
    assert rows["2d43b9aa7cad694eeef77aedf873c13c"].valid_to == D(2025, 1, 5)
    assert rows["d3eef8ce837e806c090e35a1853fd6a7"].accreditation == "Suspended"
    assert rows["8d8febd0268645a746ec56ae5aa7181e"].state == "FL"
    assert late.count() == 0


def test_merge_replay_changes_nothing(spark, feed, scratch):
    from dimkit.sources.store import TableStore

    store = TableStore(spark, scratch)
    store.write("history", merge_batch(type2_history(feed), _feed(spark, BATCH))[0])
    once = store.read("history")
    twice, late = merge_batch(once, _feed(spark, BATCH))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert late.count() == 2  # investor 1 and 4 rows are now at or before their open version


def test_merge_equals_rebuild_and_reports_late_rows(spark):
    history_rows = FEED
    # Made-up batch: two chained changes for one investor and one late row.
    batch = [
        (2, "b@x.example", "CA", "Pending", D(2024, 10, 1)),
        (2, "b@y.example", "CA", "Pending", D(2024, 11, 1)),
        (3, "c@x.example", "TX", "Pending", D(2023, 1, 1)),
    ]
    merged, late = merge_batch(type2_history(_feed(spark, history_rows)), _feed(spark, batch))
    assert [r.investor_id for r in late.collect()] == [3]
    rebuilt = type2_history(_feed(spark, history_rows + batch[:2]))
    assert sorted(merged.collect()) == sorted(rebuilt.collect())
    open_rows = current_rows(merged).where("investor_id = 2").collect()
    assert len(open_rows) == 1 and open_rows[0].valid_from == D(2024, 11, 1)


def test_edge_cases_of_change_detection(spark):
    # Made-up rows: A, A, B, A; NY, NULL, NULL, NY; a name-only change.
    rows = [
        (1, "e", "NY", "A", D(2024, 1, 1)), (1, "e", "NY", "A", D(2024, 1, 2)),
        (1, "e", "NY", "B", D(2024, 1, 3)), (1, "e", "NY", "A", D(2024, 1, 4)),
        (2, "e", "NY", "A", D(2024, 1, 1)), (2, "e", None, "A", D(2024, 1, 2)),
        (2, "e", None, "A", D(2024, 1, 3)), (2, "e", "NY", "A", D(2024, 1, 4)),
    ]
    feed = _feed(spark, rows)
    renamed = spark.createDataFrame(
        [(3, "Old Name", "e", "NY", "A", D(2024, 1, 1), dt.datetime(2024, 1, 1)),
         (3, "New Name", "e", "NY", "A", D(2024, 2, 1), dt.datetime(2024, 2, 1))], SCHEMA)
    h = type2_history(feed.unionByName(renamed))
    counts = {r[0]: r[1] for r in h.groupBy(KEY).count().collect()}
    assert counts == {1: 3, 2: 3, 3: 1}
    assert current_rows(h).where("investor_id = 3").first().full_name == "Old Name"
    latest = scd1(reduced_feed(renamed), KEY, ORDER, ATTRS).first()
    assert latest.full_name == "New Name"


def test_same_day_rows_keep_the_latest_delivery(spark):
    rows = [
        (5, "Investor 5", "x", "NY", "A", D(2024, 1, 1), dt.datetime(2024, 1, 2)),
        (5, "Investor 5", "x", "NJ", "A", D(2024, 1, 1), dt.datetime(2024, 1, 3)),
    ]
    h = type2_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(h) == 1 and h[0].state == "NJ"


def test_other_types_and_as_of(spark, feed):
    r = reduced_feed(feed)
    t0 = {x.investor_id: x for x in scd0(r, KEY, ORDER, TRACKED, carried=["full_name"]).collect()}
    assert (t0[1].original_state, t0[1].original_accreditation, t0[1].first_seen_date) == ("NY", "Pending", D(2023, 1, 10))
    t3 = {x.investor_id: x for x in scd3(r, KEY, ORDER, ["state", "accreditation"], carried=["full_name"]).collect()}
    assert (t3[1].prior_state, t3[1].prior_accreditation) == ("NY", "Accredited")
    assert (t3[2].prior_state, t3[2].prior_accreditation) == ("CA", "Suspended")
    assert (t3[3].prior_state, t3[3].prior_accreditation) == (None, None)
    t6 = scd6(r, KEY, ORDER, TRACKED, ["state", "accreditation"]).collect()
    assert len(t6) == 7
    assert all((x.current_state, x.current_accreditation) == ("NJ", "Accredited") for x in t6 if x.investor_id == 1)
    at = {x.investor_id: x for x in as_of(type2_history(feed), D(2023, 9, 1)).collect()}
    assert set(at) == {1, 2} and at[1].accreditation == "Accredited" and at[2].accreditation == "Accredited"
    boundary = {x.investor_id: x for x in as_of(type2_history(feed), D(2023, 6, 1)).collect()}
    assert boundary[1].accreditation == "Accredited"


def test_open_end_stored_as_null_is_unbounded(spark, feed):
    from pyspark.sql import functions as F

    h = type2_history(feed).withColumn("valid_to", F.when(~F.col("is_current"), F.col("valid_to")))
    assert as_of(h, D(2030, 1, 1)).count() == 3


def test_generic_merge_keeps_unknown_keys_open(spark, feed):
    hist = type2_history(feed).withColumnRenamed(VERSION_KEY, "version_key")
    batch = reduced_feed(_feed(spark, [(9, "z@x.example", "WA", "Pending", D(2025, 2, 1))]))
    merged, _ = scd2_merge(hist, batch, KEY, ORDER, TRACKED, carried=["full_name"])
    assert current_rows(merged).count() == 4
