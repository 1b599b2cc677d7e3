"""Sources, the table store, the check suite and the warehouse build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimkit.plans import checks, reports, warehouse
from dimkit.sources.raw import SchemaMismatch, read_table, SOURCE_SCHEMAS
from dimkit.sources.store import TableStore
from tests.conftest import data_dir


def test_schema_mismatch_fails_before_loading(spark, scratch):
    path = f"{scratch}/bad"
    spark.createDataFrame([(1, "x")], "fund_id bigint, fund_name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, SOURCE_SCHEMAS["funds"], "funds")


@pytest.mark.parametrize("odd_part", ["CAST(fund_id AS string) AS fund_id, fund_name", "fund_id, fund_name, 1 AS more"])
def test_one_deviating_part_file_fails_the_load(spark, scratch, odd_part):
    path, schema = f"{scratch}/parts", "fund_id bigint, fund_name string"
    good = spark.createDataFrame([(1, "x"), (2, "y")], schema)
    good.repartition(4).write.parquet(path)
    declared = good.schema
    assert read_table(spark, path, declared, every_part=True).count() == 2
    good.limit(1).selectExpr(*odd_part.split(", ")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, declared, every_part=True)


def test_key_profile_counts_like_the_single_checks(spark):
    from dimkit.operators.quality import grain_violations, key_profile, not_null_violations, unique_violations

    rows = [(1, "a", 5), (1, None, None), (None, None, 5), (None, "b", 7), (2, "b", None), (2, "b", 1), (3, "c", 1)]
    df = spark.createDataFrame(rows, "x bigint, y string, z int")
    for some in (df, df.where("false")):
        got = {r.check_name: r.failures for r in key_profile(some, ["x", "y"], {"odd z": F.col("z") > 4}).collect()}
        want = {"odd z": some.where("z > 4").count()}
        for k in ("x", "y"):
            want |= {f"unique:{k}": unique_violations(some, k).count(), f"not_null:{k}": not_null_violations(some, k).count(),
                     f"grain:{k}": grain_violations(some, [k]).count()}
        assert got == want
    plan = key_profile(df, ["x", "y"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1


def test_store_versions_and_appends(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(3))
    store.append("t", spark.range(10, 12))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 10, 11]
    store.write("t", spark.range(1))
    assert store.read("t").count() == 1
    assert store.read("t", 2).count() == 5
    # A second store object over the same folder sees the same commits.
    assert [c["version"] for c in TableStore(spark, scratch).commits("t")] == [1, 2, 3]


def test_ingest_lands_every_source_whole(spark, scratch):
    src = data_dir("sf0.001")
    out = {r.source: (r.rows, r.columns) for r in warehouse.ingest(spark, src, scratch).collect()}
    for name, schema in SOURCE_SCHEMAS.items():
        n = spark.read.parquet(os.path.join(src, f"{name}.parquet")).count()
        assert out[name] == (n, len(schema.fields))
    again = {r.source: r.rows for r in warehouse.ingest(spark, src, scratch).collect()}
    assert again == {k: v[0] for k, v in out.items()}


def test_build_publishes_ten_relations_and_checks(spark, scratch):
    src = data_dir("sf0.001")
    counts, report = warehouse.build_warehouse(spark, src, scratch)
    got = {r.relation: r.rows for r in counts.collect()}
    wh = warehouse.Warehouse(spark, src)
    assert got == {name: getattr(wh, name).count() for name in warehouse.STAGING + warehouse.MARTS}
    assert report.count() == 33
    direct = {r.check_name: r.failures for r in warehouse.warehouse_tests(spark, src).collect()}
    assert {r.check_name: r.failures for r in report.collect()} == direct
    assert direct["grain:fct_cash_flow.transaction_id"] == 0
    assert direct["unique:stage_transactions.transaction_id"] > 0


def test_checks_fail_on_planted_faults(spark):
    src = data_dir("sf0.001")
    wh = warehouse.Warehouse(spark, src)
    rel = wh.relations()
    dup = rel["dim_investor"].limit(1)
    rel["dim_investor"] = rel["dim_investor"].unionByName(dup)
    rel["fct_cash_flow"] = warehouse.fct_cash_flow_df(wh.signed_transactions, rel["dim_investor"], wh.dim_fund, wh.dim_date)
    out = {r.check_name: r.failures for r in warehouse.run_checks(rel).collect()}
    assert out["unique:dim_investor.investor_id"] == 1
    assert out["grain:fct_cash_flow.transaction_id"] >= 0
    fanned = rel["fct_cash_flow"].groupBy("transaction_id").count().where("count > 1").count()
    assert out["grain:fct_cash_flow.transaction_id"] == fanned


def test_quarantine_splits_current_transactions(spark):
    wh = warehouse.Warehouse(spark, data_dir("odd"))
    clean, bad = checks.split_quarantine(wh.current_transactions, wh.stage_investors, wh.stage_funds)
    total = wh.current_transactions.count()
    assert clean.count() + bad.count() == total
    assert clean.join(bad, "transaction_id", "inner").count() == 0
    reasons = bad.select(F.explode("reasons").alias("r")).distinct().collect()
    assert {r.r for r in reasons} <= {"bad_type", "unknown_investor", "unknown_fund", "null_amount"}
    assert bad.where(F.col("reasons") != F.array_sort("reasons")).count() == 0


def test_reconciliation_lists_only_real_differences(spark):
    src = data_dir("sf0.01")
    diffs = reports.report_reconciliation(spark, src)
    summary = {r.investor_id: r for r in reports.investor_summary(spark, src).collect()}
    legacy = {r.investor_id: r for r in reports.legacy_investor_report(spark, src).collect()}
    for d in diffs.collect():
        if d.measure == "row":
            assert (d.investor_id in summary) != (d.investor_id in legacy)
            continue
        s_val = getattr(summary[d.investor_id], d.measure)
        l_val = getattr(legacy[d.investor_id], "st" if d.measure == "state" else d.measure)
        assert s_val != l_val
    # Absent categories are 0 in one report and NULL in the other.
    assert diffs.where("measure = 'called' AND summary_value = '0' AND legacy_value IS NULL").count() > 0


def test_freshness_warns_on_old_loads(spark):
    import datetime as dt

    out = {r.source: r for r in checks.source_freshness(spark, data_dir("sf0.001"), now=dt.datetime(2030, 1, 1)).collect()}
    assert out["transactions"].status == "warn"
    early = {r.source: r for r in checks.source_freshness(spark, data_dir("sf0.001"), now=dt.datetime(2000, 1, 1)).collect()}
    assert early["transactions"].status == "pass" and early["transactions"].age_hours < 0


def test_load_csv_infers_overrides_and_reads_empty_as_null(spark, tmp_path):
    from dimkit.sources.raw import load_csv, values

    path = tmp_path / "funds.csv"
    # Made-up rows for the test.
    path.write_text("fund_id,fund_name,vintage_year,inception_date\r\n1,Alpha,2021,2021-03-01\r\n2,,2022,\r\n")
    df = load_csv(spark, str(path), {"fund_id": "bigint", "vintage_year": "int"})
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {"fund_id": "bigint", "fund_name": "string", "vintage_year": "int", "inception_date": "date"}
    rows = sorted(df.collect())
    assert rows[1].fund_name is None and rows[1].inception_date is None
    with pytest.raises(SchemaMismatch):
        load_csv(spark, str(path), {"missing": "int"})
    lit = values(spark, "investor_id bigint, state string", [(1, "NY"), (2, None)])
    assert lit.count() == 2 and lit.schema["investor_id"].dataType.simpleString() == "bigint"


def test_store_ignores_and_keeps_a_stopped_attempt(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(2))
    # Files of an attempt that stopped before its commit record.
    stray = f"{scratch}/t/data/v=000002-stopped"
    spark.range(100).write.parquet(stray)
    fresh = TableStore(spark, scratch)
    assert fresh.read("t").count() == 2
    fresh.write("t", spark.range(5))
    assert fresh.read("t").count() == 5
    assert spark.read.parquet(stray).count() == 100


def test_check_report_counts_failures_per_check(spark):
    from dimkit.operators.quality import (
        Check, accepted_values_violations, check_report, not_null_violations, relationship_violations, unique_violations,
    )

    child = spark.createDataFrame([(1, "a", 10), (1, "b", None), (2, "zz", 99), (None, "a", 10)], "id bigint, code string, parent bigint")
    parent = spark.createDataFrame([(10,)], "pid bigint")
    report = {r.check_name: (r.failures, r.passed) for r in check_report([
        Check("unique:id", unique_violations(child, "id")),
        Check("not_null:id", not_null_violations(child, "id")),
        Check("accepted:code", accepted_values_violations(child, "code", ["a", "b"])),
        Check("rel:parent", relationship_violations(child, "parent", parent, "pid")),
        Check("not_null:code", not_null_violations(child, "code")),
    ]).collect()}
    assert report == {
        "unique:id": (1, False), "not_null:id": (1, False), "accepted:code": (1, False),
        "rel:parent": (1, False), "not_null:code": (0, True),
    }


def test_csv_seeds_come_back_as_they_were(spark, scratch):
    from dimkit.sources.raw import load_csv, write_csv

    # Made-up odd values for the test.
    texts = [' a "b", c ', "x\ny", "\\", '"', "Zoë\r\nend", None, "", " ", "#1", 'a\\"b', "null"]
    rows = [(i, t, 0.1 + 0.2 * i, dt.datetime(2024, 1, 2, 3, 4, 5, 678901 + i)) for i, t in enumerate(texts)]
    schema = "id bigint, t string, d double, at timestamp_ntz"
    df = spark.createDataFrame(rows + rows[:1], schema)
    write_csv(df, scratch)
    got = load_csv(spark, scratch, schema=df.schema)
    assert sorted(map(repr, got.collect())) == sorted(repr(r) for r in df.replace("", None, "t").collect())
