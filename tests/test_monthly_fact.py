"""The monthly fact: refreshed months equal the reference SQL, others keep their files."""

from __future__ import annotations

import pytest

from dimkit.plans import monthly_fact
from dimkit.plans.warehouse import Warehouse, stored_dimensions
from dimkit.sources.store import TableStore
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_replaces_only_changed_months(spark, scratch, scale):
    path = data_dir(scale)
    first = monthly_fact.partitioned_fact_refresh(spark, path, scratch)
    assert_same(first, duck(path), monthly_fact.PARTITIONED_FACT_REFRESH_SQL)
    store = TableStore(spark, scratch)
    changed = {"" if r["month"] is None else r["month"].isoformat() for r in first.collect() if r["changed"]}
    commits = store.commits(monthly_fact.TABLE)
    assert set(commits[-1]["meta"]["months"]) == changed
    again = monthly_fact.partitioned_fact_refresh(spark, path, scratch)
    assert again.where("changed").isEmpty()
    assert len(TableStore(spark, scratch).commits(monthly_fact.TABLE)) == len(commits)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrections_rewrite_only_months_with_a_match(spark, scratch, scale):
    path = data_dir(scale)
    changes = monthly_fact.cash_flow_type_corrections(spark, path, scratch)
    assert_same(changes, duck(path), monthly_fact.CASH_FLOW_TYPE_CORRECTIONS_SQL)
    commits = TableStore(spark, scratch).commits(monthly_fact.TABLE)
    assert len(commits) == 2 and 0 < len(commits[-1]["meta"]["months"]) < 85
    before, after = (spark.read.parquet(c["path"]) for c in commits)
    fact = monthly_fact.stored_months(TableStore(spark, scratch), after.schema)
    assert fact.count() == before.count() and fact.where("txn_type in ('Capital_Call', ' fee', 'DISTRIBUTION')").isEmpty()
    assert monthly_fact.cash_flow_type_corrections(spark, path, scratch).isEmpty()
    assert len(TableStore(spark, scratch).commits(monthly_fact.TABLE)) == 2


def test_corrections_never_exchange_the_fact_by_type(spark, scratch):
    changes = monthly_fact.cash_flow_type_corrections(spark, data_dir("sf0.001"), scratch)
    assert "hashpartitioning(txn_type" not in changes._jdf.queryExecution().executedPlan().toString()


def test_stored_dimensions_tell_the_size_of_their_keys(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))

    def size(df):
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

    investors = stored_dimensions(wh)[0]
    assert investors.exceptAll(wh.dim_investor).isEmpty() and investors.count() == wh.dim_investor.count()
    assert size(investors) >= 32 * investors.count() > size(wh.dim_investor.select("investor_id", "investor_key"))
