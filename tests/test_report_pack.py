"""The report pack reads the stored star schema and equals each report built alone."""

from __future__ import annotations

import pytest

from dimkit.plans import nav, report_pack, reports
from dimkit.sources.store import TableStore
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_pack_equals_the_single_reports(spark, scratch, name):
    src = data_dir(name)
    con = duck(src)
    first = report_pack.report_pack_build(spark, src, target=scratch)
    assert_same(first, con, report_pack.REPORT_PACK_BUILD_SQL)
    for report, (sql, _) in report_pack._MEASURES.items():
        stored = TableStore(spark, scratch).read(report)
        alone = getattr(reports, report, None) or getattr(nav, report)
        assert stored.columns == alone(spark, src).columns
        assert_same(stored, con, sql)
    # The second run finds the star schema stored and does not build it again.
    again = report_pack.report_pack_build(spark, src, target=scratch)
    assert rows_of_spark(again) == rows_of_spark(first)
    store = TableStore(spark, scratch)
    assert len(store.commits("fct_cash_flow")) == len(store.commits("fct_position_monthly")) == 1
