"""Every query that plain SQL can state is compared row for row with that SQL
run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from dimkit.plans import checks, closes, dashboards, incremental, investor_feed, nav, reports, status, warehouse
from dimkit.streaming import jobs as streaming
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (dashboards.cash_flow_cube, dashboards.CASH_FLOW_CUBE_SQL),
    (warehouse.stage_investors, warehouse.STAGED_INVESTORS_SQL),
    (warehouse.stage_funds, warehouse.STAGED_FUNDS_SQL),
    (warehouse.stage_transactions, warehouse.STAGED_TRANSACTIONS_SQL),
    (warehouse.stage_nav_monthly, warehouse.STAGED_NAV_SQL),
    (warehouse.stage_status_updates, warehouse.STAGED_STATUS_SQL),
    (warehouse.current_transactions, warehouse.CURRENT_TRANSACTIONS_SQL),
    (warehouse.signed_transactions, warehouse.SIGNED_TRANSACTIONS_SQL),
    (warehouse.dedupe_status_updates, warehouse.DEDUPED_STATUS_SQL),
    (warehouse.latest_investor_status, warehouse.LATEST_STATUS_SQL),
    (warehouse.dim_date, warehouse.DIM_DATE_SQL),
    (warehouse.dim_investor, warehouse.DIM_INVESTOR_SQL),
    (warehouse.dim_fund, warehouse.DIM_FUND_SQL),
    (warehouse.fct_cash_flow, warehouse.FCT_CASH_FLOW_SQL),
    (warehouse.fct_position_monthly, warehouse.FCT_POSITION_MONTHLY_SQL),
    (reports.investor_summary, reports.INVESTOR_SUMMARY_SQL),
    (reports.legacy_investor_report, reports.LEGACY_INVESTOR_REPORT_SQL),
    (reports.top_distribution_asset_class, reports.TOP_DISTRIBUTION_ASSET_CLASS_SQL),
    (reports.top_committed_investors, reports.TOP_COMMITTED_INVESTORS_SQL),
    (reports.investor_fund_commitments, reports.INVESTOR_FUND_COMMITMENTS_SQL),
    (reports.fund_cash_flow_summary, reports.FUND_CASH_FLOW_SUMMARY_SQL),
    (reports.monthly_cash_flow_by_asset_class, reports.MONTHLY_CASH_FLOW_BY_ASSET_CLASS_SQL),
    (reports.fund_investor_counts, reports.FUND_INVESTOR_COUNTS_SQL),
    (reports.vintage_cash_flow_summary, reports.VINTAGE_CASH_FLOW_SUMMARY_SQL),
    (reports.investor_cumulative_cash_flow, reports.INVESTOR_CUMULATIVE_CASH_FLOW_SQL),
    (reports.referral_summary, reports.REFERRAL_SUMMARY_SQL),
    (reports.signup_cohort_cash_flow, reports.SIGNUP_COHORT_CASH_FLOW_SQL),
    (reports.investor_fund_keys, reports.INVESTOR_FUND_KEYS_SQL),
    (nav.fund_nav_average, nav.FUND_NAV_AVERAGE_SQL),
    (nav.monthly_nav_total_by_asset_class, nav.MONTHLY_NAV_TOTAL_BY_ASSET_CLASS_SQL),
    (nav.latest_fund_nav, nav.LATEST_FUND_NAV_SQL),
    (nav.nav_monthly_returns, nav.NAV_MONTHLY_RETURNS_SQL),
    (nav.nav_month_gaps, nav.NAV_MONTH_GAPS_SQL),
    (nav.nav_restatement_check, nav.NAV_RESTATEMENT_CHECK_SQL),
    (investor_feed.scd_type0_dimension, investor_feed.SCD_TYPE0_SQL),
    (investor_feed.scd_type1_dimension, investor_feed.SCD_TYPE1_SQL),
    (investor_feed.scd_type2_dimension, investor_feed.SCD_TYPE2_SQL),
    (investor_feed.scd_type2_current, investor_feed.SCD_TYPE2_CURRENT_SQL),
    (investor_feed.scd_type2_as_of, investor_feed.SCD_TYPE2_AS_OF_SQL),
    (investor_feed.scd_type3_dimension, investor_feed.SCD_TYPE3_SQL),
    (investor_feed.scd_type4_current, investor_feed.SCD_TYPE1_SQL),
    (investor_feed.scd_type4_history, investor_feed.SCD_TYPE4_HISTORY_SQL),
    (investor_feed.scd_type6_dimension, investor_feed.SCD_TYPE6_SQL),
    (investor_feed.feed_out_of_order_rows, investor_feed.FEED_OUT_OF_ORDER_ROWS_SQL),
    (investor_feed.cash_flow_investor_version_keys, investor_feed.CASH_FLOW_INVESTOR_VERSION_KEYS_SQL),
    (status.investor_status_history, status.STATUS_HISTORY_SQL),
    (status.status_transition_matrix, status.STATUS_TRANSITION_MATRIX_SQL),
    (status.status_durations, status.STATUS_DURATIONS_SQL),
    (status.status_counts_by_month_end, status.STATUS_COUNTS_BY_MONTH_END_SQL),
    (status.cash_flow_status_as_of, status.CASH_FLOW_STATUS_AS_OF_SQL),
    (checks.duplicate_key_check, checks.DUPLICATE_KEY_CHECK_SQL),
    (checks.accepted_values_check, checks.ACCEPTED_VALUES_CHECK_SQL),
    (checks.orphan_key_check, checks.ORPHAN_KEY_CHECK_SQL),
    (checks.source_freshness, checks.SOURCE_FRESHNESS_SQL),
    (checks.cash_flow_grain_check, checks.CASH_FLOW_GRAIN_CHECK_SQL),
    (checks.transaction_quarantine, checks.TRANSACTION_QUARANTINE_SQL),
    (checks.null_value_check, checks.NULL_VALUE_CHECK_SQL),
    (reports.cash_flow_date_roles, reports.CASH_FLOW_DATE_ROLES_SQL),
    (investor_feed.feed_change_detection, investor_feed.FEED_CHANGE_DETECTION_SQL),
    (status.investor_status_snapshot, status.STATUS_SNAPSHOT_SQL),
    (status.investor_status_snapshot_by_timestamp, status.STATUS_SNAPSHOT_BY_TIMESTAMP_SQL),
    (status.snapshot_as_of_status, status.SNAPSHOT_AS_OF_STATUS_SQL),
    (investor_feed.scd_type2_incremental_merge, investor_feed.SCD_TYPE2_INCREMENTAL_MERGE_SQL),
    (streaming.stream_monthly_net_cash, streaming.MONTHLY_NET_CASH_SQL),
    (warehouse.warehouse_tests, warehouse.WAREHOUSE_TESTS_SQL),
    (reports.fund_commitment_pacing, reports.FUND_COMMITMENT_PACING_SQL),
    (nav.fund_nav_drawdown, nav.FUND_NAV_DRAWDOWN_SQL),
    (reports.report_reconciliation, reports.REPORT_RECONCILIATION_SQL),
    (dashboards.referral_chain_roots, dashboards.REFERRAL_CHAIN_ROOTS_SQL),
    (dashboards.approx_top_investors_by_volume, dashboards.APPROX_TOP_INVESTORS_BY_VOLUME_SQL),
    (warehouse.ingest_raw_sources, warehouse.INGEST_RAW_SOURCES_SQL),
    (warehouse.warehouse_build, warehouse.WAREHOUSE_BUILD_SQL),
    (incremental.incremental_cash_flow_load, incremental.INCREMENTAL_CASH_FLOW_LOAD_SQL),
    (incremental.late_arriving_transactions, incremental.LATE_ARRIVING_TRANSACTIONS_SQL),
    (closes.quarter_close_restatements, closes.QUARTER_CLOSE_RESTATEMENTS_SQL),
    (status.unaccredited_commitments, status.UNACCREDITED_COMMITMENTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    path = data_dir(request.param) if request.param != "odd" else data_dir("odd")
    return path, duck(path)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, source, query, sql):
    path, con = source
    assert_same(query(spark, path), con, sql)
