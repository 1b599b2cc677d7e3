"""The standard reports, built together from the published warehouse.

The star schema is stored once. Every report then reads the stored dimensions and
facts, so none of them de-duplicates the raw deliveries again, and all of them agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.plans import nav, reports
from dimkit.plans.warehouse import Warehouse, fct_position_monthly_df, stored_cash_flow_star
from dimkit.sources.store import TableStore, fresh_location

#: The key of each report; its other whole or floating-point columns are measures.
REPORT_KEYS = {
    "monthly_cash_flow_by_asset_class": ["month", "asset_class"],
    "vintage_cash_flow_summary": ["vintage_year", "asset_class"],
    "signup_cohort_cash_flow": ["cohort"],
    "referral_summary": ["referrer_id"],
    "monthly_nav_total_by_asset_class": ["month", "asset_class"],
    "fund_nav_average": ["fund_id"],
}


def standard_reports(marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The reports over the five stored tables.

    Facts are matched to dimensions by surrogate key, which stands in for the natural
    id. Only the referral report shows investor ids, so it looks them up.
    """
    fact, investors, funds = marts["fct_cash_flow"], marts["dim_investor"], marts["dim_fund"]
    flows = fact.withColumnsRenamed({"investor_key": "investor_id", "fund_key": "fund_id"})
    keyed_funds = funds.drop("fund_id").withColumnRenamed("fund_key", "fund_id")
    keyed_investors = investors.drop("investor_id").withColumnRenamed("investor_key", "investor_id")
    ids = investors.select("investor_key", "investor_id").distinct()
    commitments = fact.where("txn_type = 'subscription'").select("investor_key", "txn_type", "amount").join(ids, "investor_key")
    monthly = nav.monthly_nav_df(marts["fct_position_monthly"])
    return {
        "monthly_cash_flow_by_asset_class": reports.monthly_cash_flow_by_asset_class_df(flows, keyed_funds),
        "vintage_cash_flow_summary": reports.vintage_cash_flow_summary_df(flows, keyed_funds),
        "signup_cohort_cash_flow": reports.signup_cohort_cash_flow_df(keyed_investors, flows),
        "referral_summary": reports.referral_summary_df(investors, commitments),
        "monthly_nav_total_by_asset_class": nav.monthly_nav_total_by_asset_class_df(monthly, funds),
        "fund_nav_average": nav.fund_nav_average_df(monthly),
    }


def control_totals(report: DataFrame, name: str, key: list[str]) -> DataFrame:
    """A row per measure of a report: the report's rows, those with a value, and their total."""
    measures = [c for c, kind in report.dtypes if kind in ("bigint", "double") and c not in key]
    totals = [
        F.struct(F.lit(c).alias("measure"), F.count(F.lit(1)).alias("rows"), F.count(c).alias("filled"), F.sum(F.col(c).cast("double")).alias("total"))
        for c in measures
    ]
    return report.agg(F.array(*totals).alias("_t")).select(F.lit(name).alias("report"), F.inline("_t"))


def report_pack_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store the star schema unless ``target`` holds it, store every report built from
    it, and return the control totals of all reports."""
    target = target or fresh_location(spark, "report-pack")
    marts = stored_cash_flow_star(spark, source_dir, target)
    store = TableStore(spark, target)
    if not store.exists("fct_position_monthly"):
        staged = Warehouse(spark, source_dir).stage_nav_monthly
        store.write("fct_position_monthly", fct_position_monthly_df(staged, marts["dim_fund"], marts["dim_date"]))
    marts = {**marts, "fct_position_monthly": store.read("fct_position_monthly")}
    totals = []
    for name, report in standard_reports(marts).items():
        store.write(name, report)
        totals.append(control_totals(store.read(name), name, REPORT_KEYS[name]))
    return reduce(DataFrame.unionByName, totals)


# --- reference SQL (DuckDB dialect, over views named after the sources) -----

_MEASURES = {
    "monthly_cash_flow_by_asset_class": (reports.MONTHLY_CASH_FLOW_BY_ASSET_CLASS_SQL, "net_cash called distributed transactions"),
    "vintage_cash_flow_summary": (reports.VINTAGE_CASH_FLOW_SUMMARY_SQL, "called returned fees dpi"),
    "signup_cohort_cash_flow": (reports.SIGNUP_COHORT_CASH_FLOW_SQL, "investors active_investors committed net_cash"),
    "referral_summary": (reports.REFERRAL_SUMMARY_SQL, "referred referred_committed"),
    "monthly_nav_total_by_asset_class": (nav.MONTHLY_NAV_TOTAL_BY_ASSET_CLASS_SQL, "funds nav_total nav_avg"),
    "fund_nav_average": (nav.FUND_NAV_AVERAGE_SQL, "months avg_nav min_nav max_nav"),
}

REPORT_PACK_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, '{m}' AS measure, count(*) AS rows, count({m}) AS filled, CAST(sum({m}) AS DOUBLE) AS total FROM ({sql})"
    for name, (sql, measures) in _MEASURES.items() for m in measures.split()
)
