"""The investor warehouse: staging, intermediate models, star schema, checks.

``Warehouse`` binds the generic operators to the investor sources. Its
attributes are lazy ``DataFrame`` plans, never materialised data, so each
query below builds only what it reads and Catalyst prunes the rest. The
module-level functions taking ``(spark, source_dir)`` are the jobs a user
runs; ``source_dir`` holds one Parquet table per source.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.columns import (
    ASSET_CLASSES,
    STATUSES,
    TXN_TYPES,
    clean_code,
    full_name,
    natural_key_hash,
    signed_cash_flow,
    whole_amount,
)
from dimkit.operators.quality import (
    failure_counts,
    grain_violations,
    key_profile,
    relationship_violations,
)
from dimkit.operators.rows import latest_by_max
from dimkit.operators.slices import stored
from dimkit.operators.star import calendar, date_bounds, lookup_key
from dimkit.sources.raw import SOURCE_SCHEMAS, RawSources, load_csv, read_source, write_csv
from dimkit.sources.store import TableStore, fresh_location, publish_view, store_at

log = logging.getLogger(__name__)


# --- staging: one row per raw row, typed and lightly cleaned -----------------

def stage_investors_df(raw: DataFrame) -> DataFrame:
    """Add ``full_name`` and normalise ``state`` (trim spaces, upper-case)."""
    return raw.select(
        "investor_id",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        clean_code("state").alias("state"),
        "signup_date",
        "referral_source",
        "referred_by_investor_id",
    )


def stage_funds_df(raw: DataFrame) -> DataFrame:
    """The fund master, typed and otherwise exactly as delivered."""
    return raw.select("fund_id", "fund_name", "asset_class", "structure", "manager", "vintage_year", "inception_date")


def stage_transactions_df(raw: DataFrame) -> DataFrame:
    """Every delivered row, with ``amount`` rounded half-to-even to a BIGINT."""
    return raw.select(
        "transaction_id",
        "investor_id",
        "fund_id",
        "txn_date",
        "txn_type",
        whole_amount("amount").alias("amount"),
        "_loaded_at",
    )


def stage_nav_df(raw: DataFrame) -> DataFrame:
    """Monthly NAV rows as delivered, repeats and restatements kept."""
    return raw.select("fund_id", "as_of_month", "nav_per_unit")


def stage_status_df(raw: DataFrame) -> DataFrame:
    """The status feed with ``source`` renamed ``source_system``; repeats kept."""
    return raw.select("update_id", "investor_id", "status", "updated_at", F.col("source").alias("source_system"))


# --- intermediate -----------------------------------------------------------

def current_transactions_df(staged: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest delivery of each transaction (greatest ``_loaded_at``).

    Equal to upserting all deliveries by ``transaction_id`` in any order. A
    partial aggregation, so re-deliveries collapse before the shuffle. With
    ``columns`` only those are carried besides the id.
    """
    return latest_by_max(staged, "transaction_id", ["_loaded_at"], columns=columns)


def signed_transactions_df(current: DataFrame) -> DataFrame:
    return current.withColumn("cash_flow", signed_cash_flow("txn_type", "amount"))


def dedupe_status_df(staged: DataFrame) -> DataFrame:
    """One row per (investor, status, instant): the lowest ``update_id``.

    Status compares exactly and NULLs group together. Rows at one instant with
    different statuses all stay.
    """
    return latest_by_max(staged, ["investor_id", "status", "updated_at"], ["update_id"], smallest=True)


def latest_status_df(deduped: DataFrame) -> DataFrame:
    """Per investor, the de-duplicated row with the greatest ``(updated_at, update_id)``."""
    return latest_by_max(
        deduped.select("investor_id", "status", "updated_at", "update_id"),
        "investor_id",
        ["updated_at", "update_id"],
    )


# --- star schema ------------------------------------------------------------

def dim_investor_df(stg_investors: DataFrame) -> DataFrame:
    return stg_investors.select(
        natural_key_hash("investor_id").alias("investor_key"),
        "investor_id",
        "full_name",
        "state",
        "signup_date",
        "referral_source",
        "referred_by_investor_id",
    )


def dim_fund_df(stg_funds: DataFrame) -> DataFrame:
    return stg_funds.select(
        natural_key_hash("fund_id").alias("fund_key"),
        "fund_id",
        "fund_name",
        "asset_class",
        "structure",
        "manager",
        "vintage_year",
        "inception_date",
    )


def dim_date_df(stg_transactions: DataFrame, stg_nav: DataFrame) -> DataFrame:
    """Calendar over every transaction date and NAV month."""
    return calendar(date_bounds([(stg_transactions, "txn_date"), (stg_nav, "as_of_month")]))


def fct_cash_flow_df(signed: DataFrame, dim_investor: DataFrame, dim_fund: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per signed transaction with its three surrogate keys.

    Keys are looked up by left joins, so an orphan keeps its row with a NULL
    key; natural ids are dropped.
    """
    f = lookup_key(signed, dim_investor, "investor_id", "investor_id", {"investor_key": "investor_key"})
    f = lookup_key(f, dim_fund, "fund_id", "fund_id", {"fund_key": "fund_key"})
    f = lookup_key(f, dim_date, "txn_date", "date_day", {"date_key": "date_key"})
    return f.select("transaction_id", "investor_key", "fund_key", "date_key", "txn_date", "txn_type", "amount", "cash_flow")


def stored_dimensions(wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The investor, fund and date dimension as work tables, in the order the fact takes them.

    A surrogate key is several times as wide as the id it is made from, so the size
    guessed from the raw files is too low, and a large dimension would pass whole
    through the driver to every executor. A stored one has its real size.
    """
    return stored(wh.dim_investor, "dim-investor"), stored(wh.dim_fund, "dim-fund"), stored(wh.dim_date, "dim-date")


def fct_position_monthly_df(stg_nav: DataFrame, dim_fund: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per staged NAV row with fund and date keys; gaps stay gaps."""
    f = lookup_key(stg_nav, dim_fund, "fund_id", "fund_id", {"fund_key": "fund_key"})
    f = lookup_key(f, dim_date, "as_of_month", "date_day", {"date_key": "date_key"})
    return f.select("fund_key", "date_key", "fund_id", "as_of_month", "nav_per_unit")


class Warehouse:
    """Lazy plans of every warehouse relation over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.raw = RawSources(spark, source_dir)

    @cached_property
    def stage_investors(self) -> DataFrame:
        return stage_investors_df(self.raw.investors)

    @cached_property
    def stage_funds(self) -> DataFrame:
        return stage_funds_df(self.raw.funds)

    @cached_property
    def stage_transactions(self) -> DataFrame:
        return stage_transactions_df(self.raw.transactions)

    @cached_property
    def stage_nav_monthly(self) -> DataFrame:
        return stage_nav_df(self.raw.nav_monthly)

    @cached_property
    def stage_status_updates(self) -> DataFrame:
        return stage_status_df(self.raw.status_updates)

    @cached_property
    def current_transactions(self) -> DataFrame:
        return current_transactions_df(self.stage_transactions)

    @cached_property
    def signed_transactions(self) -> DataFrame:
        return signed_transactions_df(self.current_transactions)

    @cached_property
    def dedupe_status_updates(self) -> DataFrame:
        return dedupe_status_df(self.stage_status_updates)

    @cached_property
    def latest_investor_status(self) -> DataFrame:
        return latest_status_df(self.dedupe_status_updates)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date_df(self.stage_transactions, self.stage_nav_monthly)

    @cached_property
    def dim_investor(self) -> DataFrame:
        return dim_investor_df(self.stage_investors)

    @cached_property
    def dim_fund(self) -> DataFrame:
        return dim_fund_df(self.stage_funds)

    @cached_property
    def fct_cash_flow(self) -> DataFrame:
        return fct_cash_flow_df(self.signed_transactions, self.dim_investor, self.dim_fund, self.dim_date)

    @cached_property
    def fct_position_monthly(self) -> DataFrame:
        return fct_position_monthly_df(self.stage_nav_monthly, self.dim_fund, self.dim_date)

    def relations(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAGING + MARTS}


STAGING = ("stage_investors", "stage_funds", "stage_transactions", "stage_nav_monthly", "stage_status_updates")
SEEDS = ("investors", "funds", "nav_monthly", "transactions", "investor_status_updates")
MARTS = ("dim_date", "dim_investor", "dim_fund", "fct_cash_flow", "fct_position_monthly")


# --- the check suite --------------------------------------------------------

UNIQUE_CHECKS = (
    ("stage_investors", "investor_id"),
    ("stage_funds", "fund_id"),
    ("stage_transactions", "transaction_id"),
    ("dim_date", "date_key"),
    ("dim_date", "date_day"),
    ("dim_investor", "investor_key"),
    ("dim_investor", "investor_id"),
    ("dim_fund", "fund_key"),
    ("dim_fund", "fund_id"),
    ("fct_cash_flow", "transaction_id"),
)
NOT_NULL_CHECKS = UNIQUE_CHECKS + (
    ("stage_investors", "state"),
    ("stage_nav_monthly", "nav_per_unit"),
    ("fct_cash_flow", "cash_flow"),
    ("fct_position_monthly", "nav_per_unit"),
)
ACCEPTED_VALUES_CHECKS = (
    ("stage_funds", "asset_class", ASSET_CLASSES),
    ("stage_transactions", "txn_type", TXN_TYPES),
    ("stage_status_updates", "status", STATUSES),
)
RELATIONSHIP_CHECKS = (
    ("stage_transactions", "investor_id", "stage_investors", "investor_id"),
    ("stage_transactions", "fund_id", "stage_funds", "fund_id"),
    ("fct_cash_flow", "investor_key", "dim_investor", "investor_key"),
    ("fct_cash_flow", "fund_key", "dim_fund", "fund_key"),
    ("fct_position_monthly", "fund_key", "dim_fund", "fund_key"),
)
GRAIN_CHECKS = (("fct_cash_flow", ("transaction_id",)),)


def run_checks(rel: dict[str, DataFrame]) -> DataFrame:
    """The warehouse's 33 checks over the given relations, one row per check.

    Unique, not-null, accepted-values and grain checks of a relation share one
    scan of it; each relationship check is an anti-join. All parts are unioned
    into one plan.
    """
    wanted = {f"unique:{r}.{c}" for r, c in UNIQUE_CHECKS} | {f"not_null:{r}.{c}" for r, c in NOT_NULL_CHECKS}
    wanted |= {f"grain:{r}.{c}" for r, (c,) in GRAIN_CHECKS}
    keys: dict[str, list[str]] = {}
    for r, c in UNIQUE_CHECKS:
        keys.setdefault(r, []).append(c)
    failing: dict[str, dict[str, Column]] = {}
    for r, c in NOT_NULL_CHECKS:
        if c not in keys.get(r, []):
            failing.setdefault(r, {})[f"not_null:{c}"] = F.col(c).isNull()
    for r, c, values in ACCEPTED_VALUES_CHECKS:
        failing.setdefault(r, {})[f"accepted_values:{c}"] = F.col(c).isNotNull() & ~F.col(c).isin(*values)
        wanted.add(f"accepted_values:{r}.{c}")
    parts: list[DataFrame] = []
    for r in dict.fromkeys([*keys, *failing]):
        counted = key_profile(rel[r], keys[r], failing.get(r)) if r in keys else failure_counts(rel[r], failing[r])
        kind, column = F.substring_index("check_name", ":", 1), F.substring_index("check_name", ":", -1)
        named = counted.select(F.concat(kind, F.lit(f":{r}."), column).alias("check_name"), "failures")
        parts.append(named.where(F.col("check_name").isin(*sorted(wanted))))
    for r, c, p, f in RELATIONSHIP_CHECKS:
        parts.append(_count(relationship_violations(rel[r], c, rel[p], f), f"relationships:{r}.{c}"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("check_name", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


def _count(failures: DataFrame, name: str) -> DataFrame:
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")


# --- jobs -------------------------------------------------------------------

def stage_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stage_investors


def stage_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stage_funds


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stage_transactions


def stage_nav_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stage_nav_monthly


def stage_status_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).stage_status_updates


def current_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).current_transactions


def signed_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).signed_transactions


def dedupe_status_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dedupe_status_updates


def latest_investor_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).latest_investor_status


def store_table(spark: SparkSession, name: str, df: DataFrame, target: str | None, label: str = "warehouse") -> DataFrame:
    """Write ``df`` as the next committed version of table ``name`` under
    ``target`` (a fresh folder below the shared root when not given) and
    return the stored table."""
    store = store_at(spark, target, label)
    store.write(name, df)
    return store.read(name)


def dim_date(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the calendar and store it as a table; returns the stored table."""
    return store_table(spark, "dim_date", Warehouse(spark, source_dir).dim_date, target)


def dim_investor(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return store_table(spark, "dim_investor", Warehouse(spark, source_dir).dim_investor, target)


def dim_fund(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return store_table(spark, "dim_fund", Warehouse(spark, source_dir).dim_fund, target)


class GrainError(AssertionError):
    """A fact holds more than one row for a key of its grain."""


def assert_grain(df: DataFrame, cols: list[str], what: str) -> None:
    bad = grain_violations(df, cols).limit(5).collect()
    if bad:
        raise GrainError(f"{what}: keys on more than one row, e.g. {[r.asDict() for r in bad]}")


def fct_cash_flow(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build and store the transaction fact, then check its grain on the stored table."""
    stored = store_table(spark, "fct_cash_flow", Warehouse(spark, source_dir).fct_cash_flow, target)
    assert_grain(stored, ["transaction_id"], "fct_cash_flow")
    return stored


def fct_position_monthly(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return store_table(spark, "fct_position_monthly", Warehouse(spark, source_dir).fct_position_monthly, target)


def stored_cash_flow_star(spark: SparkSession, source_dir: str, target: str | None = None) -> dict[str, DataFrame]:
    """The stored transaction fact and its dimensions.

    Tables that ``target`` already holds are read as they are; the others are
    built and stored once.
    """
    wh, store = Warehouse(spark, source_dir), store_at(spark, target, "warehouse")
    star: dict[str, DataFrame] = {}
    for name in ("dim_date", "dim_investor", "dim_fund", "fct_cash_flow"):
        if not store.exists(name):
            fact = name == "fct_cash_flow"
            store.write(name, fct_cash_flow_df(wh.signed_transactions, star["dim_investor"], star["dim_fund"], star["dim_date"])
                        if fact else getattr(wh, name))
        star[name] = store.read(name)
    return star


def load_seeds(spark: SparkSession, csv_dir: str, store: TableStore) -> DataFrame:
    """Load the headed CSV seeds ``<csv_dir>/<name>`` into typed raw tables and profile every column.

    Each table replaces its previous version. One row per seed and column:
    type, loaded rows, non-NULL values and exact distinct values.
    """
    profiles = []
    for name in SEEDS:
        schema = SOURCE_SCHEMAS[name]
        store.write(name, load_csv(spark, f"{csv_dir}/{name}", schema=schema))
        counts = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                           F.count(f.name).alias("filled"), F.count_distinct(f.name).alias("distinct_values")) for f in schema.fields]
        profile = store.read(name).agg(F.count(F.lit(1)).alias("loaded_rows"), F.array(*counts).alias("columns"))
        profiles.append(profile.select(F.lit(name).alias("seed"), "loaded_rows", F.inline("columns")))
    return reduce(DataFrame.unionByName, profiles).select("seed", "column_name", "data_type", "loaded_rows", "filled", "distinct_values")


def seed_csv_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the five seed sources as headed CSV, load them into typed raw tables and profile these."""
    csv_dir = fresh_location(spark, "seeds")
    for name in SEEDS:
        write_csv(read_source(spark, source_dir, name), f"{csv_dir}/{name}")
    return load_seeds(spark, csv_dir, store_at(spark, target, "raw"))


def warehouse_tests(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Run the 33 checks on the staged relations and the stored marts.

    Marts that ``target`` already holds are checked as they are; the others are
    built and stored once, so no check computes the fact again.
    """
    wh = Warehouse(spark, source_dir)
    return run_checks(wh.relations() | stored_cash_flow_star(spark, source_dir, target))


def build_warehouse(spark: SparkSession, source_dir: str, target: str, fresh: bool = False) -> tuple[DataFrame, DataFrame]:
    """Full build into ``target``; returns ``(relation row counts, check report)``.

    Staging relations are published as temporary views (recomputed on read).
    Dimensions are stored first and the facts are built from the stored
    dimensions, so each is computed once and the lookups see real file sizes.
    Every stored table is written as a new version and committed only when
    whole, so a stopped build leaves the previous tables readable and a
    re-run gives the same tables. Checks run on the published relations;
    failures are reported (and logged), not raised.
    """
    wh = Warehouse(spark, source_dir)
    store = TableStore(spark, target, fresh=fresh)
    published: dict[str, DataFrame] = {}
    for name in STAGING:
        published[name] = publish_view(getattr(wh, name), name)
    for name in ("dim_date", "dim_investor", "dim_fund"):
        store.write(name, getattr(wh, name))
        published[name] = publish_view(store.read(name), name)
    store.write(
        "fct_cash_flow",
        fct_cash_flow_df(wh.signed_transactions, published["dim_investor"], published["dim_fund"], published["dim_date"]),
    )
    store.write(
        "fct_position_monthly",
        fct_position_monthly_df(wh.stage_nav_monthly, published["dim_fund"], published["dim_date"]),
    )
    for name in ("fct_cash_flow", "fct_position_monthly"):
        published[name] = publish_view(store.read(name), name)
    counts = None
    for name in STAGING + MARTS:
        part = published[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    checks = run_checks(published)
    store.write("warehouse_checks", checks)
    report = store.read("warehouse_checks")
    failing = report.where(~F.col("passed")).collect()
    for r in failing:
        log.warning("check %s failed on %d rows", r.check_name, r.failures)
    store.write("build_summary", counts)
    return store.read("build_summary"), report


def warehouse_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build, publish and test the warehouse; one row per published relation."""
    if target:
        counts, _ = build_warehouse(spark, source_dir, target)
    else:
        counts, _ = build_warehouse(spark, source_dir, fresh_location(spark, "warehouse"), fresh=True)
    return counts


def ingest(spark: SparkSession, source_dir: str, target: str, fresh: bool = False) -> DataFrame:
    """Land the six raw sources unchanged as raw tables under ``target``.

    Each source is read with its declared schema (a mismatch fails before
    anything is written) and replaces its raw table whole. Returns one row per
    source with rows landed and columns declared.
    """
    frames = {name: read_source(spark, source_dir, name, every_part=True) for name in SOURCE_SCHEMAS}
    store = TableStore(spark, target, fresh=fresh)
    summary = None
    for name, df in frames.items():
        store.write(name, df)
        landed = store.read(name)
        part = landed.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), "rows", F.lit(len(SOURCE_SCHEMAS[name].fields)).cast("int").alias("columns")
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


def ingest_raw_sources(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    if target:
        return ingest(spark, source_dir, target)
    return ingest(spark, source_dir, fresh_location(spark, "raw"), fresh=True)



# --- reference SQL ----------------------------------------------------------
# Plain SQL (DuckDB dialect) over views named after the raw sources, stating
# what the queries above return. Tests compare the Spark results with it.

STAGED_TRANSACTIONS_SQL = """
SELECT transaction_id, investor_id, fund_id, txn_date, txn_type,
       CAST(round_even(amount, 0) AS BIGINT) AS amount, _loaded_at
FROM transactions
"""

CURRENT_TRANSACTIONS_SQL = f"""
SELECT transaction_id, investor_id, fund_id, txn_date, txn_type, amount, _loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC) AS rn
  FROM ({STAGED_TRANSACTIONS_SQL})
) WHERE rn = 1
"""

SIGNED_TRANSACTIONS_SQL = f"""
SELECT *,
       CASE WHEN txn_type IN ('capital_call', 'fee') THEN -amount
            WHEN txn_type IN ('distribution', 'redemption') THEN amount
            ELSE 0 END AS cash_flow
FROM ({CURRENT_TRANSACTIONS_SQL})
"""

STAGED_INVESTORS_SQL = """
SELECT investor_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       upper(trim(state, ' ')) AS state, signup_date, referral_source, referred_by_investor_id
FROM investors
"""

STAGED_FUNDS_SQL = """
SELECT fund_id, fund_name, asset_class, structure, manager, vintage_year, inception_date FROM funds
"""

STAGED_NAV_SQL = "SELECT fund_id, as_of_month, nav_per_unit FROM nav_monthly"

STAGED_STATUS_SQL = """
SELECT update_id, investor_id, status, updated_at, source AS source_system FROM investor_status_updates
"""

DEDUPED_STATUS_SQL = f"""
SELECT update_id, investor_id, status, updated_at, source_system
FROM (
  SELECT *, row_number() OVER (PARTITION BY investor_id, status, updated_at ORDER BY update_id) AS rn
  FROM ({STAGED_STATUS_SQL})
) WHERE rn = 1
"""

LATEST_STATUS_SQL = f"""
SELECT investor_id, status, updated_at, update_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY investor_id ORDER BY updated_at DESC, update_id DESC) AS rn
  FROM ({DEDUPED_STATUS_SQL})
) WHERE rn = 1
"""

DIM_DATE_SQL = """
WITH b AS (
  SELECT min(d) AS lo, max(d) AS hi
  FROM (SELECT txn_date AS d FROM transactions UNION ALL SELECT as_of_month FROM nav_monthly)
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM b WHERE lo <= hi
)
SELECT CAST(strftime(date_day, '%Y%m%d') AS INTEGER) AS date_key, date_day,
       CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
       CAST(day(date_day) AS INTEGER) AS day, CAST(date_trunc('month', date_day) AS DATE) AS month_start,
       CAST(dayofweek(date_day) AS INTEGER) AS day_of_week, dayofweek(date_day) IN (0, 6) AS is_weekend
FROM days
"""

DIM_INVESTOR_SQL = f"""
SELECT md5(CAST(investor_id AS VARCHAR)) AS investor_key, investor_id, full_name, state, signup_date,
       referral_source, referred_by_investor_id
FROM ({STAGED_INVESTORS_SQL})
"""

DIM_FUND_SQL = """
SELECT md5(CAST(fund_id AS VARCHAR)) AS fund_key, fund_id, fund_name, asset_class, structure, manager,
       vintage_year, inception_date
FROM funds
"""

FCT_CASH_FLOW_SQL = f"""
SELECT s.transaction_id, md5(CAST(i.investor_id AS VARCHAR)) AS investor_key,
       md5(CAST(f.fund_id AS VARCHAR)) AS fund_key,
       CAST(strftime(s.txn_date, '%Y%m%d') AS INTEGER) AS date_key,
       s.txn_date, s.txn_type, s.amount, s.cash_flow
FROM ({SIGNED_TRANSACTIONS_SQL}) s
LEFT JOIN investors i ON s.investor_id = i.investor_id
LEFT JOIN funds f ON s.fund_id = f.fund_id
"""

FCT_POSITION_MONTHLY_SQL = """
SELECT md5(CAST(f.fund_id AS VARCHAR)) AS fund_key,
       CAST(strftime(n.as_of_month, '%Y%m%d') AS INTEGER) AS date_key,
       n.fund_id, n.as_of_month, n.nav_per_unit
FROM nav_monthly n LEFT JOIN funds f ON n.fund_id = f.fund_id
"""

_STAGED = {
    "stage_investors": STAGED_INVESTORS_SQL,
    "stage_funds": STAGED_FUNDS_SQL,
    "stage_transactions": STAGED_TRANSACTIONS_SQL,
    "stage_nav_monthly": STAGED_NAV_SQL,
    "stage_status_updates": STAGED_STATUS_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_investor": DIM_INVESTOR_SQL,
    "dim_fund": DIM_FUND_SQL,
    "fct_cash_flow": FCT_CASH_FLOW_SQL,
    "fct_position_monthly": FCT_POSITION_MONTHLY_SQL,
}


def _check_sql() -> str:
    parts = []
    for r, c in UNIQUE_CHECKS:
        parts.append(
            f"SELECT 'unique:{r}.{c}' AS check_name, (SELECT count(*) FROM (SELECT {c} FROM ({_STAGED[r]}) "
            f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures"
        )
    for r, c in NOT_NULL_CHECKS:
        parts.append(f"SELECT 'not_null:{r}.{c}', (SELECT count(*) FROM ({_STAGED[r]}) WHERE {c} IS NULL)")
    for r, c, values in ACCEPTED_VALUES_CHECKS:
        allowed = ", ".join("'" + v + "'" for v in values)
        parts.append(
            f"SELECT 'accepted_values:{r}.{c}', (SELECT count(*) FROM ({_STAGED[r]}) "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN ({allowed}))"
        )
    for r, c, p, f in RELATIONSHIP_CHECKS:
        parts.append(
            f"SELECT 'relationships:{r}.{c}', (SELECT count(*) FROM ({_STAGED[r]}) x WHERE x.{c} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM ({_STAGED[p]}) y WHERE y.{f} = x.{c}))"
        )
    parts.append(
        "SELECT 'grain:fct_cash_flow.transaction_id', (SELECT count(*) FROM (SELECT transaction_id FROM "
        f"({FCT_CASH_FLOW_SQL}) GROUP BY transaction_id HAVING count(*) > 1))"
    )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (\n{body}\n)"


WAREHOUSE_TESTS_SQL = _check_sql()

INGEST_RAW_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, count(*) AS rows, CAST({len(schema.fields)} AS INTEGER) AS columns FROM {name}"
    for name, schema in SOURCE_SCHEMAS.items()
)

WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation, count(*) AS rows FROM ({sql})" for name, sql in _STAGED.items()
)
