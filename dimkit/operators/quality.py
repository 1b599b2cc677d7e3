"""Data-quality checks. Each returns the violating rows: an empty result passes.

``check_report`` evaluates a whole suite in one Spark job and reports one
row per check with its failure count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.functions.columns import ntz


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their count ``n``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def accepted_values_violations(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``values`` (exact comparison)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def relationship_violations(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row (an anti-join)."""
    p = parent.select(F.col(field).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(col).isNotNull()).join(p, F.col(col) == p["_pk"], "left_anti")


def grain_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values (NULL forming a group) found on more than one row, with ``n``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def freshness(df: DataFrame, loaded_at: str, now: datetime, warn_after_hours: float = 24.0) -> DataFrame:
    """One row: ``max_loaded_at``, ``age_hours`` (double) and ``status``.

    ``status`` is ``warn`` when the newest stamp is older than the limit; a
    stamp later than ``now`` gives a negative age and passes.
    """
    now_col = ntz(now)
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now_col) / F.lit(3_600_000_000.0)
    return newest.select(
        "max_loaded_at",
        age.cast("double").alias("age_hours"),
    ).withColumn("status", F.when(F.col("age_hours") > warn_after_hours, "warn").otherwise("pass"))


def as_text(c: Column) -> Column:
    """A value written as text for side-by-side comparison (NULL stays NULL)."""
    return c.cast("string")


def reconcile(left: DataFrame, right: DataFrame, key: str, measures: dict[str, str],
              left_name: str = "left_value", right_name: str = "right_value") -> DataFrame:
    """Every difference between two versions of a keyed result.

    ``measures`` maps a left column to the right column it should equal. One
    row per key and measure whose values differ null-safely, plus one row per
    key present on one side only (measure ``row``). One full outer join.
    """
    lcols = list(measures)
    rcols = list(measures.values())
    l_ = left.select(F.col(key).alias("_lk"), *[F.col(c).alias(f"_l_{i}") for i, c in enumerate(lcols)], F.lit(True).alias("_lp"))
    r_ = right.select(F.col(key).alias("_rk"), *[F.col(c).alias(f"_r_{i}") for i, c in enumerate(rcols)], F.lit(True).alias("_rp"))
    j = l_.join(r_, l_["_lk"] == r_["_rk"], "full_outer")
    k = F.coalesce(F.col("_lk"), F.col("_rk")).alias(key)
    entries = [
        F.when(
            F.col("_lp").isNull() | F.col("_rp").isNull(),
            F.struct(
                F.lit("row").alias("measure"),
                F.when(F.col("_lp"), F.lit("present")).alias("l"),
                F.when(F.col("_rp"), F.lit("present")).alias("r"),
            ),
        )
    ]
    for i, name in enumerate(lcols):
        lv, rv = F.col(f"_l_{i}"), F.col(f"_r_{i}")
        entries.append(
            F.when(
                F.col("_lp") & F.col("_rp") & ~lv.eqNullSafe(rv),
                F.struct(F.lit(name).alias("measure"), as_text(lv).alias("l"), as_text(rv).alias("r")),
            )
        )
    diffs = j.select(k, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_d"))
    return diffs.select(
        key,
        F.col("_d.measure").alias("measure"),
        F.col("_d.l").alias(left_name),
        F.col("_d.r").alias(right_name),
    )


def failure_counts(df: DataFrame, failing: dict[str, Column]) -> DataFrame:
    """Rows ``(check_name, failures)``: how many rows meet each condition of ``failing``, from one scan."""
    counted = df.agg(*[F.count_if(c).alias(f"_f{i}") for i, c in enumerate(failing.values())])
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"_f{i}").alias("failures")) for i, name in enumerate(failing)])))


def key_profile(df: DataFrame, keys: Sequence[str], failing: dict[str, Column] | None = None) -> DataFrame:
    """Counts for the unique, not-null and grain checks of all ``keys``, from one scan of ``df``.

    Rows ``(check_name, failures)``: per key ``unique:<key>`` (non-NULL values on
    more than one row), ``not_null:<key>`` (rows) and ``grain:<key>`` (values, NULL
    included, on more than one row); and per entry of ``failing`` the rows where its
    condition holds. The keys are the grouping sets of one aggregation, which shrinks
    repeated values before the shuffle.
    """
    failing = failing or {}
    extra = [F.count_if(c).alias(f"_f{i}") for i, c in enumerate(failing.values())]
    sets = df.groupingSets([[F.col(k)] for k in keys], *[F.col(k) for k in keys]).agg(
        F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("_n"), *extra)
    counts: dict[str, Column] = {}
    # A set's id has one bit per key, the first key highest; the bit of the set's own key is 0.
    ids = [(1 << len(keys)) - 1 - (1 << (len(keys) - 1 - i)) for i in range(len(keys))]
    for key, set_id in zip(keys, ids):
        own, repeated = F.col("_set") == set_id, F.col("_n") > 1
        counts[f"unique:{key}"] = F.count_if(own & repeated & F.col(key).isNotNull())
        counts[f"not_null:{key}"] = F.sum(F.when(own & F.col(key).isNull(), F.col("_n")))
        counts[f"grain:{key}"] = F.count_if(own & repeated)
    for i, name in enumerate(failing):
        counts[name] = F.sum(F.when(F.col("_set") == ids[0], F.col(f"_f{i}")))
    totals = sets.agg(*[F.coalesce(c, F.lit(0)).alias(f"_t{i}") for i, c in enumerate(counts.values())])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"_t{i}").alias("failures")) for i, name in enumerate(counts)])))


@dataclass(frozen=True)
class Check:
    """One named check and its failures, one row per failing row or value."""

    name: str
    failures: DataFrame  # one row per failure


def check_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check_name``, ``failures`` and ``passed``.

    The counts are unioned into one plan and evaluated together.
    """
    parts = [
        c.failures.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(c.name).alias("check_name"), "failures")
        for c in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def null_profile(df: DataFrame, relation: str) -> DataFrame:
    """NULL count of every column of ``df`` in one aggregation pass.

    One row per column: ``relation``, ``column_name``, ``null_rows``,
    ``total_rows``. Empty strings are not NULL.
    """
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    counted = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(df.columns)])
    return counted.select(F.lit(relation).alias("relation"), F.inline(pairs), F.col("_total").alias("total_rows"))
