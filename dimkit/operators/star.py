"""Star-schema operators: calendar, key lookups, role-playing, grouped measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.functions.columns import date_key, day_of_week, month_start


def date_bounds(inputs: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """One row ``(lo, hi)``: earliest and latest non-NULL date over several columns.

    Each input is reduced to its own min and max first (partial aggregation),
    so only two values per input cross the network.
    """
    parts = [df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")) for df, c in inputs]
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    return both.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def calendar(bounds: DataFrame) -> DataFrame:
    """Gap-free calendar from ``lo`` to ``hi`` inclusive, with its conformed attributes.

    Empty or NULL bounds give no rows. Its size is the span of days, not the
    size of the data.
    """
    days = bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    return days.select(
        date_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").cast("int").alias("year"),
        F.month("date_day").cast("int").alias("month"),
        F.dayofmonth("date_day").cast("int").alias("day"),
        month_start("date_day").alias("month_start"),
        day_of_week("date_day").alias("day_of_week"),
        (day_of_week("date_day").isin(0, 6)).alias("is_weekend"),
    )


def lookup_key(fact: DataFrame, dim: DataFrame, fact_col: str | Column, dim_col: str, key_cols: dict[str, str]) -> DataFrame:
    """Left-join a dimension to fetch surrogate keys; a miss keeps the row with NULLs.

    ``key_cols`` maps dimension columns to their names on the fact. The join
    picks broadcast or sort-merge by the dimension's measured size (adaptive
    execution re-plans at run time), so large entity dimensions are never
    forced through one executor's memory.
    """
    d = dim.select(F.col(dim_col).alias("_lk"), *[F.col(s).alias(t) for s, t in key_cols.items()])
    fc = F.col(fact_col) if isinstance(fact_col, str) else fact_col
    return fact.join(d, fc == d["_lk"], "left").drop("_lk")


def role_play(fact: DataFrame, calendar_df: DataFrame, roles: dict[str, str | Column], attrs: dict[str, str]) -> DataFrame:
    """Join one calendar under several roles, each with prefixed attributes.

    ``roles`` maps a prefix to the fact's date column for that role;
    ``attrs`` maps calendar columns to suffixes.
    """
    out = fact
    for prefix, day in roles.items():
        out = lookup_key(out, calendar_df, day, "date_day", {src: f"{prefix}{suffix}" for src, suffix in attrs.items()})
    return out


def top_group(df: DataFrame, key: str, group: str, value: str, out_value: str = "total",
              tie_break: Column | None = None) -> DataFrame:
    """Per key, the group with the largest total of ``value``.

    Totals are aggregated first (partial aggregation), then ranked; ties go to
    the group that sorts first ascending with NULL last.
    """
    totals = df.groupBy(key, group).agg(F.sum(value).alias(out_value))
    order = [F.col(out_value).desc_nulls_last(), tie_break if tie_break is not None else F.col(group).asc_nulls_last()]
    w = Window.partitionBy(key).orderBy(*order)
    return totals.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def monthly_value(df: DataFrame, key: str, day: str, value: str, month: str = "month", out: str = "value") -> DataFrame:
    """A semi-additive measure reduced to one value per key and month.

    The value of a month is the mean of its distinct non-NULL values, so exact
    repeats count once and conflicting reports are averaged; a month holding
    only NULLs has no value. Never sums across months.
    """
    return (
        df.where(F.col(value).isNotNull())
        .select(key, month_start(day).alias(month), value)
        .distinct()
        .groupBy(key, month)
        .agg(F.avg(value).alias(out))
    )
