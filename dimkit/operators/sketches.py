"""Frequent values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, phi: float) -> DataFrame:
    """Values of ``col`` (non-NULL) holding at least ``phi`` of the non-NULL rows,
    with their exact counts: ``value, n, total``.

    Rows are counted per value before the shuffle, so a value that holds a
    large share of them costs one row per task.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= phi * total).select("value", "n", total.alias("total"))
