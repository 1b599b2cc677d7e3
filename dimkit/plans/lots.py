"""Realised gains of investors: cancelled fund units matched to the lots they were issued in.

Units leave the oldest lot first. All issued units of an investor's position lie on
one line, lot after lot, and cancellations consume it from the start. Where each
cancellation stops follows from running totals, so no lot meets each cancellation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.columns import month_start
from dimkit.operators.slices import latest_versions
from dimkit.plans.nav import monthly_nav_df
from dimkit.plans.positions import unit_entries
from dimkit.plans.warehouse import Warehouse

POSITION = ["investor_id", "fund_id"]


def lot_disposals(register: DataFrame, monthly_nav: DataFrame) -> DataFrame:
    """One row per cancelling entry and lot it draws on, and one with null lot columns
    for units beyond all open lots.

    ``register`` holds each entry once; entries with a null in a column do not count.
    Units are valued at the fund's latest monthly NAV up to the month of each date.
    One position's entries are sorted within a task, which spills to disk.
    """
    entries = register.dropna().withColumn("_month", month_start("entry_date"))
    entries = latest_versions(entries, "fund_id", "_month", monthly_nav, "month", ["nav"])
    w = Window.partitionBy(*POSITION).orderBy("entry_date", "entry_id")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    issued, cancelled = F.greatest("units", F.lit(0)), F.greatest(-F.col("units"), F.lit(0))
    placed = (
        entries.withColumn("_issued", F.sum(issued).over(so_far)).withColumn("_cancelled", F.sum(cancelled).over(so_far))
        # Cancellations stop at the units issued so far, and what went beyond is never made up for.
        .withColumn("_consumed", F.col("_cancelled") + F.least(F.lit(0), F.min(F.col("_issued") - F.col("_cancelled")).over(so_far)))
        .withColumn("_taken", F.col("_consumed") - F.lag("_consumed", 1, 0).over(w))
    )
    entry = F.struct(F.col("entry_id").alias("id"), F.col("entry_date").alias("day"), "nav")
    ends = placed.select(
        *POSITION, F.when(F.col("units") > 0, F.col("_issued")).otherwise(F.col("_consumed")).alias("_end"), "entry_id",
        F.when(F.col("units") > 0, entry).alias("_lot"), F.when(F.col("_taken") > 0, entry).alias("_disposal"),
        F.when(F.col("units") < 0, entry).alias("_short"), (cancelled - F.col("_taken")).alias("_beyond"),
    )
    # Between two neighbouring ends lie units of one lot and one cancellation: those with the next end.
    back = Window.partitionBy(*POSITION).orderBy(F.col("_end").desc(), "entry_id")
    ahead = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = ends.select(
        *POSITION, F.last("_lot", ignorenulls=True).over(ahead).alias("_lot"), F.last("_disposal", ignorenulls=True).over(ahead).alias("_disposal"),
        (F.col("_end") - F.lead("_end", 1, 0).over(back)).alias("_units"), "_short", "_beyond",
    )
    no_lot = F.when(F.lit(False), F.col("_lot"))
    rows = F.array(
        F.struct(F.col("_disposal").alias("out"), F.col("_lot").alias("lot"), F.col("_units").alias("units")),
        F.struct(F.col("_short").alias("out"), no_lot.alias("lot"), F.col("_beyond").alias("units")),
    )
    drawn = stretches.select(*POSITION, F.explode(rows).alias("r")).where("r.units > 0 AND r.out IS NOT NULL")
    proceeds, cost = F.col("r.units") * F.col("r.out.nav"), F.col("r.units") * F.col("r.lot.nav")
    return drawn.select(
        F.col("r.out.id").alias("disposal_id"), F.col("r.lot.id").alias("lot_id"), *POSITION,
        F.col("r.out.day").alias("disposed_on"), F.col("r.lot.day").alias("acquired_on"), F.col("r.units").alias("units"),
        proceeds.alias("proceeds"), cost.alias("cost"), (proceeds - cost).alias("gain"),
    )


def unit_lot_disposals(spark: SparkSession, source_dir: str) -> DataFrame:
    monthly = monthly_nav_df(Warehouse(spark, source_dir).stage_nav_monthly)
    return lot_disposals(unit_entries(spark, source_dir), monthly)
