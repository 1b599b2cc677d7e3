"""Reconciles the unit register with the cash ledger.

A capital call issues units and a redemption cancels them, a few days after the cash.
Both sides are counted by day, and the days of one investor and fund are paired in
order. A busy position has many rows but few days, so these lists stay short; the rows
then find their counterpart by joins on the day and their place within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.plans.positions import unit_entries
from dimkit.plans.warehouse import Warehouse

#: An entry follows its cash within this many days.
DAYS_AFTER = 5

SIDE = ["investor_id", "fund_id", "_side"]


PAIRED_DAYS = "array<struct<cash_day int, cash_from long, entry_day int, entry_from long, n long>>"


def pair_days(cash: list, entries: list, days_after: int) -> list[tuple]:
    """Pair the counts per day of both sides, earliest first.

    Each result says that ``n`` rows of one day, from a place on, pair with as many of
    another day. Cash that is too old for the next entry stays alone, as does an entry
    that is older than the next cash.
    """
    pairs, i, j, cash_used, entries_used = [], 0, 0, 0, 0
    while i < len(cash) and j < len(entries):
        (cash_day, paid), (entry_day, entered) = cash[i], entries[j]
        if entry_day < cash_day:
            j, entries_used = j + 1, 0
        elif entry_day > cash_day + days_after:
            i, cash_used = i + 1, 0
        else:
            n = min(paid - cash_used, entered - entries_used)
            pairs.append((cash_day, cash_used, entry_day, entries_used, n))
            cash_used, entries_used = cash_used + n, entries_used + n
            if cash_used == paid:
                i, cash_used = i + 1, 0
            if entries_used == entered:
                j, entries_used = j + 1, 0
    return pairs


def _placed(rows: DataFrame, side: Column, date: str, row_id: str) -> DataFrame:
    """Rows with their side, day and place within the day."""
    rows = rows.withColumn("_side", side).withColumn("_day", F.unix_date(date))
    return rows.withColumn("_place", F.row_number().over(Window.partitionBy(*SIDE, "_day").orderBy(row_id)) - 1)


def _day_counts(rows: DataFrame, name: str) -> DataFrame:
    counted = rows.dropna(subset=[*SIDE, "_day"]).groupBy(*SIDE, "_day").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*SIDE).agg(F.sort_array(F.collect_list(F.struct("_day", "n"))).alias(name))


def reconcile(current_txns: DataFrame, register: DataFrame, days_after: int = DAYS_AFTER) -> DataFrame:
    """Every capital call, redemption and register entry once: paired or alone.

    In order of date and id, each transaction takes the earliest free entry of its
    investor, fund and direction from its own day to ``days_after`` days later.
    """
    kind, units = F.col("txn_type"), F.col("units")
    cash = current_txns.where(kind.isin("capital_call", "redemption")).select("transaction_id", "investor_id", "fund_id", "txn_date", "txn_type", "amount")
    cash = _placed(cash, F.when(kind == "capital_call", 1).otherwise(-1), "txn_date", "transaction_id")
    entries = _placed(register, F.when(units > 0, 1).when(units < 0, -1), "entry_date", "entry_id")
    both = _day_counts(cash, "_cash").join(_day_counts(entries, "_entries"), SIDE)
    paired = F.udf(pair_days, PAIRED_DAYS, useArrow=True)
    pairs = both.select(*[F.col(c).alias(f"p{c}") for c in SIDE], F.inline(paired("_cash", "_entries", F.lit(days_after))))
    mine = [F.col(c) == F.col(f"p{c}") for c in SIDE] + [F.col("_day") == F.col("cash_day")]
    mine += [F.col("_place") >= F.col("cash_from"), F.col("_place") < F.col("cash_from") + F.col("n")]
    sent = cash.join(pairs, mine, "left").withColumn("_entry_place", F.col("entry_from") + F.col("_place") - F.col("cash_from"))
    sent = sent.select("transaction_id", "txn_type", "amount", "investor_id", "fund_id", "_side", "entry_day", "_entry_place")
    other = entries.select("entry_id", "units", "_day", "_place", *[F.col(c).alias(f"e{c}") for c in SIDE])
    same = [F.col(c) == F.col(f"e{c}") for c in SIDE] + [F.col("entry_day") == F.col("_day"), F.col("_entry_place") == F.col("_place")]
    outcome = F.when(F.col("_is_entry").isNull(), "no entry").when(F.col("_is_cash").isNull(), "no cash").otherwise("paired")
    joined = sent.withColumn("_is_cash", F.lit(True)).join(other.withColumn("_is_entry", F.lit(True)), same, "full")
    return joined.select(
        outcome.alias("outcome"), "transaction_id", "entry_id", F.coalesce("investor_id", "einvestor_id").alias("investor_id"),
        F.coalesce("fund_id", "efund_id").alias("fund_id"), "txn_type", "amount", "units",
    )


def register_cash_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile(Warehouse(spark, source_dir).current_transactions, unit_entries(spark, source_dir))
