"""Risk of an investor becoming Suspended within 90 days.

Training examples are an investor-by-month panel: at each month start ``t``
the investor's status and cash-flow history up to ``t`` are the features and
the label says whether a Suspended version starts in ``(t, t + 90 days]``.
Investors already Suspended at ``t`` are left out (the question is who
becomes Suspended). The model is a logistic regression trained by Spark ML
on months before a cut-off and evaluated on later months, so its reported
quality is held-out; it then scores every investor at the scoring instant.

All features are built with joins, aggregations and windows over months:
transactions are first reduced per (investor, month), so the panel windows
see at most one row per month whatever an investor's volume.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.columns import STATUSES, month_start, ntz
from dimkit.operators.slices import stored
from dimkit.plans.status import history_from_feed, month_starts
from dimkit.plans.warehouse import Warehouse

HORIZON_DAYS = 90
PANEL_FIRST = datetime(2019, 4, 1)
TRAIN_LAST = datetime(2023, 12, 1)
TEST_LAST = datetime(2025, 9, 1)
SCORE_AT = datetime(2026, 1, 1)
TARGET_STATUS = "Suspended"

CASH_FEATURES = ["n", "net", "fees", "calls", "dists"]


def _months_literal(months: list[datetime]) -> Column:
    return F.array(*[ntz(m) for m in months])


def monthly_activity(signed: DataFrame) -> DataFrame:
    """Per investor and month: transaction count, net cash, fees, calls, distributions."""
    t = F.col("txn_type")
    return (
        signed.where(F.col("investor_id").isNotNull() & F.col("txn_date").isNotNull())
        .groupBy("investor_id", month_start("txn_date").cast("timestamp_ntz").alias("m"))
        .agg(
            F.count(F.lit(1)).cast("double").alias("n"),
            F.coalesce(F.sum("cash_flow"), F.lit(0)).cast("double").alias("net"),
            F.coalesce(F.sum(F.when(t == "fee", F.col("amount"))), F.lit(0)).cast("double").alias("fees"),
            F.coalesce(F.sum(F.when(t == "capital_call", F.col("amount"))), F.lit(0)).cast("double").alias("calls"),
            F.coalesce(F.sum(F.when(t == "distribution", F.col("amount"))), F.lit(0)).cast("double").alias("dists"),
        )
    )


def months_before_suspension(history: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per investor every month start ``t`` with a Suspended version that starts in ``(t, t + horizon]``."""
    starts = history.where((F.col("status") == TARGET_STATUS) & F.col("investor_id").isNotNull())
    back = F.explode(F.sequence(F.lit(0), F.lit(horizon_days // 28 + 1)))
    months = starts.select("investor_id", "valid_from", back.alias("back")).select(
        "investor_id", "valid_from", F.add_months(month_start("valid_from"), -F.col("back")).cast("timestamp_ntz").alias("t")
    )
    within = (F.col("t") < F.col("valid_from")) & (F.col("valid_from") <= F.col("t") + F.expr(f"INTERVAL {horizon_days} DAYS"))
    return months.where(within).select("investor_id", "t").distinct()


def panel(investors: DataFrame, signed: DataFrame, history: DataFrame, months: list[datetime], horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Features and ``label`` of every investor at every month start in ``months``.

    Cash-flow features sum the investor's activity over the 3 and 12 months
    before ``t``; status features come from the version in force at ``t``. The
    label is 1 when a Suspended version starts in ``(t, t + horizon]``.

    Everything is joined by investor alone, and months are compared as ranges, so
    the many rows of the panel are made where their investor is and never exchanged.
    """
    # A given number of partitions: investors are few and small before their months are added.
    parts = int(investors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = investors.select("investor_id").where(F.col("investor_id").isNotNull()).repartition(parts, "investor_id").distinct()
    grid = ids.select("investor_id", F.explode(_months_literal(months)).alias("t"))
    act = monthly_activity(signed).select(
        "investor_id", F.add_months("m", 1).cast("timestamp_ntz").alias("t"), *CASH_FEATURES, F.lit(0.0).alias("label")
    )
    ahead = months_before_suspension(history, horizon_days).select("*", *[F.lit(0.0).alias(c) for c in CASH_FEATURES], F.lit(1.0).alias("label"))
    known = act.unionByName(ahead).groupBy(F.col("investor_id").alias("_id"), F.col("t").alias("_t"))
    known = known.agg(*[F.sum(c).alias(c) for c in CASH_FEATURES], F.max("label").alias("label"))
    same_month = (F.col("investor_id") == F.col("_id")) & (F.col("_t") <= F.col("t")) & (F.col("_t") >= F.col("t"))
    w = Window.partitionBy("investor_id").orderBy("t")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    sums = grid.join(known, same_month, "left").select(
        "investor_id", "t", F.coalesce("label", F.lit(0.0)).alias("label"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(running).alias(c) for c in CASH_FEATURES],
    )
    # Sums of whole numbers are exact, so a period is the difference of two running totals.
    feats = sums.select(
        "investor_id", "t", "label",
        *[(F.col(c) - F.lag(c, n, 0.0).over(w)).alias(f"{c}_{n}m") for n in (3, 12) for c in CASH_FEATURES],
        F.col("n").alias("n_total"),
    )
    hv = history.select(
        F.col("investor_id").alias("_hid"),
        "valid_from",
        "valid_to",
        "status",
        F.row_number().over(Window.partitionBy("investor_id").orderBy("valid_from")).alias("versions_so_far"),
    )
    # Only versions in force at the start of some month can match.
    next_start = F.add_months(month_start(F.col("valid_from") - F.expr("INTERVAL 1 MICROSECOND")), 1).cast("timestamp_ntz")
    hv = hv.where(F.col("valid_to").isNull() | (next_start < F.col("valid_to")))
    at_t = (
        (feats["investor_id"] == hv["_hid"])
        & (hv["valid_from"] <= feats["t"])
        & (hv["valid_to"].isNull() | (feats["t"] < hv["valid_to"]))
    )
    with_status = feats.join(hv, at_t, "left").select(
        feats["*"],
        F.coalesce(F.col("status"), F.lit("(none)")).alias("status_at_t"),
        F.coalesce(F.col("versions_so_far"), F.lit(0)).cast("double").alias("versions_so_far"),
        F.coalesce(F.datediff(F.col("t"), F.col("valid_from")), F.lit(-1)).cast("double").alias("days_in_status"),
    )
    onehots = [
        (F.col("status_at_t") == s).cast("double").alias(f"is_{s.lower().replace('-', '_')}") for s in STATUSES
    ]
    return with_status.select("*", *onehots, (~F.col("status_at_t").isin(*STATUSES)).cast("double").alias("is_other"))


def feature_columns(df: DataFrame) -> list[str]:
    skip = {"investor_id", "t", "status_at_t", "label", "weight"}
    return [c for c in df.columns if c not in skip]


def train_and_score(
    investors: DataFrame,
    signed: DataFrame,
    history: DataFrame,
    train_last: datetime = TRAIN_LAST,
    test_last: datetime = TEST_LAST,
    score_at: datetime = SCORE_AT,
) -> tuple[DataFrame, dict]:
    """Fit on months up to ``train_last``, evaluate on months from one label
    horizon later up to ``test_last``, and score every investor at ``score_at``.

    Returns ``(scores, metrics)``; metrics hold the held-out area under the
    ROC curve and the example counts.
    """
    months = month_starts(PANEL_FIRST, score_at)
    # The panel feeds the training, the evaluation and the scoring; it is stored
    # once, by column, as most of its values repeat.
    feats = stored(panel(investors, signed, history, months), "risk-panel")
    labeled = feats.where((F.col("status_at_t") != TARGET_STATUS) & (F.col("t") <= ntz(test_last)))
    train = labeled.where(F.col("t") <= ntz(train_last))
    # No suspension may count as a label on both sides.
    test = labeled.where(F.col("t") >= ntz(train_last + timedelta(days=HORIZON_DAYS)))
    pos_rate = train.agg(F.avg("label")).first()[0] or 0.0
    # Balance the rare positive class so the fit does not collapse to "never".
    w_pos = 0.5 / pos_rate if pos_rate > 0 else 1.0
    w_neg = 0.5 / (1 - pos_rate) if pos_rate < 1 else 1.0
    train = train.withColumn("weight", F.when(F.col("label") == 1.0, w_pos).otherwise(w_neg))
    cols = feature_columns(feats)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=25, regParam=0.01),
        ]
    ).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    metrics = {"test_auc": auc, "train_positive_rate": pos_rate}
    now = feats.where(F.col("t") == ntz(score_at))
    scores = model.transform(now).select(
        "investor_id",
        F.col("t").alias("scored_at"),
        F.col("status_at_t").alias("current_status"),
        vector_to_array("probability")[1].alias("suspension_risk"),
        F.lit(auc).alias("model_test_auc"),
    )
    return scores, metrics


def suspension_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every investor at the scoring instant, with the held-out AUC."""
    wh = Warehouse(spark, source_dir)
    history = stored(history_from_feed(wh.stage_status_updates), "status-history")
    scores, _ = train_and_score(wh.stage_investors, wh.signed_transactions, history)
    return scores
