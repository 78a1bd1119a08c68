"""Churn scoring: which open accounts are likely to be deleted within a horizon.

Training examples are the accounts live at a cutoff (the last request time minus the
horizon); the label says whether each was deleted within the horizon after it.  Features
are built from the journal up to the cutoff with grouped aggregation, and a distributed
logistic regression (Spark ML) scores every account live at the end of the journal with
features built the same way up to then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ledger import account_lifecycles

FEATURES = ["age_days", "idle_days", "n_requests", "n_refused", "n_deposits", "n_withdrawals",
            "n_trades", "n_info", "cash_cents", "deposited_cents"]


def account_features(journal: DataFrame, lives: DataFrame, at) -> DataFrame:
    """Features of the accounts live at instant ``at`` from their journal rows up to it."""
    live = lives.where((F.col("opened_at") <= at)
                       & (F.col("closed_at").isNull() | (F.col("closed_at") > at)))
    rows = journal.where(F.col("account_seq").isNotNull() & (F.col("ts") <= at))
    a, ok = F.col("action"), F.col("status") == "ok"
    agg = rows.groupBy("account_seq").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(~ok, 1)).alias("n_refused"),
        F.count(F.when(ok & (a == "deposit"), 1)).alias("n_deposits"),
        F.count(F.when(ok & (a == "withdraw"), 1)).alias("n_withdrawals"),
        F.count(F.when(ok & a.isin("buy_asset", "sell_asset"), 1)).alias("n_trades"),
        F.count(F.when(a == "return_account_info", 1)).alias("n_info"),
        F.max_by("cash_after_cents", "seq").alias("cash_cents"),
        F.sum(F.when(ok & (a == "deposit"), F.col("amount_cents"))).alias("deposited_cents"),
        F.max("ts").alias("_last"))
    def seconds(c):
        return (F.unix_micros(at.cast("timestamp")) - F.unix_micros(c.cast("timestamp"))) / 1e6

    out = live.join(agg, "account_seq", "left").select(
        "user_id", "account_seq", "closed_at",
        (seconds(F.col("opened_at")) / 86400.0).alias("age_days"),
        (seconds(F.coalesce("_last", "opened_at")) / 86400.0).alias("idle_days"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES[2:]])
    return out


def labelled_examples(journal: DataFrame, lives: DataFrame, cutoff: dt.datetime,
                      horizon_days: int) -> DataFrame:
    """Accounts live at ``cutoff`` with their features and whether they were deleted
    within ``horizon_days`` after it."""
    at = F.lit(cutoff).cast("timestamp_ntz")
    until = F.lit(cutoff + dt.timedelta(days=horizon_days)).cast("timestamp_ntz")
    return account_features(journal, lives, at).withColumn(
        "label", (F.col("closed_at").isNotNull() & (F.col("closed_at") <= until)).cast("double"))


def churn_model(train: DataFrame) -> PipelineModel | None:
    """Fit the scaler and logistic regression; None when the labels are all alike."""
    if train.select("label").distinct().limit(2).count() < 2:
        return None
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipe.fit(train)


def churn_scores(journal: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Probability that each live account is deleted within ``horizon_days``.

    The model learns from accounts live ``horizon_days`` before the last request, labelled
    by what happened to them since, and scores the accounts live at the last request.
    """
    lives = account_lifecycles(journal)
    end = journal.agg(F.max("ts")).first()[0]
    if end is None:
        return lives.select("user_id", "account_seq").limit(0) \
            .withColumn("churn_probability", F.lit(None).cast("double"))
    train = labelled_examples(journal, lives, end - dt.timedelta(days=horizon_days), horizon_days)
    score = account_features(journal, lives, F.lit(end).cast("timestamp_ntz"))
    model = churn_model(train)
    if model is None:
        rate = train.agg(F.avg("label")).first()[0] or 0.0
        return score.select("user_id", "account_seq", F.lit(float(rate)).alias("churn_probability"))
    return model.transform(score).select(
        "user_id", "account_seq", vector_to_array("probability")[1].alias("churn_probability"))
