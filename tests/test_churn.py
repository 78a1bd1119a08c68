"""Churn scores: one per live account, and better than chance on held-out accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tillbook.operators import churn
from tillbook.operators.ledger import account_lifecycles, live_accounts
from tillbook.plans import jobs


def test_every_live_account_gets_a_probability(spark, small):
    scores = jobs.churn_prediction(spark, small)
    live = live_accounts(jobs.journal(spark, small))
    assert scores.count() == live.count()
    assert scores.where("churn_probability < 0 OR churn_probability > 1 "
                        "OR churn_probability IS NULL").count() == 0


def test_held_out_accounts_rank_above_chance(spark, data_root):
    root = f"{data_root}/sf0.1"
    journal = jobs.journal(spark, root)
    end = journal.agg(F.max("ts")).first()[0]
    examples = churn.labelled_examples(journal, account_lifecycles(journal),
                                       end - dt.timedelta(days=30), 30)
    held_out = F.abs(F.hash("account_seq")) % 10 >= 7
    model = churn.churn_model(examples.where(~held_out))
    assert model is not None
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(
        model.transform(examples.where(held_out)))
    assert auc > 0.6
