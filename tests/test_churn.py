"""Churn scores: outcomes by hand, and how well held-out outcomes are ranked."""

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from lifeline.operators.lifecycle import behavior_fact
from lifeline.plans import churn
from tests.conftest import data_root

D0 = dt.date(2026, 7, 1)


def made_up_fact(spark, days):
    """One invented entity that logs in on day 0 and, if seen then, on day 40."""
    login = lambda n: dt.datetime(2026, 7, 1) + dt.timedelta(40 if n >= 40 else 0)
    rows = [("a", D0 + dt.timedelta(n), None if n == 5 else 10, login(n), True, None, False, None) for n in days]
    return behavior_fact(spark.createDataFrame(rows, "entity string, snapshot_date date, level int, last_login_at timestamp, "
                                                     "in_guild boolean, owns_house boolean, is_married boolean, account_status string"), "entity")


def test_outcomes(spark):
    found = churn.churn_examples(made_up_fact(spark, [0, 1, 5, 30, 31, 40, 70])).collect()
    assert {(r.snapshot_date - D0).days: r.churned for r in found} == {0: False, 1: True, 5: None, 30: None, 40: False, 70: None}


def test_one_kind_of_outcome(spark):
    scored = churn.score_churn(churn.churn_examples(made_up_fact(spark, [0, 31, 40]))).collect()
    assert [(r.snapshot_date, r.churn_probability) for r in scored] == [(D0 + dt.timedelta(40), 0.5)]


def test_ranks_held_out_outcomes(spark):
    scored = churn.churn_risk_scores(spark, os.path.join(data_root(), "sf0.01")).cache()
    assert scored.where("churn_probability IS NULL OR churn_probability NOT BETWEEN 0 AND 1").isEmpty()
    known = scored.where("churned IS NOT NULL").selectExpr("double(churned) AS label", "churn_probability AS rawPrediction")
    area = BinaryClassificationEvaluator().evaluate(known)
    assert area >= 0.8, area
