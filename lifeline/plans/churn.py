"""Which active entities will leave: a model of past behaviour, and its scores."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeline.operators.dealing import dealt_out
from lifeline.plans.daily import published_behavior

HORIZON_DAYS = 30
SCORE_FROM = dt.date(2026, 8, 1)

# All known on the day of the row itself.
FEATURES = {
    "idle_days": "days_since_last_login",
    "level": "level",
    **{f"gained_{n}d": f"level_delta_{n}d" for n in (1, 7, 30, 90)},
    "age_days": "datediff(snapshot_date, first_seen_date)",
    "mean_idle": "mean_idle", "longest_idle": "longest_idle", "seen_days": "seen_days",
    "is_back": "int(lifecycle_stage = 'returning')",
    **{flag: f"int({flag})" for flag in ("in_guild", "owns_house", "is_married")},
    "is_premium": "int(account_status ILIKE '%premium%')",
}


def churn_examples(fact: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The rows of entities active within ``horizon`` days, with their features and
    ``churned``: whether the entity's row exactly ``horizon`` days later shows more idle
    days than that; NULL when there is no such row or it does not tell.

    A missing feature is -1000, which no feature can be, so no row is dropped."""
    day = F.unix_date("snapshot_date")
    by_entity = Window.partitionBy("entity").orderBy(day)
    lately = by_entity.rangeBetween(-horizon, 0)
    idle = F.col("days_since_last_login")
    rows = fact.withColumns({
        "churned": F.max(idle).over(by_entity.rangeBetween(horizon, horizon)) > horizon,
        "mean_idle": F.avg(idle).over(lately), "longest_idle": F.max(idle).over(lately), "seen_days": F.count("*").over(lately)})
    features = [F.coalesce(F.expr(text).cast("double"), F.lit(-1000.0)).alias(name) for name, text in FEATURES.items()]
    return rows.where("is_active_30d").select("snapshot_date", "entity", "churned", F.struct(*features).alias("x")) \
        .select("snapshot_date", "entity", "churned", "x.*")


def score_churn(examples: DataFrame, score_from: dt.date = SCORE_FROM, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The examples from ``score_from`` on with ``churn_probability``.

    The model learns from examples whose outcome was known before that day.  When these do
    not show both outcomes, every example gets the share of churned ones (0.5 without any)."""
    known = examples.where(F.date_add("snapshot_date", horizon) < F.lit(score_from)).where("churned IS NOT NULL")
    scored = examples.where(F.col("snapshot_date") >= F.lit(score_from))
    share = known.agg(F.avg(F.col("churned").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return scored.select("snapshot_date", "entity", "churned", F.lit(0.5 if share is None else share).alias("churn_probability"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="label", maxIter=12, maxDepth=4, seed=1)
    model = trees.fit(vectors.transform(known.withColumn("label", F.col("churned").cast("double"))))
    return model.transform(vectors.transform(scored)).select(
        "snapshot_date", "entity", "churned", vector_to_array("probability")[1].alias("churn_probability"))


def churn_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each active entity is to churn within 30 days, per day."""
    return score_churn(churn_examples(dealt_out(published_behavior(spark, base_dir), "entity")))
