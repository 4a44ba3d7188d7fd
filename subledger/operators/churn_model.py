"""Churn-risk scoring: learn from plan history and early product usage which
paying customers cancel, and score current paying customers.

Features describe customers who are active and paying on a given day: their history
up to it (price, tenure, plan moves) and their product usage in the
``FEATURE_DAYS`` before it.  The label is a later cancel within the landed batch.  The
model learns from one day and scores the customers of a later one.  Users are split
into training and held-out sets by a hash of their id, so the split is stable and needs
no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "current_mrr_d", "tenure_days", "event_count", "upgrades", "downgrades", "usage_events", "usage_days",
    "usage_features",
]
FEATURE_DAYS = 30


@dataclass
class ChurnModel:
    scores: DataFrame  # user_id, plan_name, current_mrr, churn_score, cancelled, holdout
    holdout_auc: float | None


def described_by(day: str, as_of: date) -> Column:
    """Whether usage on ``day`` (a column) is part of the features as of ``as_of``."""
    return (F.col(day) > F.lit(as_of - timedelta(days=FEATURE_DAYS))) & (F.col(day) <= F.lit(as_of))


def build_features(state: DataFrame, facts: DataFrame, usage: DataFrame, cancels: DataFrame, as_of) -> DataFrame:
    """Features and label of the paying customers in ``state``, their state on ``as_of``."""
    paying = state.where((F.col("status") == "active") & (F.col("current_mrr") > 0))
    moves = facts.groupBy("user_key").agg(
        F.count_if(F.col("event_type") == "upgrade").alias("upgrades"),
        F.count_if(F.col("event_type") == "downgrade").alias("downgrades"),
    )
    recent = usage.where(described_by("event_date", as_of))
    per_user = recent.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("usage_events"),
        F.countDistinct("event_date").alias("usage_days"),
        F.countDistinct("feature_name").alias("usage_features"),
    )
    labels = cancels.where(F.col("event_date") > F.lit(as_of)).select("user_id").distinct().withColumn("cancelled", F.lit(1.0))
    f = (
        paying.join(moves, "user_key", "left")
        .join(per_user, "user_id", "left")
        .join(labels, "user_id", "left")
        .na.fill(0, ["upgrades", "downgrades", "usage_events", "usage_days", "usage_features"])
        .na.fill(0.0, ["cancelled"])
    )
    return f.select(
        "user_id", "plan_name", "current_mrr",
        F.col("current_mrr").cast("double").alias("current_mrr_d"),
        F.datediff(F.lit(as_of), F.col("first_event_date")).cast("double").alias("tenure_days"),
        *[F.col(c).cast("double").alias(c) for c in ("event_count", "upgrades", "downgrades", "usage_events",
                                                     "usage_days", "usage_features")],
        "cancelled",
        ((F.abs(F.xxhash64("user_id")) % 5) == 0).alias("holdout"),
    )


def train_and_score(features: DataFrame, current: DataFrame | None = None) -> ChurnModel:
    """Learn from ``features`` and score ``current`` (by default the same customers)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="cancelled", maxIter=50, regParam=0.01),
    ])
    train = features.where(~F.col("holdout"))
    model = pipeline.fit(train)
    scored = model.transform(features).withColumn("churn_score", F.element_at(_probability_array("probability"), 2))
    auc = None
    held = scored.where(F.col("holdout"))
    labels = held.agg(F.countDistinct("cancelled")).first()[0]
    if labels == 2:
        auc = BinaryClassificationEvaluator(labelCol="cancelled", rawPredictionCol="rawPrediction").evaluate(held)
    if current is not None:
        scored = model.transform(current).withColumn("churn_score", F.element_at(_probability_array("probability"), 2))
    out = scored.select("user_id", "plan_name", "current_mrr", "churn_score", "cancelled", "holdout")
    return ChurnModel(scores=out, holdout_auc=auc)


def _probability_array(col: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))
