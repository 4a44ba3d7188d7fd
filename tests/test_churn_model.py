"""The churn-risk model is judged on held-out customers."""

import pytest
from pyspark.sql import functions as F

from subledger.operators import churn_model
from subledger.plans import usage


@pytest.fixture(scope="module")
def scored(spark, data_dir):
    past, current = (df.cache() for df in usage.churn_features(spark, f"{data_dir}/sf0.01"))
    return past, current, churn_model.train_and_score(past, current)


def test_scores_every_current_customer_once(spark, data_dir, scored):
    _, current, model = scored
    scores = model.scores
    assert scores.count() == current.count() == scores.select("user_id").distinct().count() > 0
    assert scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    known = spark.read.parquet(f"{data_dir}/sf0.01/account_dim.parquet")
    assert scores.join(known, "user_id", "left_anti").count() > 0  # customers who joined since the snapshot


def test_held_out_ranking_beats_chance(scored):
    assert scored[2].holdout_auc > 0.55
