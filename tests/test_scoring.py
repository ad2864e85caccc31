"""Fraud scoring: every user scored, and the held-out share ranks fraud users higher."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tally.plans import graph
from tests.conftest import data_root


def test_scores_every_user_and_beats_chance_on_held_out_users(spark):
    d = os.path.join(data_root(), "sf0.01")
    scored = graph.fraud_user_scoring(spark, d).cache()
    users = spark.read.parquet(os.path.join(d, "app_users.parquet")).select("user_id")
    linked = spark.read.parquet(os.path.join(d, "user_links.parquet")).select("user_id")
    assert scored.count() == users.unionByName(linked).distinct().count()
    assert scored.where("fraud_score IS NULL OR fraud_score < 0 OR fraud_score > 1").count() == 0
    held = scored.where("split = 'holdout'").select(
        F.col("fraud_score").alias("rawPrediction"), F.col("is_fraud").cast("double").alias("label"))
    assert held.where("label = 1").count() > 0
    assert BinaryClassificationEvaluator().evaluate(held) > 0.6
