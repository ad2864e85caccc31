"""Fraud risk scoring: graph features per user and a logistic model on known labels.

Features are computed with joins and grouped aggregates over the link table;
the model is Spark ML's distributed logistic regression, so training and
scoring scale with the cluster. Known labels of *other* users feed the
features (a user's own label never does), which is how a known fraud user
raises the risk of the users sharing its devices and cards.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.fraud import LOGGED_IN_FROM, TRANSFERRED_TO, USED_CARD, entity_edges

FEATURES = ["devices", "cards", "logins", "max_device_users", "max_card_users", "fraud_shared",
            "transfers_out", "transfers_in", "fraud_transfers", "active_days", "close_sharing",
            "close_fraud", "recent_logins", "recent_shared_users", "recent_share"]


def user_features(users: DataFrame, links: DataFrame, recent_days: int = 7) -> DataFrame:
    """One row per user (app users and every user seen in links) with graph features.

    Besides static sharing counts, two groups of features look at rings: how
    closely the user shares its devices and cards, each weighted by one over its
    number of users (a family phone counts, an emulator of thousands hardly),
    and activity in the last ``recent_days`` of the history (rings tend
    to act together in a short burst).
    """
    label = users.select("user_id", "is_fraud")
    fraud_ids = users.where(F.col("is_fraud")).select("user_id").withColumn("_f", F.lit(1))
    edges = entity_edges(links)
    rel_of = links.select("entity_id", "rel").where(
        F.col("rel").isin(LOGGED_IN_FROM, USED_CARD)).distinct()
    size = edges.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_users"))
    fcount = (edges.join(fraud_ids, "user_id", "left").groupBy("entity_id")
              .agg(F.sum(F.coalesce("_f", F.lit(0))).alias("n_fraud")))
    e = (edges.join(size, "entity_id").join(fcount, "entity_id").join(rel_of, "entity_id")
         .join(fraud_ids, "user_id", "left"))
    others_fraud = F.col("n_fraud") - F.coalesce("_f", F.lit(0))
    per_user = e.groupBy("user_id").agg(
        F.count_if(F.col("rel") == LOGGED_IN_FROM).alias("devices"),
        F.count_if(F.col("rel") == USED_CARD).alias("cards"),
        F.max(F.when(F.col("rel") == LOGGED_IN_FROM, F.col("n_users"))).alias("max_device_users"),
        F.max(F.when(F.col("rel") == USED_CARD, F.col("n_users"))).alias("max_card_users"),
        F.count_if(others_fraud >= 1).alias("fraud_shared"),
        F.sum(F.when(F.col("n_users") > 1, 1 / F.col("n_users"))).alias("close_sharing"),
        F.sum(others_fraud / F.col("n_users")).alias("close_fraud"))
    activity = links.groupBy("user_id").agg(
        F.count_if(F.col("rel") == LOGGED_IN_FROM).alias("logins"),
        F.count_if(F.col("rel") == TRANSFERRED_TO).alias("transfers_out"),
        F.count_distinct(F.to_date("ts")).alias("active_days"))
    transfers = links.where(F.col("rel") == TRANSFERRED_TO).select(
        "user_id", F.col("entity_id").try_cast("bigint").alias("peer"))
    incoming = transfers.groupBy(F.col("peer").alias("user_id")).agg(
        F.count(F.lit(1)).alias("transfers_in"))
    peer_fraud = fraud_ids.select(F.col("user_id").alias("peer"), F.col("_f").alias("_pf"))
    out_f = (transfers.join(peer_fraud, "peer").groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("f_out")))
    in_f = (transfers.join(fraud_ids, "user_id").groupBy(F.col("peer").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("f_in")))
    end = links.agg(F.max("ts")).collect()[0][0]
    recent = links.where(F.col("ts") > F.lit(end) - F.expr(f"INTERVAL {int(recent_days)} DAYS")) \
        if end is not None else links.limit(0)
    recent_edges = (recent.where(F.col("rel").isin(LOGGED_IN_FROM, USED_CARD))
                    .select("user_id", "entity_id").distinct())
    recent_size = recent_edges.groupBy("entity_id").agg(F.count(F.lit(1)).alias("rn"))
    recent_user = (recent_edges.join(recent_size, "entity_id").groupBy("user_id")
                   .agg(F.max("rn").alias("recent_shared_users")))
    recent_logins = recent.groupBy("user_id").agg(
        F.count_if(F.col("rel") == LOGGED_IN_FROM).alias("recent_logins"))
    everyone = (label.select("user_id").unionByName(links.select("user_id"))
                .where(F.col("user_id").isNotNull()).distinct())
    feats = (everyone.join(label, "user_id", "left").join(per_user, "user_id", "left")
             .join(activity, "user_id", "left").join(incoming, "user_id", "left")
             .join(out_f, "user_id", "left").join(in_f, "user_id", "left")
             .join(recent_user, "user_id", "left")
             .join(recent_logins, "user_id", "left")
             .withColumn("fraud_transfers", F.coalesce("f_out", F.lit(0)) + F.coalesce("f_in", F.lit(0)))
             .withColumn("recent_share", F.coalesce("recent_logins", F.lit(0))
                         / F.greatest(F.coalesce("logins", F.lit(0)), F.lit(1))))
    for c in FEATURES:
        feats = feats.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("double"))
    return feats.select("user_id", "is_fraud", *FEATURES)


def holdout_flag(user_id_col, share_percent: int = 20) -> F.Column:
    """Deterministic hash split: about ``share_percent`` of labelled users are held out."""
    return F.pmod(F.xxhash64(user_id_col), F.lit(100)) < share_percent


def score_users(users: DataFrame, links: DataFrame, holdout_percent: int = 20,
                reg_param: float = 0.01) -> DataFrame:
    """Fraud risk per user from a class-balanced logistic model on graph features.

    Labelled users outside the held-out share train the model; held-out labels
    feed no one's features either. Every user is scored. Returns user_id, fraud_score (probability of fraud), is_fraud and
    split ('train', 'holdout' or 'unlabelled').
    """
    held_out = holdout_flag(F.col("user_id"), holdout_percent)
    known = users.withColumn("is_fraud", F.when(~held_out, F.col("is_fraud")))
    feats = user_features(known, links).drop("is_fraud").join(users.select("user_id", "is_fraud"), "user_id", "left")
    split = (F.when(F.col("is_fraud").isNull(), F.lit("unlabelled"))
             .when(held_out, F.lit("holdout"))
             .otherwise(F.lit("train")))
    feats = feats.withColumn("split", split).withColumn(
        "label", F.col("is_fraud").cast("double"))
    train = feats.where(F.col("split") == "train")
    rate = train.agg(F.avg("label").alias("r")).collect()[0]["r"] or 0.5
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    train = train.withColumn("w", F.when(F.col("label") == 1.0, F.lit(0.5 / rate))
                             .otherwise(F.lit(0.5 / (1 - rate))))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                           regParam=reg_param, maxIter=100)])
    model = pipe.fit(train)
    scored = model.transform(feats)
    return scored.select("user_id", vector_to_array("probability")[1].alias("fraud_score"),
                         "is_fraud", "split")
