"""Risk spread from known fraud users over shared devices, cards and transfers.

Every node's risk is part its own seed and part what its neighbours hand on, each
sharing its risk equally among its links: a linear system as large as the graph.
It is solved by Chebyshev iteration. The links are symmetric, so the system's
eigenvalues lie within the damping and the error shrinks by a known factor a
round; the number of rounds follows from the wanted accuracy, not from a trial.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.fraud import LOGGED_IN_FROM, TRANSFERRED_TO, USED_CARD
from tally.operators.joins import spread_join
from tally.session import checkpoint_root


def user_node(user_id) -> F.Column:
    return F.concat(F.lit("user:"), F.col(user_id).cast("string"))


def known_transfers(users: DataFrame, links: DataFrame) -> DataFrame:
    """Transfers between users as (user_id, receiver_id, ts); to unknown users and oneself left out."""
    known = users.select(F.col("user_id").alias("receiver_id"), F.col("user_id").cast("string").alias("entity_id")).distinct()
    sent = links.where((F.col("rel") == TRANSFERRED_TO) & (F.col("user_id").cast("string") != F.col("entity_id")))
    return sent.select("user_id", "entity_id", "ts").distinct().join(known, "entity_id").select("user_id", "receiver_id", "ts")


def risk_edges(users: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct links (src, dst), each in both directions, of users with devices, cards and each other."""
    uses = links.where(F.col("rel").isin(LOGGED_IN_FROM, USED_CARD)).select(
        user_node("user_id").alias("src"), F.concat_ws(":", "rel", "entity_id").alias("dst"))
    sent = known_transfers(users, links).select(user_node("user_id").alias("src"), user_node("receiver_id").alias("dst"))
    one_way = uses.unionAll(sent)
    return one_way.unionAll(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def rounds_needed(damping: float, seeds: int, most_links: int, tolerance: float) -> int:
    """Rounds after which no node's risk is off by more than ``tolerance``."""
    shrink = (1 - math.sqrt(1 - damping ** 2)) / damping
    return max(1, math.ceil(math.log(2 * math.sqrt(max(1, seeds * most_links)) / tolerance) / -math.log(shrink)))


def spread_risk(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-9,
                hub_links: int = 100_000) -> DataFrame:
    """Risk of every node of a symmetric graph: (node, risk).

    ``edges`` holds distinct (src, dst) in both directions, ``seeds`` distinct
    nodes. risk(v) = (1 - damping) * seed(v) + damping * sum of risk(w) / links(w)
    over v's neighbours w. Risks add up to the number of linked seeds.

    A round is one join with the links and one sum per node, combined before the
    shuffle. Nodes of more than ``hub_links`` links are joined in parts, so a
    device that everybody uses is spread over tasks and counts like any other.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst").checkpoint()
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("links"))
    own = F.when(F.col("seed"), F.lit(1 - damping)).otherwise(F.lit(0.0))
    seeded = seeds.select(F.col("node").alias("src"), F.lit(True).alias("seed"))
    state = degrees.join(seeded, "src", "left").select(
        F.col("src").alias("node"), "links", own.alias("own"), own.alias("risk"), F.lit(0.0).alias("before")).checkpoint()
    size = state.agg(F.count_if(F.col("own") > 0).alias("seeds"), F.max("links").alias("most")).first()
    if not size["seeds"]:
        return state.select("node", F.lit(0.0).alias("risk"))

    parts = F.floor(F.col("links") / hub_links).cast("int")
    hubs = degrees.where(F.col("links") >= hub_links).select("src", parts.alias("last_part"))
    part = F.pmod(F.xxhash64("dst"), F.coalesce("last_part", F.lit(0)) + 1).cast("int")
    dealt = (spread_join(edges, hubs, ["src"], "dst", "left").select("src", part.alias("part"), "dst")
             .repartition("src", "part").persist())
    weight = 1.0
    rounds = rounds_needed(damping, size["seeds"], size["most"], tolerance)
    for k in range(1, rounds + 1):
        weight = 2 / (2 - damping ** 2) if k == 1 else 1 / (1 - damping ** 2 * weight / 4)
        shares = state.where("risk != 0").select(F.col("node").alias("src"), (F.col("risk") / F.col("links")).alias("share"),
                                                 F.explode(F.sequence(F.lit(0), parts)).alias("part"))
        handed = dealt.join(shares, ["src", "part"]).select(F.col("dst").alias("node"), "share")
        kept = state.withColumn("share", F.lit(0.0))
        summed = kept.unionByName(handed, allowMissingColumns=True).groupBy("node").agg(
            F.sum("share").alias("share"), *(F.max(c).alias(c) for c in ("links", "own", "risk", "before")))
        risk = weight * (damping * F.col("share") + F.col("own") - F.col("before")) + F.col("before")
        # Written every round: the next one reads it twice.
        state = summed.select("node", "links", "own", risk.alias("risk"), F.col("risk").alias("before")).checkpoint()
    dealt.unpersist()
    return state.select("node", "risk")


def fraud_risk(users: DataFrame, links: DataFrame, **settings) -> DataFrame:
    """Closeness to known fraud of every user: (user_id, risk), 0 for users without links."""
    seeds = users.where("is_fraud").select(user_node("user_id").alias("node")).distinct()
    risks = spread_risk(risk_edges(users, links), seeds, **settings)
    every = users.select("user_id", user_node("user_id").alias("node")).distinct()
    return every.join(risks, "node", "left").select("user_id", F.coalesce("risk", F.lit(0.0)).alias("risk"))


def money_trails(users: DataFrame, links: DataFrame) -> DataFrame:
    """Who may hold a fraud user's money: (fraud_user_id, reached_user_id, first_at, steps).

    A trail starts with any transfer of a fraud user; every further one is sent
    by the last receiver at a strictly later time. ``first_at`` is the earliest
    arrival over all trails and ``steps`` the fewest transfers of any.

    Trails grow by one transfer a round. Only arrivals earlier than all before
    are followed: a later one with more steps reaches nobody sooner or in fewer
    steps. So the frontier holds at most one row per pair, and the search ends.
    """
    checkpoint_root(links.sparkSession)
    transfers = known_transfers(users, links).checkpoint()
    start = users.where("is_fraud").select("user_id").distinct()
    front = start.select(F.col("user_id").alias("origin"), "user_id", F.lit(None).cast("timestamp").alias("at"))
    reached = front.limit(0).select("origin", "user_id", F.col("at").alias("first_at"), F.lit(0).alias("steps"), F.lit(True).alias("moved"))
    step = 0
    while True:
        step += 1
        onward = spread_join(transfers, front, ["user_id"], "receiver_id", parts=8).where("at IS NULL OR ts > at")
        arrived = onward.groupBy("origin", F.col("receiver_id").alias("user_id")).agg(F.min("ts").alias("at"))
        sooner = F.col("at").isNotNull() & (F.col("first_at").isNull() | (F.col("at") < F.col("first_at")))
        reached = reached.drop("moved").join(arrived, ["origin", "user_id"], "full").select(
            "origin", "user_id", F.least("first_at", "at").alias("first_at"), F.coalesce("steps", F.lit(step)).alias("steps"),
            sooner.alias("moved")).checkpoint()
        # Money that came back follows no path that it could not have taken at first.
        front = reached.where("moved AND origin != user_id").select("origin", "user_id", F.col("first_at").alias("at"))
        if front.isEmpty():
            return reached.select(F.col("origin").alias("fraud_user_id"), F.col("user_id").alias("reached_user_id"), "first_at", "steps")
