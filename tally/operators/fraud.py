"""Fraud-graph queries over users linked to devices, cards and each other.

The graph is an edge table ``(user_id, rel, entity_id, ts)``. Devices and cards
can be shared by thousands of users (emulators, household cards), so nothing
here enumerates all pairs of users sharing an entity: per-entity counts and
bounded top-k selections stand in for pair joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_root

LOGGED_IN_FROM, USED_CARD, TRANSFERRED_TO = "LOGGED_IN_FROM", "USED_CARD", "TRANSFERRED_TO"


def week_start(ts) -> F.Column:
    """Monday 00:00 UTC of the week holding ``ts``."""
    return F.date_trunc("week", ts)


def shared_entities(links: DataFrame, rel: str, as_of, min_users: int = 4,
                    name: str = "entity_id") -> DataFrame:
    """Entities of one relation used by at least ``min_users`` distinct users this week.

    Uses count from the Monday of ``as_of``'s week up to ``as_of``. The user
    list keeps one element per use row, sorted. Uses are first reduced to
    (entity, user, count) so that the list is rebuilt from one row per user.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    uses = links.where((F.col("rel") == rel) & (F.col("ts") >= week_start(as_of_ts))
                       & (F.col("ts") <= as_of_ts))
    per_user = uses.groupBy("entity_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_user.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sort_array(F.collect_list(F.struct("user_id", "n"))).alias("_u"))
    users = F.flatten(F.transform("_u", lambda x: F.array_repeat(x["user_id"], x["n"].cast("int"))))
    return (grouped.where(F.col("user_count") >= min_users)
            .select(F.col("entity_id").alias(name), "user_count", users.alias("users")))


def weekly_shared_devices(links: DataFrame, min_users: int = 4) -> DataFrame:
    """Per week of history, devices used by at least ``min_users`` distinct users."""
    logins = links.where(F.col("rel") == LOGGED_IN_FROM).withColumn(
        "week_start", F.to_date(week_start(F.col("ts"))))
    per_user = logins.groupBy("week_start", "entity_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_user.groupBy("week_start", "entity_id")
            .agg(F.count(F.lit(1)).alias("user_count"), F.sum("n").alias("login_count"))
            .where(F.col("user_count") >= min_users)
            .select("week_start", F.col("entity_id").alias("device_id"), "user_count",
                    "login_count"))


def entity_edges(links: DataFrame) -> DataFrame:
    """Distinct undirected (user, entity) edges through devices and cards."""
    return (links.where(F.col("rel").isin(LOGGED_IN_FROM, USED_CARD))
            .select("user_id", "entity_id").distinct())


def fraud_neighbours(users: DataFrame, links: DataFrame, limit: int = 50) -> DataFrame:
    """Non-fraud users linked to a fraud user through a shared device or card.

    2 hops: fraud user - entity E - suspect (shared_id E). 4 hops: fraud user -
    E1 - user X - E2 - suspect with E1 != E2 and X neither end (shared_id X).
    Rows are distinct and the first ``limit`` in (suspect, hops, shared_id)
    order are returned.

    Plan: per entity, count the fraud users on it; per user X, count the
    entities linking X to a fraud user other than X; per entity E2, count the
    users X that qualify through some E1 != E2. A suspect matches when any of
    its entities has a fraud user or a qualifying X other than itself. Only the
    first ``limit`` matching suspects are expanded, and each of their entities
    contributes at most ``limit + 1`` candidate X (a window limit that Spark
    applies before the shuffle), so the work stays linear in the edges.
    """
    if limit is None or limit <= 0:
        raise ValueError("limit must be a positive number of rows")
    edges = entity_edges(links)
    flags = users.select("user_id", F.coalesce(F.col("is_fraud"), F.lit(False)).alias("fraud"),
                         (F.col("is_fraud") == F.lit(False)).alias("suspect"), "email")
    e = edges.join(flags, "user_id", "left").select(
        "user_id", "entity_id", F.coalesce("fraud", F.lit(False)).alias("fraud"),
        F.coalesce("suspect", F.lit(False)).alias("suspect"), "email")
    fcount = e.groupBy("entity_id").agg(F.count_if("fraud").alias("fcount"))
    e = e.join(fcount, "entity_id", "left")
    # E1 candidates of X: entities with a fraud user other than X.
    via = e.where(F.col("fcount") - F.col("fraud").cast("int") >= 1)
    q1 = via.groupBy("user_id").agg(F.count(F.lit(1)).alias("q1"),
                                    F.min("entity_id").alias("e1min"))
    e = e.join(q1, "user_id", "left")
    qualifies = (F.col("q1") >= 2) | ((F.col("q1") == 1) & (F.col("e1min") != F.col("entity_id")))
    # The annotated edge table feeds every later branch; write it once to the
    # checkpoint folder instead of recomputing it from the links per branch.
    checkpoint_root(e.sparkSession)
    e = e.withColumn("xq", F.coalesce(qualifies, F.lit(False))).checkpoint(eager=True)
    nq = e.groupBy("entity_id").agg(F.count_if("xq").alias("nq"))
    s_edges = e.where("suspect").join(nq, "entity_id", "left")
    s_match = s_edges.withColumn(
        "m2", F.col("fcount") >= 1).withColumn("m4", (F.col("nq") - F.col("xq").cast("int")) >= 1)
    first = (s_match.where(F.col("m2") | F.col("m4")).select("user_id").distinct()
             .orderBy("user_id").limit(limit))
    chosen = s_match.join(first, "user_id", "left_semi").select(
        F.col("user_id").alias("suspect_user_id"), "email", "entity_id", "m2", "m4")
    two = chosen.where("m2").select("suspect_user_id", "email",
                                    F.col("entity_id").alias("shared_id"), F.lit(2).alias("hops"))
    wx = Window.partitionBy("entity_id").orderBy(F.col("user_id").cast("string"))
    top_x = (e.where("xq").select("entity_id", "user_id")
             .withColumn("_r", F.row_number().over(wx)).where(F.col("_r") <= limit + 1))
    four = (chosen.where("m4").join(top_x, "entity_id", "inner")
            .where(F.col("user_id") != F.col("suspect_user_id"))
            .select("suspect_user_id", "email", F.col("user_id").cast("string").alias("shared_id"),
                    F.lit(4).alias("hops")))
    rows = two.unionByName(four).distinct()
    return rows.orderBy("suspect_user_id", "hops", "shared_id").limit(limit) \
        .select("suspect_user_id", "email", "shared_id", F.col("hops").cast("int").alias("hops"))


def connected_rings(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Connected components of a user-entity graph: (user_id, ring_id = smallest user).

    Min-label propagation (user -> entity -> user) with pointer jumping over
    the label table, so the number of rounds grows with the log of the ring
    diameter rather than the diameter itself. Lineage is cut every round.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    # Every round joins the edges twice; write them once instead of recomputing
    # them from the raw links per round.
    edges = edges.select("user_id", "entity_id").checkpoint(eager=True)
    labels = edges.select("user_id").distinct().withColumn("label", F.col("user_id")) \
        .checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        ent = (edges.join(labels, "user_id").groupBy("entity_id")
               .agg(F.min("label").alias("elabel")))
        via = (edges.join(ent, "entity_id").groupBy("user_id")
               .agg(F.min("elabel").alias("nlabel")))
        step = (labels.join(via, "user_id", "left")
                .select("user_id", F.least("label", F.coalesce("nlabel", "label")).alias("label"),
                        F.col("label").alias("old")))
        jump = step.alias("a").join(
            step.select(F.col("user_id").alias("lu"), F.col("label").alias("ll")).alias("b"),
            F.col("a.label") == F.col("b.lu"), "left")
        nxt = jump.select("user_id", F.least("label", F.coalesce("ll", "label")).alias("label"),
                          "old").checkpoint(eager=True)
        changed = nxt.where(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt.select("user_id", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "ring_id")
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"ring labelling did not converge within {max_rounds} rounds")


def fraud_ring_components(users: DataFrame, links: DataFrame,
                          max_entity_users: int = 50) -> DataFrame:
    """Rings of users connected through shared devices and cards.

    Entities linked to more than ``max_entity_users`` distinct users (emulators,
    public terminals) are left out; a user whose entities are all left out is a
    ring of one.
    """
    edges = entity_edges(links)
    sizes = edges.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
    kept = edges.join(sizes.where(F.col("n") <= max_entity_users), "entity_id", "left_semi")
    members = edges.select("user_id").distinct()
    rings = connected_rings(kept)
    rings = members.join(rings, "user_id", "left").select(
        "user_id", F.coalesce("ring_id", "user_id").alias("ring_id"))
    fraud = users.select("user_id", F.coalesce("is_fraud", F.lit(False)).alias("fraud"))
    tagged = rings.join(fraud, "user_id", "left")
    stats = tagged.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size"),
                                          F.count_if(F.col("fraud")).alias("fraud_count"))
    return rings.join(stats, "ring_id").select("user_id", "ring_id", "ring_size", "fraud_count")
