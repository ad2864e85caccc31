"""Risk and money trails in the fraud graph, balances at many moments, traced deposits and feed drift."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.operators import moments, risk
from tally.plans import graph
from tally.schemas import APP_USERS, LEDGER_LINES, USER_LINKS
from tests.conftest import duck
T0 = dt.datetime(2026, 8, 1)


def dense_risk(users, links, damping=0.85):
    """The same system solved directly."""
    known, edges = {str(u[0]): u[0] for u in users}, set()
    for user, rel, entity, _ in links:
        if rel != "TRANSFERRED_TO":
            edges.add((("user", user), (rel, entity)))
        elif entity in known and entity != str(user):
            edges.add((("user", user), ("user", known[entity])))
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    nodes = sorted(near, key=str)
    at = {n: i for i, n in enumerate(nodes)}
    spread, own = np.eye(len(nodes)), np.zeros(len(nodes))
    for a, others in near.items():
        for b in others:
            spread[at[b], at[a]] -= damping / len(others)
    for u in users:
        if u[2] and ("user", u[0]) in at:
            own[at["user", u[0]]] = 1 - damping
    found = np.linalg.solve(spread, own) if nodes else own
    return {u[0]: found[at["user", u[0]]] if ("user", u[0]) in at else 0.0 for u in users}, found.sum()


@pytest.mark.parametrize("hub_links", [100_000, 3])
def test_risk_equals_a_dense_solution(spark, hub_links):
    rng = np.random.default_rng(8)
    users = [(i, None, [True, False, None][min(2, int(rng.integers(0, 12)) // 2)]) for i in range(60)]
    rels = ["LOGGED_IN_FROM", "USED_CARD", "TRANSFERRED_TO"]
    # One device is everybody's; users 50 and up only have each other; 70 is no known user.
    links = [(i, "LOGGED_IN_FROM", "dev-hub", T0) for i in range(40)]
    links += [(int(a), rels[k], str(b) if k == 2 else f"x{b}", T0) for a, k, b in zip(
        rng.integers(0, 50, 90), rng.integers(0, 3, 90), rng.integers(0, 50, 90), strict=True)]
    links += [(52, "TRANSFERRED_TO", "53", T0), (53, "TRANSFERRED_TO", "52", T0), (70, "TRANSFERRED_TO", "1", T0),
              (1, "TRANSFERRED_TO", "70", T0), (2, "TRANSFERRED_TO", "2", T0), (3, "TRANSFERRED_TO", "03", T0)] + links[:9]
    users = [(i, e, False if i >= 50 else f) for i, e, f in users]
    want, total = dense_risk(users, links)
    got = {r.user_id: r.risk for r in risk.fraud_risk(spark.createDataFrame(users, APP_USERS), spark.createDataFrame(links, USER_LINKS),
                                                      hub_links=hub_links, tolerance=1e-5).collect()}
    assert got.keys() == want.keys() and max(abs(got[i] - want[i]) for i in want) < 1e-5
    assert got[52] == got[53] == got[59] == 0
    assert abs(total - sum(bool(f) and want[i] > 0 for i, _, f in users)) < 2e-9


def test_risk_job_and_graphs_without_seeds(spark, sf_dir):
    t = duck(sf_dir)
    users, links = (t.execute(f"SELECT * FROM {name}").fetchall() for name in ("app_users", "user_links"))
    want, _ = dense_risk(users, links)
    got = {r.user_id: r.risk for r in graph.fraud_risk_propagation(spark, sf_dir).collect()}
    assert got.keys() == want.keys() and max(abs(got[i] - want[i]) for i in want) < 2e-9
    none = spark.createDataFrame([(1, None, None)], APP_USERS)
    assert [tuple(r) for r in risk.fraud_risk(none, spark.createDataFrame([], USER_LINKS)).collect()] == [(1, 0.0)]
    assert [tuple(r) for r in risk.fraud_risk(none, spark.createDataFrame([(1, "USED_CARD", "c", T0)], USER_LINKS)).collect()] == [(1, 0.0)]


def test_trails_return_to_the_sender_and_need_later_transfers(spark):
    def at(hours):
        return T0 + dt.timedelta(hours=hours)
    users = spark.createDataFrame([(i, None, i == 1) for i in range(1, 8)], APP_USERS)
    sent = [(1, 2, 1), (2, 3, 2), (3, 1, 3),  # a loop
            (3, 4, 2),                        # as early as the money came: too early
            (2, 5, 5), (5, 6, 6), (2, 6, 9),  # soonest by two transfers more than needed
            (6, 7, 6)]                        # at the very moment it arrived
    links = spark.createDataFrame([(a, "TRANSFERRED_TO", str(b), at(h)) for a, b, h in sent], USER_LINKS)
    got = {r.reached_user_id: (r.first_at, r.steps) for r in risk.money_trails(users, links).collect()}
    assert got == {2: (at(1), 1), 3: (at(2), 2), 1: (at(3), 3), 5: (at(5), 2), 6: (at(6), 2)}


def money(rows):
    return [(f"l{i:03d}", "t", a, Decimal(x), "VND", T0 + dt.timedelta(minutes=int(m))) for i, (a, x, m) in enumerate(rows)]


def test_balances_at_moments_equal_plain_sums(spark):
    rng = np.random.default_rng(5)
    rows = money([("busy" if rng.random() < 0.7 else "quiet", int(rng.integers(-90, 90)), rng.integers(0, 500)) for _ in range(600)])
    asked = [(a, T0 + dt.timedelta(minutes=int(m))) for a in ("busy", "quiet", "unknown") for m in rng.integers(-20, 520, 40)]
    got = moments.balances_at(spark.createDataFrame(rows, LEDGER_LINES).repartition(4),
                              spark.createDataFrame(asked + asked[:9], "account_id string, at timestamp")).collect()
    assert len(got) == len(set(asked))
    for r in got:
        assert r.balance == sum(x[3] for x in rows if x[2] == r.account_id and x[5] <= r["at"])


def test_a_busy_accounts_lines_lie_in_many_ranges(spark):
    rows = spark.createDataFrame(money([("busy", 1, i) for i in range(4000)]), LEDGER_LINES).repartition(4)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in moments.in_ranges(rows, "account_id", "created_at").groupBy("_range").count().collect()]
        assert len(sizes) >= 6 and max(sizes) < 1500
        traced = moments.spent_deposits(rows.unionAll(spark.createDataFrame(money([("busy", -3, i) for i in range(1400)]), LEDGER_LINES)))
        assert traced.count() == 4067 and traced.where("credit_id IS NULL").count() == 67
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_more_rows_make_more_ranges_and_tasks(spark):
    rows = spark.createDataFrame(money([(f"a{i % 50}", 1, i) for i in range(4000)]), LEDGER_LINES).repartition(4)
    ranged = moments.in_ranges(rows, "account_id", "created_at", rows_per_range=200)
    sizes = [r["count"] for r in ranged.groupBy("_range").count().collect()]
    assert sum(sizes) == 4000 and len(sizes) >= 15 and max(sizes) < 500
    summed = moments.carried(ranged, "account_id", {"_n": F.count("*")}, {"earlier": F.sum("_n")})
    tasks = [r["count"] for r in summed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 4000 and max(tasks) < 1000
