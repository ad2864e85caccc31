"""Hand-built change records, layouts, graph paths and approximations."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tally.operators import cdc, fraud, slo
from tally.schemas import APP_USERS, CDC_RECORDS, LEDGER_LINES, USER_LINKS
from tests.conftest import data_root

T = dt.datetime(2026, 5, 1, 10, 0, 0)


def line_value(line_id, tx, amount="500000.0000", created="2026-05-01T10:00:00.123456Z", **extra):
    after = {"id": line_id, "transaction_id": tx, "account_id": "acc", "amount": amount,
             "currency": "VND", "created_at": created, **extra}
    return json.dumps({"schema": {}, "payload": {"before": None, "after": after, "op": "c"}})


def tx_value(tx, status, created="2026-05-01T10:00:00Z"):
    return json.dumps({"payload": {"after": {"id": tx, "status": status, "created_at": created,
                                             "updated_at": "1999-01-01T00:00:00Z"}}})


def records(spark, rows):
    return spark.createDataFrame(
        [(o, t, T, T + dt.timedelta(milliseconds=5), v) for o, t, v in rows], CDC_RECORDS)


def test_unreadable_records_go_to_rejects_with_first_reason(spark):
    # Deliberately broken change records, made up for this test.
    rows = [(1, "operation.ledger_lines", None),
            (2, "operation.ledger_lines", json.dumps({"payload": {"after": None, "op": "d"}})),
            (3, "operation.ledger_lines", '{"payload": {"after": {"id": "x"'),
            (4, "operation.ledger_lines", json.dumps({"after": {"id": "x"}})),
            (5, "operation.ledger_lines_2026", line_value("l5", "t", amount="abc")),
            (6, "operation.ledger_lines_2026", line_value("l6", "t", amount="1000000000000000")),
            (7, "operation.ledger_lines", line_value("l7", "t", created="2026-02-30T10:00:00Z")),
            (8, "operation.ledger_lines", line_value("l8", None)),
            (9, "operation.ledger_lines", line_value("l9", "t", amount="1.00005",
                                                     created="2026-05-01 17:00:00.5+07")),
            (10, "operation.accounts", line_value("l10", "t")),
            (11, "operation.transactions", json.dumps({"payload": {"after": {"id": "t"}}}))]
    c = cdc.classify_records(records(spark, rows))
    got = {r.log_offset: r.reason for r in c.collect()}
    assert got == {1: "NULL_VALUE", 2: "NO_AFTER", 3: "BAD_JSON", 4: "NO_PAYLOAD", 5: "BAD_AMOUNT",
                   6: "BAD_AMOUNT", 7: "BAD_TIMESTAMP", 8: "MISSING_FIELD", 9: None,
                   11: "MISSING_FIELD"}
    ok = cdc.valid_lines(c).collect()[0]
    assert ok.amount == Decimal("1.0001")
    assert ok.created_at == dt.datetime(2026, 5, 1, 10, 0, 0, 500000)


def test_type_transactions_overwrites_carried_updated_at(spark):
    rows = [(1, "operation.transactions", tx_value("t1", "SETTLED"))]
    got = cdc.type_transactions(records(spark, rows), "2026-10-02 00:00:00").collect()[0]
    assert got.updated_at == dt.datetime(2026, 10, 2)


def test_snapshot_round_trips_through_decode(spark):
    d = os.path.join(data_root(), "odd")
    lines = spark.read.schema(LEDGER_LINES).parquet(os.path.join(d, "ledger_lines.parquet"))
    empty = spark.createDataFrame([], "id string, status string, created_at timestamp")
    snap = cdc.snapshot_records(lines, empty)
    recs = snap.select(F.monotonically_increasing_id().alias("log_offset"), "source_table",
                       F.lit(T).alias("commit_ts"), F.lit(T).alias("apply_ts"), "value")
    back = cdc.valid_lines(cdc.classify_records(recs)).select(*lines.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))


def links(spark, rows):
    return spark.createDataFrame([(u, r, e, t) for u, r, e, t in rows], USER_LINKS)


def test_shared_devices_count_from_monday_and_need_four_users(spark):
    monday = dt.datetime(2026, 9, 28, 1)
    sunday = dt.datetime(2026, 9, 27, 23)
    rows = [(u, "LOGGED_IN_FROM", "dev-three", monday) for u in (1, 2, 3)]
    rows += [(u, "LOGGED_IN_FROM", "dev-four", monday) for u in (1, 2, 3, 4)]
    rows += [(4, "LOGGED_IN_FROM", "dev-three", sunday), (1, "LOGGED_IN_FROM", "dev-four", monday)]
    got = fraud.shared_entities(links(spark, rows), "LOGGED_IN_FROM", "2026-09-30 23:59:59",
                                name="device_id").collect()
    assert [(r.device_id, r.user_count, r.users) for r in got] == [("dev-four", 4, [1, 1, 2, 3, 4])]


def test_fraud_neighbours_two_and_four_hops(spark):
    # Made-up users: F is a known fraud user, X and Y are not.
    users = spark.createDataFrame([(1, "f@x.test", True), (2, "x@x.test", False),
                                   (3, "y@x.test", False)], APP_USERS)
    rows = [(1, "LOGGED_IN_FROM", "dev-1", T), (2, "LOGGED_IN_FROM", "dev-1", T),
            (2, "USED_CARD", "card-1", T), (3, "USED_CARD", "card-1", T)]
    got = fraud.fraud_neighbours(users, links(spark, rows)).collect()
    assert [(r.suspect_user_id, r.shared_id, r.hops) for r in got] == [(2, "dev-1", 2), (3, "2", 4)]


def test_ring_components_match_union_find(spark):
    d = os.path.join(data_root(), "sf0.01")
    users = spark.read.schema(APP_USERS).parquet(os.path.join(d, "app_users.parquet"))
    lk = spark.read.schema(USER_LINKS).parquet(os.path.join(d, "user_links.parquet"))
    got = {r.user_id: (r.ring_id, r.ring_size, r.fraud_count)
           for r in fraud.fraud_ring_components(users, lk, 50).collect()}
    edges = {(r.user_id, r.entity_id) for r in lk.collect() if r.rel in ("LOGGED_IN_FROM", "USED_CARD")}
    per_entity = {}
    for u, e in edges:
        per_entity.setdefault(e, set()).add(u)
    parent = {u: u for u, _ in edges}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in per_entity.values():
        if len(members) <= 50:
            m = sorted(members)
            for other in m[1:]:
                a, b = find(m[0]), find(other)
                parent[max(a, b)] = min(a, b)
    rings = {}
    for u in parent:
        rings.setdefault(find(u), []).append(u)
    fraud_ids = {r.user_id for r in users.collect() if r.is_fraud}
    want = {}
    for members in rings.values():
        ring = min(members)
        for u in members:
            want[u] = (ring, len(members), sum(1 for m in members if m in fraud_ids))
    assert got == want


@pytest.mark.parametrize("p_index,p", [(0, 0.5), (1, 0.95), (2, 0.99)])
def test_approx_percentiles_within_rank_error(spark, p_index, p):
    d = os.path.join(data_root(), "sf0.01")
    ql = spark.read.parquet(os.path.join(d, "query_log.parquet"))
    exact = slo.latency_percentiles(ql).select("instance", "window_start", "op", "n")
    approx = slo.latency_percentiles(ql, approx=True)
    values = (ql.where("duration_ms IS NOT NULL")
              .groupBy("instance", F.date_trunc("minute", "ts").alias("window_start"), "op")
              .agg(F.sort_array(F.collect_list("duration_ms")).alias("v")))
    col = ["p50", "p95", "p99"][p_index]
    rows = approx.join(values, ["instance", "window_start", "op"]).join(
        exact, ["instance", "window_start", "op", "n"]).collect()

    def exact_at(v, q):
        q = min(max(q, 0.0), 1.0)
        pos = (len(v) - 1) * q
        lo = int(pos)
        hi = min(lo + 1, len(v) - 1)
        return v[lo] + (v[hi] - v[lo]) * (pos - lo)
    for r in rows:
        assert exact_at(r.v, p - 0.01) - 1e-9 <= r[col] <= exact_at(r.v, p + 0.01) + 1e-9


def _exact_at(v, q):
    q = min(max(q, 0.0), 1.0)
    pos = (len(v) - 1) * q
    lo = int(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_sketch_path_within_rank_error_on_large_groups(spark):
    # Synthetic statement durations, made up for this test: three minutes of 3,000 rows.
    ql = spark.range(9000).select(
        F.lit("db-1").alias("instance"), F.lit("WRITE").alias("op"), F.lit(True).alias("committed"),
        (F.lit(dt.datetime(2026, 9, 28)).cast("timestamp")
         + F.make_interval(mins=(F.col("id") % 3).cast("int"))).alias("ts"),
        (F.pmod(F.col("id") * 7919, F.lit(10007)) / 10.0).alias("duration_ms"))
    approx = slo.latency_percentiles(ql, approx=True).collect()
    vals = {}
    for r in ql.collect():
        vals.setdefault(r.ts, []).append(r.duration_ms)
    for r in approx:
        v = sorted(vals[r.window_start])
        for p, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _exact_at(v, p - 0.01) <= got <= _exact_at(v, p + 0.01)


def test_approx_replication_lag_within_rank_error(spark):
    d = os.path.join(data_root(), "sf0.01")
    recs = spark.read.schema(CDC_RECORDS).parquet(os.path.join(d, "cdc_records.parquet"))
    got = {r.window_start: r for r in slo.replication_lag(recs, approx=True).collect()}
    lags = {}
    for r in recs.select(F.date_trunc("minute", "commit_ts").alias("w"), slo.lag_ms().alias("l")).collect():
        lags.setdefault(r.w, []).append(r.l)
    for w, v in lags.items():
        v.sort()
        assert got[w].n == len(v) and abs(got[w].max_ms - v[-1]) < 1e-9
        assert _exact_at(v, 0.98) - 1e-9 <= got[w].p99_ms <= v[-1] + 1e-9
