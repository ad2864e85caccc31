"""Fraud-graph and service-level jobs against their reference SQL."""

import os

import pytest

from tally.plans import graph, service_levels as sl
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck

CASES = [
    ("shared_devices", graph.shared_devices, graph.SHARED_DEVICES_SQL),
    ("shared_cards", graph.shared_cards, graph.SHARED_CARDS_SQL),
    ("weekly_shared_devices", graph.weekly_shared_devices, graph.WEEKLY_SHARED_DEVICES_SQL),
    ("fraud_neighbours", graph.fraud_neighbours, graph.FRAUD_NEIGHBOURS_SQL),
    ("latency_percentiles", sl.latency_percentiles, sl.LATENCY_PERCENTILES_SQL),
    ("commit_throughput", sl.commit_throughput, sl.COMMIT_THROUGHPUT_SQL),
    ("replication_lag", sl.replication_lag, sl.REPLICATION_LAG_SQL),
    ("sustained_alerts", sl.sustained_alerts, sl.SUSTAINED_ALERTS_SQL),
    ("incident_timeline", sl.incident_timeline, sl.INCIDENT_TIMELINE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql), name)


@pytest.mark.parametrize("grain", ["minute", "hour", "day"])
def test_sustained_alerts_same_for_any_bucket_grain(spark, grain):
    import datetime as dt
    from tally.operators import slo
    from tally.schemas import ALERT_RULES, METRIC_SAMPLES
    # Made-up gauge samples: runs crossing minute and hour edges, an empty stretch and a dip.
    t0 = dt.datetime(2026, 9, 28, 0, 58, 0)
    vals = [150, 160, 170, 90, 200, 210, 220, 230, 240, 95, 300]
    rows = [(t0 + dt.timedelta(seconds=30 * i), "db-1", "write_latency_p99_ms", float(v))
            for i, v in enumerate(vals)]
    rows += [(t0 + dt.timedelta(hours=3), "db-1", "write_latency_p99_ms", 500.0),
             (t0 + dt.timedelta(hours=5), "db-1", "write_latency_p99_ms", 600.0)]
    samples = spark.createDataFrame(rows, METRIC_SAMPLES)
    rules = spark.createDataFrame([("write_latency_p99_ms", "warning", 100.0, 0)], ALERT_RULES)
    got = sorted((r.started_at, r.ended_at, r.samples, r.peak)
                 for r in slo.sustained_alerts(samples, rules, grain=grain).collect())
    want = sorted((r.started_at, r.ended_at, r.samples, r.peak)
                  for r in slo.sustained_alerts(samples, rules, grain="year").collect())
    assert got == want
    # Samples are consecutive in series order, so 300, 500 and 600 form one run across empty hours.
    assert [x[2] for x in want] == [3, 5, 3]
