"""Service-level jobs over the statement log, the change feed and metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import slo
from tally.plans.ledger import SETTLEMENT_LAG_SQL, settlement_lag
from tally.sources.tables import Tables


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50/p95/p99 statement durations per instance, minute and operation."""
    return slo.latency_percentiles(Tables(spark, tables_dir).query_log)


LATENCY_PERCENTILES_SQL = """
SELECT instance, date_trunc('minute', ts) AS window_start, op, COUNT(*) AS n,
       quantile_cont(duration_ms, 0.5) AS p50, quantile_cont(duration_ms, 0.95) AS p95,
       quantile_cont(duration_ms, 0.99) AS p99,
       CASE op WHEN 'WRITE' THEN quantile_cont(duration_ms, 0.99) > 50
               WHEN 'READ' THEN quantile_cont(duration_ms, 0.99) > 10 ELSE false END AS breach
FROM query_log WHERE duration_ms IS NOT NULL GROUP BY 1, 2, 3
"""


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-minute percentiles with a rank error of at most 1/10000."""
    return slo.latency_percentiles(Tables(spark, tables_dir).query_log, approx=True)


def commit_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance and minute: tps, commit rate and sustained drops."""
    return slo.commit_throughput(Tables(spark, tables_dir).query_log)


COMMIT_THROUGHPUT_SQL = """
WITH c AS (SELECT instance, date_trunc('minute', ts) AS m, COUNT(*) FILTER (WHERE committed) AS commits,
                  COUNT(*) FILTER (WHERE NOT committed) AS rollbacks FROM query_log GROUP BY 1, 2),
b AS (SELECT instance, MIN(m) AS lo, MAX(m) AS hi FROM c GROUP BY 1),
g AS (SELECT instance, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS window_start FROM b),
f AS (SELECT g.instance, g.window_start, COALESCE(c.commits, 0) AS commits, COALESCE(c.rollbacks, 0) AS rollbacks,
             (COALESCE(c.commits, 0) + COALESCE(c.rollbacks, 0)) / 60.0 AS tps,
             CASE WHEN COALESCE(c.commits, 0) + COALESCE(c.rollbacks, 0) > 0
                  THEN COALESCE(c.commits, 0) / (COALESCE(c.commits, 0) + COALESCE(c.rollbacks, 0)) END AS commit_rate
      FROM g LEFT JOIN c ON c.instance = g.instance AND c.m = g.window_start),
w AS (SELECT *, commit_rate > 0.999 AS rate_ok,
             CASE WHEN COUNT(*) OVER (PARTITION BY instance ORDER BY window_start ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) = 10
                  THEN AVG(tps) OVER (PARTITION BY instance ORDER BY window_start ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS baseline
      FROM f),
d AS (SELECT *, COALESCE(tps < 0.5 * baseline, false) AS "drop" FROM w)
SELECT instance, window_start, commits, rollbacks, tps, commit_rate, rate_ok, baseline, "drop",
       "drop" AND COALESCE(LAG("drop", 1) OVER (PARTITION BY instance ORDER BY window_start), false)
              AND COALESCE(LAG("drop", 2) OVER (PARTITION BY instance ORDER BY window_start), false) AS alert
FROM d
"""


def replication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit minute: p99 and maximum commit-to-apply lag of change records."""
    return slo.replication_lag(Tables(spark, tables_dir).cdc_records)


REPLICATION_LAG_SQL = """
SELECT date_trunc('minute', commit_ts) AS window_start, COUNT(*) AS n,
       quantile_cont((epoch_us(apply_ts) - epoch_us(commit_ts)) / 1000.0, 0.99) AS p99_ms,
       MAX((epoch_us(apply_ts) - epoch_us(commit_ts)) / 1000.0) AS max_ms,
       quantile_cont((epoch_us(apply_ts) - epoch_us(commit_ts)) / 1000.0, 0.99) > 50 AS breach
FROM cdc_records GROUP BY 1
"""


def approx_replication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-minute p99 replication lag (rank error at most 1/10000)."""
    return slo.replication_lag(Tables(spark, tables_dir).cdc_records, approx=True)


def sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs in which a metric stays above an alert threshold for the rule's duration."""
    t = Tables(spark, tables_dir)
    return slo.sustained_alerts(t.metric_samples, t.alert_rules)


SUSTAINED_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT ts, instance, metric, value FROM metric_samples WHERE value IS NOT NULL),
j AS (SELECT s.*, r.severity, r.threshold, r.for_seconds, s.value > r.threshold AS above
      FROM s JOIN alert_rules r ON r.metric = s.metric),
st AS (SELECT *, CASE WHEN above AND NOT COALESCE(LAG(above) OVER w, false) THEN 1 ELSE 0 END AS start
       FROM j WINDOW w AS (PARTITION BY instance, metric, severity, threshold, for_seconds ORDER BY ts, value)),
k AS (SELECT *, SUM(start) OVER (PARTITION BY instance, metric, severity, threshold, for_seconds
                                 ORDER BY ts, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM st),
r AS (SELECT instance, metric, severity, for_seconds, MIN(ts) AS started_at, MAX(ts) AS ended_at,
             MAX(value) AS peak, COUNT(*) AS samples
      FROM k WHERE above GROUP BY instance, metric, severity, threshold, for_seconds, run)
SELECT instance, metric, severity, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, peak, samples
FROM r WHERE (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 >= for_seconds
"""


def capacity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When disk, connections and transaction ids of each instance run out, to act before an outage."""
    return slo.capacity_forecast(Tables(spark, tables_dir).metric_samples)


CAPACITY_FORECAST_SQL = """
WITH s AS (SELECT DISTINCT ts, instance, metric, value FROM metric_samples
           WHERE metric IN ('disk_pct', 'connections_pct', 'txid_age') AND isfinite(value)),
h AS (SELECT *, (epoch_us(ts) - epoch_us(MAX(ts) OVER (PARTITION BY instance, metric))) / 3.6e9 AS h FROM s),
f AS (SELECT instance, metric, regr_slope(value, h) AS slope, regr_intercept(value, h) AS fitted,
             CASE metric WHEN 'disk_pct' THEN 75.0 WHEN 'connections_pct' THEN 90.0 ELSE 1200000000.0 END::DOUBLE AS lim
      FROM h GROUP BY 1, 2 HAVING COUNT(DISTINCT ts) > 1)
SELECT instance, metric, lim, slope, fitted,
       CASE WHEN fitted >= lim THEN 0.0::DOUBLE WHEN slope > 0 THEN (lim - fitted) / slope END FROM f
"""


def slo_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All service-level targets, each with its value over the whole period and whether it was met."""
    t = Tables(spark, tables_dir)
    return slo.slo_scorecard(t.query_log, t.cdc_records, t.metric_samples, settlement_lag(spark, tables_dir))


SLO_SCORECARD_SQL = f"""
WITH q AS (SELECT * FROM query_log WHERE NOT isnan(duration_ms)),
g AS (SELECT metric, MAX(value) AS v FROM metric_samples WHERE NOT isnan(value) GROUP BY 1),
l AS (SELECT * FROM ({SETTLEMENT_LAG_SQL}))
SELECT 'WRITE_P99_MS', m, 50.0::DOUBLE, m < 50 FROM (SELECT quantile_cont(duration_ms, 0.99) m FROM q WHERE op = 'WRITE')
UNION ALL SELECT 'READ_P99_MS', m, 10, m < 10 FROM (SELECT quantile_cont(duration_ms, 0.99) m FROM q WHERE op = 'READ')
UNION ALL SELECT 'COMMIT_RATE', m, 0.999, m > 0.999 FROM (SELECT AVG(committed::INT) m FROM query_log)
UNION ALL SELECT 'REPLICATION_P99_MS', m, 50, m < 50
  FROM (SELECT quantile_cont((epoch_us(apply_ts) - epoch_us(commit_ts)) / 1000.0, 0.99) m FROM cdc_records)
UNION ALL SELECT 'INTERNAL_SETTLED', m, 0.99, m >= 0.99 FROM (SELECT MAX(within_target) m FROM l WHERE class = 'internal')
UNION ALL SELECT 'EXTERNAL_SETTLED', m, 0.99, m >= 0.99 FROM (SELECT MAX(within_target) m FROM l WHERE class = 'external')
UNION ALL SELECT 'LOCK_WAITS', m, 0, m = 0 FROM (SELECT MAX(v) m FROM g WHERE metric = 'lock_waiting_queries')
UNION ALL SELECT 'DISK_PCT', m, 75, m < 75 FROM (SELECT MAX(v) m FROM g WHERE metric = 'disk_pct')
UNION ALL SELECT 'CONNECTIONS_PCT', m, 80, m < 80 FROM (SELECT MAX(v) m FROM g WHERE metric = 'connections_pct')
UNION ALL SELECT 'TXID_AGE', m, 1000000000, m < 1000000000 FROM (SELECT MAX(v) m FROM g WHERE metric = 'txid_age')
"""


def incident_timeline(spark: SparkSession, tables_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Incidents per instance: when each began and ended, what moved first and how many statements suffered."""
    t = Tables(spark, tables_dir)
    return slo.incidents(slo.sustained_alerts(t.metric_samples, t.alert_rules), t.query_log, int(gap_seconds))


INCIDENT_TIMELINE_SQL = "WITH alerts AS (" + SUSTAINED_ALERTS_SQL + """),
o AS (SELECT *, MAX(ended_at) OVER (PARTITION BY instance ORDER BY started_at, ended_at
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM alerts),
n AS (SELECT *, SUM(CASE WHEN reached IS NULL OR started_at - reached > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY instance ORDER BY started_at, ended_at ROWS UNBOUNDED PRECEDING) AS k FROM o),
m AS (SELECT instance, k, metric, MIN(started_at) AS first_at FROM n GROUP BY 1, 2, 3),
i AS (SELECT instance, k, MIN(started_at) AS started_at, MAX(ended_at) AS ended_at,
             CASE WHEN bool_or(severity = 'critical') THEN 'critical' ELSE 'warning' END AS severity FROM n GROUP BY 1, 2)
SELECT i.instance, i.started_at, i.ended_at, i.severity,
       (SELECT list(metric ORDER BY first_at, metric) FROM m WHERE m.instance = i.instance AND m.k = i.k) AS metrics,
       COUNT(q.ts) AS statements, COUNT(q.ts) FILTER (WHERE NOT q.committed) AS rollbacks,
       COUNT(q.ts) FILTER (WHERE NOT isnan(q.duration_ms) AND q.duration_ms > CASE q.op WHEN 'WRITE' THEN 50 WHEN 'READ' THEN 10 END) AS slow
FROM i LEFT JOIN query_log q ON q.instance = i.instance AND q.ts BETWEEN i.started_at AND i.ended_at
GROUP BY i.instance, i.k, i.started_at, i.ended_at, i.severity
"""
