"""Fraud-graph jobs over app users and their device, card and transfer links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import fraud, risk
from tally.sources.tables import Tables


def shared_devices(spark: SparkSession, tables_dir: str,
                   as_of: str = "2026-09-30 23:59:59") -> DataFrame:
    """Devices used by more than three distinct users since the start of the week."""
    links = Tables(spark, tables_dir).user_links
    return fraud.shared_entities(links, fraud.LOGGED_IN_FROM, as_of, name="device_id")


SHARED_DEVICES_SQL = """
SELECT entity_id AS device_id, COUNT(DISTINCT user_id) AS user_count, list_sort(list(user_id)) AS users
FROM user_links WHERE rel = 'LOGGED_IN_FROM'
  AND ts >= date_trunc('week', TIMESTAMPTZ '2026-09-30 23:59:59+00') AND ts <= TIMESTAMPTZ '2026-09-30 23:59:59+00'
GROUP BY entity_id HAVING COUNT(DISTINCT user_id) > 3
"""


def shared_cards(spark: SparkSession, tables_dir: str,
                 as_of: str = "2026-09-30 23:59:59") -> DataFrame:
    """Cards used by more than three distinct users since the start of the week."""
    links = Tables(spark, tables_dir).user_links
    return fraud.shared_entities(links, fraud.USED_CARD, as_of, name="card_id")


SHARED_CARDS_SQL = SHARED_DEVICES_SQL.replace("LOGGED_IN_FROM", "USED_CARD").replace(
    "device_id", "card_id")


def weekly_shared_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every week of login history, devices used by more than three users."""
    return fraud.weekly_shared_devices(Tables(spark, tables_dir).user_links)


WEEKLY_SHARED_DEVICES_SQL = """
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, entity_id AS device_id,
       COUNT(DISTINCT user_id) AS user_count, COUNT(*) AS login_count
FROM user_links WHERE rel = 'LOGGED_IN_FROM' GROUP BY 1, 2 HAVING COUNT(DISTINCT user_id) > 3
"""


def fraud_neighbours(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """Non-fraud users two or four hops from a fraud user through devices or cards."""
    t = Tables(spark, tables_dir)
    return fraud.fraud_neighbours(t.app_users, t.user_links, limit)


FRAUD_NEIGHBOURS_SQL = """
WITH e AS (SELECT DISTINCT user_id, entity_id FROM user_links WHERE rel IN ('LOGGED_IN_FROM', 'USED_CARD')),
f AS (SELECT user_id FROM app_users WHERE is_fraud),
s AS (SELECT user_id, email FROM app_users WHERE NOT is_fraud),
two AS (SELECT DISTINCT s.user_id AS suspect_user_id, s.email, es.entity_id AS shared_id, 2 AS hops
        FROM e ef JOIN f ON f.user_id = ef.user_id JOIN e es ON es.entity_id = ef.entity_id
        JOIN s ON s.user_id = es.user_id),
four AS (SELECT DISTINCT s.user_id AS suspect_user_id, s.email, CAST(x1.user_id AS VARCHAR) AS shared_id, 4 AS hops
         FROM e ef JOIN f ON f.user_id = ef.user_id
         JOIN e x1 ON x1.entity_id = ef.entity_id AND x1.user_id <> ef.user_id
         JOIN e x2 ON x2.user_id = x1.user_id AND x2.entity_id <> x1.entity_id
         JOIN e es ON es.entity_id = x2.entity_id AND es.user_id <> x1.user_id
         JOIN s ON s.user_id = es.user_id)
SELECT * FROM (SELECT * FROM two UNION SELECT * FROM four)
ORDER BY suspect_user_id, hops, shared_id LIMIT 50
"""


def fraud_ring_components(spark: SparkSession, tables_dir: str,
                          max_entity_users: int = 50) -> DataFrame:
    """Rings of users connected by shared devices and cards, with fraud counts."""
    t = Tables(spark, tables_dir)
    return fraud.fraud_ring_components(t.app_users, t.user_links, max_entity_users)


def fraud_user_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud risk of every user from graph features and a model trained on known labels."""
    from tally.operators.scoring import score_users
    t = Tables(spark, tables_dir)
    return score_users(t.app_users, t.user_links)


def fraud_risk_propagation(spark: SparkSession, tables_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Risk of every user by closeness to known fraud users over devices, cards and transfers."""
    t = Tables(spark, tables_dir)
    return risk.fraud_risk(t.app_users, t.user_links, tolerance=float(tolerance))


def fraud_money_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whom a fraud user's money may have reached, how soon and in how few transfers."""
    t = Tables(spark, tables_dir)
    return risk.money_trails(t.app_users, t.user_links)


#: Arrivals by (sender, receiver, time, transfers so far); a trail's time only grows, so it ends.
FRAUD_MONEY_TRAIL_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT l.user_id AS sender, u.user_id AS receiver, l.ts FROM user_links l
  JOIN app_users u ON CAST(u.user_id AS VARCHAR) = l.entity_id
  WHERE l.rel = 'TRANSFERRED_TO' AND u.user_id <> l.user_id),
trail AS (
  SELECT DISTINCT t.sender AS origin, t.receiver, t.ts, 1 AS steps FROM t JOIN app_users f ON f.user_id = t.sender AND f.is_fraud
  UNION
  SELECT trail.origin, t.receiver, t.ts, trail.steps + 1 FROM trail JOIN t ON t.sender = trail.receiver AND t.ts > trail.ts)
SELECT origin AS fraud_user_id, receiver AS reached_user_id, MIN(ts) AS first_at, MIN(steps) AS steps FROM trail GROUP BY 1, 2
"""
