"""Balance, statement and audit jobs over the stored ledger tables."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.columns import yyyymm
from tally.operators import activity, audit, balances, moments, sinks
from tally.session import work_dir
from tally.sources.tables import Tables

SUM_TYPE = balances.SUM_TYPE


def account_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current balance of every account (all lines, any status); 0 without lines."""
    t = Tables(spark, tables_dir)
    return balances.account_balance(t.ledger_lines, t.accounts)


ACCOUNT_BALANCE_SQL = """
SELECT a.id AS account_id, CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(29,4)) AS balance
FROM (SELECT DISTINCT id FROM accounts) a LEFT JOIN ledger_lines l ON l.account_id = a.id
GROUP BY a.id
"""


def balance_as_of(spark: SparkSession, tables_dir: str,
                  as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Balance of every account counting lines created at or before ``as_of``."""
    t = Tables(spark, tables_dir)
    return balances.balance_as_of(t.ledger_lines, t.accounts, as_of)


BALANCE_AS_OF_SQL = """
SELECT a.id AS account_id, CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(29,4)) AS balance
FROM (SELECT DISTINCT id FROM accounts) a
LEFT JOIN ledger_lines l ON l.account_id = a.id AND l.created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY a.id
"""


def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its account's running balance after it."""
    return balances.account_statement(Tables(spark, tables_dir).ledger_lines)


ACCOUNT_STATEMENT_SQL = """
SELECT account_id, id AS line_id, transaction_id, created_at, amount,
       CAST(SUM(amount) OVER (PARTITION BY account_id ORDER BY created_at, id
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(29,4)) AS balance_after
FROM ledger_lines
"""


def daily_balance_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balance, net movement and line count per account and active UTC day."""
    return balances.daily_balance_snapshot(Tables(spark, tables_dir).ledger_lines)


DAILY_BALANCE_SNAPSHOT_SQL = """
WITH d AS (
  SELECT account_id, CAST(created_at AS DATE) AS day, SUM(amount) AS day_net, COUNT(*) AS line_count
  FROM ledger_lines GROUP BY 1, 2)
SELECT account_id, day, CAST(day_net AS DECIMAL(29,4)) AS day_net, line_count,
       CAST(SUM(day_net) OVER (PARTITION BY account_id ORDER BY day) AS DECIMAL(29,4)) AS closing_balance
FROM d
"""


def account_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in, money out, lines and first/last activity per account."""
    return balances.account_turnover(Tables(spark, tables_dir).ledger_lines)


ACCOUNT_TURNOVER_SQL = """
SELECT account_id,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(29,4)) AS credits,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(29,4)) AS debits,
       COUNT(*) AS line_count, MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM ledger_lines GROUP BY account_id
"""


def monthly_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions counted by month of creation and status."""
    txs = Tables(spark, tables_dir).ledger_transactions
    return (txs.groupBy(yyyymm("created_at").alias("yyyymm"), "status")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("id_count")))


MONTHLY_STATUS_SUMMARY_SQL = """
SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS yyyymm, status,
       COUNT(*) AS row_count, COUNT(DISTINCT id) AS id_count
FROM ledger_transactions GROUP BY 1, 2
"""


def negative_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guarded accounts (all but the gateway) whose balance is below zero."""
    t = Tables(spark, tables_dir)
    return balances.negative_balances(t.ledger_lines, t.accounts)


NEGATIVE_BALANCES_SQL = """
WITH a AS (SELECT id, any_value(type) AS type FROM accounts
           WHERE id <> '99999999-9999-9999-9999-999999999999' GROUP BY id),
b AS (SELECT a.id AS account_id, a.type, CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(29,4)) AS balance
      FROM a LEFT JOIN ledger_lines l ON l.account_id = a.id GROUP BY a.id, a.type)
SELECT * FROM b WHERE balance < 0
"""


def currency_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines recorded in a currency other than their account's."""
    t = Tables(spark, tables_dir)
    return balances.currency_consistency(t.ledger_lines, t.accounts)


CURRENCY_CONSISTENCY_SQL = """
SELECT l.id AS line_id, l.account_id, l.currency AS line_currency, a.currency AS account_currency
FROM ledger_lines l JOIN (SELECT id, any_value(currency) AS currency FROM accounts GROUP BY id) a
  ON a.id = l.account_id
WHERE l.currency <> a.currency
"""


def settled_report(spark: SparkSession, tables_dir: str, start: str = "2026-09-01 00:00:00",
                   end: str = "2026-10-01 00:00:00") -> DataFrame:
    """Settled totals per account and currency for transactions created in [start, end)."""
    t = Tables(spark, tables_dir)
    txs = t.ledger_transactions
    ids = (txs.where((F.col("status") == "SETTLED")
                     & (F.col("created_at") >= F.lit(start).cast("timestamp"))
                     & (F.col("created_at") < F.lit(end).cast("timestamp")))
           .select(F.col("id").alias("transaction_id")).distinct())
    lines = t.ledger_lines.join(ids, "transaction_id", "left_semi")
    return lines.groupBy("account_id", "currency").agg(
        F.sum("amount").cast(SUM_TYPE).alias("total"), F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("transaction_id").alias("tx_count"))


SETTLED_REPORT_SQL = """
SELECT account_id, currency, CAST(SUM(amount) AS DECIMAL(29,4)) AS total, COUNT(*) AS line_count,
       COUNT(DISTINCT transaction_id) AS tx_count
FROM ledger_lines
WHERE transaction_id IN (SELECT id FROM ledger_transactions WHERE status = 'SETTLED'
      AND created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-10-01 00:00:00+00')
GROUP BY account_id, currency
"""


def hold_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspense account, held amount and source of every pending transaction."""
    t = Tables(spark, tables_dir)
    return audit.hold_legs(t.accounts, t.ledger_lines, t.ledger_transactions)


HOLD_LEGS_SQL = """
WITH p AS (SELECT DISTINCT id FROM ledger_transactions WHERE status = 'PENDING'),
t AS (SELECT id, any_value(type) AS type FROM accounts GROUP BY id),
l AS (SELECT l.*, COALESCE(t.type = 'SUSPENSE', false) AS s FROM ledger_lines l
      LEFT JOIN t ON t.id = l.account_id WHERE l.transaction_id IN (SELECT id FROM p)),
s AS (SELECT transaction_id, arg_min(account_id, id) AS suspense_id, arg_min(amount, id) AS held_amount
      FROM l WHERE s GROUP BY 1),
o AS (SELECT transaction_id, arg_min(account_id, id) AS source_id FROM l WHERE NOT s GROUP BY 1)
SELECT p.id AS tx_id, s.suspense_id, s.held_amount, o.source_id
FROM p LEFT JOIN s ON s.transaction_id = p.id LEFT JOIN o ON o.transaction_id = p.id
"""


def pending_queue_age(spark: SparkSession, tables_dir: str,
                      as_of: str = "2026-10-01 00:00:00") -> DataFrame:
    """Waiting holds per suspense account: count, amount held, oldest, over 15 minutes."""
    t = Tables(spark, tables_dir)
    return audit.pending_queue_age(t.accounts, t.ledger_lines, t.ledger_transactions, as_of)


PENDING_QUEUE_AGE_SQL = """
WITH p AS (SELECT id, MIN(created_at) AS created_at FROM ledger_transactions
           WHERE status = 'PENDING' GROUP BY id),
t AS (SELECT id, any_value(type) AS type FROM accounts GROUP BY id),
s AS (SELECT l.transaction_id, arg_min(l.account_id, l.id) AS suspense_id, arg_min(l.amount, l.id) AS held
      FROM ledger_lines l JOIN t ON t.id = l.account_id AND t.type = 'SUSPENSE' GROUP BY 1)
SELECT s.suspense_id, COUNT(*) AS pending_count,
       CAST(COALESCE(SUM(s.held), 0) AS DECIMAL(29,4)) AS held_total,
       MIN(p.created_at) AS oldest_created_at,
       COUNT(*) FILTER (WHERE p.created_at < TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 15 MINUTE) AS over_15_min
FROM p LEFT JOIN s ON s.transaction_id = p.id GROUP BY s.suspense_id
"""


def settlement_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending time of settled transactions against the internal and external targets."""
    t = Tables(spark, tables_dir)
    return audit.settlement_lag(t.accounts, t.ledger_lines, t.ledger_transactions)


SETTLEMENT_LAG_SQL = """
WITH st AS (SELECT id, MIN(created_at) AS settled_at FROM ledger_transactions
            WHERE status = 'SETTLED' GROUP BY id),
sa AS (SELECT DISTINCT id FROM accounts WHERE type = 'SUSPENSE'),
pt AS (SELECT l.transaction_id, MAX(l.created_at) AS last_line,
              bool_or(l.account_id IN (SELECT id FROM sa)) AS hold
       FROM ledger_lines l WHERE l.transaction_id IN (SELECT id FROM st) GROUP BY 1),
x AS (SELECT CASE WHEN hold THEN 'external' ELSE 'internal' END AS class,
             (epoch_us(last_line) - epoch_us(settled_at)) / 1000.0 AS lag_ms
      FROM pt JOIN st ON st.id = pt.transaction_id)
SELECT class, COUNT(*) AS tx_count, CAST(quantile_disc(lag_ms, 0.99) AS DOUBLE) AS p99_ms,
       AVG(CASE WHEN lag_ms < (CASE WHEN class = 'external' THEN 300000.0 ELSE 1000.0 END)
                THEN 1.0 ELSE 0.0 END) AS within_target,
       AVG(CASE WHEN lag_ms < (CASE WHEN class = 'external' THEN 300000.0 ELSE 1000.0 END)
                THEN 1.0 ELSE 0.0 END) >= 0.99 AS met
FROM x GROUP BY class
"""


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan lines, transactions without lines or keys, keys shared by transactions."""
    t = Tables(spark, tables_dir)
    return audit.check_relationships(t.accounts, t.idempotency_keys, t.ledger_transactions,
                                     t.ledger_lines)


CHECK_RELATIONSHIPS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'LINE_NO_TRANSACTION' AS rule, id AS subject_id FROM ledger_lines
   WHERE transaction_id NOT IN (SELECT id FROM ledger_transactions)
  UNION ALL SELECT 'LINE_NO_ACCOUNT', id FROM ledger_lines WHERE account_id NOT IN (SELECT id FROM accounts)
  UNION ALL SELECT 'TRANSACTION_NO_LINES', id FROM ledger_transactions
   WHERE id NOT IN (SELECT transaction_id FROM ledger_lines)
  UNION ALL SELECT 'TRANSACTION_NO_KEY', id FROM ledger_transactions
   WHERE idempotency_key IS NULL OR idempotency_key NOT IN (SELECT key_value FROM idempotency_keys)
  UNION ALL SELECT 'KEY_SHARED', idempotency_key FROM ledger_transactions
   WHERE idempotency_key IS NOT NULL GROUP BY idempotency_key HAVING COUNT(DISTINCT id) >= 2)
"""


def check_zero_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose lines do not balance or touch fewer than two accounts."""
    return audit.check_zero_sum(Tables(spark, tables_dir).ledger_lines)


CHECK_ZERO_SUM_SQL = """
SELECT transaction_id, CAST(SUM(amount) AS DECIMAL(29,4)) AS line_sum,
       COUNT(DISTINCT account_id) AS account_count, COUNT(*) AS line_count
FROM ledger_lines GROUP BY transaction_id
HAVING SUM(amount) <> 0 OR COUNT(DISTINCT account_id) < 2
"""


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated primary keys of the four ledger tables, with occurrence counts."""
    t = Tables(spark, tables_dir)
    return audit.check_primary_keys(t.accounts, t.idempotency_keys, t.ledger_transactions,
                                    t.ledger_lines)


CHECK_PRIMARY_KEYS_SQL = """
SELECT 'accounts' AS table_name, id AS key_text, COUNT(*) AS occurrences FROM accounts GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'idempotency_keys', key_value, COUNT(*) FROM idempotency_keys GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'ledger_transactions', id || '|' || strftime(created_at, '%Y-%m-%dT%H:%M:%S.%fZ'), COUNT(*)
  FROM ledger_transactions GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'ledger_lines', id || '|' || strftime(created_at, '%Y-%m-%dT%H:%M:%S.%fZ'), COUNT(*)
  FROM ledger_lines GROUP BY 2 HAVING COUNT(*) > 1
"""


def stuck_pending(spark: SparkSession, tables_dir: str,
                  as_of: str = "2026-10-01 00:00:00") -> DataFrame:
    """Count of rows PENDING for more than 15 minutes; warning above 50."""
    return audit.stuck_pending(Tables(spark, tables_dir).ledger_transactions, as_of)


STUCK_PENDING_SQL = """
SELECT COUNT(*) AS stuck_count, COUNT(*) > 50 AS warning FROM ledger_transactions
WHERE status = 'PENDING' AND created_at < TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 15 MINUTE
"""


def suspense_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspense balance against the total held by pending transactions."""
    t = Tables(spark, tables_dir)
    return audit.suspense_reconciliation(t.accounts, t.ledger_lines, t.ledger_transactions)


SUSPENSE_RECONCILIATION_SQL = """
WITH s AS (SELECT * FROM ledger_lines WHERE account_id IN (SELECT id FROM accounts WHERE type = 'SUSPENSE')),
v AS (SELECT CAST(COALESCE((SELECT SUM(amount) FROM s), 0) AS DECIMAL(29,4)) AS suspense_balance,
             CAST(COALESCE((SELECT SUM(amount) FROM s WHERE amount > 0 AND transaction_id IN
                (SELECT id FROM ledger_transactions WHERE status = 'PENDING')), 0) AS DECIMAL(29,4)) AS pending_held)
SELECT suspense_balance, pending_held, CAST(suspense_balance - pending_held AS DECIMAL(29,4)) AS gap,
       suspense_balance <> pending_held AS critical FROM v
"""


def ledger_audit(spark: SparkSession, tables_dir: str, audit_dir: str | None = None,
                 audit_date: str | None = None) -> DataFrame:
    """All integrity findings of the stored ledger as (rule, subject).

    The findings are also written to the audit table in ``audit_dir`` (or a new
    folder) under ``audit_date=<date>/run=<id>``, and a run summary records
    whether the run is critical (a suspense gap). Every run adds its own folder;
    the newest run of a day is its answer.
    """
    t = Tables(spark, tables_dir)
    findings = audit.ledger_audit(t.accounts, t.idempotency_keys, t.ledger_transactions, t.ledger_lines)
    base = (audit_dir or work_dir(spark, "audit")).rstrip("/")
    now = dt.datetime.now(dt.timezone.utc)
    day = audit_date or now.date().isoformat()
    run = f"{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    path = f"{base}/findings/audit_date={day}/run={run}"
    findings.write.mode("errorifexists").parquet(path)
    written = spark.read.schema(findings.schema).parquet(path)
    counts = {r["rule"]: r["n"] for r in written.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
    sinks.write_text(spark, f"{base}/runs/{day}-{run}.json", json.dumps(
        {"audit_date": day, "run": run, "critical": "SUSPENSE_GAP" in counts, "findings": counts}))
    return written


LEDGER_AUDIT_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT rule, subject_id AS subject FROM ({CHECK_RELATIONSHIPS_SQL})
  UNION ALL SELECT 'NOT_ZERO_SUM', transaction_id FROM ({CHECK_ZERO_SUM_SQL})
  UNION ALL SELECT 'DUPLICATE_KEY', table_name || '|' || key_text FROM ({CHECK_PRIMARY_KEYS_SQL})
  UNION ALL SELECT 'SUSPENSE_GAP', 'suspense' FROM ({SUSPENSE_RECONCILIATION_SQL}) WHERE critical)
"""


def hold_aging_buckets(spark: SparkSession, tables_dir: str,
                       as_of: str = "2026-10-01 00:00:00") -> DataFrame:
    """Waiting holds per suspense account by age bucket, with the amount held."""
    t = Tables(spark, tables_dir)
    return audit.hold_aging_buckets(t.accounts, t.ledger_lines, t.ledger_transactions, as_of)


HOLD_AGING_BUCKETS_SQL = """
WITH p AS (SELECT id, MIN(created_at) AS created_at FROM ledger_transactions
           WHERE status = 'PENDING' GROUP BY id),
t AS (SELECT id, any_value(type) AS type FROM accounts GROUP BY id),
s AS (SELECT l.transaction_id, arg_min(l.account_id, l.id) AS suspense_id, arg_min(l.amount, l.id) AS held
      FROM ledger_lines l JOIN t ON t.id = l.account_id AND t.type = 'SUSPENSE' GROUP BY 1),
a AS (SELECT p.*, s.suspense_id, s.held,
             (epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(p.created_at)) / 1e6 AS age
      FROM p LEFT JOIN s ON s.transaction_id = p.id)
SELECT suspense_id,
       CASE WHEN age < 0 THEN 'after_as_of' WHEN age < 60 THEN 'under_1m' WHEN age < 900 THEN '1m_15m'
            WHEN age < 3600 THEN '15m_1h' WHEN age < 86400 THEN '1h_1d' ELSE 'over_1d' END AS age_bucket,
       COUNT(*) AS holds, CAST(COALESCE(SUM(held), 0) AS DECIMAL(29,4)) AS held_total
FROM a GROUP BY 1, 2
"""


def fee_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fees credited to the fee account per month: total, lines and transactions."""
    t = Tables(spark, tables_dir)
    return audit.fee_revenue_by_month(t.accounts, t.ledger_lines)


FEE_REVENUE_BY_MONTH_SQL = """
SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS yyyymm, account_id,
       CAST(SUM(amount) AS DECIMAL(29,4)) AS fee_total, COUNT(*) AS fee_lines,
       COUNT(DISTINCT transaction_id) AS tx_count
FROM ledger_lines WHERE account_id IN (SELECT id FROM accounts WHERE type = 'SYSTEM_FEES') AND amount > 0
GROUP BY 1, 2
"""


def statement_period(spark: SparkSession, tables_dir: str, start: str = "2026-09-01 00:00:00",
                     end: str = "2026-10-01 00:00:00") -> DataFrame:
    """Opening balance, credits, debits, line count and closing balance per account for a period."""
    t = Tables(spark, tables_dir)
    return balances.statement_period(t.ledger_lines, t.accounts, start, end)


STATEMENT_PERIOD_SQL = """
WITH a AS (SELECT DISTINCT id FROM accounts),
p AS (SELECT account_id,
             SUM(amount) FILTER (WHERE created_at < TIMESTAMPTZ '2026-09-01 00:00:00+00') AS o,
             SUM(amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND amount > 0) AS c,
             SUM(amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND amount < 0) AS d,
             COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00') AS n
      FROM ledger_lines WHERE created_at < TIMESTAMPTZ '2026-10-01 00:00:00+00' GROUP BY account_id)
SELECT a.id AS account_id, CAST(COALESCE(o, 0) AS DECIMAL(29,4)) AS opening_balance,
       CAST(COALESCE(c, 0) AS DECIMAL(29,4)) AS credits, CAST(COALESCE(d, 0) AS DECIMAL(29,4)) AS debits,
       COALESCE(n, 0) AS line_count,
       CAST(COALESCE(o, 0) + COALESCE(c, 0) + COALESCE(d, 0) AS DECIMAL(29,4)) AS closing_balance
FROM a LEFT JOIN p ON p.account_id = a.id
"""


def dormant_accounts(spark: SparkSession, tables_dir: str, as_of: str = "2026-10-01 00:00:00",
                     days: int = 90) -> DataFrame:
    """Accounts holding money with no activity in the last ``days`` before ``as_of``."""
    t = Tables(spark, tables_dir)
    return balances.dormant_accounts(t.ledger_lines, t.accounts, as_of, int(days))


DORMANT_ACCOUNTS_SQL = """
WITH p AS (SELECT account_id, CAST(SUM(amount) AS DECIMAL(29,4)) AS balance, MAX(created_at) AS last_activity
           FROM ledger_lines WHERE created_at <= TIMESTAMPTZ '2026-10-01 00:00:00+00' GROUP BY account_id),
a AS (SELECT id, any_value(type) AS type FROM accounts GROUP BY id)
SELECT a.id AS account_id, a.type, p.balance, p.last_activity
FROM a JOIN p ON p.account_id = a.id
WHERE p.balance <> 0 AND p.last_activity < TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 90 DAY
"""


def balances_at_moments(spark: SparkSession, tables_dir: str, questions: DataFrame | str) -> DataFrame:
    """Balances of many accounts, each at its own moment.

    ``questions`` has the columns account_id and at, as a table or as the path of
    a Parquet folder.
    """
    asked = spark.read.parquet(questions) if isinstance(questions, str) else questions
    return moments.balances_at(Tables(spark, tables_dir).ledger_lines, asked)


def trace_spent_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment with the incoming money that funded it, oldest money first."""
    return moments.spent_deposits(Tables(spark, tables_dir).ledger_lines)


TRACE_SPENT_DEPOSITS_SQL = """
WITH m AS (
  SELECT account_id, id, created_at, amount > 0 AS credit, CAST(abs(amount) AS DECIMAL(29,4)) AS size,
         SUM(CAST(abs(amount) AS DECIMAL(29,4))) OVER (PARTITION BY account_id, amount > 0 ORDER BY created_at, id, amount
                                                       ROWS UNBOUNDED PRECEDING) AS upto
  FROM ledger_lines WHERE amount <> 0),
c AS (SELECT account_id, id, created_at, upto - size AS lo, upto AS hi FROM m WHERE credit
      UNION ALL
      SELECT account_id, NULL, NULL, COALESCE(SUM(size) FILTER (WHERE credit), 0), 1e20 FROM m GROUP BY account_id)
SELECT d.account_id, d.id AS debit_id, d.created_at AS debit_at, c.id AS credit_id, c.created_at AS credit_at,
       CAST(LEAST(c.hi, d.upto) - GREATEST(c.lo, d.upto - d.size) AS DECIMAL(19,4)) AS amount
FROM m d JOIN c ON c.account_id = d.account_id AND c.lo < d.upto AND c.hi > d.upto - d.size
WHERE NOT d.credit
"""


def unusual_account_activity(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    """The account days that depart most from what is usual for the account."""
    t = Tables(spark, tables_dir)
    return activity.unusual_days(t.ledger_lines, t.accounts, int(limit))
