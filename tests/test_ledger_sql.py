"""Ledger balance and audit jobs against their reference SQL, on sf0.01 and odd rows."""

import pytest

from tally.plans import ledger
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

CASES = [
    ("account_balance", ledger.account_balance, ledger.ACCOUNT_BALANCE_SQL),
    ("balance_as_of", ledger.balance_as_of, ledger.BALANCE_AS_OF_SQL),
    ("account_statement", ledger.account_statement, ledger.ACCOUNT_STATEMENT_SQL),
    ("daily_balance_snapshot", ledger.daily_balance_snapshot, ledger.DAILY_BALANCE_SNAPSHOT_SQL),
    ("account_turnover", ledger.account_turnover, ledger.ACCOUNT_TURNOVER_SQL),
    ("monthly_status_summary", ledger.monthly_status_summary, ledger.MONTHLY_STATUS_SUMMARY_SQL),
    ("negative_balances", ledger.negative_balances, ledger.NEGATIVE_BALANCES_SQL),
    ("currency_consistency", ledger.currency_consistency, ledger.CURRENCY_CONSISTENCY_SQL),
    ("settled_report", ledger.settled_report, ledger.SETTLED_REPORT_SQL),
    ("hold_legs", ledger.hold_legs, ledger.HOLD_LEGS_SQL),
    ("pending_queue_age", ledger.pending_queue_age, ledger.PENDING_QUEUE_AGE_SQL),
    ("settlement_lag", ledger.settlement_lag, ledger.SETTLEMENT_LAG_SQL),
    ("check_relationships", ledger.check_relationships, ledger.CHECK_RELATIONSHIPS_SQL),
    ("check_zero_sum", ledger.check_zero_sum, ledger.CHECK_ZERO_SUM_SQL),
    ("check_primary_keys", ledger.check_primary_keys, ledger.CHECK_PRIMARY_KEYS_SQL),
    ("stuck_pending", ledger.stuck_pending, ledger.STUCK_PENDING_SQL),
    ("suspense_reconciliation", ledger.suspense_reconciliation, ledger.SUSPENSE_RECONCILIATION_SQL),
    ("ledger_audit", ledger.ledger_audit, ledger.LEDGER_AUDIT_SQL),
    ("hold_aging_buckets", ledger.hold_aging_buckets, ledger.HOLD_AGING_BUCKETS_SQL),
    ("fee_revenue_by_month", ledger.fee_revenue_by_month, ledger.FEE_REVENUE_BY_MONTH_SQL),
    ("statement_period", ledger.statement_period, ledger.STATEMENT_PERIOD_SQL),
    ("dormant_accounts", ledger.dormant_accounts, ledger.DORMANT_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, sql, folder):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql), name)
