"""Unusual account days: planted ones come first, whatever the account's size."""

import datetime as dt
from decimal import Decimal

import numpy as np

from tally.operators.activity import unusual_days
from tally.plans import ledger
from tally.schemas import ACCOUNTS, LEDGER_LINES

T0 = dt.datetime(2026, 1, 5)  # a Monday


def test_planted_days_rank_first_and_busy_accounts_do_not_fill_the_list(spark):
    rng = np.random.default_rng(6)
    rows = []

    def day(account, at, count, typical):
        for k in range(count):
            rows.append((f"l{len(rows)}", "t", account, Decimal(round(typical * float(np.exp(0.3 * rng.standard_normal())), 2)), "VND",
                         T0 + dt.timedelta(days=at, minutes=k)))

    # Made up for this test: a shop with many lines on weekdays, thirty wallets, and one that is new.
    for at in range(120):
        day("shop", at, int(rng.poisson(60 if at % 7 < 5 else 12)), 80)
    for w in range(30):
        for at in range(w % 3, 120, 3):
            day(f"wallet-{w}", at, int(rng.integers(1, 4)), 20 * (1 + w))
    day("wallet-4", 50, 2, 40_000)     # far more money than usual
    day("wallet-9", 61, 60, 200)       # far more lines than usual
    day("wallet-new", 100, 2, 90_000)  # no habits of its own, but far from other wallets
    accounts = [(a, a, "SYSTEM_GATEWAY" if a == "shop" else "USER_WALLET", "VND", T0) for a in sorted({r[2] for r in rows})]
    got = unusual_days(spark.createDataFrame(rows, LEDGER_LINES), spark.createDataFrame(accounts + accounts[:3], ACCOUNTS), limit=40).collect()
    first = {(r.account_id, (r.day - T0.date()).days) for r in got[:3]}
    assert first == {("wallet-4", 50), ("wallet-9", 61), ("wallet-new", 100)}
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert sum(r.account_id == "shop" for r in got) < 10
    assert {r.account_id: r.measure for r in got[:3]}["wallet-9"] in ("lines", "moved")


def test_job_lists_many_accounts(spark, sf_dir):
    got = ledger.unusual_account_activity(spark, sf_dir, limit=100).collect()
    assert len(got) == 100 and got == sorted(got, key=lambda r: -r.score)
    assert len({r.account_id for r in got}) > 30


def test_without_lines_or_accounts(spark):
    none, nobody = spark.createDataFrame([], LEDGER_LINES), spark.createDataFrame([], ACCOUNTS)
    assert unusual_days(none, nobody).count() == 0
    line = spark.createDataFrame([("l", "t", "a", Decimal(5), "VND", T0)], LEDGER_LINES)
    assert unusual_days(line, nobody).count() <= 1
