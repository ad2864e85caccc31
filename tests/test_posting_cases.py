"""Hand-worked posting cases and random logs checked against the sequential model."""

import datetime as dt
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tally.constants import GATEWAY_ID
from tally.operators import postings
from tally.schemas import ACCOUNTS, IDEMPOTENCY_KEYS, LEDGER_LINES, POSTING_COMMANDS, TRANSACTIONS
from tests import posting_model as model

def uid(name):
    """An id derived from a short name made up for these tests."""
    return str(uuid.uuid5(uuid.NAMESPACE_OID, name))


G = GATEWAY_ID
A, B, C, S, FEES = map(uid, ("guest", "hotel", "bakery", "deposits", "charges"))
T0 = dt.datetime(2026, 10, 1, 0, 0, 0)


def account_rows(extra=()):
    # Made up for these tests.
    kinds = {G: "SYSTEM_GATEWAY", A: "USER_WALLET", B: "USER_WALLET", C: "USER_WALLET", S: "SUSPENSE", FEES: "SYSTEM_FEES"}
    rows = [(i, f"account {n}", kind, "VND", T0) for n, (i, kind) in enumerate(kinds.items())]
    return rows + list(extra)


def cmd(seq, kind, tx, key, amount=None, source=None, dest=None, suspense=None, fee=None):
    amt = None if amount is None else Decimal(str(amount))
    f = None if fee is None else Decimal(str(fee))
    return (seq, T0 + dt.timedelta(seconds=seq), kind, tx, key, amt, f, source, dest, suspense, None)


def run(spark, cmds, lines=(), txs=(), keys=(), rules=None):
    state = postings.LedgerState(
        accounts=spark.createDataFrame(account_rows(), ACCOUNTS),
        keys=spark.createDataFrame(list(keys), IDEMPOTENCY_KEYS),
        transactions=spark.createDataFrame(list(txs), TRANSACTIONS),
        lines=spark.createDataFrame(list(lines), LEDGER_LINES))
    result = postings.apply_log(state, spark.createDataFrame(cmds, POSTING_COMMANDS),
                                rules or postings.PostingRules(unknown_kinds=True))
    decisions = {r.seq: (r.accepted, r.reason, r.status_after) for r in result.decisions.collect()}
    return result, decisions


def balances(result, start=None):
    out = dict(start or {})
    for r in result.legs.collect():
        out[r.account_id] = out.get(r.account_id, Decimal(0)) + r.amount
    return out


def test_hotel_stay_from_top_up_to_check_out(spark):
    cmds = [cmd(1, "TRANSFER", "top-up", "k-top-up", 900, G, A),
            cmd(2, "HOLD", "room", "k-room", 640, A, suspense=S),
            cmd(3, "TRANSFER", "cake", "k-cake", 300, A, C),  # only 260 are free while the room is held
            cmd(4, "HOLD", "minibar", "k-minibar", 75, A, suspense=S),
            cmd(5, "SETTLE", "room", "k-room", dest=B),
            cmd(6, "FAIL", "minibar", "k-minibar"),
            cmd(7, "TRANSFER", "bread", "k-bread", 260, A, C)]
    result, d = run(spark, cmds)
    assert d.pop(3) == (False, "INSUFFICIENT_BALANCE", None)
    assert [d[s][2] for s in sorted(d)] == ["SETTLED", "PENDING", "PENDING", "SETTLED", "FAILED", "SETTLED"]
    assert balances(result) == {G: -900, A: 0, B: 640, C: 260, S: 0}
    rows = postings.ledger_rows(result, spark.createDataFrame(cmds, POSTING_COMMANDS))
    assert {r.id: r.status for r in rows["transactions"].collect()} == {
        "top-up": "SETTLED", "room": "SETTLED", "minibar": "FAILED", "bread": "SETTLED"}
    assert {r.key_value: r.status for r in rows["keys"].collect()} == {
        "k-top-up": "COMPLETED", "k-room": "COMPLETED", "k-minibar": "FAILED", "k-bread": "COMPLETED"}


def test_a_hold_must_cover_its_fee_but_moves_only_the_amount(spark):
    seed = [(uid("line"), uid("tx"), A, Decimal(100), "VND", T0 - dt.timedelta(days=1))]
    cmds = [cmd(1, "HOLD", "h1", "k1", 95, A, suspense=S, fee=10), cmd(2, "HOLD", "h2", "k2", 90, A, suspense=S, fee=10),
            cmd(3, "HOLD", "h3", "k3", 10, A, suspense=S), cmd(4, "HOLD", "h4", "k4", 1, G, suspense=S, fee=-1)]
    result, d = run(spark, cmds, lines=seed)
    assert [d[s][1] for s in (1, 2, 3, 4)] == ["INSUFFICIENT_BALANCE", None, None, "INVALID_AMOUNT"]
    assert balances(result) == {A: -100, S: 100}


def test_settling_a_stored_hold_keeps_its_history(spark):
    made = T0 - dt.timedelta(days=3)
    txs = [("held", "k-held", "two nights", "PENDING", made, None), ("bare", "k-bare", "lost line", "PENDING", made, None)]
    lines = [(uid("l1"), "held", A, Decimal(-50), "VND", made), (uid("l2"), "held", S, Decimal(50), "VND", made)]
    cmds = [cmd(1, "SETTLE", "held", "k-held", dest=B), cmd(2, "SETTLE", "bare", "k-bare", dest=B)]
    result, d = run(spark, cmds, lines=lines, txs=txs)
    assert d[1][0] and d[2][0] and balances(result) == {S: -50, B: 50}  # the hold without lines moves nothing
    rows = postings.ledger_rows(result, spark.createDataFrame(cmds, POSTING_COMMANDS))
    held = rows["transactions"].where("id = 'held'").select("description", "status", F.unix_micros("created_at").alias("at"))
    key = rows["keys"].where("key_value = 'k-held'").select(F.unix_micros("expires_at") - F.unix_micros("created_at"))
    stored = spark.createDataFrame(txs, TRANSACTIONS).where("id = 'held'").select(F.unix_micros("created_at")).first()[0]
    assert tuple(held.first()) == ("two nights", "SETTLED", stored)
    assert key.first()[0] == 3_600_000_000


def test_holds_that_lost_a_line(spark):
    made = T0 - dt.timedelta(days=3)
    txs = [(i, f"k-{i}", "lost line", "PENDING", made, None) for i in ("bare", "sourceless")]
    lines = [(uid("l3"), "sourceless", S, Decimal(50), "VND", made)]
    cmds = [cmd(1, "SETTLE", "bare", "k-bare", dest=B), cmd(2, "FAIL", "sourceless", "k-sourceless")]
    result, d = run(spark, cmds, lines=lines, txs=txs, rules=postings.PostingRules(require_held_line=True))
    assert d[1][:2] == (False, "MISSING_ACCOUNT") and d[2][0]
    assert balances(result) == {}  # no leg is posted alone
    rows = postings.ledger_rows(result, spark.createDataFrame(cmds, POSTING_COMMANDS))
    assert [tuple(r) for r in rows["rejects"].select("tx_id", "reason").collect()] == [("bare", "MISSING_ACCOUNT")]
    assert [r.id for r in rows["transactions"].collect()] == ["sourceless"]
    assert [r.key_value for r in rows["keys"].collect()] == ["k-sourceless"]


def test_overdraft_sees_only_earlier_accepted_debits(spark):
    seed = [(uid("f"), uid("0"), A, Decimal(100), "VND", T0 - dt.timedelta(days=1))]
    cmds = [cmd(1, "TRANSFER", "t1", "k1", 80, A, B), cmd(2, "TRANSFER", "t2", "k2", 50, A, B),
            cmd(3, "TRANSFER", "t3", "k3", 20, A, B)]
    _, d = run(spark, cmds, lines=seed)
    assert [d[s][0] for s in (1, 2, 3)] == [True, False, True]
    assert d[2][1] == "INSUFFICIENT_BALANCE"


def test_chain_of_credits_in_order_and_reversed(spark):
    forward = [cmd(1, "TRANSFER", "t1", "k1", 10, G, A), cmd(2, "TRANSFER", "t2", "k2", 10, A, B),
               cmd(3, "TRANSFER", "t3", "k3", 10, B, C)]
    _, d = run(spark, forward)
    assert all(v[0] for v in d.values())
    backward = [cmd(1, "TRANSFER", "t3", "k3", 10, B, C), cmd(2, "TRANSFER", "t2", "k2", 10, A, B),
                cmd(3, "TRANSFER", "t1", "k1", 10, G, A)]
    _, d = run(spark, backward)
    assert [d[s][0] for s in (1, 2, 3)] == [False, False, True]


def test_rejected_debit_does_not_use_up_its_key(spark):
    cmds = [cmd(1, "TRANSFER", "t1", "retry", 50, A, B), cmd(2, "TRANSFER", "dep", "dep", 100, G, A),
            cmd(3, "TRANSFER", "t1b", "retry", 50, A, B)]
    _, d = run(spark, cmds)
    assert d[1] == (False, "INSUFFICIENT_BALANCE", None)
    assert d[3] == (True, None, "SETTLED")


def test_keys_never_expire_and_ids_are_unique(spark):
    stored_key = [("old-key", "COMPLETED", None, T0 - dt.timedelta(hours=5), T0 - dt.timedelta(hours=4))]
    cmds = [cmd(1, "TRANSFER", "t1", "k1", 10, G, A), cmd(2, "TRANSFER", "t2", "k1", 10, G, A),
            cmd(3, "TRANSFER", "t3", "old-key", 10, G, A), cmd(4, "TRANSFER", "t1", "k4", 10, G, A),
            cmd(5, "TRANSFER", "t5", "K1", 10, G, A)]
    _, d = run(spark, cmds, keys=stored_key)
    assert d[2][1] == "DUPLICATE_KEY" and d[3][1] == "DUPLICATE_KEY"
    assert d[4][1] == "DUPLICATE_TX_ID"
    assert d[5][0]  # keys differing only in case are different keys


def test_invalid_amounts_and_missing_accounts(spark):
    cmds = [cmd(1, "TRANSFER", "t1", "k1", 0, G, A), cmd(2, "TRANSFER", "t2", "k2", -5, G, A),
            cmd(3, "TRANSFER", "t3", "k3", None, G, A), cmd(4, "TRANSFER", "t4", "k4", 5, G, None),
            cmd(5, "HOLD", "t5", "k5", 5, G, suspense=None), cmd(6, "TRANSFER", "t6", "k6", 5, G, A, fee=-1),
            cmd(7, "REFUND", "t7", "k7", 5, G, A)]
    _, d = run(spark, cmds)
    assert [d[s][1] for s in range(1, 8)] == ["INVALID_AMOUNT", "INVALID_AMOUNT", "INVALID_AMOUNT",
                                              "MISSING_ACCOUNT", "MISSING_ACCOUNT", "INVALID_AMOUNT",
                                              "UNKNOWN_KIND"]


def test_resolution_errors(spark):
    cmds = [cmd(1, "TRANSFER", "dep", "dep", 100, G, A), cmd(2, "HOLD", "h", "kh", 40, A, suspense=S),
            cmd(3, "SETTLE", "h", "x", dest=B), cmd(4, "SETTLE", "h", "x", dest=B),
            cmd(5, "FAIL", "h", "x"), cmd(6, "SETTLE", "nope", "x", dest=B),
            cmd(7, "SETTLE", "dep", "x", dest=B), cmd(8, "HOLD", "h2", "kh2", 10, A, suspense=S),
            cmd(9, "SETTLE", "h2", "x", dest=None)]
    _, d = run(spark, cmds)
    assert d[3] == (True, None, "SETTLED")
    assert d[4][1] == "NOT_PENDING" and d[5][1] == "NOT_PENDING"
    assert d[6][1] == "UNKNOWN_TX" and d[7][1] == "NOT_PENDING"
    assert d[9][1] == "MISSING_ACCOUNT"


def test_fee_goes_to_fee_account_and_legs_balance(spark):
    cmds = [cmd(1, "TRANSFER", "dep", "dep", 100, G, A), cmd(2, "TRANSFER", "t", "k", 90, A, B, fee=10),
            cmd(3, "TRANSFER", "t3", "k3", 1, A, B, fee=0)]
    result, d = run(spark, cmds)
    assert d[2][0] and d[3][1] == "INSUFFICIENT_BALANCE"
    legs = [r for r in result.legs.collect() if r.seq == 2]
    assert sorted((r.leg, r.account_id, r.amount) for r in legs) == [
        (0, A, Decimal("-100.0000")), (1, B, Decimal("90.0000")), (2, FEES, Decimal("10.0000"))]


def _random_log(rng, n):
    wallets = [A, B, C]
    rows, holds = [], []
    for seq in range(1, n + 1):
        r = rng.random()
        if r < 0.15:
            rows.append(cmd(seq, "TRANSFER", f"t{seq}", f"k{seq}", rng.choice([50, 100, 200]), G,
                            rng.choice(wallets)))
        elif r < 0.6:
            src, dst = rng.sample(wallets, 2)
            key = f"k{rng.randint(1, seq)}" if rng.random() < 0.1 else f"k{seq}"
            rows.append(cmd(seq, "TRANSFER", f"t{seq}", key, rng.choice([10, 30, 60, 90]), src, dst,
                            fee=rng.choice([None, 0, 1])))
        elif r < 0.8:
            rows.append(cmd(seq, "HOLD", f"t{seq}", f"k{seq}", rng.choice([20, 40]),
                            rng.choice(wallets), suspense=S))
            holds.append(f"t{seq}")
        else:
            target = rng.choice(holds) if holds and rng.random() < 0.8 else "missing"
            kind = rng.choice(["SETTLE", "FAIL"])
            rows.append(cmd(seq, kind, target, "x", dest=rng.choice(wallets) if kind == "SETTLE" else None))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_logs_with_chains_match_sequential_model(spark, seed):
    rows = _random_log(random.Random(seed), 80)
    _, got = run(spark, rows)
    names = ["seq", "ts", "kind", "tx_id", "idempotency_key", "amount", "fee", "source_id", "dest_id",
             "suspense_id", "description"]
    tables = {"accounts": [dict(zip(["id", "name", "type", "currency", "created_at"], a))
                           for a in account_rows()],
              "idempotency_keys": [], "ledger_transactions": [], "ledger_lines": [],
              "posting_commands": [dict(zip(names, r)) for r in rows]}
    want, _ = model.run(tables, unknown_kinds=True)
    assert got == {s: (v["accepted"], v["reason"], v["status_after"]) for s, v in want.items()}


def test_bucketed_balance_window_gives_the_same_decisions(spark):
    rows = _random_log(random.Random(7), 80)
    state = postings.LedgerState(
        accounts=spark.createDataFrame(account_rows(), ACCOUNTS),
        keys=spark.createDataFrame([], IDEMPOTENCY_KEYS),
        transactions=spark.createDataFrame([], TRANSACTIONS),
        lines=spark.createDataFrame([], LEDGER_LINES))
    cmds = spark.createDataFrame(rows, POSTING_COMMANDS)
    rules = postings.PostingRules(unknown_kinds=True)
    whole = postings.apply_log(state, cmds, rules).decisions
    split = postings.apply_log(state, cmds, rules, rows_per_bucket=7).decisions
    cols = ["seq", "accepted", "reason", "status_after", "balance_before"]
    assert sorted(map(tuple, whole.select(*cols).collect())) == \
        sorted(map(tuple, split.select(*cols).collect()))


def test_balance_snapshot_plus_later_lines_equals_full_history(spark):
    early = T0 - dt.timedelta(days=10)
    late = T0 - dt.timedelta(days=1)
    lines = [("l1", "x1", A, Decimal(60), "VND", early), ("l2", "x2", A, Decimal(40), "VND", late)]
    cmds = [cmd(1, "TRANSFER", "t1", "k1", 90, A, B), cmd(2, "TRANSFER", "t2", "k2", 20, A, B)]
    _, full = run(spark, cmds, lines=lines)
    state = postings.LedgerState(
        accounts=spark.createDataFrame(account_rows(), ACCOUNTS),
        keys=spark.createDataFrame([], IDEMPOTENCY_KEYS),
        transactions=spark.createDataFrame([], TRANSACTIONS),
        lines=spark.createDataFrame(lines[1:], LEDGER_LINES),
        opening_balances=spark.createDataFrame([(A, Decimal(60))], "account_id string, balance decimal(29,4)"))
    r = postings.apply_log(state, spark.createDataFrame(cmds, POSTING_COMMANDS),
                           postings.PostingRules(unknown_kinds=True))
    snap = {x.seq: (x.accepted, x.reason, x.status_after) for x in r.decisions.collect()}
    assert snap == full == {1: (True, None, "SETTLED"), 2: (False, "INSUFFICIENT_BALANCE", None)}


def test_split_fold_matches_sequential_model(spark):
    rows = _random_log(random.Random(5), 90)
    state = postings.LedgerState(
        accounts=spark.createDataFrame(account_rows(), ACCOUNTS),
        keys=spark.createDataFrame([], IDEMPOTENCY_KEYS),
        transactions=spark.createDataFrame([], TRANSACTIONS),
        lines=spark.createDataFrame([], LEDGER_LINES))
    result = postings.apply_log(state, spark.createDataFrame(rows, POSTING_COMMANDS),
                                postings.PostingRules(unknown_kinds=True), rows_per_bucket=10)
    got = {r.seq: (r.accepted, r.reason, r.status_after) for r in result.decisions.collect()}
    names = ["seq", "ts", "kind", "tx_id", "idempotency_key", "amount", "fee", "source_id", "dest_id",
             "suspense_id", "description"]
    tables = {"accounts": [dict(zip(["id", "name", "type", "currency", "created_at"], a))
                           for a in account_rows()],
              "idempotency_keys": [], "ledger_transactions": [], "ledger_lines": [],
              "posting_commands": [dict(zip(names, r)) for r in rows]}
    want, _ = model.run(tables, unknown_kinds=True)
    assert got == {s: (v["accepted"], v["reason"], v["status_after"]) for s, v in want.items()}
