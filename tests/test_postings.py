"""Posting jobs against the sequential model and hand-worked edge cases."""

import os
from decimal import Decimal

import pytest

from tally.plans import postings as jobs
from tests import posting_model as model
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck

FOLDERS = ["sf0.01", "odd"]


def _legs_rows(df):
    return sorted((r.seq, r.tx_id, r.leg, r.account_id, Decimal(r.amount)) for r in df.collect())


def _model_legs(legs):
    return sorted((s, t, leg, a, Decimal(x).quantize(Decimal("0.0001"))) for s, t, leg, a, x in legs)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    d = os.path.join(data_root(), request.param)
    return d, model.load(d)


def test_apply_commands_matches_sequential_model(spark, folder):
    d, tables = folder
    got = {r.seq: (r.accepted, r.reason, r.status_after)
           for r in jobs.apply_commands(spark, d).collect()}
    want, _ = model.run(tables, unknown_kinds=True)
    want = {s: (v["accepted"], v["reason"], v["status_after"]) for s, v in want.items()}
    assert got == want


@pytest.mark.parametrize("job,kw", [
    (jobs.post_transfer, dict(kinds=("TRANSFER",), use_fee=False)),
    (jobs.post_hold, dict(kinds=("HOLD",), use_fee=False)),
    (jobs.post_transfer_with_fee, dict(kinds=("TRANSFER",), use_fee=True)),
    (jobs.settle_hold, dict(kinds=("SETTLE",), require_held_line=True)),
    (jobs.fail_hold, dict(kinds=("FAIL",))),
], ids=["post_transfer", "post_hold", "post_transfer_with_fee", "settle_hold", "fail_hold"])
def test_posting_legs_match_sequential_model(spark, folder, job, kw):
    d, tables = folder
    _, legs = model.run(tables, **kw)
    assert _legs_rows(job(spark, d)) == _model_legs(legs)


def test_overdraft_guard_matches_sequential_model(spark, folder):
    d, tables = folder
    got = {r.seq: (r.source_id, r.balance_before, r.accepted)
           for r in jobs.overdraft_guard(spark, d).collect()}
    want, _ = model.run(tables, kinds=("TRANSFER", "HOLD"), check_keys=False, check_tx=False,
                        require_counterparty=False)
    want = {s: (v["source_id"], v["balance_before"], v["accepted"]) for s, v in want.items()}
    assert got == want


@pytest.mark.parametrize("name", ["admit_idempotent", "transition_status", "replay_response",
                                  "idempotency_key_state", "key_expiry_report"])
def test_key_and_status_jobs_match_sql(spark, name):
    for f in FOLDERS:
        d = os.path.join(data_root(), f)
        job = getattr(jobs, name)
        sql = getattr(jobs, name.upper() + "_SQL")
        assert_same_rows(spark_rows(job(spark, d)), duck_rows(duck(d), sql), name)
