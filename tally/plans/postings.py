"""Posting jobs: apply command logs to the stored ledger and report decisions.

Every job here applies the commands of ``posting_commands`` in ascending seq on
top of the stored ledger tables. The variants restrict the command kinds and
checks the way a single posting procedure would, and ``apply_commands`` runs the
full mixed log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import postings, sinks
from tally.operators.postings import HOLD, FAIL, SETTLE, TRANSFER, PostingRules
from tally.session import work_dir
from tally.sources.tables import Tables

LEG_COLUMNS = ["seq", "tx_id", "leg", "account_id", "amount", "created_at"]


def ledger_state(t: Tables) -> postings.LedgerState:
    return postings.LedgerState(accounts=t.accounts, keys=t.idempotency_keys,
                                transactions=t.ledger_transactions, lines=t.ledger_lines)


def publish_postings(spark: SparkSession, result: postings.PostingResult, cmds: DataFrame,
                     out_dir: str) -> str:
    """Write one decided log as a single batch and switch readers to it.

    Lines, transactions, keys, rejects and decisions go to one new batch folder;
    only when all are written does the pointer file name the batch, so readers
    see either all of a batch or none of it.
    """
    rows = postings.ledger_rows(result, cmds)
    batch = work_dir(spark, "postings").rsplit("/", 1)[-1]
    target = f"{out_dir.rstrip('/')}/{batch}"
    for name in ("lines", "transactions", "keys", "rejects"):
        rows[name].write.mode("errorifexists").parquet(f"{target}/{name}")
    result.decisions.write.mode("errorifexists").parquet(f"{target}/decisions")
    sinks.publish(spark, out_dir, target, rounds=result.rounds)
    return target


def _run(spark, tables_dir, rules, out_dir=None):
    t = Tables(spark, tables_dir)
    cmds = t.posting_commands
    result = postings.apply_log(ledger_state(t), cmds, rules)
    target = publish_postings(spark, result, cmds, out_dir or work_dir(spark, "ledger-out"))
    return result, target


def post_transfer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post TRANSFER commands as two balanced lines each (fees ignored)."""
    rules = PostingRules(kinds=(TRANSFER,), use_fee=False)
    result, _ = _run(spark, tables_dir, rules, out_dir)
    return result.legs.select(*LEG_COLUMNS)


def post_hold(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post HOLD commands: source to suspense, the transaction left PENDING."""
    rules = PostingRules(kinds=(HOLD,), use_fee=False)
    result, _ = _run(spark, tables_dir, rules, out_dir)
    return result.legs.select(*LEG_COLUMNS)


def post_transfer_with_fee(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Post TRANSFER commands with a third line crediting the fee account."""
    rules = PostingRules(kinds=(TRANSFER,), use_fee=True)
    result, _ = _run(spark, tables_dir, rules, out_dir)
    return result.legs.select(*LEG_COLUMNS)


def settle_hold(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle stored pending holds: the held amount moves from suspense to dest."""
    result, _ = _run(spark, tables_dir, PostingRules(kinds=(SETTLE,), require_held_line=True), out_dir)
    return result.legs.select(*LEG_COLUMNS)


def fail_hold(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fail stored pending holds: the held amount returns from suspense to the source."""
    result, _ = _run(spark, tables_dir, PostingRules(kinds=(FAIL,)), out_dir)
    return result.legs.select(*LEG_COLUMNS)


def overdraft_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdraft decisions of transfers and holds (keys and ids not checked)."""
    t = Tables(spark, tables_dir)
    rules = PostingRules(kinds=(TRANSFER, HOLD), use_fee=True, check_keys=False,
                         check_tx_ids=False, require_counterparty=False)
    result = postings.apply_log(ledger_state(t), t.posting_commands, rules)
    return result.decisions.select("seq", "source_id", "balance_before", "accepted")


def publish_commands(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Apply the whole command log, publish it as one batch and return the batch's folder."""
    return _run(spark, tables_dir, PostingRules(unknown_kinds=True), out_dir)[1]


def apply_commands(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole mixed command log; one decision per command.

    The new lines, transactions, keys and rejected commands are published
    together as one batch under ``out_dir``.
    """
    rules = PostingRules(unknown_kinds=True)
    result, _ = _run(spark, tables_dir, rules, out_dir)
    return result.decisions.select("seq", "accepted", "reason", "status_after")


def admit_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which transfers and holds may claim their idempotency key."""
    t = Tables(spark, tables_dir)
    return postings.admit_idempotent(t.posting_commands, t.idempotency_keys)


ADMIT_IDEMPOTENT_SQL = """
SELECT seq, idempotency_key,
       idempotency_key NOT IN (SELECT key_value FROM idempotency_keys)
       AND seq = MIN(seq) OVER (PARTITION BY idempotency_key) AS admitted
FROM posting_commands WHERE kind IN ('TRANSFER', 'HOLD')
"""


def transition_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of stored transactions named by settle or fail commands."""
    t = Tables(spark, tables_dir)
    return postings.transition_status(t.ledger_transactions, t.posting_commands)


TRANSITION_STATUS_SQL = """
WITH s AS (SELECT id, arg_max(status, created_at) AS status_before FROM ledger_transactions GROUP BY id),
c AS (SELECT tx_id, arg_min(kind, seq) AS kind, MIN(seq) AS seq FROM posting_commands
      WHERE kind IN ('SETTLE', 'FAIL') GROUP BY tx_id)
SELECT s.id, s.status_before,
       CASE WHEN s.status_before = 'PENDING' THEN (CASE WHEN c.kind = 'SETTLE' THEN 'SETTLED' ELSE 'FAILED' END)
            ELSE s.status_before END AS status_after,
       CASE WHEN s.status_before = 'PENDING' THEN c.seq END AS decided_by
FROM s JOIN c ON c.tx_id = s.id
"""


def replay_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored outcome for each repeated request (key already stored)."""
    t = Tables(spark, tables_dir)
    return postings.replay_response(t.posting_commands, t.idempotency_keys, t.ledger_transactions)


REPLAY_RESPONSE_SQL = """
WITH o AS (SELECT idempotency_key, arg_min(id, (created_at, id)) AS original_tx_id,
                  arg_min(status, (created_at, id)) AS original_status
           FROM ledger_transactions WHERE idempotency_key IS NOT NULL GROUP BY 1)
SELECT c.seq, c.idempotency_key, o.original_tx_id, o.original_status, k.status AS key_status
FROM posting_commands c JOIN idempotency_keys k ON k.key_value = c.idempotency_key
LEFT JOIN o ON o.idempotency_key = c.idempotency_key
WHERE c.kind IN ('TRANSFER', 'HOLD')
"""


def idempotency_key_state(spark: SparkSession, tables_dir: str,
                          as_of: str = "2026-10-01 00:00:00") -> DataFrame:
    """Each stored key's status following its transaction, with expiry."""
    t = Tables(spark, tables_dir)
    return postings.idempotency_key_state(t.idempotency_keys, t.ledger_transactions, as_of)


IDEMPOTENCY_KEY_STATE_SQL = """
WITH l AS (SELECT idempotency_key, arg_max(status, created_at) AS s FROM ledger_transactions
           WHERE idempotency_key IS NOT NULL GROUP BY 1)
SELECT k.key_value,
       COALESCE(CASE l.s WHEN 'SETTLED' THEN 'COMPLETED' WHEN 'PENDING' THEN 'PROCESSING'
                         WHEN 'FAILED' THEN 'FAILED' END, k.status) AS status,
       k.expires_at, k.expires_at <= TIMESTAMPTZ '2026-10-01 00:00:00+00' AS is_expired
FROM idempotency_keys k LEFT JOIN l ON l.idempotency_key = k.key_value
"""


def key_expiry_report(spark: SparkSession, tables_dir: str,
                      as_of: str = "2026-10-01 00:00:00") -> DataFrame:
    """Expired idempotency keys per creation day and status (keys are never reused)."""
    return postings.key_expiry_report(Tables(spark, tables_dir).idempotency_keys, as_of)


KEY_EXPIRY_REPORT_SQL = """
SELECT CAST(created_at AS DATE) AS day, status, COUNT(*) AS keys,
       COUNT(*) FILTER (WHERE response_payload IS NOT NULL) AS with_payload
FROM idempotency_keys WHERE expires_at <= TIMESTAMPTZ '2026-10-01 00:00:00+00' GROUP BY 1, 2
"""
