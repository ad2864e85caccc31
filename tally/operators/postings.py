"""Ordered posting of transfers, holds, settlements and failures as set operations.

A command log is applied on top of the stored ledger in ascending ``seq``. Each
command is all-or-nothing and sees only the effects of earlier accepted
commands, which makes acceptance a sequential property: a debit may be accepted
only because an earlier credit from another account was.

The engine computes the unique outcome of that sequential process without
collecting anything to the driver:

1. Static checks (amounts, accounts, keys and ids already stored) run once.
2. Starting from an optimistic guess of the accepted set, each round derives
   from the current guess every key claim, transaction creation, resolution
   and balance effect with joins and grouped aggregates, then re-decides every
   command. Debits of guarded accounts are decided by an ordered fold per source
   account (``applyInPandas``); everything else is a column expression.
3. Rounds repeat until no decision changes. A decision depends only on
   decisions of earlier commands, so after every round the earliest wrong
   decision moves strictly later; the fixed point is unique and always reached.
   Lineage is cut after each round with ``checkpoint()``.

Rejection reasons, first failing check wins: INVALID_AMOUNT, MISSING_ACCOUNT,
INSUFFICIENT_BALANCE, DUPLICATE_KEY, DUPLICATE_TX_ID for transfers and holds;
UNKNOWN_TX, NOT_PENDING, MISSING_ACCOUNT for settlements and failures;
UNKNOWN_KIND for anything else.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.constants import (COMPLETED, FAILED, GATEWAY_ID, PENDING, PROCESSING, SETTLED,
                             SYSTEM_FEES)
from tally.functions.columns import derived_uuid
from tally.operators.audit import hold_legs
from tally.operators.balances import SUM_TYPE, line_totals
from tally.session import checkpoint_root

TRANSFER, HOLD, SETTLE, FAIL = "TRANSFER", "HOLD", "SETTLE", "FAIL"
KNOWN_KINDS = [TRANSFER, HOLD, SETTLE, FAIL]


@dataclass(frozen=True)
class PostingRules:
    """Which commands are applied and which checks run.

    kinds            -- command kinds taken from the log; others are left out
    unknown_kinds    -- keep commands of other kinds and refuse them as UNKNOWN_KIND
    use_fee          -- transfers charge ``fee`` (null is 0) to the sender
    check_keys       -- refuse keys already stored or claimed by an earlier command
    check_tx_ids     -- refuse transaction ids already stored or earlier accepted
    require_counterparty -- a transfer needs a dest and a hold a suspense account
    require_held_line -- a settlement needs the hold's line on its suspense account;
                         without the rule such a hold settles and moves nothing
    exempt_ids       -- accounts exempt from the overdraft check
    """
    kinds: tuple[str, ...] = tuple(KNOWN_KINDS)
    unknown_kinds: bool = False
    use_fee: bool = True
    check_keys: bool = True
    check_tx_ids: bool = True
    require_counterparty: bool = True
    require_held_line: bool = False
    exempt_ids: tuple[str, ...] = (GATEWAY_ID,)


@dataclass
class LedgerState:
    """The stored ledger a command log is applied to.

    ``opening_balances`` (account_id, balance) is an optional balance snapshot,
    for example the closing balances of a daily snapshot job. When it is given,
    ``lines`` needs to hold only the lines created after the snapshot, so a
    run does not re-sum the whole history of every account it touches.
    Hold legs of pending transactions are looked up in ``hold_lines`` when it
    is given (it must hold the lines of every transaction that may still be
    pending) and in ``lines`` otherwise.
    """
    accounts: DataFrame
    keys: DataFrame
    transactions: DataFrame
    lines: DataFrame
    opening_balances: DataFrame | None = None
    hold_lines: DataFrame | None = None


@dataclass
class PostingResult:
    """Outcome of a command log: one decision per command plus the derived rows."""
    decisions: DataFrame      # seq, kind, tx_id, accepted, reason, status_after, balance_before
    legs: DataFrame           # seq, tx_id, leg, account_id, amount, created_at
    rounds: int
    fee_account: str | None


def fee_account_id(accounts: DataFrame) -> str | None:
    """The id of the SYSTEM_FEES account (a single fixed account)."""
    row = (accounts.where(F.col("type") == SYSTEM_FEES).select("id").distinct()
           .orderBy("id").limit(1).collect())
    return row[0][0] if row else None


def _latest_status(txs: DataFrame) -> DataFrame:
    """A stored transaction id takes the status (and key) of its latest row.

    Rows written by earlier postings carry ``posted_seq`` and are newer than
    any row without it, whatever their timestamps; otherwise the latest
    ``created_at`` wins.
    """
    if "posted_seq" not in txs.columns:
        txs = txs.withColumn("posted_seq", F.lit(None).cast("long"))
    order = F.struct(F.coalesce(F.col("posted_seq"), F.lit(-1)).alias("p"), F.col("created_at"))
    return txs.groupBy(F.col("id").alias("tx_id")).agg(
        F.max_by(F.struct("status", "idempotency_key", "created_at", "description"),
                 order).alias("stored"))


def prepare(state: LedgerState, cmds: DataFrame, rules: PostingRules) -> DataFrame:
    """Attach every check that does not depend on other commands' outcomes."""
    kind = F.col("kind")
    if not rules.unknown_kinds:
        cmds = cmds.where(kind.isin(list(rules.kinds)))
    is_post = kind.isin(TRANSFER, HOLD)
    is_res = kind.isin(SETTLE, FAIL)
    fee = (F.when(is_post & F.lit(rules.use_fee), F.coalesce("fee", F.lit(0)))
           .otherwise(F.lit(0)).cast("decimal(19,4)"))
    counter = F.when(kind == TRANSFER, F.col("dest_id")).when(kind == HOLD, F.col("suspense_id"))
    amount = F.col("amount")
    static = (F.when(~kind.isin(*KNOWN_KINDS), F.lit("UNKNOWN_KIND"))
              .when(is_post & (amount.isNull() | (amount <= 0) | (fee < 0)), F.lit("INVALID_AMOUNT"))
              .when(is_post & (F.col("source_id").isNull()
                               | (F.lit(rules.require_counterparty) & counter.isNull())),
                    F.lit("MISSING_ACCOUNT")))
    base = cmds.select(
        "seq", "ts", "kind", "tx_id", "idempotency_key", "amount", fee.alias("fee"),
        "source_id", "dest_id", "suspense_id", "description",
        is_post.alias("is_post"), is_res.alias("is_res"),
        # A hold must find its fee covered but only moves the amount.
        (amount + fee).cast("decimal(20,4)").alias("needed"),
        F.when(kind == HOLD, amount).otherwise(amount + fee).cast("decimal(20,4)").alias("debit"),
        static.alias("static_reason"),
        F.coalesce(F.col("source_id").isin(list(rules.exempt_ids)), F.lit(False)).alias("exempt"))

    used = cmds.select("idempotency_key").distinct()
    keys = (state.keys.select(F.col("key_value").alias("idempotency_key"))
            .join(used, "idempotency_key", "left_semi").distinct()
            .withColumn("key_stored", F.lit(True)))
    if rules.check_keys:
        base = base.join(keys, "idempotency_key", "left")
    else:
        base = base.withColumn("key_stored", F.lit(None).cast("boolean"))

    # Only transactions and accounts the log names matter: restrict the stored
    # tables before aggregating them, so a run costs the size of its log plus
    # one filtered scan, not an aggregation of the whole ledger.
    named_tx = cmds.select(F.col("tx_id").alias("id")).distinct()
    txs = state.transactions.join(named_tx, "id", "left_semi")
    leg_source = state.hold_lines if state.hold_lines is not None else state.lines
    tx_lines = leg_source.join(named_tx.withColumnRenamed("id", "transaction_id"),
                               "transaction_id", "left_semi")
    stored = _latest_status(txs)
    legs = hold_legs(state.accounts, tx_lines, txs)
    stored = stored.join(legs, "tx_id", "left").select(
        "tx_id", F.lit(True).alias("tx_stored"), F.col("stored.status").alias("stored_status"),
        F.col("stored.idempotency_key").alias("stored_key"),
        F.col("stored.created_at").alias("stored_created_at"), F.col("stored.description").alias("stored_description"),
        F.col("suspense_id").alias("stored_susp"), F.col("held_amount").alias("stored_held"),
        F.col("source_id").alias("stored_src"))
    base = base.join(stored, "tx_id", "left")
    if not rules.check_tx_ids:
        base = base.withColumn("tx_stored", F.when(F.col("is_res"), F.col("tx_stored")))
    sources = cmds.select(F.col("source_id").alias("account_id")).distinct()
    totals = line_totals(state.lines.join(sources, "account_id", "left_semi"))
    if state.opening_balances is not None:
        snap = state.opening_balances.join(sources, "account_id", "left_semi").select(
            "account_id", F.col("balance").cast(SUM_TYPE).alias("balance"))
        totals = (totals.unionByName(snap).groupBy("account_id")
                  .agg(F.sum("balance").cast(SUM_TYPE).alias("balance")))
    opening = totals.select(F.col("account_id").alias("source_id"),
                            F.col("balance").alias("src_opening"))
    base = base.join(opening, "source_id", "left")
    return (base.withColumn("key_stored", F.coalesce("key_stored", F.lit(False)))
            .withColumn("tx_stored", F.coalesce("tx_stored", F.lit(False)))
            .withColumn("src_opening", F.coalesce("src_opening", F.lit(0).cast(SUM_TYPE))))


def _initial_guess(prepared: DataFrame) -> DataFrame:
    """Optimistic start: accept everything that passes the static checks."""
    ok = (F.col("static_reason").isNull()
          & ~(F.col("is_post") & (F.col("key_stored") | F.col("tx_stored"))))
    return prepared.withColumn("accepted", ok)


def _fold_accounts(batches):
    """Ordered overdraft fold over guarded accounts' debits.

    Input rows are hash-partitioned by (account, seq bucket) and sorted by
    (account, bucket, seq) within the partition, so one pass with a running
    ``spent`` per (account, bucket) decides every debit; state carries across
    Arrow batches of the partition. ``base`` is the balance from the stored
    lines, every other command's effect before this one and the account's own
    debits of earlier buckets. A debit passes when the remaining balance covers
    it (equality passes) and is applied only when the command is accepted.
    """
    group, spent = None, Decimal(0)
    for pdf in batches:
        before, ok = [], []
        for acct, bucket, base, needed, debit, cand in zip(pdf["account"], pdf["_b"], pdf["base"],
                                                           pdf["needed"], pdf["debit"], pdf["candidate"]):
            if (acct, bucket) != group:
                group, spent = (acct, bucket), Decimal(0)
            avail = Decimal(base) - spent
            passes = needed is not None and not pd.isna(needed) and avail >= Decimal(needed)
            if passes and bool(cand):
                spent += Decimal(debit)
            before.append(avail)
            ok.append(bool(passes))
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "balance_before": before,
                            "balance_ok": ok})


FOLD_SCHEMA = "seq long, balance_before decimal(29,4), balance_ok boolean"


def _effects(cur: DataFrame, fee_account: str | None) -> DataFrame:
    """Balance effects (account_id, seq, delta, _own) of the accepted commands.

    ``_own`` marks the debit of a guarded transfer or hold: within its seq
    bucket the fold decides it, so only later buckets count it as an effect.
    """
    acc = cur.where("accepted")
    kind = F.col("kind")

    def neg(c):
        return (-c).cast("decimal(20,4)")

    own_debit = F.struct(F.col("source_id").alias("a"), neg(F.col("debit")).alias("d"),
                         (~F.col("exempt")).alias("o"))

    def leg(a, d):
        return F.struct(a.alias("a"), d.alias("d"), F.lit(False).alias("o"))
    legs = F.when(kind == TRANSFER, F.array(
        own_debit,
        leg(F.col("dest_id"), F.col("amount").cast("decimal(20,4)")),
        F.when(F.col("fee") > 0, leg(F.lit(fee_account), F.col("fee").cast("decimal(20,4)")))))
    legs = legs.when(kind == HOLD, F.array(
        own_debit, leg(F.col("suspense_id"), F.col("amount").cast("decimal(20,4)"))))
    legs = legs.when(kind == SETTLE, F.array(
        leg(F.col("r_susp"), neg(F.col("r_held"))),
        leg(F.col("dest_id"), F.col("r_held").cast("decimal(20,4)"))))
    legs = legs.when(kind == FAIL, F.array(
        leg(F.col("r_susp"), neg(F.col("r_held"))),
        leg(F.col("r_src"), F.col("r_held").cast("decimal(20,4)"))))
    return (acc.select("seq", F.explode(F.filter(legs, lambda x: x.isNotNull())).alias("e"))
            .select(F.col("e.a").alias("account_id"), "seq", F.col("e.d").alias("delta"),
                    F.col("e.o").alias("_own"))
            .where(F.col("account_id").isNotNull() & F.col("delta").isNotNull()))


def seq_buckets(cmds: DataFrame, rows_per_bucket: int) -> tuple[int, int, int]:
    """(first seq, seq span, bucket count) splitting the log into seq ranges.

    Balance windows run per (account, bucket) plus a short prefix over buckets,
    so even an account that appears in every command is spread over
    ``count / rows_per_bucket`` tasks.
    """
    row = cmds.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                   F.count(F.lit(1)).alias("n")).collect()[0]
    if row["n"] == 0:
        return 0, 1, 1
    buckets = max(1, -(-row["n"] // rows_per_bucket))
    return int(row["lo"]), int(row["hi"]) - int(row["lo"]) + 1, buckets


def _bucket(seq_col, bucketing) -> F.Column:
    lo, span, n = bucketing
    if n == 1:
        return F.lit(0).cast("long")
    return F.floor((seq_col - F.lit(lo)).cast("decimal(38,0)") * F.lit(n) / F.lit(span)).cast("long")


def _balance_before(effects: DataFrame, probes: DataFrame, bucketing) -> DataFrame:
    """Each probe's balance from the stored lines and earlier effects on its account.

    Effects and probes are keyed by (account, seq bucket). A window within the
    bucket runs over (seq, tie) so that a probe sees strictly earlier commands,
    leaving out the account's own debits of that bucket (the fold applies
    them); the totals of earlier buckets, own debits included, come from a
    prefix over one row per bucket.
    """
    rows = effects.unionByName(probes).withColumn("_b", _bucket(F.col("seq"), bucketing))
    w = Window.partitionBy("account_id", "_b").orderBy("seq", "_t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    outside = F.when(F.col("_own"), F.lit(0)).otherwise(F.col("delta"))
    running = rows.withColumn("_ext", F.sum(outside).over(w)).where(F.col("_t") == 0)
    if bucketing[2] == 1:
        return running.withColumn("base", (F.col("src_opening") + F.col("_ext")).cast(SUM_TYPE))
    totals = rows.groupBy("account_id", "_b").agg(F.sum("delta").alias("_bsum"))
    wb = Window.partitionBy("account_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select("account_id", "_b", F.coalesce(F.sum("_bsum").over(wb), F.lit(0))
                          .alias("_prior"))
    return (running.join(prior, ["account_id", "_b"], "left")
            .withColumn("base", (F.col("src_opening") + F.coalesce("_prior", F.lit(0))
                                 + F.col("_ext")).cast(SUM_TYPE)))


def _round(cur: DataFrame, rules: PostingRules, fee_account: str | None,
           bucketing=(0, 1, 1)):
    """Re-decide every command from the current guess ``cur.accepted``.

    Returns the decided commands and the intermediate results kept in memory
    for the round, to be released once the decisions are checkpointed.
    """
    drop = [c for c in ("key_first", "tx_first", "creator", "res_first", "r_susp", "r_held",
                        "r_src", "r_key", "balance_before", "balance_ok", "reason",
                        "status_after", "prev_accepted") if c in cur.columns]
    cur = cur.drop(*drop)
    acc = cur.where("accepted")
    posts = acc.where("is_post")
    key_first = posts.groupBy("idempotency_key").agg(F.min("seq").alias("key_first"))
    tx_first = posts.groupBy("tx_id").agg(
        F.min("seq").alias("tx_first"),
        F.min_by(F.struct("kind", "source_id", "suspense_id", "amount", "idempotency_key"),
                 F.col("seq")).alias("creator"))
    res_first = acc.where("is_res").groupBy("tx_id").agg(F.min("seq").alias("res_first"))
    seq = F.col("seq")
    cur = (cur.join(key_first, "idempotency_key", "left")
           .join(tx_first, "tx_id", "left")
           .join(res_first, "tx_id", "left")
           .withColumn("r_susp", F.coalesce("stored_susp", "creator.suspense_id"))
           .withColumn("r_src", F.coalesce("stored_src", "creator.source_id"))
           # A failed hold goes back whole or not at all: without its source line it moves nothing.
           .withColumn("r_held", F.when((F.col("kind") != FAIL) | F.col("r_src").isNotNull(),
                                        F.coalesce("stored_held", "creator.amount")))
           .withColumn("r_key", F.coalesce("stored_key", "creator.idempotency_key")))

    key_dup = F.col("key_stored") | F.coalesce(F.col("key_first") < seq, F.lit(False))
    tx_dup = F.col("tx_stored") | F.coalesce(F.col("tx_first") < seq, F.lit(False))
    if not rules.check_keys:
        key_dup = F.lit(False)
    if not rules.check_tx_ids:
        tx_dup = F.lit(False)
    # The joined commands feed the effects, the probes and the final decision;
    # keep them once instead of recomputing the joins per branch.
    cur = cur.withColumn("_key_dup", key_dup).withColumn("_tx_dup", tx_dup).persist()
    kept = [cur]

    # Balance before each transfer/hold: stored total plus effects of earlier commands.
    # The window runs over effects and probe rows keyed by account; each probe
    # sees the effects of strictly earlier commands (same-seq effects sort after).
    effects = (_effects(cur, fee_account).withColumn("_t", F.lit(1))
               .withColumn("src_opening", F.lit(None).cast(SUM_TYPE))
               .withColumn("debit", F.lit(None).cast("decimal(20,4)"))
               .withColumn("needed", F.lit(None).cast("decimal(20,4)"))
               .withColumn("candidate", F.lit(None).cast("boolean"))
               .withColumn("exempt", F.lit(None).cast("boolean")))
    candidate = F.col("static_reason").isNull() & ~F.col("_key_dup") & ~F.col("_tx_dup")
    probes = cur.where(F.col("is_post") & F.col("source_id").isNotNull()).select(
        F.col("source_id").alias("account_id"), "seq", F.lit(0).cast("decimal(20,4)").alias("delta"),
        F.lit(False).alias("_own"), F.lit(0).alias("_t"), "src_opening", "debit", "needed",
        candidate.alias("candidate"), "exempt")
    running = _balance_before(effects, probes, bucketing).persist()
    kept.append(running)
    # Exempt sources always pass; only guarded accounts need the ordered fold.
    exempt = running.where("exempt").select("seq", F.col("base").alias("balance_before"),
                                            F.lit(True).alias("balance_ok"))
    folded = (running.where(~F.col("exempt"))
              .select(F.col("account_id").alias("account"), "_b", "seq", "needed", "debit", "base", "candidate")
              .repartition("account", "_b").sortWithinPartitions("account", "_b", "seq")
              .mapInPandas(_fold_accounts, FOLD_SCHEMA))
    cur = cur.join(folded.unionByName(exempt), "seq", "left")
    balance_ok = F.col("balance_ok")
    balance_before = F.col("balance_before")

    kind = F.col("kind")
    known = F.col("tx_stored") | F.coalesce(F.col("tx_first") < seq, F.lit(False))
    initial = F.coalesce(F.col("stored_status"),
                         F.when(F.col("creator.kind") == HOLD, F.lit(PENDING))
                         .otherwise(F.lit(SETTLED)))
    not_pending = (initial != PENDING) | F.coalesce(F.col("res_first") < seq, F.lit(False))
    reason = (F.when(F.col("static_reason").isNotNull(), F.col("static_reason"))
              .when(F.col("is_post") & ~balance_ok, F.lit("INSUFFICIENT_BALANCE"))
              .when(F.col("is_post") & F.col("_key_dup"), F.lit("DUPLICATE_KEY"))
              .when(F.col("is_post") & F.col("_tx_dup"), F.lit("DUPLICATE_TX_ID"))
              .when(F.col("is_res") & ~known, F.lit("UNKNOWN_TX"))
              .when(F.col("is_res") & not_pending, F.lit("NOT_PENDING"))
              .when((kind == SETTLE) & (F.col("dest_id").isNull() | (F.lit(rules.require_held_line) & F.col("r_held").isNull())),
                    F.lit("MISSING_ACCOUNT")))
    status_after = (F.when(kind == TRANSFER, F.lit(SETTLED)).when(kind == HOLD, F.lit(PENDING))
                    .when(kind == SETTLE, F.lit(SETTLED)).when(kind == FAIL, F.lit(FAILED)))
    decided = (cur.withColumn("prev_accepted", F.col("accepted"))
               .withColumn("reason", reason)
               .withColumn("accepted", F.col("reason").isNull())
               .withColumn("status_after", F.when(F.col("accepted"), status_after))
               .withColumn("balance_before", F.when(F.col("is_post") & F.col("source_id").isNotNull(),
                                                    balance_before).cast(SUM_TYPE))
               .drop("_key_dup", "_tx_dup"))
    return decided, kept


def apply_log(state: LedgerState, cmds: DataFrame, rules: PostingRules = PostingRules(),
              max_rounds: int | None = None, rows_per_bucket: int = 2_000_000) -> PostingResult:
    """Decide every command of ``cmds`` against ``state`` under ``rules``.

    Returns the decisions and the ledger legs of accepted commands. ``max_rounds``
    only guards against runaway input: reaching it raises instead of returning a
    partial answer.
    """
    spark = cmds.sparkSession
    checkpoint_root(spark)
    fee_account = fee_account_id(state.accounts) if rules.use_fee else None
    cur = _initial_guess(prepare(state, cmds, rules)).checkpoint(eager=True)
    bucketing = seq_buckets(cur, rows_per_bucket)
    rounds = 0
    while True:
        rounds += 1
        decided, kept = _round(cur, rules, fee_account, bucketing)
        nxt = decided.checkpoint(eager=True)
        for df in kept:
            df.unpersist()
        changed = nxt.where(F.col("accepted") != F.col("prev_accepted")).limit(1).count()
        cur = nxt
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"posting did not converge within {max_rounds} rounds")
    decisions = cur.select("seq", "kind", "tx_id", "idempotency_key", "ts", "accepted", "reason",
                           "status_after", "source_id", "balance_before", "r_key",
                           "stored_created_at", "stored_description")
    return PostingResult(decisions=decisions, legs=_legs(cur, fee_account), rounds=rounds,
                         fee_account=fee_account)


def _legs(cur: DataFrame, fee_account: str | None) -> DataFrame:
    """Ledger legs of accepted commands, numbered per command, dated at the command."""
    kind = F.col("kind")
    amt = F.col("amount")

    def leg(n, a, d):
        return F.struct(F.lit(n).alias("leg"), a.alias("account_id"),
                        d.cast("decimal(19,4)").alias("amount"))
    arr = (F.when(kind == TRANSFER, F.array(
        leg(0, F.col("source_id"), -(amt + F.col("fee"))), leg(1, F.col("dest_id"), amt),
        F.when(F.col("fee") > 0, leg(2, F.lit(fee_account), F.col("fee")))))
        .when(kind == HOLD, F.array(leg(0, F.col("source_id"), -amt),
                                    leg(1, F.col("suspense_id"), amt)))
        .when(kind == SETTLE, F.array(leg(0, F.col("r_susp"), -F.col("r_held")),
                                      leg(1, F.col("dest_id"), F.col("r_held"))))
        .when(kind == FAIL, F.array(leg(0, F.col("r_susp"), -F.col("r_held")),
                                    leg(1, F.col("r_src"), F.col("r_held")))))
    return (cur.where("accepted")
            .select("seq", "tx_id", F.col("ts").alias("created_at"),
                    F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("l"))
            .select("seq", "tx_id", F.col("l.leg").cast("int").alias("leg"),
                    F.col("l.account_id").alias("account_id"), F.col("l.amount").alias("amount"),
                    "created_at")
            # A stored hold that lost its lines has nothing left to move.
            .where(F.col("account_id").isNotNull() & F.col("amount").isNotNull()))


def ledger_rows(result: PostingResult, commands: DataFrame, currency: str = "VND") -> dict:
    """The rows a decided log adds to the ledger tables.

    lines        -- one per leg, with an id derived from (tx_id, seq, leg)
    transactions -- new transactions with their final status, and a new row for
                    each resolved transaction created before this log,
                    which keeps its description and creation time
    keys         -- claimed or updated keys with their status; expiry one hour
                    after creation
    rejects      -- refused commands with their reason
    Transaction rows carry ``posted_seq`` so that later logs read them as newest.
    """
    d = result.decisions
    lines = result.legs.select(
        derived_uuid("tx_id", "seq", "leg").alias("id"), F.col("tx_id").alias("transaction_id"),
        "account_id", "amount", F.lit(currency).alias("currency"), "created_at")
    acc = d.where("accepted").join(commands.select("seq", "description"), "seq", "left")
    created = acc.where(F.col("kind").isin(TRANSFER, HOLD)).select(
        F.col("tx_id").alias("id"), "idempotency_key", "description", "status_after", "ts", "seq")
    resolved = acc.where(F.col("kind").isin(SETTLE, FAIL)).select(
        F.col("tx_id").alias("id"), F.col("status_after").alias("resolution"),
        F.col("seq").alias("res_seq"), "r_key", "stored_created_at", "stored_description")
    new_txs = (created.join(resolved.select("id", "resolution", "res_seq"), "id", "left")
               .select("id", "idempotency_key", "description",
                       F.coalesce("resolution", "status_after").alias("status"),
                       F.col("ts").alias("created_at"),
                       F.greatest("seq", F.coalesce("res_seq", "seq")).alias("posted_seq")))
    old_txs = resolved.join(created.select("id"), "id", "left_anti").select(
        "id", F.col("r_key").alias("idempotency_key"), F.col("stored_description").alias("description"),
        F.col("resolution").alias("status"), F.col("stored_created_at").alias("created_at"),
        F.col("res_seq").alias("posted_seq"))
    transactions = new_txs.unionByName(old_txs)
    key_status = (F.when(F.col("status") == SETTLED, F.lit(COMPLETED))
                  .when(F.col("status") == PENDING, F.lit(PROCESSING))
                  .when(F.col("status") == FAILED, F.lit(FAILED)))
    keys = transactions.where(F.col("idempotency_key").isNotNull()).select(
        F.col("idempotency_key").alias("key_value"), key_status.alias("status"), "created_at",
        (F.col("created_at") + F.expr("INTERVAL 1 HOUR")).alias("expires_at"))
    rejects = d.where(~F.col("accepted")).select("seq", "kind", "tx_id", "idempotency_key", "reason")
    return {"lines": lines, "transactions": transactions, "keys": keys, "rejects": rejects}


def admit_idempotent(cmds: DataFrame, keys: DataFrame) -> DataFrame:
    """Whether each transfer or hold may claim its key: a key posts at most once, ever.

    Balances are ignored here, so the first use of a key not already stored is
    the one admitted; no ordering fold is needed.
    """
    posts = cmds.where(F.col("kind").isin(TRANSFER, HOLD))
    stored = keys.select(F.col("key_value").alias("idempotency_key")).distinct() \
        .withColumn("_stored", F.lit(True))
    first = posts.groupBy("idempotency_key").agg(F.min("seq").alias("_first"))
    return (posts.join(stored, "idempotency_key", "left").join(first, "idempotency_key", "left")
            .select("seq", "idempotency_key",
                    (F.col("_stored").isNull() & (F.col("_first") == F.col("seq"))).alias("admitted")))


def transition_status(txs: DataFrame, cmds: DataFrame) -> DataFrame:
    """Resolve stored transactions named by settle or fail commands.

    Only PENDING may change and the lowest-seq command decides; later commands
    never change a SETTLED or FAILED status. Unknown ids give no row.
    """
    res = cmds.where(F.col("kind").isin(SETTLE, FAIL)).groupBy(F.col("tx_id").alias("id")).agg(
        F.min_by(F.struct("seq", "kind"), F.col("seq")).alias("first"))
    # Only named transactions are grouped, not the whole table.
    stored = _latest_status(txs.join(res, "id", "left_semi")).select(F.col("tx_id").alias("id"),
                                        F.col("stored.status").alias("status_before"))
    j = stored.join(res, "id", "inner")
    pending = F.col("status_before") == PENDING
    after = F.when(pending, F.when(F.col("first.kind") == SETTLE, F.lit(SETTLED))
                   .otherwise(F.lit(FAILED))).otherwise(F.col("status_before"))
    return j.select("id", "status_before", after.alias("status_after"),
                    F.when(pending, F.col("first.seq")).alias("decided_by"))


def replay_response(cmds: DataFrame, keys: DataFrame, txs: DataFrame) -> DataFrame:
    """Answer repeated requests with the stored outcome of the original request.

    One row per transfer or hold whose key is already stored: the earliest-created
    stored transaction carrying that key and its status, and the key's status.
    """
    posts = cmds.where(F.col("kind").isin(TRANSFER, HOLD))
    k = keys.select(F.col("key_value").alias("idempotency_key"), F.col("status").alias("key_status"))
    used = posts.select("idempotency_key").distinct()
    orig = (txs.join(used, "idempotency_key", "left_semi").groupBy("idempotency_key")
            .agg(F.min_by(F.struct("id", "status"), F.struct("created_at", "id")).alias("o")))
    return (posts.join(k, "idempotency_key", "inner").join(orig, "idempotency_key", "left")
            .select("seq", "idempotency_key", F.col("o.id").alias("original_tx_id"),
                    F.col("o.status").alias("original_status"), "key_status"))


def idempotency_key_state(keys: DataFrame, txs: DataFrame, as_of) -> DataFrame:
    """Each stored key's status following its transaction's outcome, with expiry."""
    latest = (txs.where(F.col("idempotency_key").isNotNull()).groupBy("idempotency_key")
              .agg(F.max_by(F.col("status"), F.col("created_at")).alias("tx_status")))
    mapped = (F.when(F.col("tx_status") == SETTLED, F.lit(COMPLETED))
              .when(F.col("tx_status") == PENDING, F.lit(PROCESSING))
              .when(F.col("tx_status") == FAILED, F.lit(FAILED)))
    return (keys.join(latest, keys["key_value"] == latest["idempotency_key"], "left")
            .select("key_value", F.coalesce(mapped, F.col("status")).alias("status"), "expires_at",
                    (F.col("expires_at") <= F.lit(as_of).cast("timestamp")).alias("is_expired")))



def key_expiry_report(keys: DataFrame, as_of) -> DataFrame:
    """Stored keys already past their expiry at ``as_of``, per creation day and status.

    Keys are never released for reuse, so these rows are the keys a retention
    policy would have freed.
    """
    expired = keys.where(F.col("expires_at") <= F.lit(as_of).cast("timestamp"))
    return (expired.groupBy(F.to_date("created_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.count_if(F.col("response_payload").isNotNull()).alias("with_payload")))
