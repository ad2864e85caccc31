"""Integrity audits of the ledger tables: references, zero sums, keys, suspense.

Each rule is one anti join or one grouped count. The stored tables have no
foreign keys, so these checks are the only guard against orphaned or
unbalanced postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.constants import PENDING, SETTLED, SUSPENSE
from tally.functions.columns import iso_micros
from tally.operators.joins import spread_join
from tally.operators.quantiles import nearest_rank
from tally.operators.balances import SUM_TYPE, distinct_accounts, zero


def _subject(df: DataFrame, rule: str, col: str, name: str = "subject_id") -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.col(col).alias(name))


def check_relationships(accounts: DataFrame, keys: DataFrame, txs: DataFrame,
                        lines: DataFrame) -> DataFrame:
    """Broken references: one row per distinct (rule, subject_id)."""
    tx_ids = txs.select(F.col("id").alias("transaction_id")).distinct()
    acc_ids = accounts.select(F.col("id").alias("account_id")).distinct()
    key_ids = keys.select(F.col("key_value").alias("idempotency_key")).distinct()
    no_tx = _subject(lines.join(tx_ids, "transaction_id", "left_anti"), "LINE_NO_TRANSACTION", "id")
    # One account may own a large share of all lines, so accounts are checked before lines.
    unknown = lines.select("account_id").distinct().join(acc_ids, "account_id", "left_anti")
    no_acc = _subject(spread_join(lines, unknown, ["account_id"], "id", "left_semi").select("id").unionAll(
        lines.where(F.col("account_id").isNull()).select("id")), "LINE_NO_ACCOUNT", "id")
    line_tx = lines.select(F.col("transaction_id").alias("id")).distinct()
    no_lines = _subject(txs.join(line_tx, "id", "left_anti"), "TRANSACTION_NO_LINES", "id")
    keyed = txs.where(F.col("idempotency_key").isNotNull())
    no_key = _subject(txs.where(F.col("idempotency_key").isNull())
                      .unionByName(keyed.join(key_ids, "idempotency_key", "left_anti")),
                      "TRANSACTION_NO_KEY", "id")
    shared = _subject(keyed.groupBy("idempotency_key")
                      .agg(F.count_distinct("id").alias("n")).where("n >= 2"),
                      "KEY_SHARED", "idempotency_key")
    return no_tx.unionByName(no_acc).unionByName(no_lines).unionByName(no_key) \
        .unionByName(shared).distinct()


def check_zero_sum(lines: DataFrame) -> DataFrame:
    """Transactions whose lines do not sum to zero or touch fewer than two accounts."""
    agg = lines.groupBy("transaction_id").agg(
        F.sum("amount").cast(SUM_TYPE).alias("line_sum"),
        F.count_distinct("account_id").alias("account_count"),
        F.count(F.lit(1)).alias("line_count"))
    return agg.where((F.col("line_sum") != 0) | (F.col("account_count") < 2))


def duplicated_keys(df: DataFrame, table: str, key_text) -> DataFrame:
    return (df.groupBy(key_text.alias("key_text")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1").select(F.lit(table).alias("table_name"), "key_text",
                                              "occurrences"))


def check_primary_keys(accounts: DataFrame, keys: DataFrame, txs: DataFrame,
                       lines: DataFrame) -> DataFrame:
    """Primary-key values occurring in more than one row of the four ledger tables."""
    def id_time(df):
        return F.concat_ws("|", F.col("id"), iso_micros("created_at"))

    return (duplicated_keys(accounts, "accounts", F.col("id"))
            .unionByName(duplicated_keys(keys, "idempotency_keys", F.col("key_value")))
            .unionByName(duplicated_keys(txs, "ledger_transactions", id_time(txs)))
            .unionByName(duplicated_keys(lines, "ledger_lines", id_time(lines))))


def stuck_pending(txs: DataFrame, as_of, minutes: int = 15, warn_above: int = 50) -> DataFrame:
    """Rows PENDING since strictly before ``as_of - minutes``; warning above 50."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    n = txs.where((F.col("status") == PENDING) & (F.col("created_at") < cutoff)).agg(
        F.count(F.lit(1)).alias("stuck_count"))
    return n.select("stuck_count", (F.col("stuck_count") > warn_above).alias("warning"))


def suspense_account_ids(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("type") == SUSPENSE).select(
        F.col("id").alias("account_id")).distinct()


def pending_ids(txs: DataFrame) -> DataFrame:
    return txs.where(F.col("status") == PENDING).select(
        F.col("id").alias("transaction_id")).distinct()


def suspense_reconciliation(accounts: DataFrame, lines: DataFrame, txs: DataFrame) -> DataFrame:
    """Total suspense balance against the total held by pending transactions.

    One pass over the suspense lines: each line is flagged pending or not by a
    left join on distinct pending ids, then both totals come from one aggregate.
    """
    susp = lines.join(suspense_account_ids(accounts), "account_id", "left_semi")
    flagged = susp.join(pending_ids(txs).withColumn("_p", F.lit(True)), "transaction_id", "left")
    amt = F.col("amount")
    agg = flagged.agg(
        F.coalesce(F.sum(amt), zero()).cast(SUM_TYPE).alias("suspense_balance"),
        F.coalesce(F.sum(F.when(F.col("_p") & (amt > 0), amt)), zero()).cast(SUM_TYPE)
        .alias("pending_held"))
    gap = (F.col("suspense_balance") - F.col("pending_held")).cast(SUM_TYPE)
    return agg.select("suspense_balance", "pending_held", gap.alias("gap"),
                      (gap != 0).alias("critical"))


def hold_legs(accounts: DataFrame, lines: DataFrame, txs: DataFrame) -> DataFrame:
    """For each pending transaction: suspense account, held amount and source account.

    The suspense leg is the line on a SUSPENSE account and the source leg a line
    on any other account; the smallest line id wins when several qualify.
    """
    pend = pending_ids(txs)
    pending_lines = lines.join(pend, "transaction_id", "left_semi")
    # Only the accounts these lines use need a type; the account table is not
    # de-duplicated as a whole.
    used = pending_lines.select(F.col("account_id").alias("id")).distinct()
    types = distinct_accounts(accounts.join(used, "id", "left_semi")).select(
        F.col("id").alias("account_id"), "type")
    # Suspense accounts hold a line of every hold, so their lines are dealt to many tasks.
    legs = (spread_join(pending_lines, types, ["account_id"], "id", "left")
            .withColumn("_s", F.coalesce(F.col("type") == SUSPENSE, F.lit(False))))
    leg = F.struct("id", "account_id", "amount")
    picked = legs.groupBy("transaction_id").agg(
        F.min(F.when(F.col("_s"), leg)).alias("susp"),
        F.min(F.when(~F.col("_s"), leg)).alias("src"))
    return (pend.join(picked, "transaction_id", "left")
            .select(F.col("transaction_id").alias("tx_id"),
                    F.col("susp.account_id").alias("suspense_id"),
                    F.col("susp.amount").alias("held_amount"),
                    F.col("src.account_id").alias("source_id")))


def pending_queue_age(accounts: DataFrame, lines: DataFrame, txs: DataFrame, as_of,
                      minutes: int = 15) -> DataFrame:
    """Per suspense account: waiting holds, amount held, oldest hold, holds over 15 min."""
    created = (txs.where(F.col("status") == PENDING).groupBy(F.col("id").alias("tx_id"))
               .agg(F.min("created_at").alias("created_at")))
    legs = hold_legs(accounts, lines, txs)
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return (created.join(legs, "tx_id", "left").groupBy("suspense_id").agg(
        F.count(F.lit(1)).alias("pending_count"),
        F.coalesce(F.sum("held_amount"), zero()).cast(SUM_TYPE).alias("held_total"),
        F.min("created_at").alias("oldest_created_at"),
        F.count_if(F.col("created_at") < cutoff).alias("over_15_min")))


def settlement_lag(accounts: DataFrame, lines: DataFrame, txs: DataFrame,
                   internal_ms: float = 1000.0, external_ms: float = 300000.0,
                   share: float = 0.99) -> DataFrame:
    """Time settled transactions spent pending, against the internal and external targets.

    lag = latest line time minus the earliest SETTLED row's creation time. A
    transaction with a line on a SUSPENSE account was a hold (external).
    The 99th percentile is nearest-rank, found by distributed selection
    (``tally.operators.quantiles``) because one class can hold almost every
    transaction.
    """
    settled = (txs.where(F.col("status") == SETTLED).groupBy(F.col("id").alias("transaction_id"))
               .agg(F.min("created_at").alias("settled_at")))
    susp = suspense_account_ids(accounts).withColumn("_s", F.lit(True))
    of_settled = lines.join(settled.select("transaction_id"), "transaction_id", "left_semi")
    per_tx = (spread_join(of_settled, susp, ["account_id"], "id", "left")
              .groupBy("transaction_id").agg(F.max("created_at").alias("last_line"),
                                             F.max(F.coalesce("_s", F.lit(False))).alias("hold")))
    lag = ((F.unix_micros("last_line") - F.unix_micros("settled_at")) / F.lit(1000.0))
    joined = per_tx.join(settled, "transaction_id", "inner").select(
        F.when(F.col("hold"), F.lit("external")).otherwise(F.lit("internal")).alias("class"),
        lag.alias("lag_ms"))
    target = F.when(F.col("class") == "external", F.lit(external_ms)).otherwise(F.lit(internal_ms))
    out = joined.groupBy("class").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.avg((F.col("lag_ms") < target).cast("double")).alias("within_target"))
    p99 = nearest_rank(joined, ["class"], "lag_ms", share, name="p99_ms")
    return (out.join(p99, "class", "left")
            .select("class", "tx_count", "p99_ms", "within_target",
                    (F.col("within_target") >= share).alias("met")))


def ledger_audit(accounts: DataFrame, keys: DataFrame, txs: DataFrame,
                 lines: DataFrame) -> DataFrame:
    """All integrity findings as (rule, subject)."""
    rel = check_relationships(accounts, keys, txs, lines).select(
        "rule", F.col("subject_id").alias("subject"))
    unbalanced = check_zero_sum(lines).select(F.lit("NOT_ZERO_SUM").alias("rule"),
                                        F.col("transaction_id").alias("subject"))
    dup = check_primary_keys(accounts, keys, txs, lines).select(
        F.lit("DUPLICATE_KEY").alias("rule"),
        F.concat_ws("|", "table_name", "key_text").alias("subject"))
    gap = suspense_reconciliation(accounts, lines, txs).where("critical").select(
        F.lit("SUSPENSE_GAP").alias("rule"), F.lit("suspense").alias("subject"))
    return rel.unionByName(unbalanced).unionByName(dup).unionByName(gap).distinct()


def cdc_ledger_reconciliation(feed_lines: DataFrame, lines: DataFrame, since) -> DataFrame:
    """Compare the ledger (lines created since ``since``) with valid feed line records.

    Rows are identified by (id, created_at). Each side is reduced to the
    smallest and largest value tuple per identity; equal extremes on both sides
    mean every delivered record agrees with the ledger.
    """
    vals = F.struct("transaction_id", "account_id", "amount", "currency")

    def side(df, tag):
        return df.groupBy("id", "created_at").agg(F.min(vals).alias(f"{tag}_lo"),
                                                  F.max(vals).alias(f"{tag}_hi"))

    ledger = side(lines.where(F.col("created_at") >= F.lit(since).cast("timestamp")), "l")
    feed = side(feed_lines, "f")
    j = ledger.join(feed, ["id", "created_at"], "full_outer")
    issue = (F.when(F.col("f_lo").isNull(), F.lit("MISSING_IN_FEED"))
             .when(F.col("l_lo").isNull(), F.lit("EXTRA_IN_FEED"))
             .when((F.col("l_lo") != F.col("f_lo")) | (F.col("l_hi") != F.col("f_hi"))
                   | (F.col("l_lo") != F.col("l_hi")), F.lit("MISMATCH")))
    return j.select(F.col("id").alias("line_id"), "created_at", issue.alias("issue")) \
        .where(F.col("issue").isNotNull())


# Age buckets of waiting holds, in seconds: (label, upper bound exclusive).
AGE_BUCKETS = [("under_1m", 60), ("1m_15m", 900), ("15m_1h", 3600), ("1h_1d", 86400)]


def hold_aging_buckets(accounts: DataFrame, lines: DataFrame, txs: DataFrame, as_of) -> DataFrame:
    """Pending holds per suspense account and age bucket, with the amount held.

    Age is ``as_of`` minus the hold's earliest PENDING row; holds created after
    ``as_of`` fall in 'after_as_of' and holds older than a day in 'over_1d'.
    """
    created = (txs.where(F.col("status") == PENDING).groupBy(F.col("id").alias("tx_id"))
               .agg(F.min("created_at").alias("created_at")))
    legs = hold_legs(accounts, lines, txs)
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("created_at")) / F.lit(1e6)
    bucket = F.when(age < 0, F.lit("after_as_of"))
    for label, upper in AGE_BUCKETS:
        bucket = bucket.when(age < upper, F.lit(label))
    bucket = bucket.otherwise(F.lit("over_1d"))
    return (created.join(legs, "tx_id", "left").groupBy("suspense_id", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("holds"),
                 F.coalesce(F.sum("held_amount"), zero()).cast(SUM_TYPE).alias("held_total")))


def fee_revenue_by_month(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Fees credited to SYSTEM_FEES accounts per month: total, lines and transactions."""
    fees = accounts.where(F.col("type") == "SYSTEM_FEES").select(
        F.col("id").alias("account_id")).distinct()
    fee_lines = lines.where(F.col("amount") > 0).join(fees, "account_id", "left_semi")
    return (fee_lines.groupBy((F.year("created_at") * 100 + F.month("created_at")).cast("int")
                              .alias("yyyymm"), "account_id")
            .agg(F.sum("amount").cast(SUM_TYPE).alias("fee_total"),
                 F.count(F.lit(1)).alias("fee_lines"),
                 F.count_distinct("transaction_id").alias("tx_count")))
