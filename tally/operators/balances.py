"""Balances, statements and turnover computed from ledger lines.

A balance is never stored: it is the sum of an account's lines. Sums are
aggregated per account before any join, so the gateway and suspense accounts
(each about a tenth of all lines) are reduced on the map side and never skew a
join or a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.joins import spread_join
from tally.constants import GATEWAY_ID

SUM_TYPE = "decimal(29,4)"


def zero():
    """Decimal zero of the sum type."""
    return F.lit(0).cast(SUM_TYPE)


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account id; repeated registrations of an id are copies."""
    return accounts.dropDuplicates(["id"])


def line_totals(lines: DataFrame) -> DataFrame:
    """Exact total of lines per account_id (currency and status ignored)."""
    return lines.groupBy("account_id").agg(F.sum("amount").cast(SUM_TYPE).alias("balance"))


def account_balance(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance of every known account; 0 when it has no lines."""
    ids = accounts.select(F.col("id").alias("account_id")).distinct()
    return (ids.join(line_totals(lines), "account_id", "left")
            .select("account_id", F.coalesce("balance", zero()).alias("balance")))


def balance_as_of(lines: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Balance of every known account counting lines created at or before ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp")
    return account_balance(lines.where(F.col("created_at") <= cutoff), accounts)


def negative_balances(lines: DataFrame, accounts: DataFrame,
                      exempt_ids: tuple[str, ...] = (GATEWAY_ID,)) -> DataFrame:
    """Guarded accounts whose balance is below zero, with their type."""
    acc = distinct_accounts(accounts).where(~F.col("id").isin(list(exempt_ids)))
    ids = acc.select(F.col("id").alias("account_id"), "type")
    return (ids.join(line_totals(lines), "account_id", "left")
            .select("account_id", "type", F.coalesce("balance", zero()).alias("balance"))
            .where(F.col("balance") < 0))


def account_turnover(lines: DataFrame) -> DataFrame:
    """Money in, money out, line count and first/last activity per account."""
    amt = F.col("amount")
    return lines.groupBy("account_id").agg(
        F.coalesce(F.sum(F.when(amt > 0, amt)), zero()).cast(SUM_TYPE).alias("credits"),
        F.coalesce(F.sum(F.when(amt < 0, amt)), zero()).cast(SUM_TYPE).alias("debits"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per (account, UTC day): net amount and line count."""
    return (lines.groupBy("account_id", F.to_date("created_at").alias("day"))
            .agg(F.sum("amount").cast(SUM_TYPE).alias("day_net"),
                 F.count(F.lit(1)).alias("line_count")))


def daily_balance_snapshot(lines: DataFrame) -> DataFrame:
    """Closing balance, net movement and line count per account and active day.

    The running sum runs over one row per active day, not per line, so even the
    busiest account contributes only as many rows as it has days.
    """
    days = daily_totals(lines)
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.select("account_id", "day", "day_net", "line_count",
                       F.sum("day_net").over(w).cast(SUM_TYPE).alias("closing_balance"))


def account_statement(lines: DataFrame, grain: str = "hour") -> DataFrame:
    """Every line with the account's running balance after it, in (created_at, id) order.

    Two-level running sum: an opening balance per (account, ``grain`` bucket)
    from per-bucket totals, plus a running sum within the bucket. The window
    over lines is keyed by (account, bucket), so a busy account is spread over
    as many tasks as it has active hours instead of one. Lines equal in
    created_at and id are peers and see each other (RANGE frame).
    """
    bucketed = lines.withColumn("_bucket", F.date_trunc(grain, "created_at"))
    totals = bucketed.groupBy("account_id", "_bucket").agg(F.sum("amount").alias("_net"))
    wb = Window.partitionBy("account_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    opening = totals.select("account_id", "_bucket",
                            F.coalesce(F.sum("_net").over(wb), zero()).alias("_opening"))
    wl = Window.partitionBy("account_id", "_bucket").orderBy("created_at", "id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = bucketed.withColumn("_run", F.sum("amount").over(wl))
    return (within.join(opening, ["account_id", "_bucket"], "inner")
            .select("account_id", F.col("id").alias("line_id"), "transaction_id", "created_at",
                    "amount", (F.col("_opening") + F.col("_run")).cast(SUM_TYPE)
                    .alias("balance_after")))


def currency_consistency(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines of known accounts recorded in a currency other than the account's.

    Accounts are compared with the few currencies their lines use; only lines
    of the pairs that differ are then looked up, spread over tasks.
    """
    acc = distinct_accounts(accounts).select(F.col("id").alias("account_id"),
                                             F.col("currency").alias("account_currency"))
    differing = (lines.select("account_id", "currency").distinct().join(acc, "account_id")
                 .where(F.col("currency") != F.col("account_currency")))
    return (spread_join(lines, differing, ["account_id", "currency"], "id")
            .select(F.col("id").alias("line_id"), "account_id",
                    F.col("currency").alias("line_currency"), "account_currency"))


def statement_period(lines: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    """Per known account: opening balance at ``start``, movements in [start, end), closing.

    One pass over the lines: each line is classed as before the period or
    inside it, and both sums come from the same per-account aggregate.
    """
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    amt = F.col("amount")
    before = F.col("created_at") < s
    inside = (F.col("created_at") >= s) & (F.col("created_at") < e)
    per = lines.where(F.col("created_at") < e).groupBy("account_id").agg(
        F.sum(F.when(before, amt)).alias("_open"),
        F.sum(F.when(inside & (amt > 0), amt)).alias("_cr"),
        F.sum(F.when(inside & (amt < 0), amt)).alias("_dr"),
        F.count_if(inside).alias("line_count"))
    ids = accounts.select(F.col("id").alias("account_id")).distinct()
    out = ids.join(per, "account_id", "left")
    opening = F.coalesce("_open", zero()).cast(SUM_TYPE)
    credits = F.coalesce("_cr", zero()).cast(SUM_TYPE)
    debits = F.coalesce("_dr", zero()).cast(SUM_TYPE)
    return out.select("account_id", opening.alias("opening_balance"), credits.alias("credits"),
                      debits.alias("debits"), F.coalesce("line_count", F.lit(0)).alias("line_count"),
                      (opening + credits + debits).cast(SUM_TYPE).alias("closing_balance"))


def dormant_accounts(lines: DataFrame, accounts: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Known accounts with a non-zero balance and no line in the ``days`` before ``as_of``.

    Balances and last activity count lines created up to ``as_of``; an account
    that never had a line has a zero balance and is not dormant.
    """
    cutoff = F.lit(as_of).cast("timestamp")
    per = (lines.where(F.col("created_at") <= cutoff).groupBy("account_id")
           .agg(F.sum("amount").cast(SUM_TYPE).alias("balance"),
                F.max("created_at").alias("last_activity")))
    acc = distinct_accounts(accounts).select(F.col("id").alias("account_id"), "type")
    quiet = cutoff - F.expr(f"INTERVAL {int(days)} DAYS")
    return (acc.join(per, "account_id", "inner")
            .where((F.col("balance") != 0) & (F.col("last_activity") < quiet))
            .select("account_id", "type", "balance", "last_activity"))
