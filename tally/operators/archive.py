"""Move ledger lines of closed years out of the live ledger and carry their balances forward."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.constants import PENDING
from tally.functions.columns import derived_uuid

BALANCE = "decimal(29,4)"


def split_closed(lines: DataFrame, txs: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """(archived, kept): lines created before ``cutoff`` go, except those of transactions still pending."""
    old = F.coalesce(F.col("created_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    pending = txs.where((F.col("status") == PENDING) & F.col("id").isNotNull()).select(F.col("id").alias("transaction_id")).distinct()
    closed = lines.where(old)
    return (closed.join(pending, "transaction_id", "left_anti").select(lines.columns),
            lines.where(~old).unionByName(closed.join(pending, "transaction_id", "left_semi").select(lines.columns)))


def opening_lines(archived: DataFrame, cutoff: str) -> DataFrame:
    """One line per account and currency that stands for all its archived lines."""
    # The text of both keys tells a null from an empty one.
    name = F.to_json(F.struct("account_id", "currency"))
    return archived.groupBy("account_id", "currency").agg(F.sum("amount").cast(BALANCE).alias("amount")).select(
        derived_uuid(F.lit("opening"), F.lit(cutoff), name).alias("id"), F.lit(None).cast("string").alias("transaction_id"),
        "account_id", "amount", "currency", F.lit(cutoff).cast("timestamp").alias("created_at"), F.lit(True).alias("opening"))


def changed_balances(before: DataFrame, after: DataFrame) -> DataFrame:
    """Accounts and currencies whose total differs between two ledgers."""
    both = before.select("account_id", "currency", F.col("amount").cast(BALANCE).alias("amount")).unionAll(
        after.select("account_id", "currency", (-F.col("amount")).cast(BALANCE)))
    return both.groupBy("account_id", "currency").agg(F.sum("amount").alias("gap")).where("gap != 0")
