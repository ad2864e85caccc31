"""Balances at many moments, and which deposit paid for what.

Both follow an account's money in order. Rows are dealt to ranges of (account,
order) of about equal size, so an account that holds a third of all lines is
spread over many tasks; what a range needs to know of those before it (a total, the
last deposit) is carried over from one small row per account and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.balances import SUM_TYPE
from tally.session import stored

#: Rows that one task sorts at most, apart from equal ones.
ROWS_PER_RANGE = 500_000


def in_ranges(rows: DataFrame, *order: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``_range``, the number of the row's range in the order of ``order``; equal rows share one.

    The number of ranges grows with the rows, so their size doesn't. The rows are
    written once: the ranges' borders come from a sample.
    """
    n = -(-rows.count() // rows_per_range)
    if n > 1:
        ranged = rows.repartitionByRange(max(n, rows.sparkSession.sparkContext.defaultParallelism), *order)
    else:
        ranged = rows.repartitionByRange(*order)
    return stored(ranged.withColumn("_range", F.spark_partition_id()), "ranges")


def carried(ranged: DataFrame, key: str, summary: dict[str, F.Column], before: dict[str, F.Column],
            after: dict[str, F.Column] | None = None) -> DataFrame:
    """Add to every row what its ``key``'s earlier and later ranges hand over.

    ``summary`` aggregates one range; ``before`` and ``after`` combine summaries.
    Rows are dealt to as many tasks as there are ranges.
    """
    tasks = (ranged.agg(F.max("_range")).first()[0] or 0) + 1
    each = ranged.groupBy(key, "_range").agg(*(c.alias(n) for n, c in summary.items()))
    ranges = Window.partitionBy(key).orderBy("_range")
    earlier, later = ranges.rowsBetween(Window.unboundedPreceding, -1), ranges.rowsBetween(1, Window.unboundedFollowing)
    handed = each.select(key, "_range", *(c.over(earlier).alias(n) for n, c in before.items()),
                         *(c.over(later).alias(n) for n, c in (after or {}).items()))
    return (ranged.repartition(tasks, key, "_range")
            .join(handed.repartition(tasks, key, "_range").hint("shuffle_hash"), [key, "_range"]))


def balances_at(lines: DataFrame, questions: DataFrame) -> DataFrame:
    """Balance of each distinct question (account_id, at), lines created at that very moment included.

    Questions about unknown accounts or times before the first line give 0.
    """
    asked = questions.select("account_id", "at").distinct().select(
        "account_id", "at", F.lit(0).cast("decimal(19,4)").alias("amount"), F.lit(True).alias("asked"))
    moves = lines.select("account_id", F.col("created_at").alias("at"), "amount", F.lit(False).alias("asked"))
    rows = carried(in_ranges(moves.unionByName(asked), "account_id", "at"), "account_id",
                   {"_net": F.sum("amount")}, {"_opening": F.sum("_net")})
    so_far = Window.partitionBy("account_id", "_range").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.coalesce("_opening", F.lit(0)) + F.sum("amount").over(so_far)
    return rows.withColumn("balance", balance.cast(SUM_TYPE)).where("asked").select("account_id", "at", "balance")


def spent_deposits(lines: DataFrame) -> DataFrame:
    """Match debits to the credits that paid them, oldest money first, per account.

    Laid end to end in order, an account's credits and its debits each fill a
    stretch of money from zero. A debit is paid by the credits that lie over it.
    Every credit's and debit's beginning is a point on that stretch; between two
    neighbouring points lie one credit and one debit, so one sorted pass finds all
    matches without comparing pairs. A debit's part beyond the last credit has no
    credit.
    """
    is_credit = F.col("amount") > 0
    money = lines.where("amount != 0").select(
        "account_id", "created_at", "id", F.abs("amount").cast(SUM_TYPE).alias("size"), is_credit.alias("credit"), "amount")
    order = ["created_at", "id", "amount"]
    each = {"_c": F.sum(F.when(F.col("credit"), F.col("size"))), "_d": F.sum(F.when(~F.col("credit"), F.col("size")))}
    ranged = carried(in_ranges(money, "account_id", *order), "account_id", each, {"_credits": F.sum("_c"), "_debits": F.sum("_d")})
    within = Window.partitionBy("account_id", "_range", "credit").orderBy(
        "created_at", "id", "amount").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.when(F.col("credit"), F.col("_credits")).otherwise(F.col("_debits")), F.lit(0))
    begin = (earlier + F.coalesce(F.sum("size").over(within), F.lit(0))).cast(SUM_TYPE)
    line = F.struct(F.col("id"), F.col("created_at").alias("at"))
    points = ranged.withColumn("begin", begin).select(
        "account_id", "begin", F.when(F.col("credit"), line).alias("credit"), F.when(~F.col("credit"), line).alias("debit"))
    # Where all credits or all debits end, "none" begins.
    none = F.struct(F.lit(None).cast("string").alias("id"), F.lit(None).cast("timestamp").alias("at"))
    ends = money.groupBy("account_id").agg(*(F.coalesce(c, F.lit(0)).cast(SUM_TYPE).alias(n) for n, c in each.items()))
    points = (points.unionByName(ends.select("account_id", F.col("_c").alias("begin"), none.alias("credit"), F.lit(None).alias("debit")))
              .unionByName(ends.select("account_id", F.col("_d").alias("begin"), F.lit(None).alias("credit"), none.alias("debit"))))

    def latest(side: str) -> F.Column:
        return F.max_by(side, F.when(F.col(side).isNotNull(), F.col("begin")))

    placed = carried(in_ranges(points, "account_id", "begin"), "account_id",
                     {"_credit": latest("credit"), "_debit": latest("debit"), "_first": F.min("begin")},
                     {"credit_before": F.last("_credit", True), "debit_before": F.last("_debit", True)}, {"next": F.min("_first")})
    ordered = Window.partitionBy("account_id", "_range").orderBy("begin")
    here = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    shared = placed.select(
        "account_id", F.coalesce(F.last("debit", True).over(here), "debit_before").alias("debit"),
        F.coalesce(F.last("credit", True).over(here), "credit_before").alias("credit"),
        (F.coalesce(F.lead("begin").over(ordered), "next") - F.col("begin")).cast("decimal(19,4)").alias("amount"))
    return shared.where("amount > 0 AND debit.id IS NOT NULL").select(
        "account_id", F.col("debit.id").alias("debit_id"), F.col("debit.at").alias("debit_at"),
        F.col("credit.id").alias("credit_id"), F.col("credit.at").alias("credit_at"), "amount")
