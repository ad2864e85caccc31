"""Account days that depart from the account's own habits, for manual review.

A day is described by its number of lines, the money moved and its largest line, on
a logarithmic scale in steps of a hundredth. An account's habit is the median and
quartile distance of its days; so few distinct steps occur that these profiles are
counts that tasks merge before the shuffle, also for whole account types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.balances import distinct_accounts

MEASURES = ["lines", "moved", "largest"]


def account_days(lines: DataFrame) -> DataFrame:
    """Per account and UTC day: number of lines, money moved and the largest line."""
    size = F.abs("amount")
    return lines.groupBy("account_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("lines"), F.sum(size).cast("double").alias("moved"), F.max(size).cast("double").alias("largest"))


def _profile(days: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Median and spread (a normal deviation by the quartiles) of every measure, and the number of days."""
    quartiles = days.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}_days"), *(
        F.percentile(f"log_{m}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(m) for m in MEASURES))
    return quartiles.select(*keys, f"{prefix}_days", *(F.col(m)[1].alias(f"{prefix}_{m}") for m in MEASURES),
                            *(((F.col(m)[2] - F.col(m)[0]) / 1.35).alias(f"{prefix}_{m}_spread") for m in MEASURES))


def unusual_days(lines: DataFrame, accounts: DataFrame, limit: int = 1000, lean: int = 10, least_spread: float = 0.3) -> DataFrame:
    """The ``limit`` most unusual account days, most unusual first.

    Returns rank, account_id, type, day, measure (the one that departs most),
    value, usual (what the account's habit leads one to expect) and score.

    What is usual leans on the account's type and the weekday as if these were
    ``lean`` further days of the account: a new account is judged by its type, an
    old one by itself. ``least_spread`` keeps accounts with very regular days from
    being listed for trifles. Only days above the usual count. The score is the
    logarithm of how improbable the day is among all the account's days, so an
    account does not fill the list by having many of them.
    """
    types = distinct_accounts(accounts).select(F.col("id").alias("account_id"), "type")
    days = account_days(lines).join(types, "account_id", "left").withColumns(
        {"type": F.coalesce("type", F.lit("UNKNOWN")), "weekday": F.weekday("day"),
         **{f"log_{m}": F.round(F.log1p(m), 2) for m in MEASURES}})
    judged = (days.join(_profile(days, ["account_id"], "own"), "account_id")
              .join(_profile(days, ["type", "weekday"], "type"), ["type", "weekday"]))
    own = F.col("own_days") / (F.col("own_days") + lean)

    def departure(m: str) -> F.Column:
        usual = own * F.col(f"own_{m}") + (1 - own) * F.col(f"type_{m}")
        spread = F.sqrt(own * F.pow(f"own_{m}_spread", F.lit(2)) + (1 - own) * F.pow(f"type_{m}_spread", F.lit(2)))
        return F.struct(((F.col(f"log_{m}") - usual) / F.greatest(spread, F.lit(least_spread))).alias("by"),
                        F.lit(m).alias("measure"), F.col(m).alias("value"), F.expm1(usual).alias("usual"))

    most = F.greatest(*map(departure, MEASURES))
    found = judged.withColumn("most", most).where("most.by > 0").select(
        "account_id", "type", "day", "most.measure", "most.value", "most.usual",
        (F.pow("most.by", F.lit(2)) / 2 - F.log("own_days")).alias("score"))
    order = [F.desc("score"), "account_id", "day"]
    top = found.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")
