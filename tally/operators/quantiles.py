"""Exact nearest-rank percentiles of unbounded groups, by distributed selection.

Spark's exact percentile aggregates keep a count per distinct value of a group
in one buffer, which does not fit when one group holds a large share of all
rows (for example every internal settlement of a year). Here the rank is found
with histogram passes instead:

1. per group: count n, target rank k = ceil(q * n), value range [lo, hi];
2. per group and equal-width bucket of the current range: count, min and max
   (one aggregate over the candidate rows, combined before the shuffle);
3. the bucket whose cumulative count reaches k becomes the new range (its own
   min and max, so no rounding can lose a value) and k drops by the rows
   below it;
4. once a group's range holds at most ``max_rows`` rows, or a single value,
   the k-th value is picked with a row number over those rows only.

Each pass shrinks a range by about ``buckets`` times; the per-group state is
one row per group.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_root


def nearest_rank(df: DataFrame, keys: list[str], value: str, q: float,
                 max_rows: int = 200_000, buckets: int = 1024, name: str = "pct",
                 rank: Column | None = None) -> DataFrame:
    """Per group of ``keys``: the smallest value with at least ``q`` of the values <= it.

    ``rank`` asks for another place in the sorted group, counted from 1, as a
    column of the group's size ``_n``.
    """
    checkpoint_root(df.sparkSession)
    # k = ceil(q * n) in integer arithmetic, so no float rounding moves the rank.
    frac = Fraction(str(q)).limit_denominator(10**9)
    if rank is None:
        rank = F.floor((F.lit(frac.numerator) * F.col("_n") + F.lit(frac.denominator - 1)).cast("decimal(38,0)")
                       / F.lit(frac.denominator))
    # The narrow (keys, value) input is read by every pass; keep it instead of
    # recomputing whatever produced it.
    data = (df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
            .persist())
    finite = F.when(F.abs("_v") < float("inf"), F.col("_v"))
    state = (data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"),
                                     F.max("_v").alias("_hi"), F.min(finite).alias("_from"), F.max(finite).alias("_to"))
             .select(*keys, "_lo", "_hi", "_from", "_to", "_n",
                     F.greatest(F.lit(1), rank).cast("long").alias("_k"))
             .checkpoint(eager=True))
    answers = None
    while True:
        done = state.where((F.col("_n") <= max_rows) | (F.col("_lo") == F.col("_hi")))
        open_ = state.join(done.select(*keys), keys, "left_anti")
        picked = _pick(data, done, keys)
        answers = picked if answers is None else answers.unionByName(picked)
        if open_.limit(1).count() == 0:
            break
        rows = data.join(open_, keys).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        width = (F.col("_to") - F.col("_from")) / F.lit(buckets)
        # Infinite values, and NaN above them, have buckets of their own: they would make the others endlessly wide.
        b = (F.when(F.isnan("_v"), buckets + 1).when(F.col("_v") == float("inf"), buckets).when(F.col("_v") == float("-inf"), -1)
             .when(F.col("_to") > F.col("_from"), F.least(F.floor((F.col("_v") - F.col("_from")) / width), F.lit(buckets - 1)))
             .otherwise(0).cast("int"))
        hist = rows.groupBy(*keys, b.alias("_b")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bl"), F.max("_v").alias("_bh"))
        w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_cum", F.sum("_c").over(w)).join(open_.select(*keys, "_k"), keys)
        state = (hist.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
                 .select(*keys, *(F.col("_bl").alias(c) for c in ("_lo", "_from")), *(F.col("_bh").alias(c) for c in ("_hi", "_to")),
                         F.col("_c").alias("_n"),
                         (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"))
                 .checkpoint(eager=True))
    result = answers.withColumnRenamed("_ans", name).checkpoint(eager=True)
    data.unpersist()
    return result


def interpolated(df: DataFrame, keys: list[str], value: str, q: float, name: str = "pct") -> DataFrame:
    """Per group of ``keys``: the exact percentile at position (n - 1) * q, between two values linearly."""
    place = (F.col("_n") - 1) * F.lit(q)
    low = nearest_rank(df, keys, value, q, name="_low", rank=F.floor(place) + 1)
    # The value after it is the same one if it occurs often enough, else the next larger.
    around = (df.where(F.col(value).isNotNull()).join(low, keys).groupBy(*keys).agg(
        F.first("_low").alias("_low"), F.count(F.lit(1)).alias("_n"), F.count_if(F.col(value) <= F.col("_low")).alias("_upto"),
        F.min(F.when(F.col(value) > F.col("_low"), F.col(value))).alias("_next")))
    high = F.when(F.col("_upto") > F.floor(place) + 1, F.col("_low")).otherwise(F.coalesce("_next", "_low"))
    return around.select(*keys, (F.col("_low") + (place - F.floor(place)) * (high - F.col("_low"))).alias(name))


def _pick(data: DataFrame, done: DataFrame, keys: list[str]) -> DataFrame:
    """The k-th smallest value of each finished group's (small) candidate range."""
    rows = data.join(done, keys).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    w = Window.partitionBy(*keys).orderBy("_v")
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == F.col("_k"))
            .select(*keys, F.col("_v").alias("_ans")))
