"""Distributed nearest-rank selection against sorting in Python."""

import math
import random

import pytest

from tally.operators.quantiles import nearest_rank


@pytest.mark.parametrize("max_rows", [5, 50, 100_000])
def test_nearest_rank_matches_sorted_values(spark, max_rows):
    rng = random.Random(11)
    # Made-up values: skewed groups, repeated values and a single-value group.
    rows = [("a", rng.expovariate(0.01)) for _ in range(3000)]
    rows += [("b", float(rng.choice([1, 1, 1, 2, 5, 1000]))) for _ in range(500)]
    rows += [("c", 7.0)] * 40 + [("d", 3.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.99, 1.0):
        got = {r.g: r.pct for r in nearest_rank(df, ["g"], "v", q, max_rows=max_rows, buckets=16).collect()}
        for g in "abcd":
            vals = sorted(v for k, v in rows if k == g)
            want = vals[max(1, math.ceil(q * len(vals))) - 1]
            assert got[g] == want, (g, q)


def test_infinite_values_keep_their_place(spark):
    inf = float("inf")
    groups = {"a": [inf, -inf, *map(float, range(40))], "b": [inf] * 30 + [2.0] * 30, "c": [-inf] * 9 + [inf] * 9, "d": [1.0] * 20 + [inf]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    for q in (0.01, 0.5, 0.99):
        got = {r.g: r.pct for r in nearest_rank(df, ["g"], "v", q, max_rows=2, buckets=4).collect()}
        assert got == {g: sorted(values)[max(1, math.ceil(q * len(values))) - 1] for g, values in groups.items()}
