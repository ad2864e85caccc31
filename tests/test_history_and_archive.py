"""Feed history, forecasts, the scorecard, required columns and the archive."""

import datetime as dt
import json
import os

import pytest

from tally.operators import archive, slo
from tally.operators.quantiles import interpolated
from tally.schemas import METRIC_SAMPLES


def test_forecast_counts_hours_from_the_last_sample(spark):
    # Made-up disk samples that grow by two points an hour.
    start = dt.datetime(2026, 1, 1)
    rows = [(start + dt.timedelta(hours=k), "db-1", "disk_pct", 50.0 + 2 * k) for k in range(5)] + [
        (start, "db-2", "disk_pct", 99.0), (start, "db-1", "disk_pct", None), (start, "db-1", "disk_pct", float("nan"))]
    found = slo.capacity_forecast(spark.createDataFrame(rows, METRIC_SAMPLES)).collect()
    assert len(found) == 1
    assert found[0].slope_per_hour == pytest.approx(2) and found[0].hours_left == pytest.approx(8.5)


def test_interpolated_percentile_with_ties(spark):
    data = spark.createDataFrame([("a", float(v)) for v in (1, 2, 2, 2, 5)] + [("b", 7.0)], "k string, v double")
    for q, want in ((0.5, 2.0), (0.9, 3.8), (0.0, 1.0), (1.0, 5.0)):
        assert {r.k: round(r.p, 9) for r in interpolated(data, ["k"], "v", q, name="p").collect()} == {"a": want, "b": 7.0}
