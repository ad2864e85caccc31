"""Service-level analytics over statement logs, change-feed timings and metric samples.

Exact percentiles use Spark's ``percentile`` aggregate, which keeps one count
per distinct value and merges partial buffers before the shuffle; the
``approx_`` variants use ``percentile_approx`` with a bounded sketch for groups
whose distinct values are unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.quantiles import interpolated

PCTS = [0.5, 0.95, 0.99]


def _percentile_cols(values, approx: bool, accuracy: int):
    arr = F.array(*[F.lit(p) for p in PCTS])
    if approx:
        return F.percentile_approx(values, arr, accuracy)
    return F.percentile(values, arr)


def latency_percentiles(query_log: DataFrame, write_ms: float = 50.0, read_ms: float = 10.0,
                        approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """p50/p95/p99 statement duration per instance, minute and operation.

    Exact percentiles interpolate linearly at position (n-1)*p. ``breach``
    flags a p99 above the target: 50 ms for writes, 10 ms for reads.

    With ``approx`` the value lies within one percentile point of the exact
    one: a bounded sketch of the group gives the values at 1,001 even ranks, and
    the result interpolates between those nearest to the two rows on either side
    of position (n-1)*p.
    """
    rows = query_log.where(F.col("duration_ms").isNotNull()).withColumn(
        "window_start", F.date_trunc("minute", "ts"))
    keys = ["instance", "window_start", "op"]
    if approx:
        ranks = F.array(*[F.lit(k / 1000) for k in range(1001)])
        grid = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                       F.percentile_approx("duration_ms", ranks, accuracy).alias("_grid"))

        def at(p: float):
            position = (F.col("n") - 1) * F.lit(p)
            # The middle of a row's share of the ranks is safe from rounding.
            low, high = (F.get("_grid", F.round((row + 0.5) / F.col("n") * 1000).cast("int"))
                         for row in (F.floor(position), F.ceil(position)))
            return low + (position - F.floor(position)) * (high - low)
        agg = grid.select(*keys, "n", F.array(*[at(p) for p in PCTS]).alias("_p"))
    else:
        agg = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), _percentile_cols(F.col("duration_ms"), False, accuracy)
            .alias("_p"))
    out = agg.select("instance", "window_start", "op", "n",
                     F.col("_p")[0].cast("double").alias("p50"),
                     F.col("_p")[1].cast("double").alias("p95"),
                     F.col("_p")[2].cast("double").alias("p99"))
    if approx:
        return out
    breach = (F.when(F.col("op") == "WRITE", F.col("p99") > write_ms)
              .when(F.col("op") == "READ", F.col("p99") > read_ms).otherwise(F.lit(False)))
    return out.withColumn("breach", breach)


def commit_throughput(query_log: DataFrame, target_rate: float = 0.999, trailing: int = 10,
                      drop_ratio: float = 0.5, sustain: int = 3) -> DataFrame:
    """Per instance and minute: tps, commit rate and a sustained throughput drop.

    Every minute between an instance's first and last statement appears, empty
    minutes with zero counts. The baseline is the mean tps of the ``trailing``
    preceding minutes; an alert needs a drop in ``sustain`` consecutive minutes.
    """
    minute = F.date_trunc("minute", "ts")
    counts = query_log.groupBy("instance", minute.alias("window_start")).agg(
        F.count_if(F.col("committed")).alias("commits"),
        F.count_if(~F.col("committed")).alias("rollbacks"))
    span = counts.groupBy("instance").agg(F.min("window_start").alias("lo"),
                                          F.max("window_start").alias("hi"))
    minutes = span.select("instance", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("window_start"))
    filled = (minutes.join(counts, ["instance", "window_start"], "left")
              .select("instance", "window_start",
                      F.coalesce("commits", F.lit(0)).cast("long").alias("commits"),
                      F.coalesce("rollbacks", F.lit(0)).cast("long").alias("rollbacks")))
    total = F.col("commits") + F.col("rollbacks")
    filled = filled.withColumn("tps", total / F.lit(60.0)).withColumn(
        "commit_rate", F.when(total > 0, F.col("commits") / total))
    w = Window.partitionBy("instance").orderBy("window_start")
    prev = w.rowsBetween(-trailing, -1)
    baseline = F.when(F.count(F.lit(1)).over(prev) == trailing, F.avg("tps").over(prev))
    out = (filled.withColumn("rate_ok", F.col("commit_rate") > target_rate)
           .withColumn("baseline", baseline)
           .withColumn("drop", F.coalesce(F.col("tps") < F.lit(drop_ratio) * F.col("baseline"),
                                          F.lit(False))))
    alert = F.col("drop")
    for k in range(1, sustain):
        alert = alert & F.coalesce(F.lag("drop", k).over(w), F.lit(False))
    return out.withColumn("alert", alert).select(
        "instance", "window_start", "commits", "rollbacks", "tps", "commit_rate", "rate_ok",
        "baseline", "drop", "alert")


def lag_ms(commit_ts="commit_ts", apply_ts="apply_ts") -> F.Column:
    """Milliseconds from commit to apply at microsecond precision."""
    return (F.unix_micros(F.col(apply_ts)) - F.unix_micros(F.col(commit_ts))) / F.lit(1000.0)


def replication_lag(records: DataFrame, target_ms: float = 50.0, approx: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Per minute of commit: count, p99 and maximum commit-to-apply lag."""
    lagged = records.select(F.date_trunc("minute", "commit_ts").alias("window_start"),
                            lag_ms().alias("lag_ms"))
    p99 = (F.percentile_approx("lag_ms", F.lit(0.99), accuracy) if approx
           else F.percentile("lag_ms", F.lit(0.99)))
    out = lagged.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"), p99.cast("double").alias("p99_ms"),
        F.max("lag_ms").alias("max_ms"))
    if approx:
        return out
    return out.withColumn("breach", F.col("p99_ms") > target_ms)


def sustained_alerts(samples: DataFrame, rules: DataFrame, grain: str = "hour") -> DataFrame:
    """Runs in which a metric stays above a rule's threshold for at least its duration.

    Samples are deduplicated and null values dropped. Per (instance, metric,
    rule) series ordered by time, a run is a maximal stretch of consecutive
    samples above the threshold.

    Runs are found per (series, ``grain`` bucket) with ``lag`` and a running
    sum, so one busy series is spread over its buckets. A run that touches a
    bucket edge may continue in the next non-empty bucket; those runs (at most
    two per bucket) are stitched with a window over one summary row per bucket
    and one row per edge run.
    """
    s = samples.where(F.col("value").isNotNull()).dropDuplicates(["ts", "instance", "metric", "value"])
    r = rules.select("metric", "severity", "threshold", "for_seconds")
    key = ["instance", "metric", "severity", "threshold", "for_seconds"]
    j = (s.join(r, "metric", "inner")
         .withColumn("_h", F.date_trunc(grain, "ts"))
         .withColumn("_above", F.col("value") > F.col("threshold")))
    w = Window.partitionBy(*key, "_h").orderBy("ts", "value")
    wd = Window.partitionBy(*key, "_h").orderBy(F.col("ts").desc(), F.col("value").desc())
    start = F.col("_above") & ~F.coalesce(F.lag("_above").over(w), F.lit(False))
    j = (j.withColumn("_run", F.sum(start.cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
         .withColumn("_first", F.row_number().over(w) == 1)
         .withColumn("_last", F.row_number().over(wd) == 1))
    buckets = j.groupBy(*key, "_h").agg(
        F.max(F.when(F.col("_first"), F.col("_above"))).alias("_first_above"),
        F.max(F.when(F.col("_last"), F.col("_above"))).alias("_last_above"))
    wb = Window.partitionBy(*key).orderBy("_h")
    buckets = buckets.withColumn(
        "_joins_prev", F.col("_first_above") & F.coalesce(F.lag("_last_above").over(wb), F.lit(False)))
    runs = j.where("_above").groupBy(*key, "_h", "_run").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.max("value").alias("peak"), F.count(F.lit(1)).alias("samples"),
        F.max(F.col("_first").cast("int")).alias("_at_start"),
        F.max(F.col("_last").cast("int")).alias("_at_end"))
    inner = runs.where((F.col("_at_start") == 0) & (F.col("_at_end") == 0))
    edge = (runs.where((F.col("_at_start") == 1) | (F.col("_at_end") == 1))
            .join(buckets.select(*key, "_h", "_joins_prev"), key + ["_h"]))
    we = Window.partitionBy(*key).orderBy("started_at")
    new_chain = ~((F.col("_at_start") == 1) & F.col("_joins_prev"))
    chained = (edge.withColumn("_chain", F.sum(new_chain.cast("int")).over(
                   we.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .groupBy(*key, "_chain").agg(
                   F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                   F.max("peak").alias("peak"), F.sum("samples").alias("samples")))
    cols = key + ["started_at", "ended_at", "peak", "samples"]
    allruns = inner.select(*cols).unionByName(chained.select(*cols))
    dur = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return (allruns.withColumn("duration_seconds", dur)
            .where(F.col("duration_seconds") >= F.col("for_seconds"))
            .select("instance", "metric", "severity", "started_at", "ended_at", "duration_seconds",
                    "peak", F.col("samples").cast("long").alias("samples")))


#: Where each resource of a database instance runs out.
CAPACITY_LIMITS = {"disk_pct": 75.0, "connections_pct": 90.0, "txid_age": 1.2e9}


def capacity_forecast(samples: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Hours until each instance's resources reach their limits on their present course.

    The course is the least-squares line of the samples over time. Times count
    from the series' latest sample, so the result does not depend on the date.
    Null and non-finite values and samples without a time are left out, repeated
    samples count once, and a series with samples at one time only has no line.
    """
    limits = limits or CAPACITY_LIMITS
    rows = samples.where(F.col("metric").isin(*limits) & F.col("ts").isNotNull() & (F.abs("value") < float("inf"))).select(
        "ts", "instance", "metric", "value").distinct()
    latest = rows.groupBy(F.col("instance").alias("_i"), F.col("metric").alias("_m")).agg(F.max("ts").alias("_last"))
    hours = (F.unix_micros("ts") - F.unix_micros("_last")) / F.lit(3.6e9)
    timed = rows.join(latest, F.col("instance").eqNullSafe(F.col("_i")) & (F.col("metric") == F.col("_m"))).withColumn("_h", hours)
    line = timed.groupBy("instance", "metric").agg(
        F.regr_slope("value", "_h").alias("slope_per_hour"), F.avg("value").alias("_value"), F.avg("_h").alias("_hour"),
        F.min("_h").alias("_first")).where(F.col("_first") < 0)
    limit = F.coalesce(*[F.when(F.col("metric") == name, F.lit(value)) for name, value in limits.items()])
    line = line.withColumn("limit_value", limit).withColumn("fitted_last", F.col("_value") - F.col("slope_per_hour") * F.col("_hour"))
    left = (F.when(F.col("fitted_last") >= F.col("limit_value"), F.lit(0.0))
            .when(F.col("slope_per_hour") > 0, (F.col("limit_value") - F.col("fitted_last")) / F.col("slope_per_hour")))
    return line.select("instance", "metric", "limit_value", "slope_per_hour", "fitted_last", left.alias("hours_left"))


#: Service-level targets: the number, and how the measured value must compare with it.
TARGETS = {"WRITE_P99_MS": (50.0, "<"), "READ_P99_MS": (10.0, "<"), "COMMIT_RATE": (0.999, ">"),
           "REPLICATION_P99_MS": (50.0, "<"), "INTERNAL_SETTLED": (0.99, ">="), "EXTERNAL_SETTLED": (0.99, ">="),
           "LOCK_WAITS": (0.0, "="), "DISK_PCT": (75.0, "<"), "CONNECTIONS_PCT": (80.0, "<"), "TXID_AGE": (1e9, "<")}
GAUGES = {"lock_waiting_queries": "LOCK_WAITS", "disk_pct": "DISK_PCT", "connections_pct": "CONNECTIONS_PCT", "txid_age": "TXID_AGE"}


def slo_scorecard(query_log: DataFrame, records: DataFrame, samples: DataFrame, settlement: DataFrame) -> DataFrame:
    """Every service-level target with the value measured over the whole period and whether it was met.

    ``settlement`` has the share of settled transactions in time per ``class``
    (``within_target``). Null and NaN values are left out; a target without any
    value has a null result. The percentiles run over whole tables, so they are
    found by distributed selection.
    """
    spark = query_log.sparkSession
    timings = query_log.where(F.col("op").isin("WRITE", "READ")).select(
        F.concat("op", F.lit("_P99_MS")).alias("slo"), F.col("duration_ms").cast("double").alias("value")).unionAll(
        records.select(F.lit("REPLICATION_P99_MS"), lag_ms()))
    timings = timings.where(F.col("value").isNotNull() & ~F.isnan("value"))
    commits = query_log.where(F.col("committed").isNotNull()).select(
        F.lit("COMMIT_RATE").alias("slo"), F.col("committed").cast("int").alias("value")).groupBy("slo").agg(F.avg("value").alias("measured"))
    gauge = F.coalesce(*[F.when(F.col("metric") == metric, F.lit(name)) for metric, name in GAUGES.items()])
    peaks = (samples.where(F.col("metric").isin(*GAUGES) & F.col("value").isNotNull() & ~F.isnan("value"))
             .groupBy(gauge.alias("slo")).agg(F.max("value").cast("double").alias("measured")))
    measured = (interpolated(timings, ["slo"], "value", 0.99, name="measured").unionByName(commits).unionByName(peaks)
                .unionByName(settlement.select(F.concat(F.upper("class"), F.lit("_SETTLED")).alias("slo"),
                                               F.col("within_target").alias("measured"))))
    targets = spark.createDataFrame([(name, *target) for name, target in TARGETS.items()], "slo string, target double, _how string")
    value, target = F.col("measured"), F.col("target")
    met = (F.when(F.col("_how") == "<", value < target).when(F.col("_how") == ">", value > target)
           .when(F.col("_how") == ">=", value >= target).otherwise(value == target))
    return targets.join(measured, "slo", "left").select("slo", "measured", "target", met.alias("met"))


def incidents(alerts: DataFrame, statements: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Alerts of an instance joined to incidents, with the statements that fell into each.

    Alerts whose periods overlap or lie at most ``gap_seconds`` apart belong
    together, also through others. ``metrics`` lists an incident's metrics by
    their first alert, so the first points to the cause. Statements are looked up
    by instance and hour: a busy instance is spread over its hours.
    """
    before = Window.partitionBy("instance").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.unix_micros("started_at") - F.unix_micros(reached) > gap_seconds * 1_000_000)
    numbered = (alerts.withColumn("_new", apart.cast("int"))
                .withColumn("_n", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    firsts = numbered.groupBy("instance", "_n", "metric").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.max(F.col("severity") == "critical").alias("critical"))
    found = firsts.groupBy("instance", "_n").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.when(F.max("critical"), "critical").otherwise("warning").alias("severity"),
        F.transform(F.sort_array(F.collect_list(F.struct("started_at", "metric"))), lambda m: m["metric"]).alias("metrics")).drop("_n")

    limit = F.when(F.col("op") == "WRITE", 50.0).when(F.col("op") == "READ", 10.0)
    slow = ~F.isnan("duration_ms") & (F.col("duration_ms") > limit)
    hours = F.explode(F.sequence(F.date_trunc("hour", "started_at"), F.date_trunc("hour", "ended_at"), F.expr("INTERVAL 1 HOUR")))
    spans = found.select("instance", "started_at", "ended_at", hours.alias("_hour"))
    hit = (statements.withColumn("_hour", F.date_trunc("hour", "ts")).join(spans, ["instance", "_hour"])
           .where("ts BETWEEN started_at AND ended_at").groupBy("instance", "started_at").agg(
               F.count(F.lit(1)).alias("statements"), F.count_if(~F.col("committed")).alias("rollbacks"), F.count_if(slow).alias("slow")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("statements", "rollbacks", "slow")]
    return found.join(hit, ["instance", "started_at"], "left").select("instance", "started_at", "ended_at", "severity", "metrics", *counts)
