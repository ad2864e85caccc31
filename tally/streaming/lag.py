"""Continuously maintained per-minute replication lag of the change feed.

A streaming aggregation keyed by commit minute keeps exact percentile state
(counts per distinct lag) and emits updated minutes each micro-batch. There is
no watermark: a late record updates its own minute. The sink keeps every
emitted version; readers take the latest version of each minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.sinks import read_batches, write_batch
from tally.operators.slo import lag_ms


def start_replication_lag(source: DataFrame, out_dir: str, checkpoint: str,
                          target_ms: float = 50.0, available_now: bool = True):
    agg = (source.groupBy(F.date_trunc("minute", "commit_ts").alias("window_start"))
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile(lag_ms(), F.lit(0.99)).cast("double").alias("p99_ms"),
                F.max(lag_ms()).alias("max_ms")))

    def process(batch, batch_id):
        write_batch(batch.withColumn("breach", F.col("p99_ms") > target_ms), out_dir, batch_id)

    return (agg.writeStream.outputMode("update").foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=available_now).start())


def read_replication_lag(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest emitted row per minute."""
    rows = read_batches(spark, out_dir)
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, n long, p99_ms double, "
                                         "max_ms double, breach boolean")
    w = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("window_start", "n", "p99_ms", "max_ms", "breach"))
