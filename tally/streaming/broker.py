"""Load both reporting tables from change records as a message broker delivers them.

Messages come from several topics and partitions, and offsets repeat between
partitions. Each micro-batch is parsed once; its lines, settled transactions,
refused records and counts are written as one attempt of that batch, so a stop or
a retried batch leaves every table and count as if nothing had happened. The
stream's checkpoint keeps each partition's offset.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import cdc, reporting, sinks
from tally.sources.feed import PARTITIONS, from_broker
from tally.streaming.reporting import store_settled

PLACE = ["topic", "partition"]
PROGRESS = "topic string, partition int, records bigint, last_offset bigint, refused bigint, loaded bigint"


@dataclass(frozen=True)
class Sink:
    """A Spark format and its options.

    With a path, batches are committed one by one below it. Without one, as for
    a database, rows are appended with their ``batch_id``, by which readers tell
    a retried batch.
    """

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    path: str | None = None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if self.path:
            sinks.write_batch(rows, self.path, batch_id, fmt=self.format, options=self.options)
        else:
            rows.withColumn("batch_id", F.lit(batch_id)).write.mode("append").format(self.format).options(**self.options).save()


def _load(batch: DataFrame, batch_id: int, out: str, tables: Sink, inspect: list[Sink]) -> None:
    known = cdc.classify_records(from_broker(batch))
    classified = known.withColumns({
        "topic": F.concat(F.lit(cdc.TOPIC_PREFIX), cdc.parent_table(F.col("source_table"))),
        "partition": (F.col("log_offset") % PARTITIONS).cast("int"),
        "offset": F.floor(F.col("log_offset") / PARTITIONS).cast("long")}).persist()
    written = {"fmt": tables.format, "options": tables.options}
    try:
        lines = reporting.reporting_lines(cdc.valid_lines(classified), keep=("log_offset",))
        sinks.write_batch(lines, f"{out}/ledger_lines", batch_id, partition_by=["yyyymm"], **written)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        store_settled(classified, batch_id, f"{out}/settled", now, **written)
        for sink in inspect:
            sink.write(classified.select(*PLACE, "offset", "kind", "id", "reason", "value"), batch_id)
        refused = F.col("reason").isNotNull()
        sinks.write_batch(classified.where(refused).select(*PLACE, "offset", "reason", "value"), f"{out}/rejects", batch_id)
        loaded = ~refused & ((F.col("kind") == "line") | (F.col("status") == "SETTLED"))
        counts = classified.groupBy(*PLACE).agg(
            F.count(F.lit(1)).alias("records"), F.max("offset").alias("last_offset"), F.count_if(refused).alias("refused"),
            F.count_if(loaded).alias("loaded"))
        sinks.write_batch(counts, f"{out}/progress", batch_id)
    finally:
        classified.unpersist()


def start_broker_load(messages: DataFrame, out: str, tables: Sink = Sink(), inspect: list[Sink] | None = None,
                      available_now: bool = True, processing_time: str | None = None):
    """Start loading a stream of messages (topic, partition, offset, value) into the tables below ``out``.

    ``tables`` sets the format of the two reporting tables, ``inspect`` further
    places that receive every record of each batch with its outcome. Messages of
    other topics are ignored.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        _load(batch, batch_id, out, tables, inspect or [])

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoint")
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)).start()


def read_progress(spark: SparkSession, out: str) -> DataFrame:
    """What has been loaded from each partition of each topic so far."""
    counts = sinks.read_batches(spark, f"{out}/progress", PROGRESS)
    if counts is None:
        return spark.createDataFrame([], PROGRESS)
    return counts.groupBy(*PLACE).agg(*(F.sum(c).alias(c) for c in ("records", "refused", "loaded")), F.max("last_offset").alias(
        "last_offset")).select(*PLACE, "records", "last_offset", "refused", "loaded")
