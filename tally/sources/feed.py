"""Streaming readers for the change feed and the command log.

A feed is either a Kafka topic set (production) or a folder of Parquet files
(landing zone, tests). Either way the stream carries the declared record
schema; nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.constants import TOPIC_PREFIX
from tally.schemas import CDC_RECORDS
from tally.session import use_utc


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on whatever storage Spark reads it from."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Stream the files of a folder (or one named file) with a declared schema.

    A path naming a single file is read through its folder with a file-name
    filter, because file streams list folders.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    base = path.rstrip("/")
    if os.path.splitext(base)[1] in (".parquet", ".json", ".csv") and not is_folder(spark, base):
        reader = reader.option("pathGlobFilter", os.path.basename(base))
        base = os.path.dirname(base) or "."
    return reader.load(base)


def change_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change records (log_offset, source_table, commit_ts, apply_ts, value) from files."""
    return file_stream(spark, path, CDC_RECORDS, max_files_per_trigger)


def broker_messages(spark: SparkSession, bootstrap_servers: str, topics: str) -> DataFrame:
    """Messages (topic, partition, offset, timestamp, value) from Kafka, earliest retained offset first.

    Offsets lost to retention are skipped instead of failing the query.
    """
    use_utc(spark)
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
            .load())


#: Partitions a topic may have for its offsets to be told apart in one number.
PARTITIONS = 4096


def from_broker(messages: DataFrame) -> DataFrame:
    """Change records from broker messages (topic, partition, offset, value and, if known, timestamp).

    The source table is the topic without its prefix. Offsets repeat across
    partitions, so log_offset holds both: offset * 4096 + partition keeps the
    order within a partition and is unique for up to 4,096 partitions.
    """
    table = F.when(F.col("topic").startswith(TOPIC_PREFIX), F.substring("topic", len(TOPIC_PREFIX) + 1, 1000))
    sent = F.col("timestamp") if "timestamp" in messages.columns else F.lit(None).cast("timestamp")
    return messages.select((F.col("offset") * PARTITIONS + F.col("partition")).alias("log_offset"),
                           F.coalesce(table, F.col("topic")).alias("source_table"),
                           sent.alias("commit_ts"), F.current_timestamp().alias("apply_ts"),
                           F.col("value").cast("string").alias("value"))
