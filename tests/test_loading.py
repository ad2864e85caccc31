"""Loading from broker messages and from published postings: stops, retries and repeats change nothing."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tally.operators import cdc, sinks
from tally.plans import streams
from tally.sources.feed import file_stream
from tally.streaming import broker
from tests import posting_model as model
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def messages_dir(spark, odd, tmp_path_factory):
    """The change feed as three partitions a topic, in four files."""
    routed = cdc.route_records(spark.read.parquet(f"{odd}/cdc_records.parquet")).withColumn("partition", (F.col("log_offset") % 3).cast("int"))
    offset = F.row_number().over(Window.partitionBy("topic", "partition").orderBy("log_offset")) - 1
    folder = str(tmp_path_factory.mktemp("messages") / "in")
    (routed.select("topic", "partition", offset.cast("long").alias("offset"), F.col("value").cast("binary").alias("value"))
     .repartitionByRange(4, "offset").write.parquet(folder))
    return folder


def stream(spark, folder, files=None):
    return file_stream(spark, folder, "topic string, partition int, offset long, value binary", files)


def test_a_retried_batch_replaces_itself(spark, messages_dir, tmp_path):
    out, batch = str(tmp_path / "retried"), spark.read.parquet(messages_dir)
    for _ in range(2):
        broker._load(batch, 0, out, broker.Sink(), [])
        progress = spark_rows(broker.read_progress(spark, out))
        months = spark_rows(streams.streams.compact_line_months(spark, f"{out}/ledger_lines"))
        assert sum(r[2] for r in progress) == batch.count()
    assert len(months) == len({(r[0], r[-1]) for r in months})


def test_posting_day_equals_the_sequential_model(spark, odd, tmp_path):
    out = str(tmp_path / "day")
    got = spark_rows(streams.posting_day_report(spark, odd, out))
    decisions, legs = model.run(model.load(odd), unknown_kinds=True)
    tx_of = {c["seq"]: c["tx_id"] for c in model.load(odd)["posting_commands"]}
    ends = {tx_of[seq]: d["status_after"] for seq, d in sorted(decisions.items()) if d["accepted"]}
    totals = defaultdict(lambda: [Decimal(0), 0, set()])
    for _, tx, _, account, amount in legs:
        if ends[tx] == "SETTLED":
            total = totals[account]
            total[0], total[1] = total[0] + amount, total[1] + 1
            total[2].add(tx)
    want = [(a, "VND", t.quantize(Decimal("0.0001")), n, len(txs)) for a, (t, n, txs) in totals.items()]
    assert_same_rows(got, want, "posting day")
    assert sum(r[2] for r in got) == 0
    # Publishing the same batch again and loading it changes nothing.
    batch = sinks.current(spark, f"{out}/ledger")["data"]
    streams.publish_changes(spark, batch, f"{out}/feed")
    assert_same_rows(spark_rows(streams.load_and_report(spark, f"{out}/feed", f"{out}/reporting")), want, "published twice")


def test_repair_restores_the_ledger_once(spark, odd, tmp_path):
    out = str(tmp_path / "repair")
    assert_same_rows(spark_rows(streams.repair_reporting_lines(spark, odd, out)), duck_rows(duck(odd), streams.REPAIR_REPORTING_LINES_SQL), "first")
    folders = sinks.month_folders(spark, f"{out}/ledger_lines/by_month")
    again = spark_rows(streams.repair_reporting_lines(spark, odd, out))
    assert again and all(removed == added == 0 for _, _, removed, added in again)
    assert sinks.month_folders(spark, f"{out}/ledger_lines/by_month") == folders
    lines = spark.read.parquet(f"{odd}/ledger_lines.parquet")
    assert sum(r[1] for r in again) == lines.count() == streams.streams.compact_line_months(spark, f"{out}/ledger_lines").count()
