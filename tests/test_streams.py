"""Streaming jobs: equal to their batch definitions, safe to stop, resume and retry."""

import os

import pytest
from pyspark.sql import functions as F

from tally.plans import service_levels, streams
from tests import posting_model as model
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck


def _land(spark, df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, oldest file first."""
    os.makedirs(folder, exist_ok=True)
    ranged = df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
    staged = folder + "_staged"
    ranged.write.mode("overwrite").parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    firsts = []
    for f in files:
        mn = spark.read.parquet(os.path.join(staged, f)).agg(F.min(order_col)).collect()[0][0]
        if mn is not None:
            firsts.append((mn, f))
    for i, (_, f) in enumerate(sorted(firsts)):
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        os.link(os.path.join(staged, f), target)
        os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return folder


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_sink_fanout_sinks_hold_identical_rows(spark, odd, tmp_path):
    out = str(tmp_path / "f")
    table = streams.sink_fanout(spark, odd, out_dir=out)
    inspected = streams.read_inspection(spark, out).select(*table.columns)
    assert_same_rows(spark_rows(table), spark_rows(inspected), "fanout")


def test_stream_replication_lag_equals_batch(spark, odd, tmp_path):
    records = spark.read.parquet(os.path.join(odd, "cdc_records.parquet"))
    landing = _land(spark, records, "log_offset", str(tmp_path / "landing"), 3)
    got = streams.stream_replication_lag(spark, odd, out_dir=str(tmp_path / "l"), feed_path=landing)
    assert_same_rows(spark_rows(got), duck_rows(duck(odd), service_levels.REPLICATION_LAG_SQL), "lag")


def test_cdc_source_lands_every_record(spark, odd, tmp_path):
    got = streams.cdc_source(spark, odd, out_dir=str(tmp_path / "src"))
    want = duck_rows(duck(odd), "SELECT log_offset, source_table, commit_ts, apply_ts, value FROM cdc_records")
    assert_same_rows(spark_rows(got), want, "cdc_source")


def test_stream_command_log_in_batches_equals_whole_log(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.01")
    cmds = spark.read.parquet(os.path.join(d, "posting_commands.parquet"))
    landing = _land(spark, cmds, "seq", str(tmp_path / "cmds"), 3)
    got = streams.stream_command_log(spark, d, out_dir=str(tmp_path / "o"), commands_path=landing,
                                     max_files=1)
    got = {r.seq: (r.accepted, r.reason, r.status_after) for r in got.collect()}
    want, _ = model.run(model.load(d), unknown_kinds=True)
    assert got == {s: (v["accepted"], v["reason"], v["status_after"]) for s, v in want.items()}


def test_command_stream_refuses_out_of_order_commands(spark, tmp_path):
    from tally.plans.postings import ledger_state
    from tally.schemas import POSTING_COMMANDS
    from tally.sources.tables import Tables
    from tally.operators.postings import PostingRules
    from tally.streaming import commands
    d = os.path.join(data_root(), "sf0.001")
    cmds = spark.read.schema(POSTING_COMMANDS).parquet(os.path.join(d, "posting_commands.parquet"))
    ordered = cmds.orderBy("seq").collect()
    late, early = ordered[len(ordered) // 2:], ordered[:len(ordered) // 2]
    base = commands.stream_base(ledger_state(Tables(spark, d)))
    out = str(tmp_path / "o")
    rules = PostingRules(unknown_kinds=True)
    commands.apply_batch(spark.createDataFrame(late, POSTING_COMMANDS), 0, base, out, rules)
    with pytest.raises(ValueError):
        commands.apply_batch(spark.createDataFrame(early, POSTING_COMMANDS), 1, base, out, rules)


def test_broker_messages_keep_their_table_and_order():
    from pyspark.sql import SparkSession

    from tally.operators import cdc
    from tally.sources.feed import from_broker
    spark = SparkSession.getActiveSession()
    # Made-up messages: two partitions whose offsets repeat.
    rows = [(f"pgstream.operation.{t}", p, o, None, b"{}") for t in ("ledger_lines", "transactions") for p in (0, 1) for o in (5, 6)]
    got = from_broker(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary"))
    assert cdc.route_records(got).count() == 8
    assert got.select("source_table", "log_offset").distinct().count() == 8


def test_feeds_of_several_files_are_read_through_uri_paths(spark, sf_dir, tmp_path):
    from tally.sources.feed import change_feed
    records = spark.read.parquet(f"{sf_dir}/cdc_records.parquet")
    folder = f"file://{tmp_path}/cdc_records.parquet"
    records.repartition(3).write.parquet(folder)
    query = change_feed(spark, folder).writeStream.format("memory").queryName("uri_feed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("uri_feed").count() == records.count()
