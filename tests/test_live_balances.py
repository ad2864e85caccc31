"""Live balances equal the whole ledger's, however the feed is cut, repeated or interrupted."""

import datetime as dt
import os

import pytest

from tally.operators import sinks
from tally.plans import streams
from tally.schemas import CDC_RECORDS
from tally.streaming import balances
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(streams.live_wallet_balances(spark, d)), duck_rows(duck(d), streams.LIVE_WALLET_BALANCES_SQL), folder)


def test_small_batches_in_any_order_change_nothing(spark, odd_dir, tmp_path):
    # Dealt by hash, so later batches hold earlier deliveries and older versions.
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    spark.read.parquet(f"{odd_dir}/cdc_records.parquet").repartition(4, "log_offset").write.parquet(feed)
    got = streams.live_wallet_balances(spark, odd_dir, out, feed_path=feed, max_files=1)
    want = duck_rows(duck(odd_dir), streams.LIVE_WALLET_BALANCES_SQL)
    assert len(sinks.committed_attempts(spark, f"{out}/gains")) > 3
    assert_same_rows(spark_rows(got), want, "four batches")
    # The whole feed once more, delivered again into the same tables.
    spark.read.parquet(f"{odd_dir}/cdc_records.parquet").coalesce(1).write.mode("append").parquet(feed)
    assert_same_rows(spark_rows(streams.live_wallet_balances(spark, odd_dir, out, feed_path=feed)), want, "redelivered")


LINE = '{"payload": {"after": {"id": "%s", "transaction_id": "%s", "account_id": "%s", "amount": "%s", "currency": "VND", "created_at": "2026-05-01T00:00:00Z"}}}'
STATUS = '{"payload": {"after": {"id": "%s", "status": "%s", "created_at": "2026-05-01T00:00:00Z"}}}'


def test_holds_follow_late_statuses_and_corrected_lines(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    balances.store_start(spark, out, spark.createDataFrame([], "id string, transaction_id string, account_id string, amount decimal(19,4), created_at timestamp"),
                         spark.createDataFrame([("t", "PENDING", dt.datetime(2026, 1, 1))], "id string, status string, created_at timestamp"))

    def deliver(*records):
        rows = [(offset, f"operation.{table}", dt.datetime(2026, 5, 1, minute=minute), dt.datetime(2026, 5, 2), value)
                for offset, table, minute, value in records]
        spark.createDataFrame(rows, CDC_RECORDS).coalesce(1).write.mode("append").parquet(feed)
        balances.start_balances(streams.change_feed(spark, feed), out).awaitTermination()
        return {r.account_id: (int(r.balance), int(r.on_hold)) for r in balances.read_balances(spark, out).collect()}

    assert deliver((10, "ledger_lines", 0, LINE % ("l", "t", "ann", "-5"))) == {"ann": (-5, 5)}
    assert deliver((11, "transactions", 5, STATUS % ("t", "SETTLED"))) == {"ann": (-5, 0)}
    assert deliver((12, "transactions", 4, STATUS % ("t", "PENDING"))) == {"ann": (-5, 0)}  # committed before
    # An earlier delivery of the same line names another account and transaction.
    assert deliver((9, "ledger_lines", 0, LINE % ("l", "u", "bob", "-7")), (13, "transactions", 6, STATUS % ("t", "PENDING"))) == {"bob": (-7, 0)}
    assert deliver((14, "transactions", 7, STATUS % ("u", "PENDING")), (15, "ledger_lines", 0, "{")) == {"bob": (-7, 7)}
    rejected = sinks.read_batches(spark, f"{out}/rejects").select("log_offset", "reason").collect()
    assert [tuple(r) for r in rejected] == [(15, "BAD_JSON")]


def test_a_retried_batch_replaces_its_first_attempt(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    first = spark_rows(streams.live_wallet_balances(spark, odd_dir, out))
    # The same batch once more under its number, as after a crash before its offsets were saved.
    retried = (streams.change_feed(spark, f"{odd_dir}/cdc_records.parquet").writeStream
               .option("checkpointLocation", str(tmp_path / "other")).trigger(availableNow=True)
               .foreachBatch(lambda batch, batch_id: balances.apply_batch(batch, batch_id, out)).start())
    retried.awaitTermination()
    assert_same_rows(spark_rows(balances.read_balances(spark, out)), first, "retried")
