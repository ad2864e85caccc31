"""Streaming jobs run to the end of their input (``availableNow``) and read back.

Each job keeps its tables, rejects, inspection output and checkpoints under
one folder (``out_dir``, by default a fresh folder under the checkpoint root).
Running a job again with the same ``out_dir`` resumes from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import cdc, reporting, sinks
from tally.operators.sinks import write_batch
from tally.plans import postings
from tally.plans.reporting import CLASSIFIED_RECORDS_SQL
from tally.session import use_utc, work_dir
from tally.sources.feed import change_feed, file_stream
from tally.sources.tables import Tables
from tally.schemas import CDC_RECORDS, POSTING_COMMANDS
from tally.streaming import balances, broker, commands, lag, repair
from tally.streaming import reporting as streams


def _feed_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/cdc_records.parquet"


def cdc_source(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               feed_path: str | None = None) -> DataFrame:
    """Read the change feed as a stream from its earliest record and land it unchanged."""
    out = out_dir or work_dir(spark, "feed")
    src = change_feed(spark, feed_path or _feed_path(tables_dir))

    def land(batch, batch_id):
        write_batch(batch, f"{out}/records", batch_id)

    q = (src.writeStream.foreachBatch(land).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    landed = sinks.read_batches(spark, f"{out}/records")
    if landed is None:
        return spark.createDataFrame([], CDC_RECORDS)
    return landed.select("log_offset", "source_table", "commit_ts", "apply_ts", "value")


def run_ledger_lines(spark: SparkSession, feed_path: str, out: str, max_files: int | None = None,
                     inspect: bool = True):
    src = change_feed(spark, feed_path, max_files)
    q = streams.start_ledger_lines(src, f"{out}/ledger_lines", f"{out}/rejects",
                                   f"{out}/_checkpoints/ledger_lines",
                                   inspect_dirs=[f"{out}/inspect/ledger_lines"] if inspect else [])
    q.awaitTermination()


def stream_ledger_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        feed_path: str | None = None) -> DataFrame:
    """Run the ledger-line stream over the feed and return the reporting table."""
    out = out_dir or work_dir(spark, "reporting")
    run_ledger_lines(spark, feed_path or _feed_path(tables_dir), out)
    return streams.read_line_table(spark, f"{out}/ledger_lines").select(
        *reporting.REPORTING_LINE_COLUMNS)


def sink_fanout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ledger-line stream with an inspection sink and the reporting table; returns the table.

    Both sinks receive the same rows of each micro-batch, computed once.
    """
    return stream_ledger_lines(spark, tables_dir, out_dir)


def read_inspection(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the inspection sink of the ledger-line stream received."""
    schema = ("id string, transaction_id string, account_id string, amount decimal(19,4), "
              "currency string, created_at timestamp, yyyymm int, log_offset bigint")
    return sinks.read_batches(spark, f"{out_dir}/inspect/ledger_lines", schema=schema, fmt="json")


def stream_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  feed_path: str | None = None, first_files: int = 1) -> DataFrame:
    """Stop the ledger-line stream after its first micro-batch, then resume it.

    The first run reads at most ``first_files`` files; the second run resumes
    from the saved offsets and finishes the feed. The table ends as if the
    stream had never stopped.
    """
    out = out_dir or work_dir(spark, "resume")
    path = feed_path or _feed_path(tables_dir)
    src = change_feed(spark, path, first_files)
    q = streams.start_ledger_lines(src, f"{out}/ledger_lines", f"{out}/rejects",
                                   f"{out}/_checkpoints/ledger_lines", available_now=False,
                                   processing_time="1 second")
    while q.lastProgress is None and q.isActive:
        q.awaitTermination(0.2)
    q.stop()
    if q.exception() is not None:
        raise q.exception()
    run_ledger_lines(spark, path, out, inspect=False)
    return streams.read_line_table(spark, f"{out}/ledger_lines").select(
        *reporting.REPORTING_LINE_COLUMNS)


def stream_settled_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                feed_path: str | None = None) -> DataFrame:
    """Run the settled-transactions stream and return the compacted monthly table."""
    out = out_dir or work_dir(spark, "reporting")
    src = change_feed(spark, feed_path or _feed_path(tables_dir))
    q = streams.start_settled_transactions(src, f"{out}/settled", f"{out}/rejects_settled",
                                           f"{out}/_checkpoints/settled",
                                           inspect_dirs=[f"{out}/inspect/settled"])
    q.awaitTermination()
    return streams.read_settled_table(spark, f"{out}/settled")


def cdc_reporting_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          feed_path: str | None = None) -> DataFrame:
    """Bring the reporting tables up to date from the feed and publish the settled view.

    Runs both reporting streams to the end of the feed (resuming from their
    checkpoints in ``out_dir``), compacts the touched months, and returns the
    settled-lines view: each line once (earliest delivery) for every settled
    transaction. Re-running with no new input changes nothing.
    """
    use_utc(spark)
    out = out_dir or work_dir(spark, "refresh")
    path = feed_path or _feed_path(tables_dir)
    run_ledger_lines(spark, path, out)
    src = change_feed(spark, path)
    q = streams.start_settled_transactions(src, f"{out}/settled", f"{out}/rejects_settled",
                                           f"{out}/_checkpoints/settled")
    q.awaitTermination()
    deduped = reporting.first_by_offset(streams.compact_line_months(spark, f"{out}/ledger_lines"), ["id"])
    settled = streams.read_settled_table(spark, f"{out}/settled").select("id").distinct()
    view = reporting.reporting_settled(deduped, settled)
    view.createOrReplaceTempView("v_reporting_settled")
    return view


def repair_reporting_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed's lines, then correct the reporting table by the ledger; returns each month's corrections.

    Running again with the same ``out_dir`` corrects what arrived since.
    """
    out = out_dir or work_dir(spark, "repair")
    run_ledger_lines(spark, _feed_path(tables_dir), out, inspect=False)
    return repair.repair_line_table(spark, f"{out}/ledger_lines", Tables(spark, tables_dir).ledger_lines)


REPAIR_REPORTING_LINES_SQL = CLASSIFIED_RECORDS_SQL + """,
feed AS (SELECT id, transaction_id, account_id, amount, currency, date_trunc('millisecond', created_at) AS made_at, COUNT(*) AS n
      FROM valid_lines GROUP BY ALL),
ledger AS (SELECT id, transaction_id, account_id, amount, currency, date_trunc('millisecond', created_at) AS made_at, COUNT(*) AS n
      FROM ledger_lines GROUP BY ALL),
both_sides AS (SELECT made_at, COALESCE(feed.n, 0) AS t, COALESCE(ledger.n, 0) AS l
      FROM feed FULL JOIN ledger USING (id, transaction_id, account_id, amount, currency, made_at))
SELECT CAST(year(made_at) * 100 + month(made_at) AS INTEGER) AS yyyymm, CAST(SUM(LEAST(t, l)) AS BIGINT) AS kept,
       CAST(SUM(t - LEAST(t, l)) AS BIGINT) AS removed, CAST(SUM(l - LEAST(t, l)) AS BIGINT) AS added
FROM both_sides GROUP BY 1
"""


def publish_changes(spark: SparkSession, batch_dir: str, feed_dir: str) -> None:
    """Append a published posting batch to a change feed: one record per new or changed row."""
    lines, transactions = (spark.read.parquet(f"{batch_dir}/{name}") for name in ("lines", "transactions"))
    changes = cdc.snapshot_records(lines, transactions.drop("posted_seq"), op="c")
    changes.select(F.monotonically_increasing_id().alias("log_offset"), "source_table", F.current_timestamp().alias("commit_ts"),
                   F.current_timestamp().alias("apply_ts"), "value").write.mode("append").parquet(feed_dir)


def load_and_report(spark: SparkSession, feed_dir: str, out: str) -> DataFrame:
    """Load a feed into the reporting tables below ``out`` and total what each account settled."""
    run_ledger_lines(spark, feed_dir, out)
    streams.start_settled_transactions(change_feed(spark, feed_dir), f"{out}/settled", f"{out}/rejects_settled",
                                       f"{out}/_checkpoints/settled").awaitTermination()
    lines = reporting.first_by_offset(streams.compact_line_months(spark, f"{out}/ledger_lines"), ["id"])
    settled = streams.read_settled_table(spark, f"{out}/settled").select("id").distinct()
    return reporting.settled_by_account(lines, settled)


def posting_day_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carry a day of commands from posting to the report of what each account settled.

    The accepted lines, transactions and keys and the refused commands are
    published as one batch. Its rows become change records, and the reporting
    tables are loaded from those alone.
    """
    use_utc(spark)
    out = out_dir or work_dir(spark, "posting-day")
    publish_changes(spark, postings.publish_commands(spark, tables_dir, f"{out}/ledger"), f"{out}/feed")
    return load_and_report(spark, f"{out}/feed", f"{out}/reporting")


def broker_feed_load(spark: SparkSession, messages: DataFrame, out_dir: str | None = None, view: str | None = "settled_lines",
                     tables: broker.Sink = broker.Sink(), inspect: list[broker.Sink] | None = None) -> DataFrame:
    """Load the reporting tables from broker messages and report each partition's progress.

    ``messages`` is a stream with topic, partition, offset and value, such as
    ``broker_messages`` reads from Kafka. By default each batch is also written
    as JSON to an inspection folder. Then the settled-lines view ``view`` is
    published in the catalog. Running again with the same ``out_dir`` goes on
    where each partition stopped.
    """
    use_utc(spark)
    out = out_dir or work_dir(spark, "broker")
    seen = [broker.Sink("json", path=f"{out}/inspect")] if inspect is None else inspect
    broker.start_broker_load(messages, out, tables, seen).awaitTermination()
    streams.compact_line_months(spark, f"{out}/ledger_lines", fmt=tables.format, options=tables.options)
    if view:
        streams.publish_settled_view(spark, f"{out}/ledger_lines", f"{out}/settled", view)
    return broker.read_progress(spark, out)


def live_wallet_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None, feed_path: str | None = None,
                         feed_start: str = "2026-04-01 00:00:00", max_files: int | None = None) -> DataFrame:
    """Every account's balance and money on hold, from the ledger before ``feed_start`` and the feed since.

    The tables in ``out_dir`` can be read with ``balances.read_balances`` while
    the stream runs. Running again with the same folder goes on where it stopped.
    """
    use_utc(spark)
    out, t = out_dir or work_dir(spark, "balances"), Tables(spark, tables_dir)
    before = F.col("created_at") < F.lit(feed_start).cast("timestamp")
    balances.store_start(spark, out, t.ledger_lines.where(before), t.ledger_transactions)
    balances.start_balances(change_feed(spark, feed_path or _feed_path(tables_dir), max_files), out).awaitTermination()
    return balances.read_balances(spark, out)


LIVE_WALLET_BALANCES_SQL = CLASSIFIED_RECORDS_SQL + """,
before_feed AS (SELECT * FROM ledger_lines WHERE created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
delivered AS (SELECT v.* FROM valid_lines v ANTI JOIN before_feed b ON b.id = v.id AND b.created_at = v.created_at
              QUALIFY row_number() OVER (PARTITION BY v.id, v.created_at ORDER BY v.log_offset) = 1),
counted AS (SELECT transaction_id, account_id, amount FROM before_feed UNION ALL SELECT transaction_id, account_id, amount FROM delivered),
fed AS (SELECT id, status FROM valid_txs QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_ts DESC, log_offset DESC) = 1),
stored AS (SELECT id, status FROM ledger_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, status DESC) = 1),
pending AS (SELECT id FROM fed FULL JOIN stored USING (id) WHERE COALESCE(fed.status, stored.status) = 'PENDING')
SELECT account_id, CAST(SUM(amount) AS DECIMAL(29,4)) AS balance,
       CAST(COALESCE(-SUM(amount) FILTER (amount < 0 AND transaction_id IN (SELECT id FROM pending)), 0) AS DECIMAL(29,4)) AS on_hold
FROM counted GROUP BY account_id
"""


def stream_replication_lag(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           feed_path: str | None = None) -> DataFrame:
    """Maintain per-minute replication lag over the streamed feed; return the latest rows."""
    out = out_dir or work_dir(spark, "lag")
    src = change_feed(spark, feed_path or _feed_path(tables_dir))
    q = lag.start_replication_lag(src, f"{out}/lag", f"{out}/_checkpoint")
    q.awaitTermination()
    return lag.read_replication_lag(spark, f"{out}/lag")


def stream_command_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       commands_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Apply the posting command stream micro-batch by micro-batch; return all decisions."""
    out = out_dir or work_dir(spark, "commands")
    path = commands_path or f"{tables_dir.rstrip('/')}/posting_commands.parquet"
    src = file_stream(spark, path, POSTING_COMMANDS, max_files)
    base = postings.ledger_state(Tables(spark, tables_dir))
    q = commands.start_command_log(src, base, f"{out}/ledger", f"{out}/_checkpoint")
    q.awaitTermination()
    return commands.read_decisions(spark, f"{out}/ledger")
