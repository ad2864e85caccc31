"""Account balances and money on hold, kept current from the change feed.

Three tables grow with the stream, one part per micro-batch: a journal of ledger
lines, where a correction is a line taken back and another added; the versions of
transaction statuses; and what each account gained. Readers add up the last one.

A micro-batch is worked out from the parts of earlier batches only. A retried
batch therefore comes to the same result and replaces its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.constants import PENDING
from tally.operators import cdc, reporting, sinks

#: The part that holds the ledger as it was when the feed began.
START = -1
LINE_KEY = ["id", "created_at"]
JOURNAL = ("id string, created_at timestamp, log_offset long, transaction_id string, account_id string, "
           "amount decimal(19,4), sign int")
STATUSES = "id string, commit_ts timestamp, log_offset long, status string"
GAINS = "account_id string, balance decimal(29,4), on_hold decimal(29,4), lines long"


def _earlier(spark: SparkSession, table: str, columns: str, batch_id: int) -> DataFrame:
    """The rows that batches before ``batch_id`` added to a table."""
    parts = [b for b in sinks.committed_attempts(spark, table) if b < batch_id]
    rows = sinks.read_batches(spark, table, columns, batches=parts) if parts else None
    return spark.createDataFrame([], columns) if rows is None else rows.drop("batch_id")


def line_entries(lines: DataFrame, journal: DataFrame) -> DataFrame:
    """Journal entries for delivered lines: of several with one id and time, the earliest delivery counts.

    A line that the journal has from an earlier delivery, or from the start,
    gives no entry. One that it has from a later delivery is taken back.
    """
    row = F.struct("log_offset", "transaction_id", "account_id", "amount")
    new = lines.groupBy(*LINE_KEY).agg(F.min_by(row, "log_offset").alias("new"))
    old = (journal.where("sign > 0").join(new.select(*LINE_KEY), LINE_KEY, "left_semi")
           .groupBy(*LINE_KEY).agg(F.min_by(row, "log_offset").alias("old")))
    changed = new.join(old, LINE_KEY, "left").where("old IS NULL OR new.log_offset < old.log_offset")
    signed = F.filter(F.array(F.struct(F.col("new").alias("line"), F.lit(1).alias("sign")),
                              F.struct(F.col("old").alias("line"), F.lit(-1).alias("sign"))), lambda e: e["line"].isNotNull())
    return changed.select(*LINE_KEY, F.inline(signed)).select(*LINE_KEY, "line.*", "sign")


def account_gains(entries: DataFrame, versions: DataFrame, journal: DataFrame, statuses: DataFrame) -> DataFrame:
    """What every account gains by new journal entries and status versions, given the earlier ones.

    New entries count as held if their transaction is pending now. Where a
    transaction became pending or ceased to be, its earlier lines change too.
    """
    def totals(rows: DataFrame) -> DataFrame:
        # Before any join, so a busy transaction or account is a few rows.
        signed = F.col("amount") * F.col("sign")
        return rows.groupBy("transaction_id", "account_id").agg(
            F.sum(signed).alias("balance"), F.sum(F.when(F.col("amount") < 0, -signed)).alias("debits"), F.sum("sign").alias("lines"))

    touched = entries.select(F.col("transaction_id").alias("id")).unionByName(versions.select("id")).distinct()
    order = F.struct("commit_ts", "log_offset", "status")
    known = (statuses.join(touched, "id", "left_semi").withColumn("new", F.lit(False))
             .unionByName(versions.withColumn("new", F.lit(True))))
    pending = known.groupBy(F.col("id").alias("transaction_id")).agg(
        F.coalesce(F.max(F.when(~F.col("new"), order))["status"] == PENDING, F.lit(False)).cast("int").alias("before"),
        (F.max(order)["status"] == PENDING).cast("int").alias("after"))
    added = totals(entries).join(pending, "transaction_id", "left").select(
        "account_id", "balance", (F.col("debits") * F.col("after")).alias("on_hold"), "lines")
    turned = pending.where("before <> after")
    earlier = totals(journal.where("amount < 0").join(turned, "transaction_id", "left_semi")).join(turned, "transaction_id").select(
        "account_id", F.lit(0).alias("balance"), (F.col("debits") * (F.col("after") - F.col("before"))).alias("on_hold"), F.lit(0).alias("lines"))
    return added.unionByName(earlier).groupBy("account_id").agg(
        F.sum("balance").cast("decimal(29,4)").alias("balance"),
        F.coalesce(F.sum("on_hold"), F.lit(0)).cast("decimal(29,4)").alias("on_hold"), F.sum("lines").alias("lines"))


def _add(spark: SparkSession, out: str, batch_id: int, entries: DataFrame, versions: DataFrame, journal: DataFrame) -> None:
    """Write a batch's entries and versions, then the gains that follow from them."""
    statuses = _earlier(spark, f"{out}/statuses", STATUSES, batch_id)
    months = entries.withColumn("yyyymm", reporting.yyyymm("created_at"))
    entries = spark.read.schema(JOURNAL).parquet(sinks.write_batch(months, f"{out}/journal", batch_id, partition_by=["yyyymm"]))
    versions = spark.read.schema(STATUSES).parquet(sinks.write_batch(versions, f"{out}/statuses", batch_id))
    sinks.write_batch(account_gains(entries, versions, journal, statuses), f"{out}/gains", batch_id)


def store_start(spark: SparkSession, out: str, lines: DataFrame, transactions: DataFrame) -> None:
    """Begin the tables below ``out`` with the ledger's lines and statuses; does nothing if they have begun."""
    if START in sinks.committed_attempts(spark, f"{out}/gains"):
        return
    entries = lines.select(*LINE_KEY, F.lit(-1).cast("long").alias("log_offset"), "transaction_id", "account_id", "amount",
                           F.lit(1).alias("sign"))
    newest = transactions.groupBy("id").agg(F.max(F.struct("created_at", "status"))["status"].alias("status"))
    # Without a commit time they rank below every version from the feed.
    versions = newest.select("id", F.lit(None).cast("timestamp").alias("commit_ts"), F.lit(-1).cast("long").alias("log_offset"), "status")
    _add(spark, out, START, entries, versions, spark.createDataFrame([], JOURNAL))


def apply_batch(records: DataFrame, batch_id: int, out: str) -> None:
    """Take one micro-batch of change records into the tables below ``out``."""
    spark = records.sparkSession
    classified = cdc.classify_records(records).persist()
    try:
        sinks.write_batch(cdc.quarantine(classified), f"{out}/rejects", batch_id)
        lines = cdc.valid_lines(classified)
        journal = _earlier(spark, f"{out}/journal", f"{JOURNAL}, yyyymm int", batch_id)
        months = sinks.touched_months(lines.select(reporting.yyyymm("created_at").alias("yyyymm")))
        entries = line_entries(lines, journal.where(F.col("yyyymm").isin(months)))
        versions = reporting.latest_version(cdc.valid_transactions(classified).select("id", "commit_ts", "log_offset", "status"),
                                            ["id"], "commit_ts", "log_offset")
        _add(spark, out, batch_id, entries, versions, journal)
    finally:
        classified.unpersist()


def start_balances(records: DataFrame, out: str):
    """Start the stream of change records (see ``change_feed``) into the tables below ``out``.

    Refused records go to ``<out>/rejects`` with a reason. Starting again goes on
    from the saved offsets.
    """
    return (records.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, out))
            .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())


def read_balances(spark: SparkSession, out: str) -> DataFrame:
    """Balance and money on hold of every account with lines, as of the last finished batch."""
    gains = sinks.read_batches(spark, f"{out}/gains", GAINS)
    if gains is None:
        return spark.createDataFrame([], "account_id string, balance decimal(29,4), on_hold decimal(29,4)")
    return (gains.groupBy("account_id").agg(*[F.sum(c).alias(c) for c in ("balance", "on_hold", "lines")]).where("lines > 0")
            .select("account_id", F.col("balance").cast("decimal(29,4)").alias("balance"), F.col("on_hold").cast("decimal(29,4)").alias("on_hold")))
