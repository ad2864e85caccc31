"""Change-data-capture: route, snapshot, decode, type and validate change records.

A change record is a row ``(log_offset, source_table, commit_ts, apply_ts, value)``
whose ``value`` is a JSON envelope ``{"payload": {"before", "after", "op", ...}}``
with every leaf encoded as text. Everything here is a narrow transformation (no
shuffle): records are parsed once into a Variant and every later field access
reads that binary form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Column
from pyspark.sql import functions as F

from tally.constants import LINES_TABLE, TOPIC_PREFIX, TRANSACTIONS_TABLE
from tally.functions.columns import iso_micros, money_text, parse_amount, parse_instant
from tally.schemas import AFTER_FIELDS, AFTER_STRUCT, LINE_FIELDS

# Source tables of the feed: a parent table or one of its yearly partitions.
ROUTED_TABLE = r"^operation\.(ledger_lines|transactions)(_[0-9]{4})?\z"
LINE_SOURCE = r"^operation\.ledger_lines(_[0-9]{4})?\z"
TRANSACTION_SOURCE = r"^operation\.transactions(_[0-9]{4})?\z"

REQUIRED_LINE_FIELDS = LINE_FIELDS
REQUIRED_TRANSACTION_FIELDS = ["id", "status", "created_at"]

# Reject reasons, in the order they are checked.
NULL_VALUE, BAD_JSON, NO_PAYLOAD, NO_AFTER = "NULL_VALUE", "BAD_JSON", "NO_PAYLOAD", "NO_AFTER"
MISSING_FIELD, BAD_AMOUNT, BAD_TIMESTAMP = "MISSING_FIELD", "BAD_AMOUNT", "BAD_TIMESTAMP"


def parent_table(source_table: Column) -> Column:
    """``operation.ledger_lines_2026`` -> ``operation.ledger_lines``."""
    return F.regexp_replace(source_table, r"_[0-9]{4}$", "")


def route_records(records: DataFrame) -> DataFrame:
    """Keep ledger-line and transaction records and name each one's topic.

    A yearly partition is reported under its parent table. Names match exactly.
    Returns ``log_offset, topic, value`` (value unchanged, null included).
    """
    kept = records.where(F.col("source_table").rlike(ROUTED_TABLE))
    return kept.select("log_offset",
                       F.concat(F.lit(TOPIC_PREFIX), parent_table(F.col("source_table"))).alias("topic"),
                       "value")


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch of raw records over every core before the JSON parse.

    Parsing dominates the cost of the change feed. When the scan yields fewer
    partitions than the cluster can run at once (few large files), a
    round-robin repartition lets every core parse; a scan of many files is
    left as it is. Streaming inputs are left as they are.
    """
    if df.isStreaming:
        return df
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row before anything filters on them.

    Filters on derived columns are normally pushed below the projection that
    defines them, which copies the defining expression into the filter; for a
    JSON parse that means parsing the same text many times. Passing the row
    through a generator keeps the filter above it, and the projection feeding
    the generator evaluates shared subexpressions once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def envelope(records: DataFrame) -> DataFrame:
    """Parse each record's value once and attach the envelope checks.

    Adds ``after`` (a struct of every known after-field as text, absent fields
    null) and ``envelope_reason``: NULL_VALUE, BAD_JSON, NO_PAYLOAD or NO_AFTER,
    the first that applies, or null when payload.after is an object.
    """
    with_v = spread(records).withColumn("_v", F.expr("try_parse_json(value)"))
    # A variant cast to a struct is null unless the value is an object, so these
    # two narrow extractions double as the object checks.
    payload = F.expr("try_variant_get(_v, '$.payload', 'struct<after: variant>')")
    after = F.expr(f"try_variant_get(_v, '$.payload.after', '{AFTER_STRUCT}')")
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(F.col("_v").isNull(), F.lit(BAD_JSON))
              .when(payload.isNull(), F.lit(NO_PAYLOAD))
              .when(after.isNull(), F.lit(NO_AFTER)))
    return materialize(with_v.withColumn("envelope_reason", reason)
                       .withColumn("after", F.when(reason.isNull(), after))
                       .drop("_v"))


def decode_lines(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger-line records to flat text columns, plus the rejects.

    Only ``operation.ledger_lines`` and its yearly partitions are considered.
    Returns ``(decoded, rejects)``: decoded has log_offset and the six line fields
    as strings; rejects has log_offset and reason.
    """
    env = envelope(records.where(F.col("source_table").rlike(LINE_SOURCE)))
    decoded = env.where(F.col("envelope_reason").isNull()).select(
        "log_offset", *[F.col(f"after.{f}").alias(f) for f in LINE_FIELDS])
    rejects = env.where(F.col("envelope_reason").isNotNull()).select(
        "log_offset", F.col("envelope_reason").alias("reason"))
    return decoded, rejects


def type_lines(decoded: DataFrame) -> DataFrame:
    """Type decoded line fields: amount to decimal(19,4), created_at to timestamp.

    Values that cannot be read become null; this never fails the job.
    """
    return decoded.select("log_offset", "id", "transaction_id", "account_id",
                          parse_amount("amount").alias("amount"), "currency",
                          parse_instant("created_at").alias("created_at"))


def classify_records(records: DataFrame) -> DataFrame:
    """Parse, type and check every ledger-line and transaction record.

    Output columns: the record's own columns, ``kind`` ('line' or 'transaction'),
    the after fields as text, ``amount`` typed, ``created_at`` typed, and
    ``reason``, the first check the record fails (null for a valid record):
    NULL_VALUE, BAD_JSON, NO_PAYLOAD, NO_AFTER, MISSING_FIELD, BAD_AMOUNT,
    BAD_TIMESTAMP. Records of other tables are dropped.
    """
    routed = records.where(F.col("source_table").rlike(ROUTED_TABLE)).withColumn(
        "kind", F.when(F.col("source_table").rlike(LINE_SOURCE), F.lit("line"))
        .otherwise(F.lit("transaction")))
    env = envelope(routed)
    is_line = F.col("kind") == "line"
    text = {f: F.col(f"after.{f}") for f in AFTER_FIELDS}
    missing_line = F.lit(False)
    for f in REQUIRED_LINE_FIELDS:
        missing_line = missing_line | text[f].isNull()
    missing_tx = F.lit(False)
    for f in REQUIRED_TRANSACTION_FIELDS:
        missing_tx = missing_tx | text[f].isNull()
    amount = parse_amount(text["amount"])
    created = parse_instant(text["created_at"])
    reason = (F.when(F.col("envelope_reason").isNotNull(), F.col("envelope_reason"))
              .when(F.when(is_line, missing_line).otherwise(missing_tx), F.lit(MISSING_FIELD))
              .when(is_line & amount.isNull(), F.lit(BAD_AMOUNT))
              .when(created.isNull(), F.lit(BAD_TIMESTAMP)))
    return materialize(env.select(
        "log_offset", "source_table", "commit_ts", "apply_ts", "value", "kind",
        *[text[f].alias(f"{f}_text" if f in ("amount", "created_at") else f) for f in AFTER_FIELDS],
        amount.alias("amount"), created.alias("created_at"), reason.alias("reason")))


def valid_lines(classified: DataFrame) -> DataFrame:
    """Valid ledger-line records, typed: one row per record (redeliveries kept)."""
    return classified.where((F.col("kind") == "line") & F.col("reason").isNull()).select(
        "log_offset", "commit_ts", "id", "transaction_id", "account_id", "amount", "currency",
        "created_at")


def valid_transactions(classified: DataFrame) -> DataFrame:
    """Valid transaction records, typed: one row per record."""
    return classified.where((F.col("kind") == "transaction") & F.col("reason").isNull()).select(
        "log_offset", "commit_ts", "id", "status", "created_at", "idempotency_key",
        "description", "settlement_batch_id")


def quarantine(classified: DataFrame) -> DataFrame:
    """Records the reporting streams refuse, with the first failing reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "log_offset", "source_table", "reason", "value")


def type_transactions(records: DataFrame, version_ts) -> DataFrame:
    """Transaction records with an object payload.after, typed, stamped with a version.

    ``updated_at`` is the given version time (for a stream, the micro-batch's
    processing time); any ``updated_at`` carried by the record is ignored.
    """
    env = envelope(records.where(F.col("source_table").rlike(TRANSACTION_SOURCE)))
    ts = version_ts if isinstance(version_ts, Column) else F.lit(version_ts).cast("timestamp")
    return env.where(F.col("envelope_reason").isNull()).select(
        "log_offset", F.col("after.id").alias("id"), F.col("after.status").alias("status"),
        parse_instant(F.col("after.created_at")).alias("created_at"),
        ts.alias("updated_at"))


def filter_settled(typed: DataFrame) -> DataFrame:
    """Keep rows whose status is exactly SETTLED (case and spaces matter)."""
    return typed.where(F.col("status") == F.lit("SETTLED"))


def snapshot_records(lines: DataFrame, transactions: DataFrame, op: str = "r") -> DataFrame:
    """Every given line and transaction as a change record, by default a snapshot's (op 'r').

    Amounts travel as plain decimals with four places and times as
    YYYY-MM-DDTHH:MM:SS.ffffffZ; nulls are written as JSON null.
    """
    def encode(df: DataFrame, table: str) -> DataFrame:
        after = []
        for name, dtype in df.dtypes:
            c = F.col(name)
            if dtype.startswith("decimal"):
                c = money_text(c)
            elif dtype == "timestamp":
                c = iso_micros(c)
            else:
                c = c.cast("string")
            after.append(c.alias(name))
        env = F.struct(F.struct(F.lit(None).cast("string").alias("before"),
                                F.struct(*after).alias("after"),
                                F.lit(op).alias("op")).alias("payload"))
        return df.select(F.lit(table).alias("source_table"), F.col("id").alias("row_id"),
                         F.to_json(env, {"ignoreNullFields": "false"}).alias("value"))

    return encode(lines, LINES_TABLE).unionByName(encode(transactions, TRANSACTIONS_TABLE))
