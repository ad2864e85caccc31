"""Declared schemas of every table the engine reads. Schemas are never inferred."""

from pyspark.sql.types import (BooleanType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(19, 4)
MONEY_SUM = DecimalType(29, 4)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


ACCOUNTS = _s(("id", StringType()), ("name", StringType()), ("type", StringType()),
              ("currency", StringType()), ("created_at", TimestampType()))

IDEMPOTENCY_KEYS = _s(("key_value", StringType()), ("status", StringType()),
                      ("response_payload", StringType()), ("created_at", TimestampType()),
                      ("expires_at", TimestampType()))

TRANSACTIONS = _s(("id", StringType()), ("idempotency_key", StringType()),
                  ("description", StringType()), ("status", StringType()),
                  ("created_at", TimestampType()), ("settlement_batch_id", StringType()))

LEDGER_LINES = _s(("id", StringType()), ("transaction_id", StringType()),
                  ("account_id", StringType()), ("amount", MONEY), ("currency", StringType()),
                  ("created_at", TimestampType()))

CDC_RECORDS = _s(("log_offset", LongType()), ("source_table", StringType()),
                 ("commit_ts", TimestampType()), ("apply_ts", TimestampType()),
                 ("value", StringType()))

POSTING_COMMANDS = _s(("seq", LongType()), ("ts", TimestampType()), ("kind", StringType()),
                      ("tx_id", StringType()), ("idempotency_key", StringType()),
                      ("amount", MONEY), ("fee", MONEY), ("source_id", StringType()),
                      ("dest_id", StringType()), ("suspense_id", StringType()),
                      ("description", StringType()))

APP_USERS = _s(("user_id", LongType()), ("email", StringType()), ("is_fraud", BooleanType()))

USER_LINKS = _s(("user_id", LongType()), ("rel", StringType()), ("entity_id", StringType()),
                ("ts", TimestampType()))

QUERY_LOG = _s(("ts", TimestampType()), ("instance", StringType()), ("op", StringType()),
               ("duration_ms", DoubleType()), ("committed", BooleanType()))

METRIC_SAMPLES = _s(("ts", TimestampType()), ("instance", StringType()),
                    ("metric", StringType()), ("value", DoubleType()))

ALERT_RULES = _s(("metric", StringType()), ("severity", StringType()),
                 ("threshold", DoubleType()), ("for_seconds", IntegerType()))

TABLES = {
    "accounts": ACCOUNTS,
    "idempotency_keys": IDEMPOTENCY_KEYS,
    "ledger_transactions": TRANSACTIONS,
    "ledger_lines": LEDGER_LINES,
    "cdc_records": CDC_RECORDS,
    "posting_commands": POSTING_COMMANDS,
    "app_users": APP_USERS,
    "user_links": USER_LINKS,
    "query_log": QUERY_LOG,
    "metric_samples": METRIC_SAMPLES,
    "alert_rules": ALERT_RULES,
}

# Fields carried in payload.after of ledger-line and transaction change records;
# every leaf travels as a string.
LINE_FIELDS = ["id", "transaction_id", "account_id", "amount", "currency", "created_at"]
TRANSACTION_FIELDS = ["id", "idempotency_key", "description", "status", "created_at",
                      "settlement_batch_id"]
AFTER_FIELDS = LINE_FIELDS + [f for f in TRANSACTION_FIELDS if f not in LINE_FIELDS]
AFTER_STRUCT = "struct<" + ", ".join(f"{f}: string" for f in AFTER_FIELDS) + ">"
