"""Fixed identifiers and values of the ledger's data model."""

# The gateway account: deposits come from it and it is exempt from the overdraft check.
GATEWAY_ID = "99999999-9999-9999-9999-999999999999"

# Sentinel written by the settlement-batch backfill for rows that predate batches.
ZERO_UUID = "00000000-0000-0000-0000-000000000000"

# Account types.
USER_WALLET = "USER_WALLET"
SYSTEM_GATEWAY = "SYSTEM_GATEWAY"
SUSPENSE = "SUSPENSE"
SYSTEM_FEES = "SYSTEM_FEES"

# Transaction and idempotency-key statuses.
PENDING, SETTLED, FAILED = "PENDING", "SETTLED", "FAILED"
PROCESSING, COMPLETED = "PROCESSING", "COMPLETED"

# Change-feed tables and the topic prefix they are published under.
LINES_TABLE = "operation.ledger_lines"
TRANSACTIONS_TABLE = "operation.transactions"
TOPIC_PREFIX = "pgstream."

# Default half-open yearly ranges of the partitioned ledger tables.
DEFAULT_YEAR_RANGES = [("2024-01-01", "2025-01-01"), ("2025-01-01", "2026-01-01"),
                       ("2026-01-01", "2027-01-01")]
