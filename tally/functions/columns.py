"""Parsing and formatting of money, instants and identifiers as Spark columns.

Change records carry every value as text. These helpers turn text into typed
values without ever failing a job: a value that cannot be read becomes null and
the caller decides whether that refuses the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional fraction. No exponent,
# no spaces, no thousands separators.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# ISO-8601 date-time: T or a space before the time, optional fraction up to
# microseconds, zone Z or a UTC offset (+07, +0700 or +07:00).
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
               r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z")

# Lower-case UUID in 8-4-4-4-12 form.
LOWER_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c) -> Column:
    """Text to decimal(19,4), rounding halves away from zero; null if not a plain
    decimal or if it overflows after rounding."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("decimal(19,4)"))


def parse_instant(c) -> Column:
    """Text to a timestamp when it is an ISO-8601 instant with a zone and names a
    real moment (no 30 February, no hour 25); otherwise null."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def trunc_millis(c) -> Column:
    """Truncate (not round) a timestamp to millisecond precision."""
    return F.date_trunc("millisecond", _col(c))


def yyyymm(c) -> Column:
    """Month key year*100+month of a UTC timestamp."""
    c = _col(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def iso_micros(c) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SS.ffffffZ (session zone must be UTC)."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def derived_uuid(*parts) -> Column:
    """A deterministic UUID-shaped id: the md5 of the parts joined by ':'.

    Postings derive line ids from the transaction id and leg number so that a
    retried batch writes the same ids again instead of new random ones.
    """
    h = F.md5(F.concat_ws(":", *[_col(p).cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def money_text(c) -> Column:
    """Decimal(19,4) as plain text with exactly four places, e.g. -1500.0000."""
    return _col(c).cast("decimal(19,4)").cast("string")
