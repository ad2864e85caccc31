"""Joins of a large table whose keys may be very uneven with a table of distinct keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, keyed: DataFrame, keys: list[str], row_id: str, how: str = "inner", parts: int = 32) -> DataFrame:
    """Join ``rows`` with ``keyed`` on ``keys``, dealing the rows of every key to ``parts`` tasks.

    ``keyed`` is repeated once per part, so it should be much smaller than
    ``rows``. ``row_id`` is a column that differs between rows of one key.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(row_id), F.lit(parts)).cast("int"))
    copies = keyed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")
