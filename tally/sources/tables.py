"""Typed batch readers for the ledger's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.schemas import TABLES
from tally.session import use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    Declaring the schema keeps types stable across files and lets Parquet prune
    columns and push filters into the scan.
    """
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).ledger_lines``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
