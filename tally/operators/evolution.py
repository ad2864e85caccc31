"""Schema evolution as data jobs: add a column, backfill it, require it, roll back.

Evolution is additive: a column is appended last and nullable, old files stay
as they are and are read through the newer schema (the missing column reads as
null). Each step is repeatable and has a rollback. Schema versions and the set
of required columns are kept in a small JSON log beside the table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tally.operators import sinks


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Append a nullable column last; unchanged when the column already exists."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def rollback_add_column(df: DataFrame, name: str) -> DataFrame:
    """Drop the column if it exists; other columns keep their order."""
    return df.drop(name) if name in df.columns else df


def backfill_column(df: DataFrame, name: str, value: str) -> DataFrame:
    """Replace nulls of ``name`` with ``value``; non-null values stay. Repeatable."""
    return df.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType)))


def rollback_backfill(df: DataFrame, name: str, value: str) -> DataFrame:
    """Turn ``value`` back into null, even where it was a real stored value."""
    return df.withColumn(name, F.when(F.col(name) == F.lit(value), F.lit(None))
                         .otherwise(F.col(name)).cast(df.schema[name].dataType))


def null_counts_by_year(df: DataFrame, name: str, time_col: str = "created_at") -> DataFrame:
    """Per UTC year of ``time_col``: rows with a null ``name`` and whether none remain."""
    return (df.groupBy(F.year(time_col).alias("year"))
            .agg(F.count_if(F.col(name).isNull()).alias("null_count"))
            .withColumn("passed", F.col("null_count") == 0))


def read_generations(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read folders written before and after columns were added as one table.

    Every folder is read through the newest schema, so files that predate a
    column show null for it and no file is rewritten. Used during a dual-write
    window, when old and new writers both add files.
    """
    return spark.read.schema(schema).parquet(*paths)


def with_column_schema(schema: StructType, name: str, dtype: str) -> StructType:
    """The schema with ``name`` appended (nullable), unless it is already there."""
    if name in schema.fieldNames():
        return schema
    return StructType(list(schema.fields) + [StructField(name, _parse_datatype_string(dtype), True)])


class SchemaLog:
    """Versioned schemas and required columns of one table, kept as JSON files.

    Each version is its own file, written once and never changed; ``current``
    is the newest. Readers pass ``current().schema`` to ``spark.read.schema`` so that
    files written before a column was added read that column as null.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[dict]:
        folder = f"{self.path}/_schema"
        names = [n for n in sinks.list_names(self.spark, folder) if n.endswith(".json")]
        return [json.loads(sinks.read_text(self.spark, f"{folder}/{n}")) for n in names]

    def current(self) -> dict | None:
        v = self.versions()
        return v[-1] if v else None

    def schema(self) -> StructType | None:
        cur = self.current()
        return StructType.fromJson(json.loads(cur["schema"])) if cur else None

    def required(self) -> list[str]:
        cur = self.current()
        return list(cur["required"]) if cur else []

    def record(self, schema: StructType, required: list[str] | None = None, note: str = "") -> int:
        """Append a version when schema or required set changed; return the current version."""
        versions = self.versions()
        req = sorted(required if required is not None else self.required())
        if versions:
            last = versions[-1]
            if last["schema"] == schema.json() and sorted(last["required"]) == req:
                return last["version"]
        version = len(versions) + 1
        sinks.write_text(self.spark, f"{self.path}/_schema/v{version:06d}.json",
                         json.dumps({"version": version, "schema": schema.json(),
                                     "required": req, "note": note}))
        return version


def clear_required(log: SchemaLog, name: str) -> None:
    """Let ``name`` be null again in later writes; stored rows stay as they are."""
    log.record(log.schema(), required=[c for c in log.required() if c != name], note=f"unrequire {name}")


def required_violations(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows that a write must refuse because a required column is null."""
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def write_checked(df: DataFrame, path: str, rejects_path: str, log: SchemaLog,
                  mode: str = "append") -> int:
    """Write rows through the table's current schema, refusing nulls in required columns.

    Refused rows go to ``rejects_path`` with the reason ``NULL_IN_REQUIRED``;
    returns the number refused.
    """
    required = log.required()
    bad = required_violations(df, required) if required else df.limit(0)
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    df.where(~cond).write.mode(mode).parquet(path)
    bad.withColumn("reason", F.lit("NULL_IN_REQUIRED")).write.mode(mode).parquet(rejects_path)
    return bad.count()
