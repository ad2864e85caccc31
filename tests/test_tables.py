"""Loading, layout and schema-evolution jobs."""

import os

import pytest
from tests.conftest import data_root


def test_required_column_refuses_null_writes(spark, tmp_path):
    from tally.operators.evolution import SchemaLog, write_checked
    from tally.schemas import TRANSACTIONS
    log = SchemaLog(spark, str(tmp_path / "log"))
    log.record(TRANSACTIONS, required=["settlement_batch_id"])
    import datetime as dt
    rows = spark.createDataFrame([("a", "k", None, "SETTLED", dt.datetime(2026, 1, 1), "b1"),
                                  ("b", "k2", None, "SETTLED", dt.datetime(2026, 1, 1), None)],
                                 TRANSACTIONS)
    refused = write_checked(rows, str(tmp_path / "t"), str(tmp_path / "r"), log)
    assert refused == 1
    assert [r.id for r in spark.read.parquet(str(tmp_path / "t")).collect()] == ["a"]


def test_ledger_audit_writes_dated_findings(spark, tmp_path):
    import json
    from tally.plans import ledger
    d = os.path.join(data_root(), "odd")
    out = ledger.ledger_audit(spark, d, audit_dir=str(tmp_path / "audit"), audit_date="2026-10-01")
    assert out.count() > 0
    runs = sorted((tmp_path / "audit" / "runs").glob("2026-10-01-*.json"))
    summary = json.loads(runs[-1].read_text())
    assert summary["critical"] == ("SUSPENSE_GAP" in summary["findings"])


def test_old_and_new_shape_files_read_as_one_table(spark, tmp_path):
    import datetime as dt
    from tally.operators.evolution import read_generations, with_column_schema
    from tally.schemas import TRANSACTIONS
    old_schema = "id string, idempotency_key string, description string, status string, created_at timestamp"
    old = spark.createDataFrame([("t1", "k1", None, "SETTLED", dt.datetime(2026, 6, 1))], old_schema)
    new = spark.createDataFrame([("t2", "k2", None, "SETTLED", dt.datetime(2026, 7, 2), "b-1")], TRANSACTIONS)
    old.write.parquet(str(tmp_path / "before"))
    new.write.parquet(str(tmp_path / "after"))
    schema = with_column_schema(old.schema, "settlement_batch_id", "string")
    both = read_generations(spark, [str(tmp_path / "before"), str(tmp_path / "after")], schema)
    assert sorted((r.id, r.settlement_batch_id) for r in both.collect()) == [("t1", None), ("t2", "b-1")]


def test_spread_join_deals_one_key_to_many_tasks(spark):
    from pyspark.sql import functions as F
    from tally.operators.joins import spread_join
    rows = spark.range(2000).withColumn("k", F.when(F.col("id") < 1900, F.lit("hot")).otherwise(F.col("id").cast("string")))
    keyed = spark.createDataFrame([("hot", 1), ("1950", 2), ("absent", 3)], "k string, v int")
    found = spread_join(rows, keyed, ["k"], "id")
    assert {r.v: r["count"] for r in found.groupBy("v").count().collect()} == {1: 1900, 2: 1}
    assert spread_join(rows, keyed, ["k"], "id", "left_semi").count() == 1901
