"""Bring the reporting ledger table back in line with the ledger, month by month."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import reporting, sinks
from tally.session import checkpoint_root
from tally.streaming.reporting import LINE_STORED


def line_corrections(table: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per month: rows that match (``kept``), table rows too many (``removed``) and ledger rows missing (``added``).

    Rows match one to one when all their values are equal, the time in
    milliseconds. Equal rows are counted before the shuffle, not paired.
    """
    columns = reporting.REPORTING_LINE_COLUMNS
    both = (table.select(*columns, F.lit(1).alias("_t"), F.lit(0).alias("_l"))
            .unionByName(reporting.reporting_lines(ledger).select(*columns, F.lit(0).alias("_t"), F.lit(1).alias("_l"))))
    rows = both.groupBy(*columns).agg(F.sum("_t").alias("t"), F.sum("_l").alias("l"))
    kept = F.least("t", "l")
    return rows.groupBy("yyyymm").agg(F.sum(kept).alias("kept"), F.sum(F.col("t") - kept).alias("removed"), F.sum(F.col("l") - kept).alias("added"))


def repair_line_table(spark: SparkSession, lines_dir: str, ledger: DataFrame) -> DataFrame:
    """Repair the monthly line table in ``lines_dir`` and return each month's corrections.

    Months that differ from the ledger are written anew from it and compared with
    it once more before readers see them. A month without corrections keeps its
    files. A second repair, without new batches in between, finds nothing.
    """
    checkpoint_root(spark)
    by_month, attempts = f"{lines_dir}/by_month", sinks.committed_attempts(spark, lines_dir)
    through = (sinks.current(spark, by_month) or {"through": -1})["through"]
    months = sinks.month_folders(spark, by_month)
    table, held = sinks.read_months(spark, by_month, LINE_STORED), {int(m): [folder] for m, folder in months.items()}
    fresh = sinks.read_batches(spark, lines_dir, f"{LINE_STORED}, yyyymm int", batches=[b for b in attempts if b > through])
    if fresh is not None:
        for month, batch in fresh.select("yyyymm", "batch_id").distinct().collect():
            held.setdefault(month, []).append(f"{attempts[batch]}/yyyymm={month}")
        table = fresh.drop("batch_id") if table is None else table.unionByName(fresh.drop("batch_id"))
    if table is None:
        table = spark.createDataFrame([], f"{LINE_STORED}, yyyymm int")
    found = line_corrections(table, ledger).checkpoint()

    changed = {r["yyyymm"] for r in found.where("removed + added > 0").select("yyyymm").collect()}
    rewritten = sorted(changed | {m for m, folders in held.items() if len(folders) > 1})
    kept = {str(m): folders[0] for m, folders in held.items() if m not in rewritten}
    if rewritten:
        target = f"{by_month}/repaired-{uuid.uuid4().hex[:12]}"
        # Offset -1: a later delivery of the same line does not replace the ledger's row.
        right = reporting.reporting_lines(ledger).where(F.col("yyyymm").isin(rewritten)).withColumn("log_offset", F.lit(-1).cast("long"))
        right.repartitionByRange("yyyymm", "created_at", "id").write.partitionBy("yyyymm").parquet(target)
        written = spark.read.schema(f"{LINE_STORED}, yyyymm int").parquet(target)
        months_of = F.year("created_at") * 100 + F.month("created_at")
        if not line_corrections(written, ledger.where(months_of.isin(rewritten))).where("removed + added > 0").isEmpty():
            raise RuntimeError(f"the repaired months in {target} differ from the ledger")
        present = {r[0] for r in written.select("yyyymm").distinct().collect()}
        kept |= {str(m): f"{target}/yyyymm={m}" for m in rewritten if m in present}
    sinks.publish(spark, by_month, json.dumps(kept), through=max(attempts, default=-1))
    return found.select("yyyymm", "kept", "removed", "added")
