"""Writers of the reporting tables, built so that nothing is ever deleted.

Tables are folders of Parquet files. Appends add files; compaction writes the
months it rewrites into a new folder and then switches readers with a new
pointer file. Micro-batches are written to a fresh attempt folder and become
visible through a commit marker, so a retried batch is replaced by its newest
committed attempt instead of being added twice, and no earlier output is
removed or overwritten.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.reporting import REPORTING_LINE_COLUMNS


def append_ledger_monthly(lines: DataFrame, path: str) -> None:
    """Append reporting lines partitioned by ``yyyymm``, sorted by time and transaction.

    Rows are dealt by ranges of month and time before the write, so a task writes
    few files and a large month is spread over several tasks, and sorted within each month so row-group statistics on ``created_at``
    skip data for time-range reads.
    """
    (lines.select(*REPORTING_LINE_COLUMNS)
     .repartitionByRange("yyyymm", "created_at", "transaction_id")
     .sortWithinPartitions("yyyymm", "created_at", "transaction_id")
     .write.mode("append").partitionBy("yyyymm").parquet(path))


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def _stamp() -> str:
    """A name that sorts by creation time and is unique: micros since epoch + random."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:12]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; it is written under a temporary name and renamed.

    An existing file is never replaced: callers use fresh names.
    """
    jvm, fs, hpath = _jvm_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise RuntimeError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    jvm, fs, hpath = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder (not temporary files), sorted; empty when it does not exist."""
    _, fs, hpath = _jvm_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.endswith(".tmp"))


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, table_path: str, data, **extra) -> None:
    """Point readers of ``table_path`` at ``data`` by adding a newer pointer file."""
    write_text(spark, f"{table_path.rstrip('/')}/_pointers/{_stamp()}.json",
               json.dumps({"data": data, **extra}))


def current(spark: SparkSession, table_path: str) -> dict | None:
    """The newest pointer published for ``table_path``, if any."""
    folder = f"{table_path.rstrip('/')}/_pointers"
    names = [n for n in list_names(spark, folder) if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text(spark, f"{folder}/{names[-1]}"))


def month_folders(spark: SparkSession, table_path: str) -> dict:
    """Month (yyyymm as text) -> folder holding that month's current rows."""
    state = current(spark, table_path)
    return json.loads(state["data"]) if state else {}


def publish_months(spark: SparkSession, table_path: str, target: str, months: list[int], **extra) -> None:
    """Point the given months at their folders under ``target``; other months stay.

    ``extra`` is kept in the pointer for the writer's next run.
    """
    manifest = month_folders(spark, table_path)
    for m in months:
        manifest[str(m)] = f"{target.rstrip('/')}/yyyymm={m}"
    publish(spark, table_path, json.dumps(manifest), **extra)


def read_months(spark: SparkSession, table_path: str, schema,
                months: list[int] | None = None) -> DataFrame | None:
    """Current rows of every month (or only ``months``) in one scan, with ``yyyymm``.

    Only the folders of the requested months are listed, so other months are
    never opened.
    """
    manifest = month_folders(spark, table_path)
    if months is not None:
        manifest = {k: v for k, v in manifest.items() if int(k) in set(months)}
    if not manifest:
        return None
    paths = [p for _, p in sorted(manifest.items())]
    return spark.read.schema(schema).parquet(*paths).withColumn(
        "yyyymm", F.regexp_extract(F.input_file_name(), r"yyyymm=([0-9]{6})", 1).cast("int"))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None,
                fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Write one micro-batch as a new attempt and commit it.

    The attempt folder ``batch_id=N/attempt=<id>`` is always new; the commit
    marker written afterwards makes it the batch's visible output. A retried
    batch commits a newer attempt, and readers take only the newest committed
    attempt of each batch. Returns the attempt folder.
    """
    base = path.rstrip("/")
    attempt = _stamp()
    folder = f"{base}/batch_id={int(batch_id)}/attempt={attempt}"
    w = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(folder)
    write_text(df.sparkSession, f"{base}/_committed/{int(batch_id):012d}-{attempt}", folder)
    return folder


def committed_attempts(spark: SparkSession, path: str) -> dict[int, str]:
    """Batch id -> folder of its newest committed attempt.

    The markers' names say all, so one listing does however many batches there are.
    """
    base = path.rstrip("/")
    out = {}
    for name in list_names(spark, f"{base}/_committed"):
        batch_id, attempt = int(name[:12]), name[13:]
        out[batch_id] = f"{base}/batch_id={batch_id}/attempt={attempt}"
    return out


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
                 batches: list[int] | None = None, options: dict[str, str] | None = None) -> DataFrame | None:
    """The committed attempts of a batch-written table as one scan, with ``batch_id``.

    ``batches`` limits the read to those batch ids. Partition columns written
    inside an attempt (such as ``yyyymm``) are discovered as usual. Returns None
    when nothing is committed.
    """
    attempts = committed_attempts(spark, path)
    folders = [attempts[b] for b in sorted(attempts) if batches is None or b in batches]
    if not folders:
        return None
    reader = spark.read.format(fmt).options(**(options or {})).option("basePath", path.rstrip("/"))
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.load(folders).drop("attempt")
    # Partitioned attempts without a row have no files, so no partition columns are found.
    number = F.col("batch_id") if "batch_id" in rows.columns else F.lit(None)
    return rows.withColumn("batch_id", number.cast("long"))


def touched_months(df: DataFrame) -> list[int]:
    """Distinct ``yyyymm`` values of a batch (a few dozen at most)."""
    return sorted(r[0] for r in df.select("yyyymm").distinct().collect())
