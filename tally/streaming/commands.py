"""Apply posting commands arriving as a stream, one micro-batch at a time.

Each micro-batch is decided by the same engine as a whole log, against the
stored ledger plus everything committed by earlier micro-batches. Commands
must arrive in seq order; a batch reaching back before an already decided seq
is refused, because its decisions could no longer match the whole log. Lines,
transactions, keys, rejects and decisions of a batch go to ``batch_id=N``
folders as new committed attempts and a batch marker is written last; a
retried batch commits newer attempts that readers take instead, and later
batches only read batches that carry a marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import postings, sinks
from tally.operators.balances import line_totals
from tally.operators.sinks import write_batch
from tally.session import checkpoint_root

PARTS = ("lines", "transactions", "keys", "rejects", "decisions")


def committed_batches(spark: SparkSession, out_dir: str, before: int | None = None) -> list[int]:
    """Batches whose every part was written (their commit marker exists)."""
    ids = sorted({int(n.split("-", 1)[0]) for n in sinks.list_names(spark, f"{out_dir}/_commits")})
    return [i for i in ids if before is None or i < before]


def read_part(spark: SparkSession, out_dir: str, part: str, batches: list[int]) -> DataFrame | None:
    if not batches:
        return None
    return sinks.read_batches(spark, f"{out_dir}/{part}", batches=batches).drop("batch_id")


def stream_base(base: postings.LedgerState) -> postings.LedgerState:
    """Reduce the stored ledger once, before the stream starts.

    Balances become one row per account and only the lines of transactions
    that may still be resolved are kept for hold-leg lookups, both written to
    the checkpoint folder. Each micro-batch then reads these small tables and
    the output of earlier batches instead of the whole line history.
    """
    opening = line_totals(base.lines).select("account_id", "balance")
    if base.opening_balances is not None:
        opening = (opening.unionByName(base.opening_balances.select("account_id", "balance"))
                   .groupBy("account_id").agg(F.sum("balance").alias("balance")))
    pending = base.transactions.where(F.col("status") == "PENDING").select(
        F.col("id").alias("transaction_id")).distinct()
    hold_lines = base.lines.join(pending, "transaction_id", "left_semi")
    empty_lines = base.lines.limit(0)
    return postings.LedgerState(
        accounts=base.accounts, keys=base.keys, transactions=base.transactions,
        lines=empty_lines, opening_balances=opening.checkpoint(eager=True),
        hold_lines=hold_lines.checkpoint(eager=True))


def state_with_batches(spark: SparkSession, base: postings.LedgerState, out_dir: str,
                       before: int | None = None) -> postings.LedgerState:
    """The stored ledger plus the rows of every committed batch before ``before``."""
    batches = committed_batches(spark, out_dir, before)
    lines, txs, keys = base.lines, base.transactions, base.keys
    hold_lines = base.hold_lines
    if batches:
        new_lines = read_part(spark, out_dir, "lines", batches).select(*lines.columns)
        lines = lines.unionByName(new_lines)
        if hold_lines is not None:
            hold_lines = hold_lines.unionByName(new_lines)
        txs = txs.unionByName(read_part(spark, out_dir, "transactions", batches),
                              allowMissingColumns=True)
        keys = keys.unionByName(read_part(spark, out_dir, "keys", batches), allowMissingColumns=True)
    return postings.LedgerState(accounts=base.accounts, keys=keys, transactions=txs, lines=lines,
                                opening_balances=base.opening_balances, hold_lines=hold_lines)


def apply_batch(batch: DataFrame, batch_id: int, base: postings.LedgerState, out_dir: str,
                rules: postings.PostingRules) -> None:
    spark = batch.sparkSession
    cmds = batch.persist()
    try:
        earlier = committed_batches(spark, out_dir, before=batch_id)
        if earlier:
            done_max = read_part(spark, out_dir, "decisions", earlier).agg(F.max("seq")).collect()[0][0]
            first = cmds.agg(F.min("seq")).collect()[0][0]
            if done_max is not None and first is not None and first <= done_max:
                raise ValueError(
                    f"command seq {first} arrived after seq {done_max} was already decided; "
                    "commands must arrive in seq order")
        state = state_with_batches(spark, base, out_dir, before=batch_id)
        result = postings.apply_log(state, cmds, rules)
        rows = postings.ledger_rows(result, cmds)
        for name in ("lines", "transactions", "keys", "rejects"):
            write_batch(rows[name], f"{out_dir}/{name}", batch_id)
        write_batch(result.decisions, f"{out_dir}/decisions", batch_id)
        sinks.write_text(spark, f"{out_dir}/_commits/{int(batch_id):012d}-{sinks._stamp()}",
                         str(result.rounds))
    finally:
        cmds.unpersist()


def start_command_log(source: DataFrame, base: postings.LedgerState, out_dir: str,
                      checkpoint: str, rules: postings.PostingRules | None = None,
                      available_now: bool = True):
    """Start applying a stream of posting commands to the ledger under ``out_dir``."""
    rules = rules or postings.PostingRules(unknown_kinds=True)
    checkpoint_root(source.sparkSession)
    base = stream_base(base)

    def process(batch, batch_id):
        apply_batch(batch, batch_id, base, out_dir, rules)

    return (source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=available_now).start())


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Decisions of every committed batch."""
    batches = committed_batches(spark, out_dir)
    part = read_part(spark, out_dir, "decisions", batches)
    if part is None:
        return spark.createDataFrame([], "seq long, accepted boolean, reason string, status_after string")
    return part.select("seq", "accepted", "reason", "status_after")
