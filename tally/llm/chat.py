"""Chat training samples by rotating the perspective of a dialogue.

Every participant in turn is the assistant whose words are learned; all others
appear as named users. A dialogue of three speakers gives three samples. System
turns instruct everyone and belong to no participant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import stored

SYSTEM = "system"
UNNAMED = "unknown"
ASSISTANT = "<|assistant|>\n"
END = "<|end|>\n"


def escaped(text: F.Column) -> F.Column:
    r"""``text`` with ``<|`` written as ``<\|``, so that it holds no control mark.

    One more backslash goes into whatever looks escaped already, so removing one
    from each gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _numbered(turns: DataFrame) -> DataFrame:
    """Number each dialogue's turns from 0 (``at``) and count them (``total``).

    All turns are sorted over the whole cluster, so a dialogue of any length is
    numbered by many tasks; only its count in each of them is added up.
    """
    order = ["conv_id", "turn", "role", "tie"]
    row = stored(turns.withColumn("tie", F.xxhash64("content")).repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("row", F.monotonically_increasing_id()), "chat-turns")
    row = row.withColumn("task", F.shiftright("row", 33))
    of_dialogue = Window.partitionBy("conv_id")
    before = F.sum("n").over(of_dialogue.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = (row.groupBy("conv_id", "task").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
            .select(F.col("conv_id").alias("of"), F.col("task").alias("by"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("n").over(of_dialogue).alias("total")))
    return (row.join(runs, row["conv_id"].eqNullSafe(runs["of"]) & (row["task"] == runs["by"]))
            .select("conv_id", (F.col("row") + F.col("shift")).alias("at"), "total", "role", "content"))


def _with_orders(parts: DataFrame, long: DataFrame, turn: F.Column) -> DataFrame:
    """Let each later part of a ``long`` dialogue begin with the last system turn before it (``order``)."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    orders = (long.groupBy("conv_id", "part").agg(F.max(F.when(F.col("role") == SYSTEM, turn)).alias("last"))
              .select(F.col("conv_id").alias("of"), F.col("part").alias("later"), F.last("last", ignorenulls=True).over(earlier).alias("order")))
    return (parts.join(orders, parts["conv_id"].eqNullSafe(orders["of"]) & (parts["part"] == orders["later"]), "left")
            .select("conv_id", "part", "order", F.when(F.col("order").isNull(), F.col("said"))
                    .otherwise(F.concat(F.array("order"), "said")).alias("said")))


def rotate_perspectives(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """One sample per dialogue and participant, each with the whole dialogue.

    turns: conv_id long, turn long, role string (the speaker), text string.
    Returns conv_id, speaker, part, n_turns, text, messages and loss_spans.

    A turn is rendered as ``<|role|>`` or, for others, ``<|user:name|>``, a line
    break, its text and ``<|end|>`` with a line break. Control marks inside texts
    and names are escaped. messages holds the same turns as (role, name, content,
    learned), texts as they came; loss_spans holds the character ranges
    [start, end) of ``text`` that bear loss: the speaker's own texts and their end
    marks.

    Turns are ordered by number, then speaker; null numbers come first, and the
    order of different texts of one speaker under one number is fixed but has no
    meaning. A null text is empty, a null or empty role is the user ``unknown``,
    who gets no perspective. Exact repeats of a turn count once. Rows with a null
    conv_id belong together. A dialogue without participants gives no sample.

    A sample is one row, so a dialogue has to fit in one (2 GB). For models that
    can't read long dialogues, ``part_turns`` splits those of more turns into parts
    of that many. A later part then begins with the last system turn before it.
    Every participant who speaks in a part gets a sample of it, so each turn is
    learned once.
    """
    said = turns.select("conv_id", "turn", F.when(F.trim("role") != "", F.col("role")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("content"))
    if part_turns is None:
        order = Window.partitionBy("conv_id").orderBy("turn", "role", F.xxhash64("content"))
        said = (said.repartition("conv_id").distinct()
                .withColumn("at", F.row_number().over(order)).withColumn("part", F.lit(0).cast("long")))
    else:
        said = _numbered(said.distinct()).withColumn("part", F.floor(F.col("at") / part_turns))
    # How the turn looks to others, and where it ends in a text in which nobody is the assistant.
    name = F.regexp_replace(escaped(F.coalesce("role", F.lit(UNNAMED))), r"\|(\\*)>", r"|\\$1>")
    head = F.when(F.col("role") == SYSTEM, f"<|{SYSTEM}|>\n").otherwise(F.concat(F.lit("<|user:"), name, F.lit("|>\n")))
    so_far = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = (said.withColumn("head", head).withColumn("body", F.concat(escaped(F.col("content")), F.lit(END)))
            .withColumn("end", F.sum(F.length("head") + F.length("body")).over(so_far)))
    turn = F.struct("at", "role", "content", "head", "body", "end")
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    shift = F.lit(0)
    if part_turns is not None:
        parts = _with_orders(parts, said.where(F.col("total") > part_turns), turn)
        shift = F.coalesce(F.length("order.head") + F.length("order.body"), F.lit(0))
    speakers = F.array_distinct(F.filter("said.role", lambda r: r.isNotNull() & (r != SYSTEM)))

    def is_own(x: F.Column) -> F.Column:
        return F.coalesce(x["role"] == F.col("speaker"), F.lit(False))

    def message(x: F.Column) -> F.Column:
        role = F.when(is_own(x), "assistant").when(x["role"] == SYSTEM, SYSTEM).otherwise("user")
        name = F.when(role == "user", F.coalesce(x["role"], F.lit(UNNAMED)))
        return F.struct(role.alias("role"), name.alias("name"), x["content"].alias("content"), is_own(x).alias("learned"))

    def span(x: F.Column, earlier: F.Column) -> F.Column:
        # The speaker's turns up to this one begin with the assistant's mark instead of a name.
        end = x["end"] + F.col("shift") + (earlier + 1) * (len(ASSISTANT) - F.length(x["head"]))
        return F.struct((end - F.length(x["body"])).alias("start"), end.alias("end"))

    text = F.array_join(F.transform("said", lambda x: F.concat(F.when(is_own(x), ASSISTANT).otherwise(x["head"]), x["body"])), "")
    return (parts.select("conv_id", "part", "said", shift.alias("shift"), F.explode(speakers).alias("speaker"))
            .select("conv_id", "speaker", "part", F.size("said").cast("long").alias("n_turns"), text.alias("text"),
                    F.transform("said", message).alias("messages"), F.transform(F.filter("said", is_own), span).alias("loss_spans")))
