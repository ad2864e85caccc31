"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is an expression of built-in functions over a text's words and
lines, which are cut once per row; a rule bounds the ratio of two measures. Texts
are read whole and rows never meet, so there is no shuffle and no Python.

A null text has no words and fails the rule on length; a ratio to zero is zero.
Repeated rows, null ids and further columns pass through as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"

#: The most frequent words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is that it was for on are with as by be this at from or "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour qui dans par sur au il elle "
    "el y a los se del las por con no una su para es al lo como").split()


@dataclass(frozen=True)
class Rule:
    """``least <= measure / per <= most``; a missing ``per`` is 1, a missing bound does not bind."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("too short", "n_words", least=50),
    Rule("repeated passages", "n_repeat_words", "n_words", most=0.5),
    Rule("word length", "word_chars", "n_words", least=3, most=10),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop words", "n_stop_words", "n_words", least=0.05),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.3),
    Rule("list items", "n_list_lines", "n_lines", most=0.9),
    Rule("cut lines", "n_cut_lines", "n_lines", most=0.3),
)


#: Rules that no text for training may break, whatever else a user's table holds.
BASE = tuple(rule.name for rule in RULES[:2])


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words of an array that lie in a window of words which occurs twice or more in it.

    Windows are sorted by hash, then by their words, so equal ones are
    neighbours. Texts whose windows all hash apart, most of them, skip the sort.
    """
    starts = F.greatest(F.size(words) - (window - 1), F.lit(0))

    def run(first: Column, at: Column) -> list[Column]:
        return [first, *(F.get(words, at + k) for k in range(1, window))]

    hashes = F.transform(F.slice(words, 1, starts), lambda w, i: F.xxhash64(*run(w, i)))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce((a["hash"] == b["hash"]) & (a["run"] == b["run"]), F.lit(False))

    def counted(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(F.slice(words, 1, starts), lambda w, i: F.struct(
            F.get(hashes, i).alias("hash"), F.array(*run(w, i)).alias("run"), i.alias("at"))))
        places = _with(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, i: same(x, F.get(o, i - 1)) | same(x, F.get(o, i + 1))), lambda x: x["at"])))
        # A window adds the words that the one before it has not covered.
        none = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(places, none, lambda s, at: F.struct(
            (s["n"] + F.least(F.lit(window), at - s["last"])).alias("n"), at.alias("last")), lambda s: s["n"])

    return _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(counted(h)))


def measures(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """All measures of a text as one struct of longs, named as the rules name them."""
    text = F.coalesce(text, F.lit(""))

    def measured(words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*stop_words))),
            "n_repeat_words": repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_list_lines": F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•‣]\s"))),
            "n_cut_lines": F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*\z"))),
        }
        return F.struct(*(value.cast("long").alias(name) for name, value in found.items()))

    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return _with(words, lambda w: _with(lines, lambda x: measured(w, x)))


def broken(rule: Rule, of: Column) -> Column:
    """Whether a struct of measures breaks a rule."""
    whole = of[rule.per] if rule.per else F.lit(1)
    value = F.when(whole == 0, F.lit(0.0)).otherwise(of[rule.measure] / whole)
    low = value < rule.least if rule.least is not None else F.lit(False)
    return low | (value > rule.most) if rule.most is not None else low


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Add ``quality``: a text's measures, the names of the rules it breaks and whether it is kept.

    ``docs`` needs a column ``text``; a column ``quality`` it already has is replaced.
    """
    of_text = _with(measures(F.col("text"), stop_words), lambda m: F.struct(
        m.alias("measures"), F.array_compact(F.array(*(F.when(broken(r, m), F.lit(r.name)) for r in rules))).alias("broken")))
    return docs.withColumn("quality", _with(of_text, lambda q: F.struct(
        q["measures"].alias("measures"), q["broken"].alias("broken"), (F.size(q["broken"]) == 0).alias("kept"))))
