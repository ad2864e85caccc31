"""Fill-in-the-middle transformation with memoized content-defined chunks.

Documents are cut in three at given places, counted in code points, and two parts
change their order so that a model learns to fill the gap. To find the places, a
rolling hash cuts each text into chunks that depend on nothing but the bytes
around their borders, so passages that documents share give the same chunks. A
worker remembers, by a chunk's whole content, where its code points begin; a
text's length and its cuts then follow from the chunks' counts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.common import Memo

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A fixed random number for every byte value; the rolling hash covers 32 bytes.
GEAR = np.random.default_rng(32).integers(0, 2 ** 32, 256, np.uint32)
SPAN = 32
SEGMENT = 1 << 20


def chunk_ends(text: bytes, mean: int = 512, longest: int = 8192) -> list[int]:
    """Where the chunks of a UTF-8 text end; no code point is cut.

    A chunk ends where the hash of the last 32 bytes falls below a bound, about
    every ``mean`` bytes, but has at least 64 bytes and no more than about ``longest``.
    """
    data, ends, start = np.frombuffer(text, np.uint8), [], 0

    def end_chunk(at: int) -> int:
        while at < len(text) and text[at] & 0xC0 == 0x80:
            at += 1
        ends.append(at)
        return at

    for begin in range(0, len(data), SEGMENT):
        lead = min(begin, SPAN - 1)
        rolled = GEAR[data[begin - lead:begin + SEGMENT]]
        reach = 1
        while reach < SPAN:  # each pass doubles the bytes that a hash covers
            rolled[reach:] += rolled[:-reach] << np.uint32(reach)
            reach *= 2
        for at in (np.flatnonzero(rolled[lead:] < 2 ** 32 // mean) + begin + 1).tolist():
            while at - start > longest:
                start = end_chunk(start + longest)
            if at - start >= 64:
                start = end_chunk(at)
    while len(text) - start > longest:
        start = end_chunk(start + longest)
    return ends if start == len(text) else [*ends, len(text)]


def code_points(chunk: bytes) -> tuple[int, np.ndarray | None]:
    """How many code points a chunk has, and where each begins (None: every byte is one)."""
    if chunk.isascii():
        return len(chunk), None
    begins = np.flatnonzero((np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80)
    return len(begins), begins.astype(np.uint32)


class Cutter:
    """Finds code points in UTF-8 texts from the remembered counts of their chunks."""

    def __init__(self, mean: int = 512, longest: int = 8192, limit: int = 30_000):
        self.known, self.mean, self.longest = Memo(code_points, limit), mean, longest

    def cut(self, text: bytes, picks: tuple[int, int]) -> tuple[int, int, int]:
        """Number n of code points, and the byte offsets of the places picks % (n + 1), smaller first."""
        ends = chunk_ends(text, self.mean, self.longest)
        starts = [0, *ends]
        found = [self.known[text[i:j]] for i, j in zip(starts, ends, strict=False)]
        before = [0, *accumulate(count for count, _ in found)]

        def offset(place: int) -> int:
            if place == before[-1]:
                return len(text)
            k = bisect_right(before, place) - 1
            begins, at = found[k][1], place - before[k]
            return starts[k] + (at if begins is None else int(begins[at]))

        low, high = sorted(p % (before[-1] + 1) for p in picks)
        return before[-1], offset(low), offset(high)


def _cuts(mean: int, longest: int):
    @F.pandas_udf("n long, low long, high long")
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        cutter = Cutter(mean, longest)
        for texts, first, second in batches:
            yield pd.DataFrame([cutter.cut(t, p) for t, *p in zip(texts, first, second, strict=True)],
                               columns=["n", "low", "high"])
    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_share: int = 10, suffix_first_share: int = 20,
                   mean: int = 512, longest: int = 8192) -> DataFrame:
    """Rearrange ``docs`` (doc_id, text) for infilling; one row per row of ``docs``.

    Returns doc_id, n (code points of the text), form, prefix_chars, middle_chars
    and output. Places and forms are drawn from a hash of seed and doc_id, so a
    retried task and a second run give the same rows:

    - psm: ``<P>prefix<S>suffix<M>middle``
    - spm: ``<S>suffix<P>prefix<M>middle``, ``suffix_first_share`` percent of the rest
    - plain: the text as it is, ``plain_share`` percent of all documents, empty
      texts, and texts that contain a marker themselves

    A null text is an empty one, and a null doc_id draws as an empty id.
    Repeated rows give equal rows; further columns are left out. Texts of any
    length are read whole.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    cut = docs.select("doc_id", text.alias("text"), *(d.alias(f"draw{k}") for k, d in enumerate(draws)))
    cut = cut.withColumn("cut", _cuts(mean, longest)("text", "draw0", "draw1"))

    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker.encode()))
    form = (F.when((F.col("cut.n") == 0) | marked | (F.col("draw2") % 100 >= 100 - plain_share), "plain")
            .when(F.col("draw3") % 100 < suffix_first_share, "spm").otherwise("psm"))
    places = [F.col(f"draw{k}") % (F.col("cut.n") + 1) for k in (0, 1)]
    low, high = F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    prefix, middle = F.substring("text", F.lit(1), low), F.substring("text", low + 1, high - low)
    suffix = F.substring("text", high + 1, F.octet_length("text") - high)
    p, s, m = (F.lit(marker.encode()) for marker in (PREFIX, SUFFIX, MIDDLE))
    made = cut.withColumn("form", form)
    arranged = F.col("form") != "plain"
    return made.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(arranged, F.least(*places)).alias("prefix_chars"),
        F.when(arranged, F.greatest(*places) - F.least(*places)).alias("middle_chars"),
        F.when(~arranged, F.col("text")).when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .otherwise(F.concat(s, suffix, p, prefix, m, middle)).cast("string").alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form."""
    p, s, m = map(re.escape, (PREFIX, SUFFIX, MIDDLE))
    return (F.when(form == "psm", F.regexp_replace(output, f"(?s)^{p}(.*){s}(.*){m}(.*)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, f"(?s)^{s}(.*){p}(.*){m}(.*)$", "$2$3$1")).otherwise(output))
