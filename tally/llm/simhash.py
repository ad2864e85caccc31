"""Near-duplicate texts by SimHash, compared bit plane by bit plane.

Fingerprints that may be close are brought together by blocks of equal bits: of
four blocks, two fingerprints that differ in at most three bits agree in one.
Within a group the fingerprints lie vertically, one machine word per bit for 64
of them. Differences are added up for 64 pairs at a time by carry-save counters,
and a row of comparisons ends once all its pairs exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.common import merge_labels
from tally.llm.components import connected_components
from tally.session import stored

BLOCKS = 4


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, A-Z lower-cased, repeats counted.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    A bit is set if more than half of the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    totals = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        part = words[at:at + 65_536 + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        totals += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > count, bitorder="little").view("<u8")[0])


def fingerprint_column(shingle: int = 3):
    """A column function from binary UTF-8 text to the fingerprint as a signed long; null is an empty text."""
    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64)
            yield pd.Series(prints.view(np.int64))
    return run


def close_pairs(prints: np.ndarray, radius: int, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of uint64 fingerprints that differ in at most ``radius`` bits, block by block."""
    n = len(prints)
    words = -(-n // 64)
    bits = np.zeros((64, words * 64), np.uint8)
    bits[:, :n] = (prints[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    width = radius.bit_length()
    for at in range(0, n, rows):
        alive = np.arange(at, min(n, at + rows))
        first = at // 64  # earlier words hold only pairs already seen
        beyond = np.packbits(np.arange(first * 64, words * 64)[None, :] <= alive[:, None], axis=1, bitorder="little").view("<u8")
        if n % 64:
            beyond[:, -1] |= ~np.uint64((1 << (n % 64)) - 1)
        # Counters start so that they overflow at radius + 1 differences.
        ahead = (1 << width) - 1 - radius
        counters = [np.full(beyond.shape, ~np.uint64(0) if ahead >> k & 1 else np.uint64(0)) for k in range(width)]
        for bit in range(64):
            carry = planes[bit, None, first:] ^ (np.uint64(0) - (bits[bit, alive, None].astype(np.uint64)))
            for counter in counters:
                counter ^= carry
                carry &= ~counter
            beyond |= carry
            if bit % 8 == 7:
                keep = (beyond != ~np.uint64(0)).any(axis=1)
                if not keep.all():
                    alive, beyond, counters = alive[keep], beyond[keep], [c[keep] for c in counters]
                if not len(alive):
                    break
        if len(alive):
            i, j = np.nonzero(np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little"))
            yield alive[i], first * 64 + j


def _split(rows: DataFrame, bits: int) -> DataFrame:
    """Four copies of each row, keyed by one of four blocks of its remaining bits; the rest stays."""
    size = bits // BLOCKS
    parts = []
    for k in range(BLOCKS):
        low = k * size
        value = F.shiftrightunsigned("rest", low).bitwiseAND((1 << size) - 1)
        above = F.shiftleft(F.shiftrightunsigned("rest", low + size), low) if low + size < 64 else F.lit(0).cast("long")
        rest = above.bitwiseOR(F.col("rest").bitwiseAND((1 << low) - 1))
        parts.append(F.struct(F.xxhash64("key", F.lit(k), value).alias("key"), rest.alias("rest")))
    return rows.select("print", "node", F.explode(F.array(*parts)).alias("part")).select(
        "print", "node", "part.key", "part.rest")


def close_links(prints: DataFrame, radius: int = 3, group_rows: int = 1024, most: int = 32_768) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` of each other.

    prints: print long (distinct), node long. Instead of all pairs, each group
    returns the links of a spanning forest. Keys with more than ``most``
    fingerprints are split by blocks of their remaining bits, which loses no
    pair, since the differing bits must lie there.
    """
    if not 0 < radius < BLOCKS:
        raise ValueError(f"radius must be between 1 and {BLOCKS - 1}")
    groups = max(1, -(-BLOCKS * prints.count() // group_rows))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("print").sort_values("node")
        nodes, labels = rows["node"].to_numpy(), np.arange(len(rows))
        for i, j in close_pairs(rows["print"].to_numpy(np.int64).view(np.uint64), radius):
            merge_labels(labels, i, j)
        moved = np.flatnonzero(labels != np.arange(len(rows)))
        return pd.DataFrame({"a": nodes[moved], "b": nodes[labels[moved]]})

    def compared(rows: DataFrame) -> DataFrame:
        # Small keys share a group: more comparisons, none lost.
        return rows.groupBy(F.pmod("key", F.lit(groups)).alias("group")).applyInPandas(linked, "a long, b long")

    rest, bits, links = prints.select("print", "node", F.lit(0).cast("long").alias("key"), F.col("print").alias("rest")), 64, []
    while True:
        keyed = stored(_split(rest, bits), "simhash-keys")
        bits -= bits // BLOCKS
        hot = keyed.groupBy("key").count().where(F.col("count") > most).select("key")
        if bits < 32 or not hot.limit(1).count():
            links.append(compared(keyed))
            break
        links.append(compared(keyed.join(hot, "key", "left_anti")))
        rest = keyed.join(hot, "key", "left_semi")
    made = links[0]
    for more in links[1:]:
        made = made.unionAll(more)
    return made


def simhash_components(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over fingerprints at
    most ``radius`` bits apart. Texts without words share fingerprint 0 and are
    linked like any other. Equal fingerprints are one node, so large groups of
    copies cost one comparison. Rows without a doc_id get a fingerprint and a
    null component; repeated rows are returned as often as they occur.
    """
    marked = stored(docs.select("doc_id", fingerprint_column(shingle)(F.col("text").cast("binary")).alias("print")), "simhash-prints")
    nodes = stored(marked.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    moved = connected_components(close_links(nodes, radius))
    found = stored(nodes.join(moved, "node", "left").select("print", F.coalesce("component", "node").alias("component")), "simhash-components")
    return marked.join(found, "print", "left").select(
        "doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))
