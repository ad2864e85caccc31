"""Packing of token sequences by vector bin packing.

A sequence has several limits at once: tokens, segments (pieces of examples in
it) and tokens that bear loss. Among the examples at hand the next one placed is
the one whose demand has the largest dot product with what the sequence has
left, both as shares of the limits: a sequence short of segments takes long
examples, one short of loss tokens takes prompts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_COLUMNS = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                 "offset long, loss_tokens long, ids binary")


@dataclass
class Limits:
    """What one sequence may hold; the default for segments never binds before the tokens do."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def _loss(start: int, length: int, total: int, loss: int) -> int:
    """Loss-bearing tokens of a piece; an example's last ``loss`` tokens bear loss."""
    return max(0, start + length - max(start, total - loss))


def pack(totals: np.ndarray, losses: np.ndarray, limits: Limits, last: bool = True,
         ) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int]]]:
    """Sequences of (example, start, length), and what is left over as (example, start).

    Examples may be cut, so a sequence is filled to a limit; the rest of a cut
    example competes for the next one. With ``last`` nothing is left over: the
    end is dealt to sequences whose lengths are powers of two, which need no
    padding. Otherwise examples too few to fill a sequence are handed back.
    """
    starts = [0] * len(totals)
    left = totals.astype(float)
    loss = np.minimum(losses, totals).astype(float)
    made: list[list[tuple[int, int, int]]] = []
    remaining = int(totals.sum())
    while remaining >= limits.tokens or last and remaining:
        # The tail is shorter than a sequence: take its largest power of two.
        room = limits.tokens if remaining >= limits.tokens else 1 << (remaining.bit_length() - 1)
        segments, bearing = limits.segments, limits.loss_tokens
        pieces: list[tuple[int, int, int]] = []
        while room and segments and remaining:
            # The segments' part of the product is the same for all examples; used up ones score zero.
            score = (np.minimum(left, room) * (room / limits.tokens ** 2)
                     + np.minimum(loss, bearing) * (bearing / limits.loss_tokens ** 2))
            fitting = score * ((left <= room) & (loss <= bearing))
            i = int(fitting.argmax())
            if not fitting[i]:  # only when no whole example fits is one cut
                i = int(score.argmax())
            start, total, tail = starts[i], int(totals[i]), int(losses[i])
            length = min(total - start, room, max(0, total - tail - start) + bearing)
            if not length:
                break
            pieces.append((i, start, length))
            room, segments, bearing = room - length, segments - 1, bearing - _loss(start, length, total, tail)
            starts[i] = start + length
            left[i] -= length
            loss[i] = min(tail, left[i])
            remaining -= length
        made.append(pieces)
    return made, [(int(i), starts[i]) for i in np.flatnonzero(left)]


def pack_documents(docs: DataFrame, encode: Callable[[str], bytes], end_id: int, limits: Limits | None = None,
                   pool: int = 512, loss: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and place every token in exactly one sequence.

    ``loss`` names a column with the number of an example's last tokens that bear
    loss, the answer after a prompt, end token included. Without it, or where it
    is null, all tokens do.

    Returns one row per piece: which tokens of which document, where they lie
    (sequence_id, offset), how many bear loss, and the ids as little-endian
    unsigned 32-bit integers. Null texts count as empty and give their end token
    only; repeated rows are packed as often as they occur; texts of any length
    are cut over as many sequences as they fill; no documents give no pieces.

    Every task packs the documents it reads, ``pool`` at a time, and carries
    what did not fill a sequence into the next pool: no shuffle, and memory
    bounded by the pool. A task's number is part of its sequence ids.
    """
    limits = limits or Limits()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, bytes, int, int]] = []  # document, its ids, where the rest begins, loss tokens
        fresh = 0

        def flushed(last: bool) -> pd.DataFrame:
            nonlocal sequence, held
            rest = np.array([len(ids) // 4 - at for _, ids, at, _ in held], np.int64)
            made, over = pack(rest, np.minimum(rest, [bearing for *_, bearing in held]), limits, last)
            rows = []
            for pieces in made:
                offset = 0
                for i, start, length in pieces:
                    doc_id, ids, at, bearing = held[i]
                    total = len(ids) // 4
                    rows.append((doc_id, at + start, length, total, sequence, offset, _loss(at + start, length, total, bearing),
                                 ids[4 * (at + start):4 * (at + start + length)]))
                    offset += length
                sequence += 1
            held = [(doc_id, ids, at + start, bearing) for i, start in over for doc_id, ids, at, bearing in held[i:i + 1]]
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE_COLUMNS.split(", ")])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text, bearing in zip(batch["doc_id"], batch["text"], batch["bearing"], strict=True):
                ids = encode(text or "") + end
                total = len(ids) // 4
                held.append((None if pd.isna(doc_id) else int(doc_id), ids, 0, total if pd.isna(bearing) else min(total, max(0, int(bearing)))))
                fresh += 1
                if fresh >= pool:
                    yield flushed(False)
                    fresh = 0
        if held:
            yield flushed(True)

    bearing = F.col(loss).cast("long") if loss else F.lit(None).cast("long")
    return docs.select("doc_id", "text", bearing.alias("bearing")).mapInPandas(packed, PIECE_COLUMNS)
