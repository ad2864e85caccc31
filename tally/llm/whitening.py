"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

X holds each distinct vector once, centred. Products Xv and X'u alternate and
build orthonormal vectors v and u with X v = u B for a small bidiagonal B, whose
singular value decomposition gives the principal components and deviations.

X stays spread over the cluster in blocks of rows. A pass multiplies every block
both ways and adds up one vector per task. The long vectors u are never stored:
each is X w for a short w, so u'u* = w'(X'u*) and full reorthogonalisation needs no
further pass. The driver holds only short vectors, as many as there are dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import stored


#: Deviations this far below the largest are not told from rounding.
FLAT = 1e-7


@dataclass
class Whitening:
    """What whitening learned: ``axes`` holds a unit component per row, largest variance first."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Integer rows less their mean; whole numbers are subtracted first, so large ones lose nothing."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        return rows - whole - np.array([s % self.count / self.count for s in self.sums])

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.axes / np.sqrt(self.variances)[:, None]).T


def _summed(blocks: DataFrame, width: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of ``of_rows(rows)``, an array of a size that depends on the dimensions only."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            for block in batch["rows"]:
                total = total + of_rows(np.frombuffer(block, np.int64).reshape(-1, width)).ravel()
        if np.ndim(total):
            yield pd.DataFrame({"at": np.arange(len(total)), "part": total})

    found = blocks.mapInPandas(run, "at int, part double").groupBy("at").agg(F.sum("part").alias("part")).collect()
    return np.array([r["part"] for r in sorted(found, key=lambda r: r["at"])])


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, components: int, total: float,
                  seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, largest first, and their right singular vectors as rows.

    ``product(v)`` gives X'(Xv), and ``total`` is the sum of X's squares. Ends
    once the wanted components stand still and what the visited space leaves of
    ``total`` is less than the last one's share, so that none was missed, not even
    one of several equal ones; at the latest when the space is used up.
    """
    rng = np.random.default_rng(seed)
    right = np.zeros((0, width))  # v, one per row
    left = np.zeros((0, width))   # w of every u = X w
    image = np.zeros((0, width))  # X'u
    diagonal, above = [], []

    def fresh() -> np.ndarray:
        v = rng.standard_normal(width)
        for _ in range(3):
            v -= right.T @ (right @ v)
            v /= np.linalg.norm(v)
        return v

    v, beta, scale = fresh(), 0.0, np.sqrt(total)
    while True:
        right = np.vstack([right, v])
        w = v - beta * left[-1] if len(left) else v.copy()
        t = product(w)
        for _ in range(2):
            shared = left @ t
            w, t = w - left.T @ shared, t - image.T @ shared
        alpha = np.sqrt(max(0.0, w @ t))
        if alpha <= FLAT * scale:  # X has nothing new in this direction
            alpha, w, t = 0.0, np.zeros(width), np.zeros(width)
        else:
            w, t = w / alpha, t / alpha
        left, image = np.vstack([left, w]), np.vstack([image, t])
        diagonal.append(alpha)
        rest = t - right.T @ (right @ t)
        rest -= right.T @ (right @ rest)
        beta = float(np.linalg.norm(rest))
        steps, done = len(diagonal), len(diagonal) == width
        if done or steps >= components and steps % 8 == 0:
            small = np.diag(diagonal) + np.diag(above, 1)
            sides, values, turns = np.linalg.svd(small)
            wanted = min(components, steps)
            still = beta * np.abs(sides[-1, :wanted]).max() <= 1e-13 * values[0]
            if done or still and total - (values ** 2).sum() < values[wanted - 1] ** 2:
                return values[:wanted], turns[:wanted] @ right
        if beta <= FLAT * scale:
            beta, v = 0.0, fresh()
        else:
            v = rest / beta
        above.append(beta)


def fit_whitening(vectors: DataFrame, width: int, components: int = 16, block_rows: int = 4096) -> Whitening | None:
    """Learn the whitening of the distinct vectors of ``vectors`` (vector array<long> of ``width`` entries).

    None if all vectors are equal or there are none. Fewer components than asked
    for are found if the vectors vary in fewer directions.
    """
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                rows = np.stack(batch["vector"].iloc[at:at + block_rows]).astype(np.int64)
                yield pd.DataFrame({"rows": [rows.tobytes()], "n": len(rows), "sums": [rows.sum(axis=0)]})

    blocks = stored(vectors.select("vector").distinct().mapInPandas(packed, "rows binary, n long, sums array<long>"), "vector-blocks")
    sums = blocks.select("n", F.posexplode("sums").alias("at", "part")).groupBy("at").agg(
        F.sum("part").alias("part"), F.sum("n").alias("n")).orderBy("at").collect()
    if not sums or sums[0]["n"] < 2:
        return None
    model = Whitening(sums[0]["n"], [r["part"] for r in sums], np.zeros((0, width)), np.zeros(0), 0.0)
    blocks, n = blocks.select("rows"), model.count
    total = float(_summed(blocks, width, lambda rows: (model.centred(rows) ** 2).sum(axis=0)).sum())

    def product(v: np.ndarray) -> np.ndarray:
        def both_ways(rows: np.ndarray) -> np.ndarray:
            x = model.centred(rows)
            u = x @ v
            return u @ x
        return _summed(blocks, width, both_ways)

    values, axes = bidiagonalise(product, width, components, total)
    found = values > FLAT * np.sqrt(total)
    made = Whitening(n, model.sums, axes[found], values[found] ** 2 / n, total / n)
    outer = _summed(blocks, width, lambda rows: (z := made.apply(rows)).T @ z)
    made.identity_error = float(np.abs(outer.reshape(len(made.axes), -1) / n - np.eye(len(made.axes))).max())
    return made


def whitened(model: Whitening) -> Callable[[Column | str], Column]:
    """A column function from array<long> to the whitened components, array<double>."""
    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = np.stack(batch).astype(np.int64) if len(batch) else np.zeros((0, len(model.sums)), np.int64)
            yield pd.Series(list(model.apply(rows)), dtype=object)
    return run


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whiten integer vectors (vec_id, vector array<long>); real ones are to be brought to whole steps first.

    Returns each row with ``whitened``, and beside it what was learned: ``count``
    distinct vectors, their ``sums``, every component's share of the variance
    (``explained``) and ``identity_error``, the largest entry by which the whitened
    vectors' covariance departs from the identity.

    Repeated rows are fitted once and returned as often as they occur. Null and
    empty vectors and vectors holding nulls take no part. Vectors of different
    lengths are tables of their own. Where all vectors are equal, nothing can be
    whitened and no row is returned. Further columns are left out.
    """
    usable = vectors.where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").select("vec_id", "vector")
    made = [usable.limit(0).selectExpr("vec_id", "vector", "array(0D) AS whitened", "0L AS count", "array(0L) AS sums",
                                       "array(0D) AS explained", "0D AS identity_error")]
    for (width,) in sorted(usable.select(F.size("vector")).distinct().collect()):
        alike = usable.where(F.size("vector") == width)
        if model := fit_whitening(alike, width, components):
            explained = (model.variances / model.total_variance).tolist()
            made.append(alike.select(
                "vec_id", "vector", whitened(model)("vector").alias("whitened"), F.lit(model.count).cast("long").alias("count"),
                F.array(*(F.lit(s).cast("long") for s in model.sums)).alias("sums"),
                F.array(*map(F.lit, explained)).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
    return reduce(DataFrame.unionAll, made)
