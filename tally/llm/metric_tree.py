"""Exact top-k search by inner product in M-trees of paged metric nodes.

Every node has a routing vector, a covering radius and its distance to its
parent's routing vector. For a query q, no vector below a node scores more than
q.c + |q| r; best-first search opens the node with the highest such bound and
ends when that is below the k-th score found. The stored parent distance gives a
looser bound from the parent's product alone, so most children are dismissed
without touching their vectors; points in a leaf page likewise.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Node:
    """A page: routing vector, covering radius, and the page's entries.

    ``apart`` is each entry's distance to this node's routing vector (for inner
    nodes, the children's parent distance). Leaves hold rows of the tree's
    vectors; inner nodes hold children with their routing vectors and radii.
    """

    center: np.ndarray
    radius: float
    apart: np.ndarray
    rows: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    centers: np.ndarray | None = None
    radii: np.ndarray | None = None


def _distance(vectors: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - center).astype(float) ** 2).sum(axis=1))


class MetricTree:
    """An M-tree over integer vectors (n x d), built top down.

    Products of components up to a certain size are exact in double precision
    and use it; larger ones use 64-bit integers.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = 64, fanout: int = 16):
        peak = float(np.abs(vectors).max(initial=0))
        exact = peak * peak * max(1, vectors.shape[1]) < 2 ** 52
        self.kind = np.float64 if exact else np.int64
        self.ids, self.vectors = ids, vectors.astype(self.kind)
        self.page, self.fanout = page, fanout
        self.slack = 1e-9 * (1 + peak * peak * max(1, vectors.shape[1]))
        self.root = self._build(np.arange(len(ids))) if len(ids) else None

    def _build(self, rows: np.ndarray) -> Node:
        points = self.vectors[rows]
        center = points[np.argmin(_distance(points, points.mean(axis=0)))]
        apart = _distance(points, center)
        if len(rows) <= self.page:
            return Node(center, float(apart.max()), apart, rows)
        # Routing vectors far from each other, each the farthest from those before it.
        nearest, owner = apart.copy(), np.zeros(len(rows), int)
        for k in range(1, self.fanout):
            far = _distance(points, points[np.argmax(nearest)])
            owner[far < nearest] = k
            nearest = np.minimum(nearest, far)
        groups = [g for k in range(self.fanout) if len(g := rows[owner == k])]
        if len(groups) == 1:  # copies of one vector: any cut is as good
            groups = np.array_split(rows, self.fanout)
        children = [self._build(g) for g in groups]
        centers = np.stack([c.center for c in children])
        return Node(center, float(apart.max()), _distance(centers, center), None, children, centers,
                    np.array([c.radius for c in children]))

    def search(self, query: np.ndarray, k: int, own_id: int | None = None) -> list[tuple[int, int]]:
        """The k best (score, id), ties to the smaller id, without the row ``own_id``."""
        if self.root is None:
            return []
        query = query.astype(self.kind)
        length = float(np.sqrt((query.astype(float) ** 2).sum()))
        best: list[tuple[int, int]] = []  # a heap of (score, -id): its first entry is the worst kept
        product = query @ self.root.center
        queue = [(-(product + length * self.root.radius), 0, product, self.root)]
        pushed = 0
        floor = -np.inf
        while queue and -queue[0][0] + self.slack >= floor:
            _, _, product, node = heapq.heappop(queue)
            if node.rows is not None:
                rows = node.rows[product + length * node.apart + self.slack >= floor]
                rows = rows[self.ids[rows] != own_id] if own_id is not None else rows
                scores = self.vectors[rows] @ query
                if len(rows) > k:  # a page gives at most its own k best and their ties
                    high = scores >= max(floor, np.partition(scores, -k)[-k])
                    rows, scores = rows[high], scores[high]
                for score, found in zip(scores.tolist(), self.ids[rows].tolist(), strict=True):
                    if len(best) < k or (score, -found) > best[0]:
                        (heapq.heappush if len(best) < k else heapq.heapreplace)(best, (int(score), -found))
                if len(best) == k:
                    floor = best[0][0]
                continue
            near = np.flatnonzero(product + length * (node.apart + node.radii) + self.slack >= floor)
            products = node.centers[near] @ query
            for i, inner in zip(near, products, strict=True):
                bound = inner + length * node.radii[i]
                if bound + self.slack >= floor:
                    pushed += 1
                    heapq.heappush(queue, (-bound, pushed, inner, node.children[i]))
        return [(score, -neg) for score, neg in sorted(best, reverse=True)]


def nearest_by_product(queries: DataFrame, vectors: DataFrame, k: int = 5, shard_rows: int = 8192,
                       block_rows: int = 4096, page_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products.

    Both frames: vec_id long, vector array<long>. A query is not compared with
    the row of its own vec_id; ties go to the smaller vec_id; with fewer than k
    candidates all are returned. Null vectors, vectors holding nulls and rows
    without vec_id take no part, and vectors are only compared with those of
    their own length.

    Candidates are dealt to shards by a hash and every shard builds its tree;
    queries come in blocks, and each (shard, block) is one task of bounded size.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    vectors = vectors.where(usable).select("vec_id", "vector")
    queries = queries.where(usable).select("vec_id", "vector")
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))

    def dealt(df: DataFrame, parts: int, own: str, other_parts: int, other: str) -> DataFrame:
        # Both sides' keys have one type: equal numbers of different types hash apart and never meet.
        return (df.withColumn("length", F.size("vector"))
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))))

    def searched(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(candidates) and len(asked):
            tree = MetricTree(candidates["vec_id"].to_numpy(np.int64), np.stack(candidates["vector"]), page=page_rows)
            for query, vector in zip(asked["vec_id"], asked["vector"], strict=True):
                rows += [(query, vec_id, score) for score, vec_id in tree.search(vector, k, query)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ("length", "shard", "block")
    found = (dealt(vectors, shards, "shard", blocks, "block").groupBy(*keys)
             .cogroup(dealt(queries, blocks, "block", shards, "shard").groupBy(*keys))
             .applyInPandas(searched, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
