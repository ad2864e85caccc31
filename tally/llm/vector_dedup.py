"""Near-duplicate vectors by range search in flat, robust-pruned proximity graphs.

Every vector lies in the cell of its nearest centre and is searched for in the
cells of its nearest few. How many that takes grows with the number of cells, so
it is measured on some vectors against the whole table. A cell's graph is built cluster by
cluster, again with overlap: every vector links to a few close ones that robust
pruning keeps apart in direction, and to some distant ones; a vector's adjacency
lists from all its clusters are united. Searches start at the clusters' medoids,
walk greedily towards the query, and then expand from every vector within the
range. Cosines are verified in double precision. A brute-force audit of some
queries widens the walk until it finds nearly all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.common import merge_labels
from tally.llm.components import connected_components
from tally.session import stored


def clusters(units: np.ndarray, size: int, overlap: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Members of overlapping clusters of about ``size`` vectors around random members."""
    if len(units) <= size:
        return [np.arange(len(units))]
    count = -(-len(units) * overlap // size)
    centers = units[rng.choice(len(units), count, replace=False)]
    nearest = np.concatenate([np.argpartition(-(units[at:at + 4096] @ centers.T), overlap - 1, axis=1)[:, :overlap]
                              for at in range(0, len(units), 4096)])
    order = np.argsort(nearest.ravel(), kind="stable")
    members = np.split(order // overlap, np.searchsorted(nearest.ravel()[order], np.arange(1, count)))
    parts = [part for m in members for part in np.array_split(rng.permutation(m), max(1, -(-len(m) // (4 * size))))]
    return [p for p in parts if len(p)]


def pruned_links(units: np.ndarray, degree: int, alpha: float, rng: np.random.Generator) -> np.ndarray:
    """Adjacency (n x degree, -1 where short) of one cluster's graph.

    Of each vector's closest candidates the nearest is kept and those are
    dropped that lie ``alpha`` times closer to it than to the vector, again and
    again. A quarter of the places goes to random members as long links.
    """
    n = len(units)
    if n == 1:
        return np.full((1, degree), -1)
    near = units @ units.T
    np.fill_diagonal(near, -np.inf)
    pool = min(n - 1, 2 * degree)
    candidates = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
    candidates = np.take_along_axis(candidates, np.argsort(-np.take_along_axis(near, candidates, 1), axis=1, kind="stable"), 1)
    own = 1 - np.take_along_axis(near, candidates, 1)  # half the squared distance
    open_, rows = np.ones(candidates.shape, bool), np.arange(n)
    links = np.full((n, degree), -1)
    for place in range(degree - degree // 4):
        first = open_.argmax(axis=1)
        left = open_[rows, first]
        if not left.any():
            break
        chosen = candidates[rows, first]
        links[left, place] = chosen[left]
        covered = alpha * alpha * (1 - near[chosen[:, None], candidates]) <= own
        open_ &= ~covered
        open_[rows, first] = False
    links[:, degree - degree // 4:] = rng.integers(0, n, (n, degree // 4))
    return links


class ProximityGraph:
    """A flat graph over unit vectors (n x d), with the medoids of its clusters as entries."""

    def __init__(self, units: np.ndarray, size: int = 1024, overlap: int = 2, degree: int = 24, alpha: float = 1.2):
        rng = np.random.default_rng(len(units))
        self.units = units
        heads, tails, entries = [], [], []
        for members in clusters(units, size, overlap, rng):
            part = units[members]
            links = pruned_links(part, degree, alpha, rng)
            at, place = np.nonzero(links >= 0)
            heads += [members[at], members[links[at, place]]]  # links hold in both directions
            tails += [members[links[at, place]], members[at]]
            entries.append(members[np.argmax(part @ part.mean(axis=0))])
        pairs = np.unique(np.concatenate(heads) * len(units) + np.concatenate(tails)) if heads else np.zeros(0, np.int64)
        head, self.tails = np.divmod(pairs, len(units))
        self.starts = np.searchsorted(head, np.arange(len(units) + 1))
        self.medoids = np.unique(entries)

    def _neighbours(self, owners: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(owner, neighbour) for every neighbour of each owner's node."""
        sizes = self.starts[nodes + 1] - self.starts[nodes]
        shift = np.repeat(self.starts[nodes] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        return np.repeat(owners, sizes), self.tails[np.arange(len(shift)) + shift]

    def within(self, asked: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, found row) with a cosine of at least ``least`` to the unit vectors ``asked``."""
        n = len(self.units)
        score = np.full((len(asked), n), -np.inf, np.float32)  # of visited vectors; -inf: not visited
        score[:, self.medoids] = asked @ self.units[self.medoids].T
        expanded = np.zeros(score.shape, bool)
        owners = np.arange(len(asked))
        best = np.argsort(-score[:, self.medoids], axis=1)[:, :beam]
        owner, node = np.repeat(owners, best.shape[1]), self.medoids[best].ravel()
        worst = np.full(len(asked), -np.inf, np.float32)
        kept_owner, kept_node = owner, node
        while len(owner):
            expanded[owner, node] = True
            to, found = self._neighbours(owner, node)
            code = np.unique(to * n + found)
            to, found = np.divmod(code[~np.isfinite(score.ravel()[code])], n)
            made = np.concatenate([np.einsum("ij,ij->i", asked[to[at:at + 65_536]], self.units[found[at:at + 65_536]])
                                   for at in range(0, len(to), 65_536)]) if len(to) else np.zeros(0)
            score[to, found] = made
            # The beam keeps each query's best; everything within range is expanded besides.
            kept_owner, kept_node = np.concatenate([kept_owner, to]), np.concatenate([kept_node, found])
            value = score[kept_owner, kept_node]
            order = np.lexsort((-value, kept_owner))
            kept_owner, kept_node, value = kept_owner[order], kept_node[order], value[order]
            place = np.arange(len(order)) - np.searchsorted(kept_owner, kept_owner)
            stay = (place < beam) | (value >= least - 1e-4)
            kept_owner, kept_node, place = kept_owner[stay], kept_node[stay], place[stay]
            todo = ~expanded[kept_owner, kept_node]
            owner, node = kept_owner[todo][:65_536], kept_node[todo][:65_536]  # the rest waits, so memory is bounded
        close = score[kept_owner, kept_node] >= least - 1e-4
        return kept_owner[close], kept_node[close]


def shard_links(units: np.ndarray, least: float, asked: np.ndarray | None = None, own: np.ndarray | None = None,
                recall: float = 0.98, audited: int = 64, rows: int = 128):
    """Yield verified pairs (query, row), each once, of unit vectors ``asked`` and ``units``.

    ``own`` has the row of each query that is itself in ``units``, else -1; by
    default all rows are queries. Where much of ``units`` is in range, a walk has
    nothing to save, and such queries are compared with every vector. Of the
    others, ``audited`` are compared first; while the graph finds less than a
    share ``recall`` of their links, the beam is doubled.
    """
    if asked is None or own is None:
        asked, own = units, np.arange(len(units))
    some = units[np.linspace(0, len(units) - 1, min(64, len(units))).astype(int)]
    crowded = (asked @ some.T >= least).mean(axis=1) > 1 / 16
    direct, walked = np.flatnonzero(crowded), np.flatnonzero(~crowded)
    for at in range(0, len(direct), rows):
        query, found = np.nonzero(asked[direct[at:at + rows]] @ units.T >= least)
        query = direct[at + query]
        other = own[query] != found
        yield query[other], found[other]
    if not len(walked):
        return
    graph = ProximityGraph(units)
    sample = walked[np.unique(np.linspace(0, len(walked) - 1, min(audited, len(walked))).astype(int))]
    truth = int((asked[sample] @ units.T >= least).sum())
    beam = 8
    while beam < len(units) and len(graph.within(asked[sample], least, beam)[0]) < recall * truth:
        beam *= 2
    for at in range(0, len(walked), rows):
        query, found = graph.within(asked[walked[at:at + rows]], least, beam)
        query = walked[at + query]
        exact = np.concatenate([np.einsum("ij,ij->i", asked[query[k:k + 65_536]], units[found[k:k + 65_536]])
                                for k in range(0, max(1, len(query)), 65_536)])
        linked = (exact >= least) & (own[query] != found)
        yield query[linked], found[linked]


def unit_vectors(embeddings: pd.Series) -> np.ndarray:
    """Embeddings of one length as rows of length 1."""
    found = np.stack(embeddings.to_numpy())
    found = found / np.abs(found).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return found / np.sqrt((found * found).sum(axis=1, keepdims=True))


def cells_to_search(groups: DataFrame, centres: np.ndarray, nodes: np.ndarray, asked: np.ndarray, least: float,
                    recall: float = 0.96) -> int:
    """How many of its nearest cells a vector must be searched for in to find a share ``recall`` of its links.

    The unit vectors ``asked`` (with their ``nodes``) are compared with all of
    ``groups`` (node, embedding); each that has links counts alike. The farthest
    links are the first to be lost and may be few among them, so partners at a
    cosine of just ``least`` are made up as well, and must be found as often.
    """
    if len(centres) == 1 or not len(asked):
        return len(centres)
    ranks = np.argsort(np.argsort(-(asked @ centres.T), axis=1, kind="stable"), axis=1)

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(ranks.shape, np.int64)  # links of each query by the rank of the cell they lie in
        for batch in batches:
            batch = batch[batch["embedding"].map(len) == centres.shape[1]]
            for at in range(0, len(batch), 4096):
                units = unit_vectors(batch["embedding"].iloc[at:at + 4096])
                row, query = np.nonzero(units @ asked.T >= least)
                other = batch["node"].to_numpy()[at:at + 4096][row] != nodes[query]
                row, query = row[other], query[other]
                home = (units @ centres.T).argmax(axis=1)
                np.add.at(counts, (query, ranks[query, home[row]]), 1)
        query, rank = np.nonzero(counts)
        yield pd.DataFrame({"query": query, "rank": rank, "n": counts[query, rank]})

    found = groups.select("node", "embedding").mapInPandas(met, "query int, rank int, n long").groupBy("query", "rank").agg(F.sum("n").alias("n")).collect()
    links = np.zeros(ranks.shape)
    for query, rank, n in found:
        links[query, rank] = n
    links = links[links.any(axis=1)]
    rng = np.random.default_rng(len(asked))
    aside = rng.permutation(asked) - rng.permutation(asked) + rng.normal(0, 1e-6, asked.shape)
    aside -= (aside * asked).sum(axis=1, keepdims=True) * asked
    aside /= np.linalg.norm(aside, axis=1, keepdims=True) + 1e-300
    partners = least * asked + (1 - least * least) ** 0.5 * aside
    farthest = np.bincount(ranks[np.arange(len(asked)), (partners @ centres.T).argmax(axis=1)], minlength=len(centres))
    shares = [farthest / len(asked)] + ([(links / links.sum(axis=1, keepdims=True)).mean(axis=0)] if len(links) else [])
    return max(int((np.cumsum(x) < recall - 1e-9).sum()) + 1 for x in shares)


def search_tasks(placed: DataFrame, most: int) -> DataFrame:
    """Rows of ``placed`` (node, copies, embedding, cells) dealt to tasks (cell, held_part, asked_part).

    A vector is held by its own cell and ``asked`` in each cell to search. Both
    sides of a cell are cut into parts of about ``most`` rows at most, and every
    part of one side meets every part of the other in a task of its own.
    """
    sides = placed.select(F.col("cells")[0].alias("cell"), F.lit(1).alias("held"), F.lit(0).alias("asked")).unionAll(
        placed.select(F.explode("cells"), F.lit(0), F.lit(1)))
    parts = F.broadcast(sides.groupBy("cell").agg(*[F.ceil(F.sum(side) / most).cast("int").alias(f"{side}_parts") for side in ("held", "asked")])
                        .where("held_parts > 0"))  # one row per cell

    def dealt(rows: DataFrame, side: str, other: str) -> DataFrame:
        return rows.join(parts, "cell").select(
            "node", "copies", "embedding", F.lit(side == "asked").alias("asked"), "cell",
            F.pmod(F.xxhash64("node"), f"{side}_parts").cast("int").alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"))

    return dealt(placed.withColumn("cell", F.col("cells")[0]), "held", "asked").unionByName(
        dealt(placed.withColumn("cell", F.explode("cells")), "asked", "held"))


def vector_components(vectors: DataFrame, least: float = 0.9, shard_rows: int = 4096, max_centres: int = 4096,
                      audited: int = 512, task_rows: int = 16_384) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id long, embedding array).

    n_links counts the other vectors found with a cosine of at least ``least``;
    component_id is the smallest vec_id that links reach; kept marks one vector
    per component. Null and zero vectors, and those that hold null or non-finite
    components, link with nothing. Equal vectors are searched once and counted
    as often as they occur. Vectors of different length are never linked. Rows
    without a vec_id link with nothing and have a null component.
    """
    spark = vectors.sparkSession
    usable = ("vec_id IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x != 0) AND "
              "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")), "vectors")
    groups = stored(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vector-groups")
    wanted = min(max_centres, max(1, -(-groups.count() // shard_rows)))
    drawn = groups.orderBy(F.xxhash64("node"), "node").limit(wanted + audited).select("node", "embedding").toPandas()
    by_length = {}  # numbers and directions of the centres, and how many cells to search
    for length in set(drawn["embedding"][:wanted].map(len)):
        alike = drawn[drawn["embedding"].map(len) == length]
        units, first = unit_vectors(alike["embedding"]), int((alike.index < wanted).sum())
        by_length[length] = (alike.index[:first].to_numpy(), units[:first],
                             cells_to_search(groups, units[:first], alike["node"].to_numpy()[first:], units[first:], least))

    @F.pandas_udf("array<int>")
    def cells(embeddings: pd.Series) -> pd.Series:
        lengths, out = embeddings.map(len), pd.Series([[]] * len(embeddings), index=embeddings.index, dtype=object)
        for length, own in embeddings.groupby(lengths):
            numbers, directions, searched = by_length.get(length, (np.array([-length]), np.ones((1, length)), 1))
            near = np.argsort(-(unit_vectors(own) @ directions.T), axis=1, kind="stable")[:, :searched]
            out.loc[own.index] = pd.Series(list(numbers[near]), index=own.index)
        return out

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        held, asked = rows[~rows["asked"]], rows[rows["asked"]]
        if not len(held) or not len(asked):
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        nodes, copies, queries = held["node"].to_numpy(), held["copies"].to_numpy(), asked["node"].to_numpy()
        own = np.minimum(np.searchsorted(nodes, queries), len(nodes) - 1)
        own = np.where(nodes[own] == queries, own, -1)
        place = np.where(own >= 0, own, len(nodes) + np.arange(len(queries)))  # one label for a vector on both sides
        every = np.concatenate([nodes, queries])
        links, labels = np.zeros(len(every), np.int64), np.arange(len(every))
        for a, b in shard_links(unit_vectors(held["embedding"]), least, unit_vectors(asked["embedding"]), own):
            merge_labels(labels, place[a], b)
            links += np.bincount(place[a], weights=copies[b], minlength=len(every)).astype(np.int64)
        told = (links > 0) | (labels != np.arange(len(every)))
        return pd.DataFrame({"node": every[told], "links": links[told], "root": every[labels[told]]})

    placed = stored(groups.withColumn("cells", cells("embedding")), "vector-cells")
    found = stored(search_tasks(placed, task_rows).groupBy("cell", "held_part", "asked_part")
                   .applyInPandas(searched, "node long, links long, root long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    summed = found.groupBy("node").agg(F.sum("links").alias("links"))
    by_vector = (groups.join(summed, "node", "left").join(components, "node", "left")
                 .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    own = F.when(F.expr(usable), F.col("embedding"))
    return (rows.withColumn("embedding", own).join(by_vector, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
