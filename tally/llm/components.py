"""Connected components of a graph of any size, by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import stored


def _jumped(parents: DataFrame) -> DataFrame:
    """Follow parents to the roots; the depth halves with every pass."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        nxt = stored(parents.join(up, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"),
            (F.coalesce("above", "parent") != F.col("parent")).alias("moved")), "component-roots")
        moved = nxt.where("moved").limit(1).count()
        parents = nxt.select("node", "parent")
        if not moved:
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); component = smallest node.

    In each round every node hooks onto its smallest neighbour if that is
    smaller than itself, the chains are followed to their roots, and the links
    are redrawn between roots. At least half of the nodes that still have links
    vanish per round, so the number of rounds grows with the logarithm of the
    graph. Rounds are written to the shared work folder. Self links and
    repeated links are harmless; rows with a null end are ignored.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "component-links")
    result = None
    while True:
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionAll(
            edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
        hooks = ends.groupBy("node").agg(F.min("near").alias("near")).select(
            "node", F.least("node", "near").alias("parent"))
        roots = _jumped(stored(hooks, "component-hooks"))
        if result is None:
            result = roots.withColumnRenamed("parent", "component")
        else:
            newer = roots.select(F.col("node").alias("component"), F.col("parent").alias("root"))
            result = result.join(newer, "component", "left").select(
                "node", F.coalesce("root", "component").alias("component"))
        edges = stored(
            edges.join(roots.select(F.col("node").alias("a"), F.col("parent").alias("ra")), "a")
            .join(roots.select(F.col("node").alias("b"), F.col("parent").alias("rb")), "b")
            .where("ra != rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(),
            "component-links")
        if not edges.limit(1).count():
            return stored(result, "components")
