"""Small frames with awkward rows, made up for these tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, ids string, node long"

#: Null and empty texts, no letters, white space only, repeated rows, a very
#: long text, and columns whose names clash with those the operators use inside.
ODD_ROWS = [
    (1, "The cat sat on the mat and looked at the moon over the quiet town", "en", "a", 0, 0.5, "x", 7),
    (1, "The cat sat on the mat and looked at the moon over the quiet town", "en", "a", 0, 0.5, "x", 7),
    (2, None, None, None, None, None, None, None),
    (3, "", "en", None, 0, None, None, None),
    (4, "12 34 !! ??", "en", "a", 0, 0.1, "y", 8),
    (5, " \t\n ", None, "b", 0, 0.1, "y", 8),
    (6, "THE cat sat on the mat and looked at the moon over the quiet town", "en", "b", 0, 0.1, "y", 8),
    (7, "le chat est sur la table et regarde la lune au dessus de la ville " * 3000, "fr", "b", 0, 0.1, "y", 8),
    (None, "a row without an id still has a text to read", "en", "b", 0, 0.1, "y", 8),
]


def odd_documents(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def roots(nodes, links) -> dict:
    """Smallest reachable node of every node, by plain union-find."""
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {n: root(n) for n in nodes}
