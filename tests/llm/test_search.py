"""Exact top-k search against brute force."""

import numpy as np
import pytest

from tally.llm import jobs
from tally.llm.metric_tree import MetricTree, nearest_by_product


def brute(ids, vectors, query, k, own):
    scored = sorted((-int(v.astype(object) @ query.astype(object)), i) for i, v in zip(ids.tolist(), vectors, strict=True) if i != own)
    return [(-s, i) for s, i in scored[:k]]


def test_tree_equals_brute_force_with_ties_copies_and_large_numbers():
    rng = np.random.default_rng(2)
    for top in (3, 200, 2 ** 29):
        vectors = rng.integers(-top, top, (700, 6))
        vectors[100:400] = vectors[100]
        ids = rng.permutation(700)
        tree = MetricTree(ids, vectors, page=8, fanout=4)
        for i in range(0, 700, 35):
            assert tree.search(vectors[i], 5, ids[i]) == brute(ids, vectors, vectors[i], 5, ids[i])


def test_bounds_spare_most_pages_of_clustered_vectors():
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.integers(-4000, 4000, (50, 16)), 100, axis=0) + rng.integers(-9, 9, (5000, 16))
    tree, opened = MetricTree(np.arange(5000), vectors), []
    counted = tree.vectors
    tree.vectors = type("Counted", (), {"__getitem__": lambda _, rows: opened.append(len(rows)) or counted[rows]})()
    tree.search(vectors[0], 5, 0)
    assert sum(opened) < 1500


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (2, [1, 2]), (3, None), (4, [None, 1]), (5, [3]), (None, [1, 1]), (6, [-1, 0]), (7, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = nearest_by_product(df, df, k=5).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 2, 5), (1, 2, 6, -1), (2, 1, 1, 5), (2, 2, 6, -1), (6, 1, 1, -1), (6, 2, 2, -1)]
    assert nearest_by_product(df.limit(0), df, k=5).count() == 0
    assert nearest_by_product(df.limit(0), df.limit(0), k=5).count() == 0


@pytest.fixture
def many_partitions(spark):
    """Shuffles keep all their partitions, as on large tables."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_shards_and_blocks_change_nothing(spark, sf_dir, many_partitions):
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").orderBy("vec_id").collect()
    ids = np.array([r.vec_id for r in table])
    vectors = np.floor(np.array([r.embedding for r in table], np.float64) * 256).astype(int)
    want = [(int(i), rank, found, score) for i, v in zip(ids, vectors, strict=True) if i % 50 == 0
            for rank, (score, found) in enumerate(brute(ids, vectors, v, 5, i), 1)]
    assert sorted(tuple(r) for r in jobs.nearest_vectors(spark, sf_dir).collect()) == want
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)], "vec_id long, vector array<long>")
    split = nearest_by_product(df.where("vec_id % 50 = 0"), df, k=5, shard_rows=90, block_rows=3)
    assert sorted(tuple(r) for r in split.collect()) == want
