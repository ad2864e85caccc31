"""Components, SimHash groups and vector links against brute force."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tally.llm import jobs
from tally.llm.components import connected_components
from tally.llm.simhash import close_links, close_pairs, fingerprint, simhash_components
from tally.llm.vector_dedup import search_tasks, shard_links, vector_components
from tests.llm.corpora import no_documents, odd_documents, roots


def test_components_of_paths_stars_and_random_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(900, 900)]
    links += [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(250)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == roots(nodes, [x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ("", " \n", "One", "One two", "A b\tc\x0bD É\xa0f  g a b c", "x y z " * 70_000):
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def near_prints(n, seed=3):
    rng = np.random.default_rng(seed)
    prints = rng.integers(0, 2 ** 64, n, dtype=np.uint64)
    for i in range(n // 2):  # half of them a few bits away from others
        for bit in rng.integers(0, 64, rng.integers(1, 6)):
            prints[i] = prints[rng.integers(n // 2, n)] if bit % 7 == 0 else prints[i] ^ np.uint64(1 << int(bit))
        prints[i] = prints[n - 1 - i // 3] ^ np.uint64(sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 6)).tolist())))
    return np.unique(prints)


def close(prints, radius):
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    return {(int(i), int(j)) for i, j in zip(*np.nonzero(apart <= radius), strict=True) if i < j}


def test_bit_sliced_comparison_finds_exactly_the_close_pairs():
    for n in (1, 2, 64, 65, 700):
        prints = near_prints(n)
        for radius in (1, 2, 3, 5):
            got = [(int(i), int(j)) for a, b in close_pairs(prints, radius, rows=128) for i, j in zip(a, b, strict=True)]
            assert len(got) == len(set(got)) and set(got) == close(prints, radius)


def test_split_keys_lose_no_link(spark):
    prints = np.unique(np.concatenate([near_prints(600), near_prints(300, 8) & np.uint64(0xFFFF0000FFFFFFFF)]))
    df = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "print long, node long")
    want = roots(range(len(prints)), close(prints, 3))
    for most in (32_768, 50):
        links = [(r.a, r.b) for r in close_links(df, 3, group_rows=64, most=most).collect()]
        assert roots(range(len(prints)), links) == want


def test_simhash_of_odd_rows(spark):
    rows = simhash_components(odd_documents(spark)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [
        (0, 0), (1, 1), (1, 1), (2, 2), (3, 2), (4, 4), (5, 2), (6, 1), (7, 7)]
    assert simhash_components(no_documents(spark)).count() == 0


def test_text_job_equals_brute_force(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").collect()
    prints = np.array([fingerprint((d.text or "").encode()) for d in docs], np.uint64)
    want = roots(range(len(docs)), close(prints, 3))
    rows = sorted(jobs.near_duplicate_texts(spark, sf_dir).collect())
    assert [r.fingerprint for r in rows] == [f"{int(p):016x}" for p in prints]
    assert [r.component_id for r in rows] == [docs[want[i]].doc_id for i in range(len(docs))]


def near_vectors(n=1500, d=24):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(n // 5, d))
    made = base[rng.integers(0, len(base), n)] + rng.normal(size=(n, d)) * rng.choice([0.1, 0.25, 0.35, 2], n)[:, None]
    made[:300] = base[0] + rng.normal(size=(300, d)) * 0.05  # a large group of near copies
    made[300:340] = made[300]
    return made


def test_graph_search_finds_the_links_of_a_shard():
    vectors = near_vectors()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    got = [(int(i), int(j)) for a, b in shard_links(units, 0.9) for i, j in zip(a, b, strict=True)]
    cosines = units @ units.T
    np.fill_diagonal(cosines, 0)
    assert len(got) == len(set(got)) and all(cosines[i, j] >= 0.9 - 1e-12 for i, j in got)
    assert len(got) >= 0.97 * (cosines >= 0.9).sum()


def test_vector_job_over_many_shards_and_odd_rows(spark):
    vectors = near_vectors()
    odd = [(2001, None), (2002, [0.0] * 24), (2003, [float("nan")] * 24), (2004, [None] * 24), (2005, [1.0, 2.0]),
           (2006, [2.0, 4.0]), (2007, []), (None, vectors[0].tolist())]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in vector_components(df, 0.9, shard_rows=400).collect()}
    assert len(rows) == len(vectors) + len(odd)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    counts = near.sum(axis=1) - 1
    got = np.array([rows[i].n_links for i in range(len(vectors))])
    assert (got <= counts).all() and got.sum() >= 0.95 * counts.sum()
    want = roots(range(len(vectors)), zip(*np.nonzero(near), strict=True))
    same = [rows[i].component_id == want[i] for i in range(len(vectors))]
    assert np.mean(same) > 0.95
    assert all(rows[i].kept == (rows[i].component_id == i) for i in range(len(vectors)))
    for i in (2001, 2002, 2003, 2004, 2007):
        assert (rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True)
    assert (rows[2006].n_links, rows[2006].component_id) == (1, 2005)
    assert vector_components(df.limit(0)).count() == 0


def test_far_links_are_found_among_many_cells(spark):
    # Pairs at a cosine of just over 0.9, in as many cells as a large table has.
    rng = np.random.default_rng(8)
    first, aside = rng.normal(size=(2, 3000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([first, 0.901 * first + (1 - 0.901 ** 2) ** 0.5 * aside])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = vector_components(df, 0.9, shard_rows=15).collect()
    assert sum(r.n_links for r in rows) >= 0.95 * len(vectors)


def test_a_crowded_cell_is_cut_into_bounded_tasks(spark):
    # Distinct near copies of one vector, which all lie in the same cell.
    placed = spark.range(3000).selectExpr("id AS node", "1L AS copies", "array(1.0D, id / 1e6D) AS embedding", "array(0, 1) AS cells")
    tasks = search_tasks(placed, 500).groupBy("cell", "held_part", "asked_part").agg(
        F.count_if("asked").alias("asked"), F.count_if(~F.col("asked")).alias("held")).collect()
    assert len(tasks) == 36 and max(max(t.asked, t.held) for t in tasks) < 700
    assert sum(t.asked * t.held for t in tasks) == 3000 ** 2  # every pair meets once
    rows = vector_components(placed.select(F.col("node").alias("vec_id"), "embedding"), 0.9, task_rows=1000).collect()
    assert {(r.n_links, r.component_id) for r in rows} == {(2999, 0)}
