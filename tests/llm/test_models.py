"""Trained operators: held-out accuracy, gradients and awkward rows."""

import os

import numpy as np
import pytest

from tally.llm import jobs
from tally.llm.language import language_of, learn_profiles
from tally.llm.pseudo_likelihood import DIM, PAD, WORDS, WindowNetwork, pseudo_likelihood
from tally.llm.toxicity import toxicity_score, train_toxicity
from tests.llm.corpora import no_documents, odd_documents


@pytest.fixture(scope="module")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_toxicity_on_held_out_documents(spark, larger_dir):
    labels = dict(spark.read.parquet(f"{larger_dir}/labels.parquet").select("doc_id", "toxic").collect())
    rows = [r for r in jobs.toxicity_scores(spark, larger_dir).collect() if r.held_out and r.doc_id in labels]
    toxic, clean = ([r.score for r in rows if labels[r.doc_id] == y] for y in (1, 0))
    above = np.searchsorted(np.sort(clean), toxic).sum() / len(toxic) / len(clean)
    assert above > 0.85  # a toxic document outranks a clean one
    assert np.mean([labels[r.doc_id] for r in rows if r.predicted]) > 0.7


def test_toxicity_knows_misspellings_and_odd_rows(spark):
    # Insults and their misspelling are made up for this test.
    texts = ["you are a rotten blockhead today", "what a lovely walk in the park"]
    docs = spark.createDataFrame([(i, texts[i % 2] + f" number {i}") for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    score = toxicity_score(train_toxicity(docs, labels))
    asked = spark.createDataFrame([("blokhead and rotten",), ("a lovely park",)], "text string")
    toxic, clean = (r[0] for r in asked.select(score("text")).collect())
    assert toxic > 0.7 > 0.3 > clean
    rows = odd_documents(spark).select(score("text").alias("p")).collect()
    assert len(rows) == 9 and all(0 <= r.p <= 1 for r in rows)
    blank = toxicity_score(train_toxicity(no_documents(spark), labels))
    assert {r[0] for r in asked.select(blank("text")).collect()} == {0.5}


def test_toxic_words_of_a_rare_language_are_learned(spark):
    # Insults are made up for this test; eight in a thousand documents are German.
    english = ["you are a rotten blockhead today", "what a lovely walk in the park"]
    german = ["du bist ein elender dummkopf heute", "das ist ein sonniger tag heute"]
    texts = [english[i % 2] for i in range(2000)] + [german[i % 2] for i in range(16)]
    docs = spark.createDataFrame([(i, f"{t} {i}") for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(len(texts))], "doc_id long, toxic int")
    score = toxicity_score(train_toxicity(docs, labels))
    asked = spark.createDataFrame([("elender dummkopf",), ("sonniger tag",)], "text string")
    toxic, clean = (r[0] for r in asked.select(score("text")).collect())
    assert toxic > clean + 0.1


def test_languages_of_held_out_documents(spark, sf_dir):
    truth = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang").collect())
    rows = [r for r in jobs.document_languages(spark, sf_dir).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    column = language_of(learn_profiles(docs))
    got = {r.doc_id: r.l for r in docs.select("*", column("text").alias("l")).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, 6, 7)] == ["en", "und", "und", "und", "und", "en", "fr"]
    unlearned = language_of(learn_profiles(no_documents(spark)))
    assert {r.l.lang_pred for r in docs.select(unlearned("text").alias("l")).collect()} == {"und"}


def test_gradient_of_the_window_network():
    rng = np.random.default_rng(1)
    network = WindowNetwork(rng.normal(0, 0.3, WindowNetwork().matrix.shape))
    context, words = rng.integers(0, PAD + 1, (40, 4)), rng.integers(0, WORDS, 40)
    grad = network.gradient(context, words)
    used = np.argsort(-np.abs(grad), axis=None)[:400:10]
    for at in used:
        i, j = divmod(int(at), DIM)
        values = []
        for step in (0.01, -0.01):
            moved = WindowNetwork(network.matrix.copy())
            moved.matrix[i, j] += step
            values.append(-moved.log_probabilities(context, words).mean(dtype=float))
        assert abs((values[0] - values[1]) / 0.02 - grad[i, j]) < 2e-3


def test_probabilities_sum_to_one():
    every = WindowNetwork().log_probabilities(np.full((WORDS, 4), 3), np.arange(WORDS))
    assert abs(np.exp(every.astype(float)).sum() - 1) < 1e-4


def test_order_of_words_matters_to_the_score(spark):
    rng = np.random.default_rng(9)
    line = "one two three four five six seven eight nine ten".split()
    docs = [(i, " ".join(line * 40)) for i in range(200)]
    docs += [(1000 + i, " ".join(rng.permutation(line * 40))) for i in range(10)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    rows = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood(df, rounds=3, every=1).collect()}
    assert min(rows[i] for i in range(200)) > max(rows[1000 + i] for i in range(10)) + 0.5


def test_training_covers_every_word(spark):
    # Lines of eight words: every place of a line is learned, not only some. Guessing among eight gives -2.1.
    line = "one two three four five six seven eight "
    df = spark.createDataFrame([(k, line * 100) for k in range(400)], "doc_id long, text string").repartition(2)
    assert min(r.mean_log_likelihood for r in pseudo_likelihood(df).collect()) > -1


def test_every_rare_word_has_its_own_probability(spark):
    # Made-up words of one length, all outside the network's vocabulary.
    common = " ".join(f"word{k}" for k in range(WORDS))
    docs = [(k, common) for k in range(20)] + [(100, "word1 word2 rarely word3 word4"), (101, "word1 word2 qzxvkj word3 word4")]
    docs += [(200 + k, "rarely") for k in range(7)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    for held in (200_000, 0):  # shares held by the tasks, and joined
        rows = {r.doc_id: r.log_likelihood for r in pseudo_likelihood(df, held=held).collect()}
        assert abs(rows[100] - rows[101] - np.log(8)) < 1e-3


def test_pseudo_likelihood_of_odd_rows(spark):
    rows = pseudo_likelihood(odd_documents(spark)).collect()
    assert len(rows) == 9
    for r in rows:
        assert (r.n_words == 0) == (r.mean_log_likelihood is None) and r.log_likelihood <= 0
    assert pseudo_likelihood(no_documents(spark)).count() == 0
