"""Document scores against the same sum worked out word by word."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tally.llm.pseudo_likelihood import CLASSES, DIM, PAD, SIDE, WINDOW, WORDS, pseudo_likelihood, rare_class, train_network


def _log_softmax(logits, chosen):
    return float(logits[chosen] - math.log(sum(math.exp(x) for x in logits)))


def test_scores_equal_a_sum_word_by_word(spark):
    rng = random.Random(3)
    common, rare = [f"w{i}" for i in range(40)], [f"rare{i}" for i in range(1300)]
    texts = [" ".join(rng.choices(common, k=30) + rng.sample(rare, 12)) for _ in range(200)] + ["", None, "W1, w2!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in pseudo_likelihood(docs).collect()}

    words = [(t or "").lower().replace(",", " ,").replace("!", " !").split() for t in texts]
    counts = Counter(w for doc in words for w in doc)
    known = {w: k for k, w in enumerate(sorted(counts, key=lambda w: (-counts[w], w))[:WORDS - CLASSES])}
    of_class = Counter()
    for w, n in counts.items():
        if w not in known:
            of_class[rare_class(w)] += n
    assert of_class  # some words are rare
    p = train_network(docs, known).part

    def number(word):
        return known.get(word, WORDS - CLASSES + rare_class(word))

    for doc_id in (0, 7, 199, 202):
        doc, total = words[doc_id], 0.0
        for at, word in enumerate(doc):
            state = np.zeros(DIM)
            for k, step in enumerate(WINDOW):
                near = number(doc[at + step]) if 0 <= at + step < len(doc) else PAD
                state += p["words"][near] * p["places"][k]
            state = np.tanh(state)
            group, member = divmod(number(word), SIDE)
            total += _log_softmax(p["groups"] @ state + p["group_bias"].ravel(), group)
            total += _log_softmax(p["members"] @ (state + p["given"][group]) + p["member_bias"].reshape(SIDE, SIDE)[group], member)
            if word not in known:
                total += math.log(counts[word] / of_class[rare_class(word)])
        assert got[doc_id].n_words == len(doc)
        assert got[doc_id].log_likelihood == pytest.approx(total, rel=1e-4)
    for empty in (200, 201):
        assert (got[empty].n_words, got[empty].log_likelihood, got[empty].mean_log_likelihood) == (0, 0.0, None)
