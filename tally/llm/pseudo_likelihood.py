"""Document scores by masked pseudo-likelihood.

A small network sees the two words before and after a place, not the word
itself, and gives a probability to every word of the vocabulary; a document's
score is the sum of the log-probabilities of all its words. The vocabulary comes
from counts over all documents. The network is trained in numpy: every task
trains on the documents it reads, and the parameters are averaged by the words
each task has seen, for a few rounds.

A word's id is its rank, written as group and member of 32 each, and predicted
in that order, which takes 64 outputs instead of 1,024. Rare words share
classes by length and kind of character; a rare word's probability is that of
its class times the word's share of the class in the whole corpus, so every word
that occurs has its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.common import Memo
from tally.session import stored

SIDE = 32
WORDS = SIDE * SIDE
CLASSES = 16
PAD = WORDS  # stands beyond either end of a text
DIM = 16
WINDOW = (-2, -1, 1, 2)
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Rows of the parameter matrix (each DIM wide): word vectors, weights of each
#: window place, output vectors of groups and members, vectors of known groups,
#: and the biases of groups and of members within each group.
PARTS = {"words": WORDS + 1, "places": len(WINDOW), "groups": SIDE, "members": SIDE, "given": SIDE,
         "group_bias": SIDE // DIM, "member_bias": SIDE * SIDE // DIM}


def rare_class(word: str) -> int:
    """The class of a word outside the vocabulary: its length and whether it has letters or digits only."""
    kind = 0 if word.isalpha() else 1 if word.isdigit() else 2 if word.isalnum() else 3
    return 4 * kind + min(3, len(word) // 4)


def count_words(docs: DataFrame, held: int = 300_000) -> DataFrame:
    """(word, n) over all texts; tasks add up their own words and pass them on when they hold ``held``."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(TOKEN.findall((text or "").lower()))
                if len(counts) >= held:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}).astype({"word": object, "n": "int64"})
    return docs.select("text").mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WindowNetwork:
    """The network's parameters as one matrix, with named views into it."""

    def __init__(self, matrix: np.ndarray | None = None):
        if matrix is None:
            matrix = np.random.default_rng(11).normal(0, 0.1, (sum(PARTS.values()), DIM))
            matrix[PARTS["words"]:PARTS["words"] + PARTS["places"]] += 0.5
            matrix[-PARTS["group_bias"] - PARTS["member_bias"]:] = 0
        self.matrix = matrix.astype(np.float32)
        at = 0
        self.part = {}
        for name, rows in PARTS.items():
            self.part[name] = self.matrix[at:at + rows]
            at += rows

    def forward(self, context: np.ndarray, group: np.ndarray):
        """Hidden states and log-probabilities of all groups and, given ``group``, of its members."""
        p = self.part
        hidden = np.tanh(sum(p["words"][context[:, k]] * p["places"][k] for k in range(len(WINDOW))))
        known = hidden + p["given"][group]
        logs = []
        for state, out, bias in ((hidden, p["groups"], p["group_bias"].ravel()),
                                 (known, p["members"], p["member_bias"].reshape(SIDE, SIDE)[group])):
            logits = state @ out.T + bias
            logits -= logits.max(axis=1, keepdims=True)
            logs.append(logits - np.log(np.exp(logits).sum(axis=1, keepdims=True)))
        return hidden, known, logs[0], logs[1]

    def log_probabilities(self, context: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log-probability of each word given the words around it."""
        group, member = np.divmod(words, SIDE)
        _, _, groups, members = self.forward(context, group)
        at = np.arange(len(words))
        return groups[at, group] + members[at, member]

    def gradient(self, context: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Mean gradient of the negative log-probability, shaped like ``matrix``."""
        group, member = np.divmod(words, SIDE)
        hidden, known, groups, members = self.forward(context, group)
        at, p, out = np.arange(len(words)), self.part, WindowNetwork(np.zeros_like(self.matrix))
        by_group, by_member = np.exp(groups), np.exp(members)
        by_group[at, group] -= 1
        by_member[at, member] -= 1
        out.part["groups"][:] = by_group.T @ hidden
        out.part["members"][:] = by_member.T @ known
        out.part["group_bias"].ravel()[:] = by_group.sum(axis=0)
        chosen = np.eye(SIDE, dtype=np.float32)[group]
        out.part["member_bias"].reshape(SIDE, SIDE)[:] = chosen.T @ by_member
        inner = by_member @ p["members"]
        out.part["given"][:] = chosen.T @ inner
        back = (inner + by_group @ p["groups"]) * (1 - hidden * hidden)
        out.part["places"][:] = (back[:, None] * p["words"][context]).sum(axis=0)
        cells = context[:, :, None] * DIM + np.arange(DIM)
        out.part["words"].ravel()[:] = np.bincount(cells.ravel(), weights=(back[:, None] * p["places"]).ravel(),
                                                   minlength=PARTS["words"] * DIM)
        return out.matrix / len(words)


def word_ids(vocabulary: dict[str, int]):
    """A function from text to the ids of its words."""
    memo = Memo(lambda word: vocabulary.get(word, WORDS - CLASSES + rare_class(word)), 300_000)
    return lambda text: np.array([memo[w] for w in TOKEN.findall((text or "").lower())], np.int32)


def windows(ids: np.ndarray) -> np.ndarray:
    """The ids around every place (n x window)."""
    padded = np.concatenate([[PAD, PAD], ids, [PAD, PAD]])
    return np.stack([padded[2 + k:2 + k + len(ids)] for k in WINDOW], axis=1)


def train_network(docs: DataFrame, vocabulary: dict[str, int], rounds: int = 2, every: int = 2, batch: int = 512,
                  rate: float = 0.02) -> WindowNetwork:
    """Train on every ``every``-th word of all ``docs`` (text) in each round.

    Every round starts at another word, so ``every`` rounds or more leave no word out.

    The averages of a round are formed by Spark, one row per parameter row and
    task, so the driver receives a single matrix however many tasks there are.
    """
    network = WindowNetwork()
    for number in range(rounds):
        start = network.matrix

        def trained(batches: Iterator[pd.DataFrame], start=start, number=number) -> Iterator[pd.DataFrame]:
            own, ids_of = WindowNetwork(start.copy()), word_ids(vocabulary)
            first, second = np.zeros_like(own.matrix), np.zeros_like(own.matrix)
            step = seen = held = 0
            contexts, words = [], []

            def learn(context: np.ndarray, word: np.ndarray) -> None:
                nonlocal step, seen
                step, seen = step + 1, seen + len(word)
                grad = own.gradient(context, word)
                first[:] += 0.1 * (grad - first)
                second[:] += 0.01 * (grad * grad - second)
                own.matrix -= rate / (1 + step / 500) ** 0.5 * (first / (1 - 0.9 ** step)) / (
                    np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)

            for rows in batches:
                for text in rows["text"]:
                    ids = ids_of(text)
                    picked = np.arange((number * every // rounds) % every, len(ids), every)
                    contexts.append(windows(ids)[picked])
                    words.append(ids[picked])
                    held += len(picked)
                    if held >= batch:
                        context, word = np.concatenate(contexts), np.concatenate(words)
                        full = held - held % batch
                        for at in range(0, full, batch):
                            learn(context[at:at + batch], word[at:at + batch])
                        contexts, words, held = [context[full:]], [word[full:]], held - full
            if held:
                learn(np.concatenate(contexts), np.concatenate(words))
            if seen:
                yield pd.DataFrame({"row": np.arange(len(own.matrix)), "seen": seen, "value": list(own.matrix)})

        parts = docs.select("text").mapInPandas(trained, "row int, seen long, value array<float>")
        mean = parts.groupBy("row").agg(*[(F.sum(F.col("value")[d] * F.col("seen")) / F.sum("seen")).alias(f"v{d}") for d in range(DIM)])
        if rows := sorted(mean.collect()):
            network = WindowNetwork(np.array([r[1:] for r in rows]))
    return network


def common_words(counts: DataFrame, held: int) -> DataFrame:
    """The rows of ``counts`` (word, n) from some count on, as low as leaves at most ``held`` of them."""
    step = F.floor(4 * F.log2("n"))
    least, left = None, held
    for r in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        left -= r.words
        if left < 0:
            break
        least = r.step
    return counts.where(F.lit(False) if least is None else step >= least)


def pseudo_likelihood(docs: DataFrame, rounds: int = 2, every: int = 2, held: int = 200_000) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) for every row of ``docs`` (doc_id, text).

    log_likelihood sums the log-probabilities of all words given their
    neighbours; the mean makes documents of different length comparable, and
    low values mark text unlike the rest. Null texts and texts without words
    have 0 words, a sum of 0 and a null mean. Training makes ``rounds`` passes,
    each over one in ``every`` words of all documents, together over every word.

    Tasks hold the shares of at most ``held`` common words. Rarer words are
    joined with their counts; none of them is frequent enough to fill a task.
    """
    class_of = F.pandas_udf(lambda words: words.map(rare_class).astype("int32"), "int")
    counts = stored(count_words(docs).withColumn("kind", class_of("word")), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(WORDS - CLASSES).collect()
    vocabulary = {r.word: k for k, r in enumerate(top)}
    network = train_network(docs, vocabulary, rounds, every)

    totals = np.zeros(CLASSES)  # occurrences of each class's words
    for r in counts.groupBy("kind").agg(F.sum("n").alias("n")).collect():
        totals[r.kind] = r.n - sum(t.n for t in top if t.kind == r.kind)
    logs = np.log(np.maximum(totals, 1))
    common = [r for r in common_words(counts, held).collect() if r.word not in vocabulary]
    places = vocabulary | {r.word: len(top) + k for k, r in enumerate(common)}
    # By place: vocabulary, common words, then the classes of all others.
    ids = np.concatenate([np.arange(len(top)), [WORDS - CLASSES + r.kind for r in common], WORDS - CLASSES + np.arange(CLASSES)]).astype(np.int32)
    shares = np.concatenate([np.zeros(len(top)), [np.log(r.n) - logs[r.kind] for r in common], np.zeros(CLASSES)])

    @F.pandas_udf("n_words long, log_likelihood double, others array<string>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo = Memo(lambda word: places.get(word, len(places) + rare_class(word)), 300_000)
        for texts in batches:
            rows = []
            for text in texts:
                words = TOKEN.findall((text or "").lower())
                found = np.array([memo[w] for w in words], np.int32)
                own, total = ids[found], float(shares[found].sum())
                around = windows(own)
                for at in range(0, len(own), 8192):
                    total += float(network.log_probabilities(around[at:at + 8192], own[at:at + 8192]).sum(dtype=float))
                rows.append((len(own), total, [words[k] for k in np.flatnonzero(found >= len(places))]))
            yield pd.DataFrame(rows, columns=["n_words", "log_likelihood", "others"])

    scored = stored(docs.select("doc_id", score("text").alias("s"))
                    .select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.*"), "document-scores")
    of_class = F.array(*[F.lit(float(x)) for x in logs])[F.col("kind")]
    others = (scored.select("row", F.explode("others").alias("word"))
              .join(counts.select("word", (F.log("n") - of_class).alias("share")), "word")
              .groupBy("row").agg(F.sum("share").alias("share")))
    return (scored.join(others, "row", "left")
            .select("doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("share", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))
