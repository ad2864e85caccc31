"""Toxicity scores from a linear softmax over averaged subword embeddings.

A word is the bag of its character n-grams (3 to 5, with word boundaries) and
itself; each is hashed to a row of one embedding table. A document is the
average of its words' averages, and a linear softmax decides between clean and
toxic. Embeddings and softmax are trained jointly, so a misspelling never seen
in training still scores through the n-grams that it shares with known words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.common import Memo

BUCKETS = 1 << 18
SIZES = (3, 4, 5)
WORD = re.compile(r"\w+")
#: An average over hundreds of words is small; this brings the features near one.
GAIN = 32.0
#: Every document is averaged together with so many words of no weight, as a few words prove little.
NEUTRAL_WORDS = 25


def subwords(word: str) -> list[int]:
    """Table rows of a word's character n-grams and of the word itself."""
    data = f"<{word}>".encode("utf-16-le", "surrogatepass")
    found = [zlib.crc32(data[i:i + 2 * k]) % BUCKETS
             for k in SIZES for i in range(0, len(data) - 2 * k + 1, 2)]
    found.append(zlib.crc32(data) % BUCKETS)
    return found


def features(text: str, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """A document's table rows and their shares of its average."""
    counts = Counter(WORD.findall(text.lower()))
    if not counts:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    bags = [memo[w] for w in counts]
    sizes = np.array([len(b) for b in bags])
    shares = np.repeat(np.array(list(counts.values())) / sizes / (counts.total() + NEUTRAL_WORDS), sizes)
    rows, where = np.unique(np.concatenate(bags), return_inverse=True)
    return rows.astype(np.int32), np.bincount(where, weights=shares).astype(np.float32)


@dataclass
class ToxicityModel:
    """Trained embedding table (rows x dim), softmax weights (dim x 2) and bias (2)."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def row_scores(self) -> np.ndarray:
        """What each table row adds to the toxic logit, per unit of share."""
        return GAIN * (self.embeddings @ (self.weights[:, 1] - self.weights[:, 0]))


def fit(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dim: int = 4,
        steps: int = 1000, batch: int = 64, rate: float = 0.015, seen_in: float = 0.01,
        toxic_in: int = 4, telling: float = 10.0, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together with Adam on the cross entropy.

    Table rows are trained if a share ``seen_in`` of the documents uses them, or
    if at least ``toxic_in`` toxic ones do, ``telling`` times as often as clean
    ones. So the toxic words of a language with few
    documents among many others are learned too. All other rows stay zero: they
    could only learn single documents by heart.
    """
    used = np.bincount(np.concatenate([rows for rows, _ in docs]), minlength=BUCKETS)
    toxic = np.bincount(np.concatenate([np.zeros(0, int)] + [docs[i][0] for i in np.flatnonzero(labels)]), minlength=BUCKETS)
    # Shares of the toxic and of the clean documents, multiplied out.
    often = toxic * (labels == 0).sum() >= telling * (used - toxic) * (labels == 1).sum()
    steady = np.flatnonzero((used >= max(2, seen_in * len(docs))) | (toxic >= toxic_in) & often)
    place = np.full(BUCKETS, -1)
    place[steady] = np.arange(len(steady))
    docs = [(place[rows][place[rows] >= 0], shares[place[rows] >= 0]) for rows, shares in docs]
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (len(steady), dim)).astype(np.float32),
              rng.normal(0, 0.5, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    onehot = np.eye(2, dtype=np.float32)[labels]
    step = 0
    while step < steps:
        order = rng.permutation(len(docs))
        for at in range(0, min(len(order), (steps - step) * batch), batch):
            chosen = order[at:at + batch]
            rows = np.concatenate([docs[i][0] for i in chosen])
            shares = GAIN * np.concatenate([docs[i][1] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(docs[i][0]) for i in chosen])
            table, weights, bias = params
            hidden = np.stack([np.bincount(owner, weights=shares * table[rows, d], minlength=len(chosen))
                               for d in range(dim)], axis=1).astype(np.float32)
            logits = hidden @ weights + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - onehot[chosen]) / len(chosen)
            back = error @ weights.T
            grads = [np.stack([np.bincount(rows, weights=shares * back[owner, d], minlength=len(steady))
                               for d in range(dim)], axis=1).astype(np.float32), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    table = np.zeros((BUCKETS, dim), np.float32)
    table[steady] = params[0]
    return ToxicityModel(table, *params[1:])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs_per_label: int = 4000) -> ToxicityModel:
    """Fit on at most ``max_docs_per_label`` documents of each label, chosen by a hash of the id.

    docs: doc_id, text. labels: doc_id, toxic (0 or 1; null rows are ignored and
    a document labelled more than once counts as toxic if any row says so).
    Features are made where the documents lie; only they travel to the one
    task that trains, so its input is bounded by the parameter.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic"))
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_docs_per_label) for y in (0, 1)]
    # Bounded by the parameter, so it is safe to send to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id")

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = Memo(subwords, 100_000)
        for batch in batches:
            made = [features(t or "", memo) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "table_rows": [m[0] for m in made], "shares": [m[1] for m in made]})

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts).sort_values("doc_id", kind="stable")
        model = fit(list(zip(rows["table_rows"], rows["shares"], strict=True)), rows["toxic"].to_numpy(int))
        yield pd.DataFrame({"embeddings": [model.embeddings.astype("<f4").tobytes()],
                            "weights": [model.weights.astype("<f4").tobytes()],
                            "bias": [model.bias.astype("<f4").tobytes()]})

    made = (sample.mapInPandas(featured, "doc_id long, toxic int, table_rows array<int>, shares array<float>")
            .repartition(1).mapInPandas(trained, "embeddings binary, weights binary, bias binary").collect())
    if not made:
        return ToxicityModel(np.zeros((BUCKETS, 1), np.float32), np.zeros((1, 2), np.float32), np.zeros(2, np.float32))
    table, weights, bias = (np.frombuffer(b, "<f4") for b in made[0])
    return ToxicityModel(table.reshape(BUCKETS, -1), weights.reshape(-1, 2), bias)


def toxicity_score(model: ToxicityModel):
    """A column function from text to the probability of the toxic label.

    Null and empty texts, and texts without a word, get the probability that
    the bias alone gives. Whole texts are read, whatever their length.
    """
    table, bias = model.row_scores(), float(model.bias[1] - model.bias[0])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = Memo(lambda word: float(table[subwords(word)].mean()))
        for texts in batches:
            logits = []
            for text in texts:
                words = WORD.findall((text or "").lower())
                logits.append(bias + sum(map(memo.__getitem__, words)) / (len(words) + NEUTRAL_WORDS))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, dtype=float), -500, 500))))

    return score
