"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent character n-grams (1 to 3 letters,
words bounded by blanks) in order. A document's own most frequent n-grams are
compared with each profile by the out-of-place distance: how far each n-gram's
rank is from its rank in the profile, or the profile's length if it is missing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: n-grams are hashed to so many codes; profiles are short, so clashes are rare.
CODES = 1 << 20
PROFILE = 300
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's n-grams in ascending order, and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.concatenate([[0], np.where(_letters()[points], points, 0), [0]]).astype(np.uint32)
    a = points[(points > 0) | (np.roll(points, 1) > 0)]  # runs of other characters become one blank
    a = np.concatenate([np.zeros(1, np.uint32), a])
    if len(a) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one, two, three = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D)
    pairs = a[:-1] * one + a[1:] * two + np.uint32(1)
    triples = (a[:-2] * one + a[1:-1] * two + a[2:] * three + np.uint32(2))[a[1:-1] > 0]
    grams = np.concatenate([a[a > 0] * one, pairs, triples])
    grams ^= grams >> np.uint32(15)
    return np.unique((grams * two) >> np.uint32(12), return_counts=True)


def ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent codes in order; ties to the smaller code."""
    return codes[np.argsort(-counts, kind="stable")[:PROFILE]]


@dataclass
class LanguageProfiles:
    """Languages and, for every known n-gram code, its rank in each profile."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray]) -> LanguageProfiles:
        """From each language's codes in order of frequency."""
        languages = sorted(profiles)
        codes = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)])).astype(np.int64)
        ranks = np.full((len(codes) + 1, len(languages)), PROFILE, np.int32)  # the last row: in no profile
        for k, name in enumerate(languages):
            ranks[np.searchsorted(codes, profiles[name]), k] = np.arange(len(profiles[name]))
        return cls(languages, codes, ranks)

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and its similarity, 1 minus the mean distance as a share of the largest."""
        own = ranked(*gram_counts(text))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        at = np.where(self.codes[at] == own, at, len(self.codes))
        ranks = self.ranks[at]
        apart = np.where(ranks == PROFILE, PROFILE, np.abs(ranks - np.arange(len(own))[:, None])).mean(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / PROFILE)


def learn_profiles(docs: DataFrame) -> LanguageProfiles:
    """Profiles from all ``docs`` (text, lang); rows with a null text or lang are left out.

    Every task adds up its own documents per language, so what is shuffled is
    one row per task, language and n-gram, however many documents there are.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CODES, np.int64))

        def summed() -> Iterator[pd.DataFrame]:
            for lang, total in totals.items():
                codes = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "code": codes, "n": total[codes]})
            totals.clear()

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                codes, counts = gram_counts(text)
                totals[lang][codes] += counts
                if len(totals) >= 32:
                    yield from summed()
        yield from summed()

    counts = (docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
              .mapInPandas(counted, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
    profiles: dict[str, list[int]] = defaultdict(list)
    for row in sorted(top.select("lang", "rank", "code").collect()):
        profiles[row.lang].append(row.code)
    return LanguageProfiles.of({k: np.array(v, np.int64) for k, v in profiles.items()})


def language_of(profiles: LanguageProfiles):
    """A column function from text to (lang_pred, score).

    Null texts and texts without a letter are ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([profiles.predict(t or "") for t in texts], columns=["lang_pred", "score"])
    return run
