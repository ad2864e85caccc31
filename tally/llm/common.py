"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import functions as F


class Memo(dict):
    """Values made once per key and kept by the worker; emptied when it holds ``limit`` keys."""

    def __init__(self, make: Callable, limit: int = 200_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a tokenizer definition; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def crc_of_id(column: str) -> F.Column:
    """crc32 of an id's decimal text, used to deal documents into fixed folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]`` in place; a set's label is its smallest index.

    ``labels`` maps every index to the root of its set, and does so again on return.
    """
    while True:
        ra, rb = labels[a], labels[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(labels, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(labels, up := labels[labels]):
            labels[:] = up
