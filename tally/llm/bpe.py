"""Byte-pair encoding and decoding with the merges of a public tokenizer file.

A word starts as single symbols in a doubly linked list. A priority queue holds
every adjacent pair that has a merge rank; the lowest rank merges first, its new
neighbours join the queue, and entries whose symbols have changed since are
skipped when they come up. Decoding looks up each id's vocabulary string and
joins them.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import functions as F

from tally.llm.common import Memo

#: White space as the tokenizers' patterns see it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies cut a text when they bring no pattern of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def merge_symbols(symbols: list[int], ranks: dict[tuple[int, int], int], rules: list[tuple[int, int, int]]) -> list[int]:
    """Merge a word's symbols.

    ``ranks`` has the merge rank of adjacent pairs of ids, ``rules`` each rank's
    (left, right, merged). An entry of the queue is rank and place in one number.
    """
    end = len(symbols)
    queue = [ranks[pair] << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
    if not queue:
        return symbols
    heapq.heapify(queue)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    symbols.append(-1)  # the place after the last matches no rule
    while queue:
        entry = heapq.heappop(queue)
        left, right, merged = rules[entry >> 32]
        i = entry & 0xFFFFFFFF
        j = after[i]
        if symbols[i] != left or symbols[j] != right:
            continue  # one of the two has merged since this entry was made
        symbols[i], symbols[j] = merged, -1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if (pair := (merged, symbols[k])) in ranks:
                heapq.heappush(queue, ranks[pair] << 32 | i)
        if (h := before[i]) >= 0 and (pair := (symbols[h], merged)) in ranks:
            heapq.heappush(queue, ranks[pair] << 32 | h)
    return [s for s in symbols if s >= 0]


class BytePairCodec:
    """Encoder and decoder for one tokenizer definition (the JSON text of its file).

    Supports byte-level vocabularies with the normalizers NFC, Replace and
    Lowercase and an optional split pattern; anything else raises ValueError.
    Special tokens written out in a text become their ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError("only byte-level BPE vocabularies are supported")
        vocab: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.rules)}
        letters = byte_letters()
        self.inner = [vocab.get(x, -1) for x in letters]
        self.last = [vocab.get(x + self.suffix, -1) for x in letters]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) or "(?!)")
        self.strings = {i: s for s, i in (vocab | self.specials).items()}
        self.steps = self._normalizers(spec["normalizer"])
        self.pattern = self._pattern(spec["pre_tokenizer"])
        self.memo = Memo(self._word_ids, 800_000)  # each distinct word is merged once
        decoder = spec["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"decoder {decoder['type']} is not supported")
        self.bytes_of = {x: b for b, x in enumerate(letters)} if decoder else None

    @staticmethod
    def _normalizers(spec: dict | None) -> list[Callable[[str], str]]:
        def step(part: dict) -> Callable[[str], str] | None:
            kind = part["type"]
            if kind == "NFC":
                return lambda s: unicodedata.normalize("NFC", s)
            if kind == "Lowercase":  # letter by letter: a final sigma is no exception
                return lambda s: s.replace("Σ", "σ").lower()
            if kind == "Replace" and part["pattern"] == {"Regex": "\\s+"}:
                return None  # words hold no white space when a split pattern drops it
            raise ValueError(f"normalizer {kind} is not supported")
        parts = spec["normalizers"] if spec and spec["type"] == "Sequence" else [spec] if spec else []
        return [made for p in parts if (made := step(p))]

    @staticmethod
    def _pattern(spec: dict) -> regex.Pattern:
        parts = spec["pretokenizers"] if spec["type"] == "Sequence" else [spec]
        split = [p for p in parts if p["type"] == "Split"]
        if parts[-1]["type"] != "ByteLevel" or parts[-1]["add_prefix_space"] or len(parts) != len(split) + 1:
            raise ValueError("this way of cutting words is not supported")
        if not split:
            return regex.compile(BYTE_LEVEL_PATTERN)
        if len(split) > 1 or split[0]["behavior"] != "Removed" or not split[0]["invert"]:
            raise ValueError("only patterns that keep what they match are supported")
        return regex.compile(split[0]["pattern"]["Regex"])

    def _word_ids(self, word: str) -> bytes:
        data = word.encode("utf-8")
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        return array("I", merge_symbols(symbols, self.ranks, self.rules)).tobytes()

    def _plain(self, text: str) -> Iterator[bytes]:
        for step in self.steps:
            text = step(text)
        return map(self.memo.__getitem__, self.pattern.findall(text))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        made, at = [], 0
        for found in self.special.finditer(text):
            made += self._plain(text[at:found.start()])
            made.append(array("I", [self.specials[found[0]]]).tobytes())
            at = found.end()
        made += self._plain(text[at:] if at else text)
        return b"".join(made)

    def decode(self, ids: bytes) -> str:
        """The ids' vocabulary strings joined: as bytes of a text, or by spaces if the file names no decoder."""
        strings = map(self.strings.__getitem__, array("I", ids))
        if self.bytes_of is None:
            return " ".join(strings)
        return bytes(map(self.bytes_of.__getitem__, "".join(strings))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """The worker's codec for a definition, built once."""
    return BytePairCodec(definition)


def encode_and_decode(definition: str):
    """A column function from text to (ids binary, decoded string).

    A null text counts as empty: no ids, and an empty string. Ids are
    little-endian unsigned 32-bit integers.
    """
    @F.pandas_udf("ids binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(definition)
        for texts in batches:
            ids = [own.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids]})

    return run
