"""Token ids from the ``tokenizers`` library, each distinct chunk of text encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

from tally.llm.bpe import SPACE

ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())


class ChunkEncoder:
    """Encodes whole texts with a tokenizer definition (the JSON text of its file).

    No token of the supported vocabularies crosses from one word with the
    blank before it to the next, or from a letter to a stop or comma, so a
    text's ids are those of its chunks in order. A text that spells out a
    special token goes to the library whole.

    ``limit`` chunks are remembered. Further ones are forgotten after their
    text, and all once ``4 * limit`` were, so that the memory follows the texts.
    """

    def __init__(self, definition: str, limit: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.specials = [t.content for t in added.values()]
        self.border = next(iter(added))
        self.ignores_case = '"Lowercase"' in str(definition)
        # A lower-cased \u0130 ends in an accent of its own, which a stop after it would join.
        letter, end = r"[^\W\d_\u0130]", f"(?![^{SPACE}])"
        self.chunks = re.compile(f" ?{letter}+(?=[.,]?{end})|(?<={letter})[.,]{end}|"
                                 f" ?[^{SPACE}]+|[{SPACE}]+{end}|[{SPACE}]+")
        # What the library's merges see of a blank before a word of letters (nothing, or a mark) and of accented letters.
        split, normalizer = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.normalizer
        self.blank = split(" a")[0][0][:-1]
        self.accented = {ord(c): split(normalizer.normalize_str(c) if normalizer else c)[0][0] for c in ACCENTED}
        self.letters = re.compile(f"[A-Za-z{ACCENTED}]+").fullmatch
        self.known: dict[str, bytes] = {}
        self.limit, self.forgotten = limit, 0

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; no special tokens are added."""
        # Bytes lower A-Z only; other letters are left to the library.
        plain = text.encode().lower().decode() if self.ignores_case else text
        if not (plain is text or plain.isascii() or is_normalized("NFC", plain)):
            plain = text  # a small letter may join with an accent after it where the capital doesn't
        if any(s in text or s in plain for s in self.specials):
            return array("I", self._ids(text)).tobytes()
        chunks = self.chunks.findall(plain)
        new = list(set(chunks).difference(self.known))
        if new:
            self._learn(new)
        ids = b"".join(map(self.known.__getitem__, chunks))
        if len(self.known) > self.limit:
            self.forgotten += len(new)
            if self.forgotten > 4 * self.limit:
                self.known.clear()
                self.forgotten = 0
            else:
                for chunk in new:
                    del self.known[chunk]
        return ids

    def _ids(self, text: str) -> list[int]:
        # The fast call leaves out the tokens' places in the text, which take most of the time.
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, new: list[str]) -> None:
        merges, others = self.tokenizer.model, []
        for chunk in new:
            word = chunk[1:] if chunk[0] == " " else chunk
            if self.letters(word):  # normalizing and splitting leave such words whole
                seen = word.lower() if self.ignores_case else word
                seen = seen if seen.isascii() else seen.translate(self.accented)
                self.known[chunk] = array("I", [t.id for t in merges.tokenize(seen if word is chunk else self.blank + seen)]).tobytes()
            else:
                others.append(chunk)
        if others:
            self._learn_together(others)

    def _learn_together(self, new: list[str]) -> None:
        # One call for all: a special token between chunks shows where each one's ids end.
        ids = np.array(self._ids(self.specials[0].join(new)), "<u4")
        data, ends = ids.tobytes(), 4 * np.append(np.flatnonzero(ids == self.border), len(ids))
        starts = np.concatenate([[0], ends[:-1] + 4])
        self.known.update(zip(new, [data[i:j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)], strict=True))


@lru_cache(maxsize=2)
def encoder(definition: str) -> ChunkEncoder:
    """The worker's encoder for a definition, built once."""
    return ChunkEncoder(definition)
