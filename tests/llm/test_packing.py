"""Packing: every token in one place, all limits kept, little padding."""

import zlib
from array import array
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tally.llm import jobs
from tally.llm.common import tokenizer_file
from tally.llm.packing import Limits, pack, pack_documents
from tests.llm.corpora import no_documents, odd_documents


def test_limits_hold_together_and_nothing_is_lost():
    rng = np.random.default_rng(3)
    totals = rng.integers(1, 700, 300)
    losses = (totals * rng.random(300)).astype(int)
    limits = Limits(tokens=512, segments=5, loss_tokens=200)
    made, over = pack(totals, losses, limits)
    assert not over
    seen = defaultdict(list)
    for pieces in made:
        assert pieces and len(pieces) <= 5 and sum(n for _, _, n in pieces) <= 512
        loss = sum(max(0, s + n - max(s, totals[i] - losses[i])) for i, s, n in pieces)
        assert loss <= 200
        for i, start, n in pieces:
            seen[i].append((start, n))
    for i, total in enumerate(totals):
        at = 0
        for start, n in sorted(seen[i]):
            assert start == at and n > 0
            at += n
        assert at == total


def test_prompts_fill_what_loss_limits_leave():
    # Two answers reach the loss limit; the prompts (no loss) share the sequences with them.
    made, _ = pack(np.array([50, 50, 50, 50]), np.array([50, 50, 0, 0]), Limits(100, 10, 50))
    assert sorted(sorted(i for i, _, _ in pieces) for pieces in made) in ([[0, 2], [1, 3]], [[0, 3], [1, 2]])


def _sequences(rows):
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append(r)
    padding = 0
    for pieces in held.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= 2048
        padding += 0 if at & (at - 1) == 0 else 2048 - at
    return padding


def test_odd_rows(spark):
    def encode(text):
        return array("I", map(ord, text)).tobytes()
    rows = pack_documents(odd_documents(spark), encode, end_id=1).collect()
    assert _sequences(rows) == 0
    assert sum(r.length for r in rows) == sum(len(r.text or "") + 1 for r in odd_documents(spark).collect())
    assert pack_documents(no_documents(spark), encode, end_id=1).count() == 0


def test_short_documents_leave_little_padding(spark):
    def encode(text):
        return array("I", map(ord, text)).tobytes()
    for letters in (2, 4, 6):
        docs = spark.range(5000).selectExpr("id AS doc_id", f"repeat('x', {letters}) AS text").repartition(2)
        rows = pack_documents(docs, encode, end_id=1).collect()
        assert _sequences(rows) < 0.01 * sum(r.length for r in rows) == 0.01 * 5000 * (letters + 1)


def test_answers_alone_bear_loss(spark):
    def encode(text):
        return array("I", map(ord, text)).tobytes()
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('q', 40) AS text", "IF(id = 7, NULL, id % 20) AS answer")
    rows = pack_documents(docs, encode, end_id=1, limits=Limits(512, 512, 64), loss="answer").collect()
    bearing, within = defaultdict(int), defaultdict(int)
    for r in rows:
        bearing[r.doc_id] += r.loss_tokens
        within[r.sequence_id] += r.loss_tokens
    assert bearing == {i: 41 if i == 7 else i % 20 for i in range(300)} and max(within.values()) <= 64


def test_job_packs_every_token_once(spark, sf_dir):
    rows = jobs.packed_documents(spark, sf_dir).collect()
    definition = open(tokenizer_file(jobs.WORD_TOKENIZER), encoding="utf-8").read()
    library, texts = Tokenizer.from_str(definition), dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    library.no_truncation()
    library.no_padding()
    for r in rows[::7]:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(array("I", ids).tobytes())
    assert _sequences(rows) <= 0.001 * sum(r.length for r in rows)
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    assert len(by_doc) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    for pieces in by_doc.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert r.start == at
            at += r.length
        assert at == pieces[0].doc_tokens
