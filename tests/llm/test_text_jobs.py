"""Infilling and quality rules against plain computations on whole texts."""

import hashlib
import re

import numpy as np

from tally.llm import jobs
from tally.llm.fill_middle import Cutter, chunk_ends, fill_in_middle, original_text
from tally.llm.quality_rules import Rule, judge, repeated_words
from tests.llm.corpora import no_documents, odd_documents


def rearranged(doc_id, text):
    """The same draws and cuts by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(text)
    low, high = sorted(x % (n + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_infilling_equals_slicing_and_gives_the_text_back(spark):
    rng = np.random.default_rng(1)
    letters = list("ab \n<>PSM") + ["é", "ß", "漢", "😀", "\0", "$1\\"]
    texts = ["".join(rng.choice(letters, n)) for n in rng.integers(0, 3000, 150)] + ["é" * 50_000, "x" * 50_000, "a <P> b", "<", "<S"]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_documents(spark).select("doc_id", "text"))
    made = fill_in_middle(docs.repartition(3), mean=64, longest=500)
    assert ordered(made.collect()) == ordered(rearranged(*r) for r in docs.collect())
    back = made.select("doc_id", original_text(made["output"], made["form"]))
    assert ordered(back.collect()) == ordered((i, t or "") for i, t in docs.collect())
    assert fill_in_middle(odd_documents(spark)).count() == 9
    assert fill_in_middle(no_documents(spark)).count() == 0


def test_shared_passages_share_chunks():
    rng = np.random.default_rng(2)
    passage, heads = rng.bytes(20_000).hex(), [rng.bytes(n).hex() for n in (10, 777)]
    cutter = Cutter()
    for head in heads:
        text = (head + passage).encode()
        assert cutter.cut(text, (5, len(text) + 9)) == (len(text), 5, 8)
    # All but the chunks around the passage's beginning and end were known already.
    assert len(cutter.known) <= len(chunk_ends(passage.encode())) + 8
    long = passage.encode() * 60  # several segments of the rolling hash
    ends = chunk_ends(long)
    assert ends[-1] == len(long) and max(np.diff(ends)) <= 8192
    assert len({long[i:j] for i, j in zip(ends, ends[1:])}) < 200


def test_infilling_job_restores_every_document(spark, sf_dir):
    texts = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.infilling_documents(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = rearranged(r.doc_id, texts[r.doc_id])
        assert tuple(r)[:5] == want[:5]
        assert r.output_sha256 == hashlib.sha256(want[5].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def counted(text):
    words, found, covered = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}, set()
    for i in range(len(words) - 2):
        found.setdefault(tuple(words[i:i + 3]), []).append(i)
    for places in found.values():
        if len(places) > 1:
            covered |= {i + k for i in places for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_measures_equal_plain_counts(spark):
    rng = np.random.default_rng(3)
    bits = ["a", "b", "cc", " ", " ", "\n", "\n", "#", " ", "漢", "\r", "a b cc ", "😀"]
    rows = [(i, "".join(rng.choice(bits, n))) for i, n in enumerate(rng.integers(0, 400, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_documents(spark).select("doc_id", "text"))
    for r in judge(docs).collect():
        found = r.quality.measures.asDict()
        assert {k: found[k] for k in counted(r.text)} == counted(r.text)
    assert judge(odd_documents(spark)).count() == 9
    assert judge(no_documents(spark)).count() == 0


def test_longer_windows_of_repeated_words(spark):
    df = spark.createDataFrame([(list("abcdxabcdyabc"),), (list("aaaaaa"),), ([],), (["a"],)], "words array<string>")
    assert [r[0] for r in df.select(repeated_words(df["words"], 4)).collect()] == [8, 6, 0, 0]


def test_rules_name_what_they_refuse(spark):
    rules = [Rule("short", "n_words", least=3), Rule("symbols", "n_symbols", "n_words", most=0.5)]
    rows = spark.createDataFrame([("the cat sat",), ("# #",), (None,), ("a # b",)], "text string")
    got = {r.text: (r.quality.broken, r.quality.kept) for r in judge(rows, rules).collect()}
    assert got == {"the cat sat": ([], True), "# #": (["short", "symbols"], False), None: (["short"], False), "a # b": ([], True)}


def test_rules_keep_good_documents_and_refuse_junk(spark, sf_dir):
    labels = dict(spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").collect())
    rows = [r for r in jobs.quality_verdicts(spark, sf_dir).collect() if not r.base_failed and r.doc_id in labels]
    for quality, least in ((1, 0.95), (0, 0.9)):
        assert np.mean([r.kept == bool(quality) for r in rows if labels[r.doc_id] == quality]) > least
