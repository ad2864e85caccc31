"""Byte-pair codec and cached library encoder against the tokenizers library itself."""

import os
import random
from array import array
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tally.llm import jobs
from tally.llm.bpe import BytePairCodec, encode_and_decode
from tally.llm.library_tokens import ChunkEncoder
from tests.llm.corpora import no_documents, odd_documents

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ALPHABETS = ["abcdefgh it's we'll DON'T 123 ", "éÈçñÑßÄσΣςİ ", "日本語 العربية хлеб ", " \t\n\r\x1c\x85\xa0 　", "éö‍😀👩🏽‍🚀",
             "!?.,;:-_#$%&*<|>"]


def definition(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def texts(n=400):
    rng = random.Random(5)
    made = ["", " ", "a", "  two  blanks ", "x <|endoftext|>y", "a  <|endoftext|>", "<|startoftext|><|endoftext|>", "line\n\n\nbreak \n x"]
    for _ in range(n):
        letters = "".join(rng.choices(ALPHABETS, k=2)) + "the of and "
        made.append("".join(rng.choices(letters, k=rng.randint(1, 60))))
    return made


@pytest.mark.parametrize("name", FILES)
def test_codec_gives_the_librarys_ids_and_texts(name):
    own, library = BytePairCodec(definition(name)), Tokenizer.from_str(definition(name))
    for text in texts():
        want = library.encode(text, add_special_tokens=False).ids
        assert list(array("I", own.encode(text))) == want, repr(text)
        assert own.decode(own.encode(text)) == library.decode(want, skip_special_tokens=False), repr(text)


@pytest.mark.parametrize("name", FILES)
def test_chunk_encoder_gives_the_librarys_ids(name):
    own, library = ChunkEncoder(definition(name), limit=50), Tokenizer.from_str(definition(name))
    for text in texts():
        assert list(array("I", own.encode(text))) == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", FILES)
def test_capitals_with_separate_accents_give_the_librarys_ids(name):
    own, library = ChunkEncoder(definition(name)), Tokenizer.from_str(definition(name))
    # Made-up words: t, h, j, w and y join with these accents, their capitals don't; of I and i only the capital does.
    for text in ["T\u0308h", "a H\u0331 J\u030c, W\u030a.", "Y\u030a y\u030a", "I\u0307 i\u0307", "\u0130. AB\u0130, \u0130", "E\u0301te \u00c9T\u00c9 \u00fcber, \u00c7a \u00ff."]:
        assert list(array("I", own.encode(text))) == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_unsupported_definitions_are_refused():
    with pytest.raises(ValueError):
        BytePairCodec('{"model": {"type": "WordPiece"}}')


def test_odd_rows(spark):
    column = encode_and_decode(definition(FILES[0]))
    rows = odd_documents(spark).select("*", column("text").alias("t")).collect()
    assert len(rows) == 9
    assert all(bytes(r.t.ids) == b"" and r.t.decoded == "" for r in rows if not (r.text or "").strip())
    assert no_documents(spark).select(column("text")).count() == 0


def test_job_covers_every_document(spark, sf_dir):
    assert jobs.bpe_round_trip(spark, sf_dir).count() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
