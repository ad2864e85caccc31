"""Plane-shuffled token files: exact round trips and document positions."""

import tempfile
import zlib
from array import array

import numpy as np
import pytest

from tally.llm import jobs
from tally.llm.token_files import CHUNK_COLUMNS, pack_ids, read_block, read_token_files, unpack_ids, write_token_files
from tests.llm.corpora import no_documents, odd_documents


@pytest.mark.parametrize("planes", [4, 32])
@pytest.mark.parametrize("n", [0, 1, 7, 64, 65, 1000])
def test_chunks_come_back_exactly(planes, n):
    ids = np.random.default_rng(n).integers(0, 2 ** 32, n, dtype=np.uint64).astype("<u4")
    payload = pack_ids(ids, block=64, planes=planes)
    assert np.array_equal(unpack_ids(payload), ids)
    if n > 64:
        assert np.array_equal(read_block(payload, 1), ids[64:128])
    with pytest.raises(IndexError):
        read_block(payload, -(-n // 64))


def test_small_ids_take_less_than_their_bytes():
    ids = np.random.default_rng(1).integers(0, 50_000, 100_000).astype("<u4")
    assert len(pack_ids(ids)) < 0.55 * ids.nbytes


def _encode(text):
    return array("I", [ord(c) for c in text]).tobytes()


def _round_trip(spark, docs, **options):
    path = tempfile.mkdtemp(prefix="run-") + "/tokens"
    write_token_files(docs, _encode, path, end_id=0, **options)
    return read_token_files(spark.read.schema(CHUNK_COLUMNS).parquet(path)).collect()


def test_odd_rows_keep_their_order_and_ids(spark):
    rows = sorted(_round_trip(spark, odd_documents(spark), chunk_ids=50), key=lambda r: r.start)
    want = sorted(odd_documents(spark).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.doc_id for r in rows] == [r.doc_id for r in want]
    start = 0
    for row, doc in zip(rows, want, strict=True):
        assert bytes(row.ids) == _encode((doc.text or "") + "\0")
        assert (row.start, row.n_tokens) == (start, len(doc.text or "") + 1)
        start += row.n_tokens
    assert _round_trip(spark, no_documents(spark)) == []


def test_job_matches_the_library(spark, sf_dir):
    import os

    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER))
    texts = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    start = 0
    for row in sorted(jobs.token_file_documents(spark, sf_dir).collect()):
        ids = array("I", [*library.encode(texts.pop(row.doc_id) or "", add_special_tokens=False).ids, 0])
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not texts
