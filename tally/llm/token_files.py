"""Token ids on disk as compressed byte or bit planes.

Ids are cut into blocks of fixed size. Within a block the lowest byte (or bit)
of every id comes first, then the next, and so on; each such plane is compressed
with zstandard. High planes are nearly constant and vanish. A chunk holds the
blocks of whole documents:

    magic "TPL1" | ids | ids in a block | planes in a block | length of every
    compressed plane (the chunk's index) | the planes

all numbers as little-endian unsigned 32-bit integers. The index allows one
block to be read without the others. Chunks are rows of a Parquet table beside
the documents they hold, so Spark writes and reads them wherever its storage
lies, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEADER = struct.Struct("<4sIII")
MAGIC = b"TPL1"
CHUNK_COLUMNS = ("shard int, chunk long, shard_start long, n_ids long, doc_ids array<long>, "
                 "doc_tokens array<long>, payload binary")


def _to_planes(block: np.ndarray, planes: int) -> np.ndarray:
    by_byte = np.ascontiguousarray(block.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if planes == 4:
        return by_byte
    bits = (by_byte[:, None, :] >> np.arange(8, dtype=np.uint8)[None, :, None]) & 1
    return np.packbits(bits.reshape(32, -1), axis=1, bitorder="little")


def _from_planes(data: np.ndarray, n: int) -> np.ndarray:
    if len(data) == 32:
        bits = np.unpackbits(data, axis=1, count=n, bitorder="little").reshape(4, 8, n)
        data = (bits << np.arange(8, dtype=np.uint8)[None, :, None]).sum(axis=1, dtype=np.uint8)
    return np.ascontiguousarray(data.T).view("<u4").ravel()


def pack_ids(ids: np.ndarray, block: int = 65_536, planes: int = 4, level: int = 3) -> bytes:
    """A chunk's bytes. ``planes``: 4 for byte planes, 32 for bit planes."""
    if planes not in (4, 32):
        raise ValueError("planes must be 4 (bytes) or 32 (bits)")
    press = zstandard.ZstdCompressor(level=level)
    parts = [press.compress(p.tobytes()) for at in range(0, len(ids), block)
             for p in _to_planes(ids[at:at + block], planes)]
    return b"".join([HEADER.pack(MAGIC, len(ids), block, planes),
                     np.array([len(p) for p in parts], "<u4").tobytes(), *parts])


def read_block(payload: bytes, number: int) -> np.ndarray:
    """The ids of one block of a chunk."""
    magic, n, block, planes = HEADER.unpack_from(payload)
    if magic != MAGIC:
        raise ValueError("not a chunk of token planes")
    blocks = -(-n // block)
    if not 0 <= number < blocks:
        raise IndexError(number)
    ends = HEADER.size + 4 * blocks * planes + np.concatenate(
        [[0], np.cumsum(np.frombuffer(payload, "<u4", blocks * planes, HEADER.size), dtype=np.int64)])
    size = min(block, n - number * block)
    unpress = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(unpress.decompress(payload[ends[k]:ends[k + 1]]), np.uint8)
            for k in range(number * planes, (number + 1) * planes)]
    return _from_planes(np.stack(rows), size)


def unpack_ids(payload: bytes) -> np.ndarray:
    """All ids of a chunk."""
    _, n, block, _ = HEADER.unpack_from(payload)
    blocks = [read_block(payload, k) for k in range(-(-n // block))]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, encode: Callable[[str], bytes], path: str, end_id: int,
                      chunk_ids: int = 1 << 20, planes: int = 4) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order below ``path``.

    Documents are dealt to shards by ranges of doc_id, so shard order is
    document order; a chunk closes once it holds ``chunk_ids`` ids and never
    splits a document. Null texts count as empty; every document ends with
    ``end_id``. Rows without a doc_id come first; rows with equal doc_id stay
    separate documents beside each other.
    """
    def chunked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], "<u4").tobytes()
        held: list[tuple[int | None, bytes]] = []
        size = start = number = 0

        def closed() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(d for _, d in held), "<u4")
            return pd.DataFrame({"shard": [shard], "chunk": [number], "shard_start": [start], "n_ids": [len(ids)],
                                 "doc_ids": [[i for i, _ in held]], "doc_tokens": [[len(d) // 4 for _, d in held]],
                                 "payload": [pack_ids(ids, planes=planes)]})

        for batch in batches:
            shard = int(batch["shard"].iloc[0]) if len(batch) else 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                held.append((None if pd.isna(doc_id) else int(doc_id), encode(text or "") + end))
                size += len(held[-1][1]) // 4
                if size >= chunk_ids:
                    yield closed()
                    start, number, held, size = start + size, number + 1, [], 0
        if held:
            yield closed()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", "text", F.spark_partition_id().alias("shard"))
     .mapInPandas(chunked, CHUNK_COLUMNS).write.option("compression", "uncompressed").parquet(path))


def read_token_files(chunks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids binary) of every document of a written table.

    start counts the ids of all documents before it. Only the chunk table's
    small columns are summed for it: one row per shard.
    """
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = F.coalesce(F.sum("total").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = chunks.join(shards.select("shard", before.alias("shard_base")), "shard").select(
        "doc_ids", "doc_tokens", "payload", (F.col("shard_base") + F.col("shard_start")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                data, sizes = unpack_ids(row.payload).tobytes(), np.asarray(row.doc_tokens, np.int64)
                ends = np.cumsum(sizes)
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": row.start + ends - sizes, "n_tokens": sizes,
                                    "ids": [data[4 * (e - n):4 * e] for e, n in zip(ends, sizes, strict=True)]})

    return placed.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")
