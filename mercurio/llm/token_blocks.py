"""Storage of token ids in patched frame-of-reference blocks.

Ids are cut into blocks of ``BLOCK`` values. A block keeps its smallest value and the rest
relative to it, packed with as many bits as its ``PERCENTILE`` largest relative value needs;
values that need more leave their upper bits in an exception list. The starts of all blocks are
stored, so any range of ids can be read without unpacking what lies before it.

A token file is a Parquet table of segments. Each row holds a segment's place (``part``,
``first``: ids of the part before it), its number of ids, and ``payload``: the packed ids and
the documents' ids and lengths. Spark writes and reads the rows, so any store that Spark reaches
will do, and a lost task leaves nothing behind.

Null texts are empty documents: they hold the end id alone. Documents follow each other in
ascending order of their id (null ids first); rows that repeat an id are each stored, ordered by
a hash of their text. An empty table gives no rows.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercurio.llm.word_tokens import default_tokenizer_path, worker_tokens

BLOCK = 256
WORDS = BLOCK // 64
PERCENTILE = 0.9
SEGMENT_IDS = 1_000_000
END_ID = 1
_HEADER = struct.Struct("<4sIII")
_MAGIC = b"PFB1"
_SEGMENTS = "part long, segment long, first long, n_ids long, payload binary"


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def _pack(low: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values of ``width`` bits as rows of 64-bit words."""
    groups = low.astype(np.uint64).reshape(len(low), WORDS, 64)
    out = np.zeros((len(low), WORDS, width), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[:, :, word] |= groups[:, :, i] << np.uint64(shift)
        if shift + width > 64:
            out[:, :, word + 1] |= groups[:, :, i] >> np.uint64(64 - shift)
    return out.reshape(len(low), WORDS * width)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    groups = words.reshape(len(words), WORDS, width)
    out = np.empty((len(words), WORDS, 64), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[:, :, i] = groups[:, :, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, :, i] |= groups[:, :, word + 1] << np.uint64(64 - shift)
    return (out & np.uint64((1 << width) - 1)).reshape(len(words), BLOCK)


def pack_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as one self-contained run of blocks."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    full = np.pad(ids.astype(np.uint32), (0, blocks * BLOCK - n), mode="edge" if n else "constant").reshape(blocks, BLOCK)
    least = full.min(axis=1) if blocks else np.zeros(0, np.uint32)
    above = full - least[:, None]
    rank = int(PERCENTILE * (BLOCK - 1))
    width = _bit_length(np.partition(above, rank, axis=1)[:, rank]) if blocks else np.zeros(0, np.uint8)
    over = above >> width[:, None].astype(np.uint32)
    over[width >= 32] = 0
    block, position = np.nonzero(over)
    low = above & ((np.uint64(1) << width[:, None].astype(np.uint64)) - np.uint64(1)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * WORDS)])
    data = np.zeros(starts[-1], np.uint64)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        data[starts[rows][:, None] + np.arange(int(w) * WORDS)] = _pack(low[rows], int(w))
    return b"".join([_HEADER.pack(_MAGIC, n, blocks, len(block)), least.astype("<u4").tobytes(),
                     starts.astype("<u4").tobytes(), np.concatenate([[0], np.cumsum(np.bincount(block, minlength=blocks))])
                     .astype("<u4").tobytes(), position.astype(np.uint8).tobytes(),
                     over[block, position].astype("<u4").tobytes(), data.astype("<u8").tobytes()])


def unpack_ids(packed: bytes, start: int = 0, count: int | None = None) -> np.ndarray:
    """The ids from ``start``, ``count`` of them; only their blocks are unpacked."""
    magic, n, blocks, outliers = _HEADER.unpack_from(packed)
    if magic != _MAGIC:
        raise ValueError("not a run of packed token blocks")
    count = n - start if count is None else count
    if count <= 0 or n == 0:
        return np.zeros(0, np.uint32)
    at = _HEADER.size
    least = np.frombuffer(packed, "<u4", blocks, at)
    starts = np.frombuffer(packed, "<u4", blocks + 1, at := at + 4 * blocks).astype(np.int64)
    listed = np.frombuffer(packed, "<u4", blocks + 1, at := at + 4 * (blocks + 1)).astype(np.int64)
    position = np.frombuffer(packed, np.uint8, outliers, at := at + 4 * (blocks + 1))
    over = np.frombuffer(packed, "<u4", outliers, at := at + outliers)
    data = np.frombuffer(packed, "<u8", starts[-1], at + 4 * outliers)
    first, last = start // BLOCK, -(-(start + count) // BLOCK)
    width = np.diff(starts[first:last + 1]) // WORDS
    out = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        out[rows] = _unpack(data[starts[first + rows][:, None] + np.arange(w * WORDS)], int(w)).astype(np.uint32)
    span = slice(listed[first], listed[last])
    block = np.repeat(np.arange(last - first), np.diff(listed[first:last + 1]))
    out[block, position[span]] |= over[span] << width[block].astype(np.uint32)
    out += least[first:last, None]
    return out.reshape(-1)[start - first * BLOCK:][:count]


def _segment(documents: list[tuple[int | None, bytes]]) -> bytes:
    names = np.array([d or 0 for d, _ in documents], "<i8")
    nulls = np.array([d is None for d, _ in documents], np.uint8)
    lengths = np.array([len(ids) // 4 for _, ids in documents], "<u4")
    return b"".join([struct.pack("<I", len(documents)), names.tobytes(), nulls.tobytes(), lengths.tobytes(),
                     pack_ids(np.frombuffer(b"".join(ids for _, ids in documents), "<u4"))])


def _write_segments(tokenizer_path: str, end_id: int):
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_tokens(tokenizer_path)
        part = TaskContext.get().partitionId()
        number = first = waiting = 0
        documents: list[tuple[int | None, bytes]] = []

        def flush() -> pa.RecordBatch:
            return pa.record_batch([pa.array([v]) for v in (part, number, first, waiting, _segment(documents))],
                                   ["part", "segment", "first", "n_ids", "payload"])
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                documents.append((name.as_py(), words.encode(text.as_py()) + end))
                waiting += len(documents[-1][1]) // 4
                if waiting >= SEGMENT_IDS:
                    yield flush()
                    number, first, waiting, documents = number + 1, first + waiting, 0, []
        if documents:
            yield flush()
    return run


def write_token_file(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID,
                     id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id``, and write a token file in ascending order of ids."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(_write_segments(tokenizer_path or default_tokenizer_path(), end_id), _SEGMENTS).write.parquet(folder)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            part, first, payload = (batch.column(c)[row].as_py() for c in ("part", "first", "payload"))
            n = struct.unpack_from("<I", payload)[0]
            names = np.frombuffer(payload, "<i8", n, 4)
            nulls = np.frombuffer(payload, np.uint8, n, 4 + 8 * n).astype(bool)
            ends = np.cumsum(np.frombuffer(payload, "<u4", n, 4 + 9 * n).astype(np.int64))
            ids = unpack_ids(payload[4 + 13 * n:]).astype("<u4")
            offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
            binary = pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(ids)])
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.record_batch([pa.array(np.full(n, part)), pa.array(names, mask=nulls), pa.array(first + starts),
                                   pa.array(ends - starts), binary], ["part", "doc_id", "within", "n_tokens", "ids"])


def read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per document; ``ids`` as little-endian 32-bit integers,
    ``start`` the number of ids of all documents before it."""
    segments = spark.read.schema(_SEGMENTS).parquet(folder)
    # One row per writing task: few enough for one ordered window.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    documents = segments.select("part", "first", "payload").mapInArrow(
        _read_segments, "part long, doc_id long, within long, n_tokens long, ids binary")
    return documents.join(before, "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")
