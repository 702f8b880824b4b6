"""Packing of tokenized documents into sequences of a fixed length.

A document is cut into full windows, which are sequences of their own, and a remainder. Each task
works through its documents in batches. For the remainders of a batch it lists combinations of up
to three lengths that fill a window (or nearly), and solves how often to repeat each by
non-negative least squares against the histogram of lengths. The counts are rounded and applied
while pieces of those lengths last. What is left over is packed greedily: it is cut to fill the
gaps of the combinations and then whole sequences. A last, partly filled sequence is carried into
the next batch; at the end of the task its pieces are cut into sequences whose lengths are powers
of two, which need no padding. So no sequence is padded, and few documents are cut.

Null and empty texts hold the end id alone. Rows that repeat an id are packed like others. An
empty table gives no rows. Sequence ids are unique over the table, not consecutive.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.llm.word_tokens import default_tokenizer_path, worker_tokens

SEQUENCE_IDS = 4096
END_ID = 2
BATCH_IDS = 4_000_000
NEARLY_FULL = 32     # a combination may leave so many places for cut pieces
PARTNERS = 3         # lengths tried for each open place, the longest that fit
SHORT_LENGTHS = 8    # lengths tried as the third of a combination
SOLVER_ROUNDS = 40
TASK_SEQUENCES = 1 << 33

Piece = tuple[int, int, int]  # document's place in the batch, start, length


def combinations_of_lengths(lengths: np.ndarray, size: int = SEQUENCE_IDS) -> np.ndarray:
    """Rows of three positions in the sorted ``lengths`` (-1: none) that fill ``size`` or nearly."""
    n = len(lengths)
    short = np.unique(np.linspace(0, n - 1, min(SHORT_LENGTHS, n)).astype(int))
    open_rows = [np.stack([np.arange(n), np.full(n, -1)], 1),
                 np.stack([np.repeat(np.arange(n), len(short)), np.tile(short, n)], 1)]
    rows = np.concatenate(open_rows)
    with_none = np.append(lengths, 0)
    room = size - with_none[rows].sum(axis=1)
    longest = np.searchsorted(lengths, room, "right") - 1
    found = [np.column_stack([rows, longest - k]) for k in range(PARTNERS)] + [np.column_stack([rows, np.full(len(rows), -1)])]
    found = np.concatenate(found)
    found = found[found.min(axis=1) >= -1]
    total = with_none[found].sum(axis=1)
    found = found[(total <= size) & (total >= size - NEARLY_FULL)]
    return np.unique(np.sort(found, axis=1), axis=0)


def solve_repeats(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths match the histogram best in weighted least squares.

    Each round moves every count along its residual, scaled by how many entries share it.
    """
    used = combos >= 0
    flat = np.where(used, combos, len(histogram))
    entries = used.sum(axis=1)
    share = np.maximum(np.bincount(flat.ravel(), minlength=len(histogram) + 1), 1).astype(float)
    target = np.append(histogram, 0).astype(float)
    x = np.zeros(len(combos))
    for _ in range(SOLVER_ROUNDS):
        left = (target - np.bincount(flat.ravel(), np.repeat(x, 3), len(target))) / share
        left[-1] = 0
        x = np.maximum(0, x + left[flat].sum(axis=1) / entries)
    return x


def _fill(pieces: list[Piece], size: int) -> tuple[list[Piece], int]:
    """Take pieces off the end of the list, cutting the last, until they hold ``size`` ids."""
    taken, held = [], 0
    while held < size and pieces:
        owner, start, length = pieces.pop()
        use = min(length, size - held)
        taken.append((owner, start, use))
        held += use
        if use < length:
            pieces.append((owner, start + use, length - use))
    return taken, held


def pack_pieces(pieces: list[Piece], size: int = SEQUENCE_IDS) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences, and the pieces left over, which hold less than ``size`` ids."""
    by_length = defaultdict(list)
    for piece in pieces:
        by_length[piece[2]].append(piece)
    lengths = np.array(sorted(by_length))
    sequences: list[list[Piece]] = []
    if len(lengths):
        combos = combinations_of_lengths(lengths, size)
        if len(combos):
            repeats = solve_repeats(combos, np.array([len(by_length[n]) for n in lengths.tolist()]))
            for row in np.argsort(-repeats, kind="stable").tolist():
                wanted = [int(lengths[i]) for i in combos[row] if i >= 0]
                for _ in range(max(1, round(float(repeats[row])))):
                    if any(len(by_length[n]) < wanted.count(n) for n in wanted):
                        break
                    sequences.append([by_length[n].pop() for n in wanted])
    rest = [piece for n in sorted(by_length) for piece in by_length[n]]
    gaps = [size - sum(p[2] for p in s) for s in sequences]
    order = sorted(range(len(sequences)), key=gaps.__getitem__)
    held, missing = sum(p[2] for p in rest), sum(gaps)
    while order and missing > held:  # too little left for the gaps: open the emptiest sequence
        worst = order.pop()
        rest.extend(sequences[worst])
        missing -= gaps[worst]
        held += size - gaps[worst]
    full = [sequences[i] + (_fill(rest, gaps[i])[0] if gaps[i] else []) for i in order]
    for _ in range((held - missing) // size):
        full.append(_fill(rest, size)[0])
    return full, rest


def power_of_two_sequences(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces cut into sequences whose lengths are distinct powers of two."""
    pieces, out = list(pieces), []
    total = sum(p[2] for p in pieces)
    while total:
        part = 1 << (total.bit_length() - 1)
        out.append(_fill(pieces, part)[0])
        total -= part
    return out


_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


def _pack(tokenizer_path: str, end_id: int, size: int):
    end = struct.pack("<I", end_id)

    def rows(sequences: list[list[Piece]], documents: dict, first: int) -> pa.RecordBatch:
        out = []
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for owner, start, length in sequence:
                name, ids = documents[owner]
                out.append((name, start, length, len(ids) // 4, number, offset, ids[4 * start:4 * (start + length)]))
                offset += length
        columns = list(zip(*out)) or [()] * len(_COLUMNS)
        types = [pa.int64()] * 6 + [pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], _COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_tokens(tokenizer_path)
        number = TaskContext.get().partitionId() * TASK_SEQUENCES
        documents: dict[int, tuple[int | None, bytes]] = {}
        pieces: list[Piece] = []
        full: list[list[Piece]] = []
        waiting = seen = 0
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                documents[seen] = name.as_py(), ids
                count = len(ids) // 4
                full.extend([(seen, at, size)] for at in range(0, count - size + 1, size))
                if count % size:
                    pieces.append((seen, count - count % size, count % size))
                waiting += count
                seen += 1
                if waiting >= BATCH_IDS:
                    packed, pieces = pack_pieces(pieces, size)
                    full += packed
                    yield rows(full, documents, number)
                    number += len(full)
                    documents = {owner: documents[owner] for owner, _, _ in pieces}
                    full, waiting = [], 0
        packed, pieces = pack_pieces(pieces, size)
        yield rows(full + packed + power_of_two_sequences(pieces), documents, number)
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_ID,
                   sequence_ids: int = SEQUENCE_IDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` in its document, ``length``, ``doc_tokens`` (ids of
    the document, end id included), ``sequence_id``, ``offset`` there, and the piece's ``ids`` as
    little-endian unsigned 32-bit integers. ``sequence_ids`` must be a power of two."""
    if sequence_ids < 1 or sequence_ids & (sequence_ids - 1):
        raise ValueError("sequence_ids must be a power of two")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_pack(tokenizer_path or default_tokenizer_path(), end_id, sequence_ids),
                           "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
