"""Near duplicates by SimHash fingerprints and anchor points of a covering code.

A fingerprint has 64 bits, one vote per shingle of ``shingle_words`` words and bit. Two
fingerprints that differ in at most ``MAX_BITS`` (4) bits differ in at most one bit of one of
three blocks of 21, 21 and 22 bits. In each block the anchors are the words of a covering code:
the perfect (15, 11) Hamming code on the first 15 bits, of covering radius 1, and every
combination of the other bits. A fingerprint is at home at its nearest anchor and visits every
anchor within the covering radius plus one differing bit. If two fingerprints differ in one bit
of a block, one therefore visits the home of the other: no link is missed. A fingerprint makes
about 42 visits, whatever the data.

Equal fingerprints are put together first. The visits are shuffled by anchor, visitors of one
anchor are dealt to ``VISITOR_SHARES`` tasks, and each task streams over its sorted rows and
compares visitors with homes by counting differing bits. A dense cluster leaves a task as one
link per fingerprint.

Null texts and texts without words have fingerprint zero and are linked like others. Repeated
rows of an id are each returned. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.llm.links import group_starts, pair_slices, spanning_links
from mercurio.operators.components import connected_components
from mercurio.operators.current import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
VISITOR_SHARES = 4
BLOCKS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if more than half of the shingles' hashes have it."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    shingles = map(joined.__getitem__, map(slice, starts[: len(words) - span].tolist(), ends[span:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(words) - span)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "mark"])
    return run


def _nearest_anchor(block: np.ndarray) -> np.ndarray:
    """The anchor next to each block: the Hamming syndrome names the bit to flip, if any."""
    syndrome = np.zeros(len(block), np.int64)
    for bit in range(CODE_BITS):
        syndrome ^= ((block >> bit) & 1) * (bit + 1)
    return np.where(syndrome > 0, block ^ (1 << np.maximum(syndrome - 1, 0)), block)


def _anchor_rows(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, fingerprint, visiting): each fingerprint's homes, for all shares, and visits."""
    bits = marks.view(np.uint64)
    share = (marks * np.int64(-7046029254386353131) >> 33) & (VISITOR_SHARES - 1)
    places, who, visiting = [], [], []
    for number, (start, width) in enumerate(BLOCKS):
        block = ((bits >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype(np.int64)
        own = (_nearest_anchor(block) * len(BLOCKS) + number) * VISITOR_SHARES
        for k in range(VISITOR_SHARES):
            places.append(own + k)
            who.append(marks)
            visiting.append(np.zeros(len(marks), bool))
        near = np.stack([_nearest_anchor(block)] + [_nearest_anchor(block ^ (1 << b)) for b in range(width)], axis=1)
        near.sort(axis=1)
        first = np.concatenate([np.ones((len(marks), 1), bool), near[:, 1:] != near[:, :-1]], axis=1)
        row, col = np.nonzero(first)
        places.append((near[row, col] * len(BLOCKS) + number) * VISITOR_SHARES + share[row])
        who.append(marks[row])
        visiting.append(np.ones(len(row), bool))
    return np.concatenate(places), np.concatenate(who), np.concatenate(visiting)


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place, mark, visiting = _anchor_rows(batch.column(0).to_numpy(zero_copy_only=False))
        yield pa.record_batch([pa.array(place), pa.array(mark), pa.array(visiting)], ["place", "mark", "visiting"])


def _compare(max_bits: int):
    """Links between visitors and homes of each place; rows come sorted, homes first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, homes = None, np.zeros(0, np.int64)
        a, b, waiting = [], [], 0
        for batch in batches:
            if not len(batch):
                continue
            place, mark, visiting = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if place[0] == last:  # the homes of the place that the batch before ended with
                place = np.concatenate([np.full(len(homes), last), place])
                mark = np.concatenate([homes, mark])
                visiting = np.concatenate([np.zeros(len(homes), bool), visiting])
            starts = group_starts(place)
            home_count = np.add.reduceat(~visiting, starts, dtype=np.int64)
            last, homes = place[-1], mark[starts[-1]:starts[-1] + home_count[-1]]
            sizes = np.diff(np.concatenate([starts, [len(place)]]))
            count = np.where(visiting, np.repeat(home_count, sizes), 0)
            for x, y in pair_slices(np.repeat(starts, sizes), count, PAIRS_AT_ONCE):
                apart = np.bitwise_count((mark[x] ^ mark[y]).view(np.uint64))
                near = (apart <= max_bits) & (apart > 0)
                if near.any():
                    a.append(mark[x[near]])
                    b.append(mark[y[near]])
                    waiting += len(a[-1])
                if waiting > PAIRS_AT_ONCE:
                    src, dst = spanning_links(np.concatenate(a), np.concatenate(b))
                    a, b, waiting = [src], [dst], 0
        if a:
            src, dst = spanning_links(np.concatenate(a), np.concatenate(b))
            yield pa.record_batch([pa.array(src), pa.array(dst)], ["src", "dst"])
    return run


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: 16 hexadecimal digits, and the smallest id that
    links of at most ``max_bits`` differing bits reach from the document, itself included."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover up to {MAX_BITS} differing bits, not {max_bits}")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    marks = materialize(rows.mapInArrow(_fingerprints(shingle_words), f"doc_id {id_type}, mark long"))
    distinct = materialize(marks.groupBy("mark").agg(F.min("doc_id").alias("label")))
    visits = distinct.select("mark").mapInArrow(_replicate, "place long, mark long, visiting boolean")
    links = visits.repartition("place").sortWithinPartitions("place", "visiting").mapInArrow(
        _compare(max_bits), "src long, dst long")
    labels = connected_components(links, distinct.withColumnRenamed("mark", "node"))
    return marks.join(labels, marks["mark"] == labels["node"]).select(
        "doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), F.col("label").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its component, with all their columns."""
    kept = simhash_components(docs, id_col, text_col, shingle_words, max_bits)
    dropped = kept.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["dropped"], "left_anti")
