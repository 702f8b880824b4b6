"""Text quality by the nearest labelled texts in a latent-semantic space.

The terms of a text are its tokens and their forms (``Word,`` has the form ``Aa,``, ``FREE!!!`` the
form ``A!``), and marks for tokens that repeat the one before them. Terms fall into ``BUCKETS`` by
hash; how many texts hold each bucket is counted over all documents. The TF-IDF vectors of up to
``EXAMPLES`` distinct labelled texts span the latent space: its axes are their leading singular
directions. The examples' vectors there are sent to every task, where each document is compared with
all of them by exact cosines, a block of documents at a time. The ``NEIGHBOURS`` nearest vote with
their similarity; the score is the share of good ones.

Null, empty and blank texts have no terms and are scored by the share of good examples, like texts
that resemble none. Null labels are left out, and equal texts are one example with their mean label.
Repeated rows are each scored. An empty table gives no rows; without labels every score is 0.5.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.llm.hashed_terms import TermCounts, count_terms, parts, sample_labelled

BUCKETS = 8_192
EXAMPLES = 4_096
DIMENSIONS = 48
POWER_STEPS = 4
NEIGHBOURS = 15
BLOCK = 512            # documents
GOOD_FROM = 0.5
SEED = 5
REPEATED = "\x00"      # begins marks and forms; no token holds it
REPEATED_SHARES = (1 / 32, 1 / 8, 1 / 2)

_FORMS = ((re.compile(r"[^\W\d_]+"), lambda m: ("A" if m[0].isupper() and len(m[0]) > 1 else "Aa" if m[0][0].isupper() else "a")),
          (re.compile(r"\d+"), lambda m: "0"), (re.compile(r"(\W)\1+"), lambda m: m[1]))


def _tokens(text: str) -> list[str]:
    """Tokens between white space, then a mark for each that equals the one before it.

    The mark tells how large a share of the text such tokens are, so common chance repeats differ from filler.
    """
    tokens = text.replace(REPEATED, " ").split()
    again = sum(map(operator.eq, tokens, tokens[1:]))
    return tokens + [f"{REPEATED}{share}" for share in REPEATED_SHARES if again >= share * len(tokens)] * again


def _derive(token: str) -> list[str]:
    if token[0] == REPEATED:
        return [token]
    form = token
    for pattern, short in _FORMS:
        form = pattern.sub(short, form)
    return [token.lower(), REPEATED + form]


def bucket_counts(texts: list[str | None]) -> TermCounts:
    """Terms of each text; the terms' hashes are reduced to buckets when they are weighted."""
    return count_terms(texts, _tokens, _derive)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, texts that hold it) of a task."""
    texts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in parts(batch.column(0)):
            bounds, terms, _ = bucket_counts(part)
            row = np.repeat(np.arange(len(part)), np.diff(bounds))
            texts += np.bincount(np.unique(row * BUCKETS + terms % BUCKETS) % BUCKETS, minlength=BUCKETS)
    held = np.flatnonzero(texts)
    yield pa.record_batch([pa.array(held), pa.array(texts[held])], ["bucket", "texts"])


class QualityModel(NamedTuple):
    """IDF of the buckets, the latent axes, and the examples' unit vectors with their labels."""

    weight: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def latent(self, texts: list[str | None]) -> np.ndarray:
        """Unit vectors in the latent space; zero for texts without terms."""
        bounds, terms, counts = bucket_counts(texts)
        bucket = terms % BUCKETS
        weights = ((1 + np.log(counts)) * self.weight[bucket]).astype(np.float32)
        found = np.zeros((len(texts), self.axes.shape[1]), np.float32)
        for i in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[i], bounds[i + 1])
            found[i] = weights[own] @ self.axes[bucket[own]]
        return _unit(found)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Similarity-weighted share of good examples among the nearest."""
        alone = float(self.labels.mean()) if len(self.labels) else 0.5
        scores = np.full(len(texts), alone)
        if not len(self.labels):
            return scores
        for at in range(0, len(texts), BLOCK):
            cosines = self.latent(texts[at:at + BLOCK]) @ self.examples.T
            k = min(NEIGHBOURS, len(self.labels))
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(float)
            total = votes.sum(axis=1)
            told = np.flatnonzero(total > 0)
            scores[at + told] = (votes * self.labels[nearest]).sum(axis=1)[told] / total[told]
        return np.clip(scores, 0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def leading_axes(rows: np.ndarray, count: int) -> np.ndarray:
    """The leading right singular vectors of ``rows`` as columns, by subspace iteration."""
    axes = np.random.default_rng(SEED).standard_normal((rows.shape[1], min(count, *rows.shape))).astype(np.float32)
    for _ in range(POWER_STEPS + 1):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    return axes


def learn_quality(docs: DataFrame, labels: DataFrame, examples: int | None = None) -> QualityModel:
    """Fit on ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``), which also give the IDF.

    At most ``examples`` distinct labelled texts are compared with (``EXAMPLES`` if None).
    """
    held = docs.select("text").mapInArrow(_count_texts, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    found = held.toArrow()
    texts = np.zeros(BUCKETS)
    texts[found["bucket"].to_numpy()] = found["texts"].to_numpy()
    weight = np.log((docs.count() + 2) / (texts + 1))

    sample = sample_labelled(docs, labels, "quality", EXAMPLES if examples is None else examples)
    rows = sample.select("digest", "label", "text").mapInArrow(
        _list_buckets(weight), "digest string, label double, bucket array<int>, weight array<float>").toArrow().sort_by("digest")
    vectors = np.zeros((len(rows), BUCKETS), np.float32)
    for i, (bucket, own) in enumerate(zip(rows["bucket"], rows["weight"])):
        np.add.at(vectors[i], bucket.values.to_numpy(), own.values.to_numpy())
    vectors = _unit(vectors)
    axes = leading_axes(vectors, DIMENSIONS) if len(rows) else np.zeros((BUCKETS, 1), np.float32)
    return QualityModel(weight, axes, _unit(vectors @ axes), rows["label"].to_numpy())


def _list_buckets(weight: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in parts(batch.column(2)):
                bounds, terms, counts = bucket_counts(part)
                bucket = (terms % BUCKETS).astype(np.int32)
                weights = ((1 + np.log(counts)) * weight[bucket]).astype(np.float32)
                offsets = pa.array(bounds, pa.int32())
                yield pa.record_batch([*(column[at:at + len(part)] for column in batch.columns[:2]),
                                       pa.ListArray.from_arrays(offsets, pa.array(bucket)),
                                       pa.ListArray.from_arrays(offsets, pa.array(weights))], ["digest", "label", "bucket", "weight"])
                at += len(part)
    return run


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` per row; predicted is 1 from a score of ``GOOD_FROM``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *(shared.value.scores(part) for part in parts(batch.column(1)))])
            yield pa.record_batch([batch.column(0), pa.array(scores), pa.array((scores >= GOOD_FROM).astype(np.int32))],
                                  ["doc_id", "score", "predicted"])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
