"""Counts of the terms of many texts at once, with each term as a 63-bit hash, and samples of labelled texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHARS_AT_ONCE = 4_000_000


class TermCounts(NamedTuple):
    """Terms of a list of texts: those of text i lie from ``bounds[i]`` to ``bounds[i + 1]``, in order of their hash."""

    bounds: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``CHARS_AT_ONCE`` characters or one longer text."""
    part: list[str | None] = []
    held = 0
    for value in texts:
        part.append(value.as_py())
        held += len(part[-1] or "")
        if held >= CHARS_AT_ONCE:
            yield part
            part, held = [], 0
    if part:
        yield part


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first[i]`` on, ``size[i]`` of them, end to end."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


def count_terms(texts: list[str | None], split: Callable[[str], list[str]], derive: Callable[[str], list[str]]) -> TermCounts:
    """Terms of each text: ``split`` gives its words, ``derive`` the terms of a distinct word."""
    listed = [split(text) if text else [] for text in texts]
    words = pa.array([word for part in listed for word in part], pa.string()).dictionary_encode()
    derived = [derive(word) for word in words.dictionary.to_pylist()]
    hashes = np.array([xxhash.xxh64_intdigest(term) >> 1 for part in derived for term in part], np.int64)
    size = np.array([len(part) for part in derived], int)
    known, place = np.unique(hashes, return_inverse=True)
    word = words.indices.to_numpy()
    row = np.repeat(np.repeat(np.arange(len(texts)), [len(part) for part in listed]), size[word])
    held = place[ranges((np.cumsum(size) - size)[word], size[word])]
    keys, counts = np.unique(row * max(1, len(known)) + held, return_counts=True)
    row, held = np.divmod(keys, max(1, len(known)))
    return TermCounts(np.searchsorted(row, np.arange(len(texts) + 1)), known[held], counts)


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``(digest, doc_id, label, n, text)`` of at most ``size`` distinct texts with a label.

    ``label`` is the mean over the ``n`` labelled rows of that text. The sample is the same however rows
    are stored. Only ids and digests are joined and grouped; texts are read where they lie.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    known = labels.where(F.col(label).isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col(label) > 0).cast("double").alias("label"))
    chosen = rows.select("doc_id", "digest").join(known, "doc_id").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"), F.count(F.lit(1)).alias("n")).orderBy("digest").limit(size)
    return rows.join(F.broadcast(chosen), ["digest", "doc_id"]).select("digest", "doc_id", "label", "n", "text").dropDuplicates(["digest"])
