"""Toxicity scores by the nearest labelled examples.

Terms are words, and the first letters of longer words, which catch inflected forms; each is kept as
a 63-bit hash. Texts are TF-IDF vectors of all their terms, with texts counted over all documents. A
term whose share differs between the toxic and the other texts of a bounded sample of labelled ones
weighs more, none is left out. Up to ``EXAMPLES`` distinct labelled texts are examples in an inverted
index.

The index holds examples in blocks, with the greatest weight of each term in each block. A search
bounds the cosines of every block from these, reads the most promising blocks first and then only
blocks whose bound reaches the neighbours found so far, so the neighbours are the exact nearest.
Examples with the same weightiest shared term lie together, which keeps the bounds of most blocks low.
Terms of no example change no neighbour and no score; in a text's length they count as never seen.

Neighbours vote with their cosine, and the vote is calibrated: distinct labelled texts that are not
examples are put in order of their vote, and a monotone step function gives the share of toxic
ones, each text counted as often as it occurs. A text without neighbours takes the share among
such texts, or among all if there is none.

Null and empty texts have no terms. Texts labelled more than once count each time; null labels
are left out. Rows that repeat are each scored. An empty table gives no rows; without labels
every score is 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.llm.hashed_terms import TermCounts, count_terms, parts, ranges, sample_labelled

STEM_LETTERS = 5
EXAMPLES = 2_048
CALIBRATION_TEXTS = 4_096
BLOCK = 64             # examples
READ_FIRST = 8         # blocks
COMMON_SHARE = 1 / 16  # of the examples
VECTORS_AT_ONCE = 256
SHARED_BY = 16         # examples that make a term a reason to lie together
SMOOTHING = 2.0        # texts added to both counts of a term
NEIGHBOURS = 15
TOXIC_FROM = 0.7

_WORDS = re.compile(r"[^\W\d_]+").findall


def terms(texts: list[str | None]) -> TermCounts:
    """Lower-case words with their counts, and the stems of longer words, marked by a star."""
    return count_terms(texts, lambda text: _WORDS(text.lower()),
                       lambda word: [word, word[:STEM_LETTERS] + "*"] if len(word) > STEM_LETTERS else [word])


def _count_texts(shared: Broadcast):
    """(term, texts that hold it) of a task, for the terms in ``shared``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value
        texts = np.zeros(len(names), np.int64)
        for batch in batches:
            for part in parts(batch.column(0)):
                found = terms(part).terms
                place, known = _places(names, found)
                texts += np.bincount(place[known], minlength=len(texts))
        held = np.flatnonzero(texts)
        yield pa.record_batch([pa.array(names[held]), pa.array(texts[held])], ["term", "texts"])
    return run


def _places(names: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each term lies in ``names`` (in order), and whether it is there at all."""
    if not len(names):
        return np.zeros(len(found), int), np.zeros(len(found), bool)
    places = np.searchsorted(names, found)
    return places, names[np.minimum(places, len(names) - 1)] == found


class Vocabulary:
    """Weights of the terms ``names`` (in order); turns term counts into unit vectors.

    ``texts`` of all ``total`` documents hold a term, and of ``labelled`` sampled texts ``held``, of which
    ``toxic`` among ``total_toxic`` are toxic.
    """

    def __init__(self, names: np.ndarray, texts: np.ndarray, total: int, held: np.ndarray, labelled: float,
                 toxic: np.ndarray, total_toxic: float):
        self.names = names
        rate = (total_toxic + 1) / (labelled + 2)
        told = np.log2((toxic + SMOOTHING * rate) / (held - toxic + SMOOTHING * (1 - rate)) * (1 - rate) / rate)
        self.weight = np.log((2 + total) / (1 + texts)) * (1 + np.abs(told))
        self.unseen = math.log(2 + total)

    def vector(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places, weights) of the known terms, of length one together with the unknown ones."""
        if not len(self.names) or not len(found):
            return np.zeros(0, int), np.zeros(0)
        places, known = _places(self.names, found)
        often = 1 + np.log(counts)
        weights = often[known] * self.weight[places[known]]
        return places[known], weights / math.sqrt((weights ** 2).sum() + (often[~known] ** 2).sum() * self.unseen ** 2 or 1)


class ExampleIndex:
    """Inverted index of unit vectors, with the greatest weight of each term in each block of examples."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], size: int):
        self.count = len(vectors)
        self.blocks = -(-self.count // BLOCK)
        held = np.bincount(np.concatenate([np.zeros(0, int), *(p for p, _ in vectors)]), minlength=size)
        reasons = [places[np.argmax(np.where(held[places] >= SHARED_BY, weights, 0))] if len(places) else -1 for places, weights in vectors]
        self.original = np.argsort(reasons, kind="stable") if vectors else np.zeros(0, int)
        places = np.concatenate([np.zeros(0, int), *(vectors[i][0] for i in self.original)])
        weights = np.concatenate([np.zeros(0), *(vectors[i][1] for i in self.original)]).astype(np.float32)
        rows = np.repeat(np.arange(self.count), [len(vectors[i][0]) for i in self.original])
        # Terms of many examples have a row with the weight in each; their part of a cosine is one product.
        common = held > COMMON_SHARE * self.count
        self.full_row = np.where(common, np.cumsum(common) - 1, -1)
        self.full = np.zeros((int(common.sum()), self.count), np.float32)
        often = common[places]
        self.full[self.full_row[places[often]], rows[often]] = weights[often]
        places, rows, weights = places[~often], rows[~often], weights[~often]
        order = np.argsort(places, kind="stable")
        places, self.rows, self.weights = places[order], rows[order].astype(np.int32), weights[order]
        block = self.rows // BLOCK
        new = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]) | (block[1:] != block[:-1])])[:len(places)])
        self.lists = np.append(new, len(places))  # where the examples of one term in one block begin
        self.list_block = block[new]
        self.list_max = np.maximum.reduceat(self.weights, new) if len(new) else self.weights
        self.term_lists = np.searchsorted(places[new], np.arange(size + 1))

    def common_part(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What common terms add to the cosine of each vector with each example."""
        held = np.zeros((len(vectors), len(self.full)), np.float32)
        for own, (places, weights) in zip(held, vectors):
            full = self.full_row[places]
            own[full[full >= 0]] = weights[full >= 0]
        return held @ self.full

    def search(self, places: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS,
               common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
        """(rows, cosines, blocks read) for the k nearest examples with a cosine above 0; ties by row.

        ``common`` is the vector's row of :meth:`common_part`, if it is known already.
        """
        if not self.count or not len(places):
            return np.zeros(0, int), np.zeros(0), 0
        found = (self.common_part([(places, weights)])[0] if common is None else common).astype(float)
        first = self.term_lists[places]
        sizes = self.term_lists[places + 1] - first
        lists = ranges(first, sizes)
        weight, block = np.repeat(weights, sizes), self.list_block[lists]
        rare = np.bincount(block, weight * self.list_max[lists], self.blocks)
        bound = rare + np.maximum.reduceat(found, np.arange(0, self.count, BLOCK))
        chosen = np.zeros(self.blocks, bool)
        chosen[np.argsort(-bound, kind="stable")[:READ_FIRST]] = True
        read = chosen
        for _ in range(2):
            taken = np.flatnonzero(chosen[block])
            start = self.lists[lists[taken]]
            size = self.lists[lists[taken] + 1] - start
            at = ranges(start, size)
            found += np.bincount(self.rows[at], np.repeat(weight[taken], size) * self.weights[at], self.count)
            # What is known of the other blocks only makes their cosines too low, so this is never too high.
            least = np.partition(found, -k)[-k] - 1e-6 if self.count > k else 0
            chosen = ~read & (rare > 0) & (bound >= least)
            read = read | chosen
        rows = np.flatnonzero((found > 0) & (found >= least))
        original = self.original[rows]
        rows = rows[np.lexsort((original, -np.round(found[rows], 6)))[:k]]
        return self.original[rows], found[rows], int(read.sum())

    def nearest(self, places: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """(rows, cosines) of the k nearest examples with a cosine above 0; ties by row."""
        return self.search(places, weights, k)[:2]


def monotone_steps(votes: np.ndarray, labels: np.ndarray, texts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(vote, share of toxic texts) of the best rising step function: neighbours that fall are pooled.

    ``labels`` are toxic shares of ``texts`` equal texts each, one if not given.
    """
    order = np.argsort(votes, kind="stable")
    texts = np.ones(len(votes)) if texts is None else texts
    pools: list[list[float]] = []  # toxic texts, texts, greatest vote
    for vote, label, n in zip(votes[order].tolist(), labels[order].tolist(), texts[order].tolist()):
        pools.append([label * n, n, vote])
        while len(pools) > 1 and (pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1] or pools[-2][2] == pools[-1][2]):
            label_sum, pooled, greatest = pools.pop()
            pools[-1] = [pools[-1][0] + label_sum, pools[-1][1] + pooled, greatest]
    return np.array([p[2] for p in pools]), np.array([p[0] / p[1] for p in pools])


class ToxicityModel:
    """Vocabulary, index, labels of the examples, and calibration of their votes.

    ``examples`` and ``calibration`` hold (id, terms, counts, toxic share, equal texts) of distinct texts.
    """

    def __init__(self, vocabulary: Vocabulary, examples: list[tuple], calibration: list[tuple], toxic_share: float):
        self.vocabulary = vocabulary
        self.names = [name for name, *_ in examples]
        self.labels = np.array([toxic for *_, toxic, _ in examples], float)
        self.index = ExampleIndex([vocabulary.vector(found, counts) for _, found, counts, _, _ in examples], len(vocabulary.names))
        found_votes = self._votes([(found, counts) for _, found, counts, _, _ in calibration])
        votes = [(vote, toxic, n) for (vote, _, _), (*_, toxic, n) in zip(found_votes, calibration)]
        self.votes, self.shares = monotone_steps(*np.array([v for v in votes if v[0] is not None], float).reshape(-1, 3).T)
        alone = [(toxic * n, n) for vote, toxic, n in votes if vote is None]
        self.without_terms = sum(t for t, _ in alone) / sum(n for _, n in alone) if alone else toxic_share

    def _votes(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float | None, np.ndarray, np.ndarray]]:
        """Per (terms, counts): cosine-weighted share of toxic neighbours (None without any), and the neighbours."""
        for at in range(0, len(texts), VECTORS_AT_ONCE):
            vectors = [self.vocabulary.vector(*text) for text in texts[at:at + VECTORS_AT_ONCE]]
            for vector, common in zip(vectors, self.index.common_part(vectors)):
                rows, cosines, _ = self.index.search(*vector, common=common)
                yield (float(cosines @ self.labels[rows] / cosines.sum()) if len(rows) else None), rows, cosines

    def scores(self, texts: list[str | None]) -> Iterator[tuple[float, list[dict]]]:
        """Calibrated score from 0 to 1 of each text, and its neighbours as evidence."""
        bounds, found, counts = terms(texts)
        for vote, rows, cosines in self._votes([(found[a:b], counts[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]):
            if vote is None:
                yield self.without_terms, []
                continue
            # Between two steps the score rises evenly, so that better votes keep better scores.
            score = float(np.interp(vote, self.votes, self.shares)) if len(self.votes) else vote
            yield score, [{"doc_id": self.names[r], "cosine": float(c), "toxic": int(self.labels[r] >= 0.5)}
                          for r, c in zip(rows.tolist(), cosines.tolist())]

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Score and evidence of one text."""
        return next(self.scores([text]))


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms and counts in place of each text, so that long texts stay small."""
    for batch in batches:
        at = 0
        for part in parts(batch.column(4)):
            bounds, found, counts = terms(part)
            offsets = pa.array(bounds, pa.int32())
            yield pa.record_batch([*(column[at:at + len(part)] for column in batch.columns[:4]), pa.ListArray.from_arrays(offsets, pa.array(found)),
                                   pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))], ["digest", "doc_id", "label", "n", "terms", "counts"])
            at += len(part)


def learn_toxicity(docs: DataFrame, labels: DataFrame | None = None, examples: int | None = None,
                   calibration: int | None = None) -> ToxicityModel:
    """Fit on ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``), which may hold them itself.

    At most ``examples`` distinct labelled texts (``EXAMPLES`` if None) are searched and as many as
    ``calibration`` (``CALIBRATION_TEXTS``) set the scores. Terms are counted over all of ``docs``.
    """
    share = EXAMPLES if examples is None else examples
    sampled = share + (CALIBRATION_TEXTS if calibration is None else calibration)
    labels = docs if labels is None else labels
    listed = sample_labelled(docs, labels, "toxic", sampled).select("digest", "doc_id", "label", "n", "text").mapInArrow(
        _list_terms, "digest string, doc_id long, label double, n long, terms array<long>, counts array<long>").toArrow().sort_by("digest")
    sample = [(name, found.values.to_numpy(), counts.values.to_numpy(), label, n) for name, found, counts, label, n in zip(
        listed["doc_id"].to_pylist(), listed["terms"], listed["counts"], listed["label"].to_pylist(), listed["n"].to_pylist())]
    if not sample:
        return ToxicityModel(Vocabulary(*[np.zeros(0, np.int64), np.zeros(0), 0] * 2, 0), [], [], 0.0)
    # Every second text is an example until there are enough; the others calibrate.
    examples_ = sample[:2 * share:2]
    others = sample[1:2 * share:2] + sample[2 * share:]

    names = np.unique(np.concatenate([found for _, found, *_ in examples_] or [np.zeros(0, np.int64)]))
    places = [place[known] for place, known in (_places(names, found) for _, found, *_ in sample)]
    place, sizes = np.concatenate(places), [len(p) for p in places]
    toxic = np.bincount(place, np.repeat([label * n for *_, label, n in sample], sizes), len(names))
    held = np.bincount(place, np.repeat([float(n) for *_, n in sample], sizes), len(names))
    counted = docs.select("text").mapInArrow(_count_texts(docs.sparkSession.sparkContext.broadcast(names)), "term long, texts long").groupBy(
        "term").agg(F.sum("texts").alias("texts")).toArrow()
    texts = np.zeros(len(names))
    texts[np.searchsorted(names, counted["term"].to_numpy())] = counted["texts"].to_numpy()
    labelled, all_toxic = sum(n for *_, n in sample), sum(label * n for *_, label, n in sample)
    vocabulary = Vocabulary(names, texts, docs.count(), held, labelled, toxic, all_toxic)
    return ToxicityModel(vocabulary, examples_, others, all_toxic / labelled)


_EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, predicted, evidence)`` per row; evidence lists the nearest examples."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [pair for part in parts(batch.column(1)) for pair in shared.value.scores(part)]
            scores, evidence = zip(*scored) if scored else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(
                [int(s >= TOXIC_FROM) for s in scores], pa.int32()), pa.array(evidence, _EVIDENCE)],
                ["doc_id", "score", "predicted", "evidence"])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, score double, predicted int, "
                                "evidence array<struct<doc_id:long,cosine:double,toxic:int>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            yield batch.filter(pa.array([score < TOXIC_FROM for part in parts(texts) for score, _ in shared.value.scores(part)],
                                        pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
