"""Log probabilities of texts under a context-mixing model trained on part of the corpus.

Tokens are words in lower case (A to Z only), then one end per text. The ``KNOWN_WORDS`` most
frequent words, the end and an escape each have a Huffman code; a text is a row of binary
choices along these codes. For each choice several predictors state the odds: how often it fell
either way in training overall, after the last very common word (which tells the language), and
after the previous token. The last two keep
their counts in hashed tables of ``2 ** TABLE_BITS`` slots. Their log odds are summed with weights
that a gate picks by how much each context has been seen, which is logistic mixing. The weights are
learned online: every task reads its training texts once, predicts each stretch from the counts so
far and corrects its weights; counts are then added up and weights averaged over all tasks. While
a text is scored its own weights are refined after each stretch, from what came before only.

After an escape a word costs its share of the escaped training words, from exact counts that are
joined in; a word never seen counts as one more word with one occurrence, as in the unigram base.

Null and empty texts are an end alone. Rows that repeat are each scored; an empty table gives no
rows. Without training texts every count is zero.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercurio.operators.current import materialize

KNOWN_WORDS = 1 << 17
COMMON_WORDS = 256
TABLE_BITS = 19
SEGMENTS = 64
TEXTS_AT_ONCE = 500
TOKENS_AT_ONCE = 2_500  # so that a stretch's arrays stay in the processor's cache
COUNTED_AT_ONCE = 300_000
FIRST_STRETCH = 64
PRIOR = 0.4           # added to both counts of a choice
GATES = 16
INPUTS = 4            # three predictors and a constant
LEARNING_STEP = 0.05
STIFFNESS = 50.0      # how slowly weights leave their start
SMALLEST = 1e-6       # probability that any choice keeps
END, ESCAPE = 0, 1    # symbols before those of known words


def tokenize(text: str | None) -> list[bytes]:
    """Words in UTF-8, A to Z lowered, cut at ASCII white space."""
    return (text or "").encode().lower().split()


def huffman_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, nodes, bits) of a Huffman code, symbol by symbol.

    Symbol i chooses ``bits`` at inner ``nodes``, numbered from 0, from ``starts[i]`` to ``starts[i + 1]``.
    """
    heap = [(int(c), i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    mass = [int(c) for c in counts]
    parent = [0] * (2 * len(counts) - 1)
    side = [0] * len(parent)
    while len(heap) > 1:
        (a, x), (b, y) = heapq.heappop(heap), heapq.heappop(heap)
        parent[x] = parent[y] = len(mass)
        side[y] = 1
        heapq.heappush(heap, (a + b, len(mass)))
        mass.append(a + b)
    root = len(mass) - 1
    starts, nodes, bits = [0], [], []
    for symbol in range(len(counts)):
        at = symbol
        while at != root:
            nodes.append(parent[at] - len(counts))
            bits.append(side[at])
            at = parent[at]
        starts.append(len(nodes))
    return np.array(starts), np.array(nodes, np.int64), np.array(bits, np.int8)


class Codes:
    """Symbols of words, their codes and the contexts of tokens."""

    def __init__(self, words: list[bytes], counts: list[int], ends: int, escapes: int):
        self.symbol = {w: i + 2 for i, w in enumerate(words)}
        self.counts = np.array([ends, 0, *counts], np.int64)
        self.starts, self.nodes, self.bits = huffman_codes(np.array([ends + 1, escapes + 1, *counts]))
        self.mark = np.random.default_rng(0).integers(0, 1 << TABLE_BITS, len(words) + 2)  # spreads nodes over slots

    def symbols(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(symbols, text of each, place in its text) of all tokens, ends included."""
        lengths = np.array([len(t) + 1 for t in texts])
        stops = np.cumsum(lengths)
        words = np.ones(lengths.sum(), bool)
        words[stops - 1] = False
        flat = np.full(len(words), END, np.int64)
        flat[words] = np.fromiter(map(self.symbol.get, chain.from_iterable(texts), repeat(ESCAPE)), np.int64, len(words) - len(texts))
        owner = np.repeat(np.arange(len(texts)), lengths)
        return flat, owner, np.arange(len(flat)) - np.repeat(stops - lengths, lengths)

    def contexts(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """For each token, hashes of the last very common word before it and of the previous token."""
        before = np.concatenate([[END], symbols[:-1]])
        before[place == 0] = END
        marks = (before < COMMON_WORDS + 2) & (before != ESCAPE)
        common = before[np.maximum.accumulate(np.where(marks, np.arange(len(before)), 0))]
        mixed = np.stack([common + 1, before + 1]).astype(np.int64) * 0x1E3779B97F4A7C15
        return (mixed >> 40) & ((1 << TABLE_BITS) - 1)

    def choices(self, symbols: np.ndarray, contexts: np.ndarray):
        """(choices of each token, keys, bits): keys are the nodes and the slots of both contexts."""
        first = self.starts.take(symbols)
        count = self.starts.take(symbols + 1) - first
        ends = np.cumsum(count)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)
        node = self.nodes.take(at)
        mark = self.mark.take(node)
        return count, (node, np.repeat(contexts[0], count) ^ mark, np.repeat(contexts[1], count) ^ mark), self.bits.take(at)


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    for whole in batches:
        for at in range(0, len(whole), TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            yield batch, [tokenize(t.as_py()) for t in batch.column(column)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
    for _, texts in _texts(batches, 0):
        for words in texts:
            counts.update(words)
        if len(counts) > COUNTED_AT_ONCE:
            yield flush()
            counts.clear()
    yield flush()


def _learn(shared):
    """One online pass of a task: predict each stretch from the counts so far, correct the
    weights, then count it. Returns the weights and, in segments, the counts per node and slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value
        tables = np.zeros((3, 1 << TABLE_BITS, 2), np.uint32)
        weights, choices = first_weights(), 0
        for _, texts in _texts(batches, 0):
            symbols, _, place = codes.symbols(texts)
            contexts = codes.contexts(symbols, place)
            for at in range(0, len(symbols), TOKENS_AT_ONCE):
                part = slice(at, at + TOKENS_AT_ONCE)
                _, keys, bit = codes.choices(symbols[part], contexts[:, part])
                learn_stretch(weights, tables, keys, bit)
                choices += len(bit)
        rows = [(-1, weights.astype(float).tobytes())] + [
            (number, segment.tobytes()) for number, segment in enumerate(np.split(tables.reshape(-1), 3 * SEGMENTS))]
        for number, values in rows:
            yield pa.record_batch([pa.array([number]), pa.array([choices]), pa.array([values])], ["segment", "n", "counts"])
    return run


def _add_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the counts and the mean of the weights of all tasks, one running sum per segment."""
    sums: dict[int, np.ndarray] = {}
    weight = 0
    for batch in batches:
        for number, n, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            values = np.frombuffer(values.as_py(), np.uint32 if number >= 0 else float)
            if number < 0:
                values, weight = values * n, weight + n
            sums[number] = sums[number] + values if number in sums else values.astype(float)
    for number, values in sums.items():
        values = values if number >= 0 else values / max(weight, 1)
        yield pa.record_batch([pa.array([number]), pa.array([values.astype(np.float32).tobytes()])], ["segment", "counts"])


def _logistic(z: np.ndarray) -> np.ndarray:
    """Probability of a 1, kept off 0 and 1 by a fixed margin so that both choices stay possible."""
    p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    return p * np.float32(1 - 2 * SMALLEST) + np.float32(SMALLEST)


def first_weights() -> np.ndarray:
    """Weights to start from: one row per gate, one column per input."""
    return np.repeat(np.array([[0.3, 0.4, 0.4, 0.0]], np.float32), GATES, axis=0)


def how_often(seen: np.ndarray) -> np.ndarray:
    """0 to 3: never, seldom, sometimes and often seen."""
    return (seen > 0).view(np.uint8) + (seen > 8) + (seen > 100)


def mix(weights: np.ndarray, x: list[np.ndarray]) -> np.ndarray:
    """Weighted sum of the log odds, one row of weights per choice; the last weight is added as it is."""
    z = weights[:, -1].copy()
    for k, odds in enumerate(x):
        z += weights[:, k] * odds
    return z


def learn_stretch(weights: np.ndarray, tables: np.ndarray, keys: tuple[np.ndarray, ...], bit: np.ndarray) -> None:
    """Predict choices from the counts so far, move the weights by a damped Newton step per gate
    and input, then add the choices to the counts."""
    x, gate = [], np.zeros(len(bit), np.uint8)
    for k, key in enumerate(keys):
        zeros, ones = tables[k].take(key, axis=0).astype(np.float32).T
        x.append(np.log((ones + np.float32(PRIOR)) / (zeros + np.float32(PRIOR))))
        if k:
            gate = 4 * gate + how_often(zeros + ones)
        np.add.at(tables[k].reshape(-1), 2 * key + bit, np.uint32(1))
    p = _logistic(mix(weights.take(gate, axis=0), x))
    miss, spread = bit - p, p * (1 - p)
    gate = gate.astype(np.int64)
    for k, odds in enumerate([*x, np.float32(1)]):
        pull, steep = np.bincount(gate, miss * odds, GATES), np.bincount(gate, spread * odds * odds, GATES)
        weights[:, k] += (LEARNING_STEP * pull / (steep + STIFFNESS)).astype(np.float32)


class Mixer:
    """Scores texts from the log odds of all contexts and the weights that combine them."""

    def __init__(self, codes: Codes, tables: np.ndarray, weights: np.ndarray):
        self.codes, self.weights = codes, weights
        smoothed = tables + np.float32(PRIOR)
        self.odds = np.log(smoothed[:, :, 1] / smoothed[:, :, 0])
        self.seen = how_often(tables[1:].sum(axis=2))

    def inputs(self, keys: tuple[np.ndarray, ...]) -> tuple[list[np.ndarray], np.ndarray]:
        """Log odds of a 1 by each predictor, and the gate: how often both contexts were seen."""
        return [odds.take(key) for odds, key in zip(self.odds, keys)], 4 * self.seen[0].take(keys[1]) + self.seen[1].take(keys[2])

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """Natural log probability of each text's symbols, its weights refined as it is read."""
        symbols, owner, place = self.codes.symbols(texts)
        contexts = self.codes.contexts(symbols, place)
        total = np.zeros(len(texts))
        own = np.zeros((len(texts), INPUTS), np.float32)
        pull, steep = np.zeros((len(texts), INPUTS)), np.zeros((len(texts), INPUTS))
        stretch = np.log2(place // FIRST_STRETCH + 1).astype(np.int8)
        last = stretch.max()
        for number in range(last + 1):
            tokens = np.flatnonzero(stretch == number)
            for at in range(0, len(tokens), TOKENS_AT_ONCE):
                some = tokens[at:at + TOKENS_AT_ONCE]
                count, keys, bit = self.codes.choices(symbols[some], contexts[:, some])
                # Choices of a text are neighbours, at least one per token: sums per text are sums of runs.
                first = np.flatnonzero(np.diff(owner[some], prepend=-1))
                texts_here, runs = owner[some[first]], (np.cumsum(count) - count)[first]
                x, gate = self.inputs(keys)
                weights = self.weights.take(gate, axis=0)
                if number:
                    weights += np.repeat(own[texts_here], np.diff(runs, append=len(bit)), axis=0)
                p = _logistic(mix(weights, x))
                total[texts_here] += np.add.reduceat(np.log(np.where(bit, p, 1 - p)), runs, dtype=float)
                if number < last:
                    miss, spread = bit - p, p * (1 - p)
                    for k, odds in enumerate([*x, np.float32(1)]):
                        pull[texts_here, k] += np.add.reduceat(miss * odds, runs)
                        steep[texts_here, k] += np.add.reduceat(spread * odds * odds, runs)
            own = (own + 0.3 * pull / (steep + STIFFNESS)).astype(np.float32)
            pull[:] = 0
        return total


_SCORED = ("row long, doc_id long, held_out boolean, n_tokens long, n_bytes long, n_known long, n_rare long, "
           "log_counts double, log_p double, rare array<long>")


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        mixer = Mixer(*shared.value)
        codes = mixer.codes
        log_count = np.log10(codes.counts + 1.0)
        row = TaskContext.get().partitionId() << 33
        for batch, texts in _texts(batches, 2):
            symbols, owner, place = codes.symbols(texts)
            n = len(texts)
            known = symbols != ESCAPE
            rare: list[list[int]] = [[] for _ in texts]
            escaped = np.flatnonzero(~known)
            for text, at in zip(owner[escaped].tolist(), place[escaped].tolist()):
                rare[text].append(xxh64_intdigest(texts[text][at]) - (1 << 63))
            yield pa.record_batch([
                pa.array(np.arange(row, row + n)), batch.column(0), batch.column(1), pa.array(np.bincount(owner, minlength=n)),
                pa.array([sum(map(len, words)) + len(words) for words in texts], pa.int64()),
                pa.array(np.bincount(owner, known & (codes.counts[symbols] > 0), n).astype(np.int64)),
                pa.array([len(r) for r in rare], pa.int64()),
                pa.array(np.bincount(owner, np.where(known, log_count[symbols], 0), n)),
                pa.array(mixer.score(texts)), pa.array(rare, pa.list_(pa.int64()))],
                [c.split()[0] for c in _SCORED.split(", ")])
            row += n
    return run


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from xxhash import xxh64_intdigest

    for batch in batches:
        hashes = [xxh64_intdigest(w.as_py()) - (1 << 63) for w in batch.column(0)]
        yield pa.record_batch([pa.array(hashes, pa.int64()), batch.column(1)], ["word", "c"])


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the texts that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams), ``score`` (log10
    probability under the model) and ``bits_per_byte``.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    counts = materialize(training.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    ends = training.count()
    words, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()
    rare_tokens = tokens - sum(r["n"] for r in top)
    codes = Codes([bytes(r["word"]) for r in top], [r["n"] for r in top], ends, rare_tokens)
    learned = training.mapInArrow(_learn(context.broadcast(codes)), "segment long, n long, counts binary")
    weights, *segments = sorted(learned.repartition("segment").mapInArrow(
        _add_segments, "segment long, counts binary").collect()) or [None]
    tables = (np.concatenate([np.frombuffer(s["counts"], np.float32) for s in segments]) if segments
              else np.zeros(6 * 1 << TABLE_BITS, np.float32)).reshape(3, -1, 2)
    weights = np.frombuffer(weights["counts"], np.float32).reshape(GATES, INPUTS) if segments else first_weights()
    shared = context.broadcast((codes, tables, weights))

    scored = materialize(rows.mapInArrow(_score(shared), _SCORED))
    rare_counts = counts.mapInArrow(_hash_words, "word long, c long")
    found = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count().join(rare_counts, "word")
    found = found.groupBy("row").agg(F.sum(F.col("count") * F.log10(F.col("c") + 1)).alias("more_log"),
                                     F.sum("count").alias("more_known"))
    total = tokens + ends
    base_size = math.log10(total + words + (ends > 0) + 1)
    rare_size = math.log10(rare_tokens + max(0, words - len(top)) + 1)
    more = F.coalesce("more_log", F.lit(0.0))
    score = F.col("log_p") / math.log(10) + more - F.col("n_rare") * rare_size
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * base_size).alias("base_score"), score.alias("score"),
        (-score / math.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))
