"""Scores against a plain unigram model, and held-out texts that contexts predict better."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercurio.llm import language_model as lm


def corpus():
    rng = random.Random(3)
    languages = [[f"{p}{i}" for i in range(60)] for p in ("En", "de", "fr")]
    texts = []
    for _ in range(400):
        words = rng.choice(languages)
        at, out = rng.randrange(60), []
        for _ in range(rng.randrange(5, 80)):
            at = (at * 7 + rng.choice([1, 1, 1, 5])) % 60
            out.append(words[at])
        texts.append(" ".join(out) + rng.choice([" ", "", "\n", f" new{rng.randrange(10**6)}"]))
    return [None, "", " \t", "É a", "long " * 30_000, *texts]


def test_base_counts_are_exact_and_the_model_beats_them(spark, monkeypatch):
    monkeypatch.setattr(lm, "KNOWN_WORDS", 150)
    texts = corpus()
    df = spark.createDataFrame([(t, i, i % 4 == 1, "x") for i, t in enumerate(texts)],
                               "text string, doc_id long, out boolean, n_tokens string").repartition(3)
    rows = {r.doc_id: r for r in lm.score_texts(df, F.col("out")).collect()}
    tokens = {i: [*(t or "").replace("En", "en").split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 4 != 1 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 1, len(t), sum(w in counts for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel=1e-9)
        assert r.score < 0
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_symbol_probabilities_add_up_to_one():
    codes = lm.Codes([b"a", b"b", b"c", b"d"], [9, 5, 2, 1], 4, 3)
    tables = np.random.default_rng(0).integers(0, 9, (3, 1 << lm.TABLE_BITS, 2)).astype(np.float32)
    mixer = lm.Mixer(codes, tables, lm.first_weights())
    whole = sum(math.exp(_second(mixer, codes, symbol)) for symbol in range(6))
    assert whole == pytest.approx(1, abs=1e-5)


def _second(mixer, codes, symbol):
    """Log probability of ``symbol`` after the word ``a``."""
    symbols = np.array([2, symbol])
    contexts = codes.contexts(symbols, np.arange(2))
    _, keys, bit = codes.choices(symbols[1:], contexts[:, 1:])
    x, gate = mixer.inputs(keys)
    p = lm._logistic(lm.mix(mixer.weights[gate], x))
    return np.log(np.where(bit, p, 1 - p)).sum()


def test_rare_words_are_predicted_from_the_word_before():
    names = [b"w%d" % i for i in range(10_000)]
    codes = lm.Codes(names, [20] * len(names), 20, 0)
    tables, weights = np.zeros((3, 1 << lm.TABLE_BITS, 2), np.uint32), lm.first_weights()
    symbols, _, place = codes.symbols([names] * 20)
    _, keys, bit = codes.choices(symbols, codes.contexts(symbols, place))
    lm.learn_stretch(weights, tables, keys, bit)
    mixer = lm.Mixer(codes, tables.astype(np.float32), weights)
    scores = np.array([_second(mixer, codes, symbol) for symbol in range(2, 10_002)])
    second, best = np.argsort(scores)[-2:]
    assert best == 1 and scores[best] > scores[second] + 1


def test_empty_table_and_no_training_texts(spark):
    df = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    got = lm.score_texts(df, F.lit(True)).collect()
    assert {(r.doc_id, r.n_known, r.train_tokens, r.base_score) for r in got} == {(1, 0, 0, 0.0), (None, 0, 0, 0.0)}
    assert lm.score_texts(df.limit(0), F.lit(True)).collect() == []
