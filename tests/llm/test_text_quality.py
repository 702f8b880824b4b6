"""Latent axes and votes against plain algebra, and accuracy on texts kept out of learning."""

import random

import numpy as np

from mercurio.llm import text_quality as tq


def test_axes_span_the_leading_singular_directions():
    rng = np.random.default_rng(2)
    rows = (rng.standard_normal((60, 5)) * [9, 7, 5, 3, 2] @ rng.standard_normal((5, 40))).astype(np.float32)
    axes = tq.leading_axes(rows, 3)
    plain = np.linalg.svd(rows)[2][:3].T
    assert np.allclose(np.abs(np.linalg.det(axes.T @ plain)), 1, atol=1e-3)


def corpus(n, seed):
    """Texts made up for the test; bad ones shout, carry symbols or repeat one word."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("aeioukls") for _ in range(rng.randrange(2, 7))) for _ in range(rng.randrange(20, 90))]
        good = int(rng.random() < 0.8)
        if not good:
            kind = rng.randrange(3)
            words = [[w.upper() + "!!", w + rng.choice(["###", "%%"]), words[0]][kind] for w in words]
        rows.append((i, " ".join(words), good))
    return rows


def test_held_out_texts_are_told_apart(spark):
    known = spark.createDataFrame([*corpus(600, 1), (None, None, 0), (None, "no id", 1), (9, "x", None)], "doc_id long, text string, quality int")
    model = tq.learn_quality(known, known, examples=300)
    assert len(model.labels) == 300
    held = corpus(300, 2) + [(1000, None, 1), (1001, "", 1), (1002, " \n", 1), (1003, "word " * 100_000, 0), (None, "a b", 1)]
    df = spark.createDataFrame([(t, i, 0.5) for i, t, _ in held], "text string, doc_id long, score double")
    got = {r.doc_id: r for r in tq.score_quality(df, model).collect()}
    assert len(got) == len(held) and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[i].predicted == good for i, _, good in held]) > 0.97
    assert got[1000].score == got[1001].score == got[1002].score == model.labels.mean()
    # Votes equal a plain comparison with every example.
    text = held[0][1]
    cosines = model.examples @ model.latent([text])[0]
    nearest = np.argsort(-cosines)[:tq.NEIGHBOURS]
    votes = np.maximum(cosines[nearest], 0)
    assert np.isclose(got[0].score, votes @ model.labels[nearest] / votes.sum(), atol=1e-4)


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    model = tq.learn_quality(none, none)
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [(r.score, r.predicted) for r in tq.score_quality(one, model).collect()] == [(0.5, 1)]
    assert tq.score_quality(one.limit(0), model).collect() == []
