"""Exact neighbours against plain cosines, and accuracy on texts kept out of learning."""

import random

import numpy as np

from mercurio.llm import toxicity as tx


def test_search_finds_the_exact_nearest():
    rng = np.random.default_rng(0)
    rows = []
    for _ in range(500):
        places = rng.choice(60, rng.integers(1, 12), replace=False)
        weights = rng.random(len(places))
        rows.append((places, weights / np.linalg.norm(weights)))
    dense = np.zeros((500, 60))
    for i, (p, w) in enumerate(rows):
        dense[i, p] = w
    index = tx.ExampleIndex(rows, 60)
    for p, w in rows[:100]:
        found, cosines = index.nearest(p, w)
        want = np.sort((dense @ dense[[i for i, r in enumerate(rows) if r[0] is p][0]]))[::-1][:tx.NEIGHBOURS]
        assert np.allclose(cosines, want[:len(cosines)]) and (want[len(cosines):] == 0).all()
        assert len(set(found.tolist())) == len(found)


def test_monotone_steps_pool_what_falls():
    votes, shares = tx.monotone_steps(np.array([.1, .2, .3, .4, .4]), np.array([0, 1, 0, 1, 1]))
    assert votes.tolist() == [.1, .3, .4] and shares.tolist() == [0, .5, 1]


def corpus(n, seed):
    """Texts made up for the test: random words, toxic ones with two of a few marked words."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(rng.randrange(3, 120))]
        toxic = int(rng.random() < 0.2)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["Grolk!", "snarfy", "blortish", "blorting"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    train = spark.createDataFrame([*corpus(1500, 1), (None, None, 0), (9, "x", None)], "doc_id long, text string, toxic int")
    model = tx.learn_toxicity(train)
    held = corpus(400, 2) + [(1000, "blorted again", 1), (1001, None, 0), (1002, "", 0), (1003, "wab " * 100_000, 0)]
    df = spark.createDataFrame([(t, i, 0.5) for i, t, _ in held], "text string, doc_id long, score double")
    got = {r.doc_id: r for r in tx.score_toxicity(df, model).collect()}
    assert np.mean([got[i].predicted == toxic for i, _, toxic in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in got.values())
    assert any(e.toxic for r in got.values() for e in r.evidence)
    left = tx.drop_toxic(df, model)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in got.items() if not r.predicted}


def test_every_text_meets_examples_and_copies_take_one_place(spark, monkeypatch):
    """Few texts, none with a frequent sign, and one text that would fill the sample; all made up for the test."""
    monkeypatch.setattr(tx, "EXAMPLES", 20)
    monkeypatch.setattr(tx, "CALIBRATION_TEXTS", 20)
    rows = [(i, "the same words again", 0) for i in range(300)] + [
        (1000 + i, f"the {'grolk' if i % 2 else 'plain'} story {'abcdefghij'[i % 10]}{'klmn'[i // 10]}", i % 2) for i in range(39)]
    model = tx.learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert len(model.names) == len(set(model.names)) == 20 and sum(name < 1000 for name in model.names) <= 1
    (score, evidence), (other, _) = model.score("the grolk"), model.score("the plain")
    assert evidence and score > 0.9 and other < 0.1
    assert model.score("story")[1]


def test_without_labels_nothing_is_toxic(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = tx.learn_toxicity(empty)
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [(r.score, r.predicted) for r in tx.score_toxicity(df, model).collect()] == [(0.0, 0)]
    assert tx.score_toxicity(df.limit(0), model).collect() == []


def test_search_skips_blocks_that_cannot_hold_neighbours():
    """Examples of 40 subjects with words of their own, beside a few words that all share; made up for the test."""
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(tx.BLOCK * 40):
        places = np.unique(np.concatenate([rng.choice(20, 4), 20 + 30 * rng.integers(40) + rng.choice(30, 6)]))
        weights = np.where(places < 20, 0.2, 1) * rng.uniform(0.8, 1.2, len(places))
        rows.append((places, weights / np.linalg.norm(weights)))
    dense = np.zeros((len(rows), 20 + 30 * 40))
    for i, (p, w) in enumerate(rows):
        dense[i, p] = w
    index = tx.ExampleIndex(rows, dense.shape[1])
    read = 0
    for i in range(0, len(rows), 50):
        found, cosines, blocks = index.search(*rows[i])
        assert np.allclose(cosines, np.sort(dense @ dense[i])[::-1][:tx.NEIGHBOURS], atol=1e-5)
        read += blocks
    assert read < len(range(0, len(rows), 50)) * index.blocks / 2
