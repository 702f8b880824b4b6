"""Runs of repeated words against a direct search of every period."""

import random

import numpy as np
import pytest

from mercurio.llm import periodic_runs as pr


def plain_runs(words):
    """All runs as (start, length, period), by comparing words q apart for every q."""
    best = {}
    for q in range(1, len(words) // pr.MIN_REPEATS + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(pr.MIN_LENGTH, pr.MIN_REPEATS * q):
                    best.setdefault((start, length), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in best.items())


def made_up_text(rng):
    words = []
    while rng.random() < 0.8 or not words:
        phrase = [rng.choice("abcd") for _ in range(rng.randrange(1, 7))]
        whole = phrase * rng.randrange(1, 9)
        words += whole[:len(whole) - rng.randrange(len(phrase))]
    return words


@pytest.mark.parametrize("seed", range(20))
def test_same_runs_as_a_direct_search(seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(60)] + [[], ["a"], ["a"] * 6, ["a"] * 300, ["a", "b"] * 100 + ["a"] * 9]
    rng.shuffle(texts)
    text, start, length, period = pr.find_runs([np.array([ord(w) - 97 for w in t], int) for t in texts])
    got = [[] for _ in texts]
    for t, *run in zip(text.tolist(), start.tolist(), length.tolist(), period.tolist()):
        got[t].append(tuple(run))
    assert got == [plain_runs(t) for t in texts]


def test_extensions_equal_a_direct_comparison():
    rng = np.random.default_rng(3)
    line = np.concatenate([np.tile([0, 1, 0, 0, 2], 40), rng.integers(0, 2, 200), np.zeros(70, int), [9]])
    a = rng.integers(0, len(line) - 1, 500)
    b = rng.integers(0, len(line) - 1, 500)
    a, b = a[a != b], b[a != b]

    def plain(i, j):
        n = 0
        while max(i, j) + n < len(line) and line[i + n] == line[j + n]:
            n += 1
        return n
    levels = pr.compress(line, 2)
    assert len(levels) > 5
    assert pr.common_extension(levels, a, b).tolist() == [plain(i, j) for i, j in zip(a, b)]


def test_rows_of_all_kinds(spark, monkeypatch):
    rows = [(0.5, "x y " * 5 + "z", 1), (0.5, None, 2), (0.5, "", 3), (0.5, " \t\n", 4), (0.5, "é é é é b", None),
            (0.5, "ha\n" * 7, 6), (0.5, "ha\n" * 7, 6), (0.5, " ".join(map(str, range(30_000))) + " end" * 9, 7)]
    df = spark.createDataFrame(rows, "runs double, text string, doc_id long")
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in pr.find_periodic_runs(df).collect()))
    assert got[:-1] == [(0, 3, [], "é é é é b"), (1, 11, [(0, 10, 2)], "x y z"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""),
                        (6, 7, [(0, 7, 1)], "ha"), (6, 7, [(0, 7, 1)], "ha")]
    assert got[-1][1:3] == (30_009, [(30_000, 9, 1)]) and got[-1][3].endswith("29999 end")
    assert pr.find_periodic_runs(df.limit(0)).collect() == []
