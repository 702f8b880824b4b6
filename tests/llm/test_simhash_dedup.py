"""SimHash near duplicates against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from mercurio.llm import simhash_dedup as sh


def plain_fingerprint(text, k=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks):
    ids = sorted(marks)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in ids:
        for j in ids:
            if i < j and bin(marks[i] ^ marks[j]).count("1") <= 4:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = ["ra", "bo", "The", "née", "x y", "ta"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 4, 9, 60])))) for i in range(150)]
    base = " ".join(rng.choices([f"w{i}" for i in range(500)], k=800))
    rows += [(200 + i, base + f" tail{i}") for i in range(20)]  # near copies
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, base.upper()), (304, "long " * 30_000)]
    marks = {i: plain_fingerprint(t) for i, t in rows}
    df = spark.createDataFrame([(t, i, "a") for i, t in rows], "text string, doc_id long, mark string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in sh.simhash_components(df).collect()}
    want = plain_components(marks)
    assert got == {i: (f"{marks[i]:016x}", want[i]) for i in marks}
    left = sh.drop_near_duplicates(df)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == set(want.values())


def test_a_visitor_meets_every_home_within_four_bits():
    rng = np.random.default_rng(3)
    marks = rng.integers(-2**62, 2**62, 200)
    for flips in range(5):
        others = marks.copy()
        for i in range(len(others)):
            for b in rng.choice(63, flips, replace=False):
                others[i] ^= 1 << int(b)
        for x, y in zip(marks, others):
            p, _, v = sh._anchor_rows(np.array([x]))
            q, _, w = sh._anchor_rows(np.array([y]))
            assert set(p[~v]) & set(q[w])


def test_empty_table_and_wide_thresholds(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sh.simhash_components(empty).collect() == []
    with pytest.raises(ValueError):
        sh.simhash_components(empty, max_bits=9)
