"""Packing: every id in exactly one place, no gaps, no padding."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercurio.llm import packing
from mercurio.llm.word_tokens import default_tokenizer_path


def check_sequences(sequences, pieces):
    ids = defaultdict(set)
    for s in sequences:
        for owner, start, length in s:
            for i in range(start, start + length):
                assert i not in ids[owner]
                ids[owner].add(i)
    assert {o: len(v) for o, v in ids.items()} == {o: n for o, _, n in pieces}


def test_least_squares_finds_the_repeats_behind_a_histogram():
    lengths = np.array([96, 1000, 3000])
    combos = packing.combinations_of_lengths(lengths)
    assert [0, 1, 2] in combos.tolist()
    x = packing.solve_repeats(combos, np.array([50, 50, 50]))
    assert x[combos.tolist().index([0, 1, 2])] == pytest.approx(50, rel=0.05)


@pytest.mark.parametrize("lengths", [[4095] * 30, [1], [2048] * 7, [1, 4095] * 20, [4064] * 40,
                                     [random.Random(1).randrange(1, 4096) for _ in range(3000)]])
def test_pieces_fill_sequences_without_gaps(lengths):
    pieces = [(i, 0, n) for i, n in enumerate(lengths)]
    full, rest = packing.pack_pieces(pieces)
    assert all(sum(p[2] for p in s) == 4096 for s in full)
    assert sum(p[2] for p in rest) < 4096
    tail = packing.power_of_two_sequences(rest)
    assert all((n := sum(p[2] for p in s)) & (n - 1) == 0 for s in tail)
    check_sequences(full + tail, pieces)


def test_few_documents_are_cut():
    rng = random.Random(2)
    pieces = [(i, 0, min(4095, int(rng.lognormvariate(6.5, 0.9)) + 1)) for i in range(4000)]
    full, rest = packing.pack_pieces(pieces)
    assert sum(map(len, full)) + len(rest) < 1.25 * len(pieces)


def test_table_is_packed_whole(spark, monkeypatch):
    rng = random.Random(4)
    texts = [None, "", " ", "one", "ab " * 30_000] + [" ".join(rng.choices(["the", "Cat's", "sat"], k=rng.randrange(900)))
                                                       for _ in range(400)]
    df = spark.createDataFrame([(t, i, 5) for i, t in enumerate(texts)], "text string, doc_id long, length int")
    rows = packing.pack_documents(df.repartition(3)).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        got = sorted(documents[i], key=lambda r: r.start)
        assert [r.start for r in got] == np.cumsum([0] + [r.length for r in got])[:-1].tolist()
        assert np.frombuffer(b"".join(r.ids for r in got), "<u4").tolist() == ids
        assert {r.doc_tokens for r in got} == {len(ids)}
    for s in sequences.values():
        s.sort(key=lambda r: r.offset)
        total = sum(r.length for r in s)
        assert [r.offset for r in s] == np.cumsum([0] + [r.length for r in s])[:-1].tolist()
        assert total <= 4096 and total & (total - 1) == 0
    assert packing.pack_documents(df.limit(0)).collect() == []
