"""Token files: exact round trips and ids equal to the tokenizer's own."""

import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mercurio.llm.token_blocks import pack_ids, read_token_file, unpack_ids, write_token_file
from mercurio.llm.word_tokens import default_tokenizer_path


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**32 - 1)), max_size=900), st.data())
def test_packed_ids_come_back(values, data):
    ids = np.array(values, np.uint32)
    packed = pack_ids(ids)
    assert unpack_ids(packed).tolist() == values
    start = data.draw(st.integers(0, len(values)))
    count = data.draw(st.integers(0, len(values) - start))
    assert unpack_ids(packed, start, count).tolist() == values[start:start + count]


def test_small_ids_take_few_bits():
    ids = np.random.default_rng(0).integers(1000, 1016, 100_000).astype(np.uint32)
    ids[::100] = 4_000_000_000
    assert len(pack_ids(ids)) < 0.8 * len(ids)


ODD = ["Hello, World's 42nd", None, "", "  \n\t ", "İstanbul ΣΑΣ naïve ﬁ", "é  x y\x85z", "a<|endoftext|>b <|",
       "it's we're I'LL x'd", "日本語 テスト", "\x00\x1c\x1d", "Word " * 40_000, "Hello, World's 42nd"]


def test_files_hold_the_tokenizers_ids_in_order(spark, tmp_path):
    rows = [(90 - 7 * i, t, "x") for i, t in enumerate(ODD)] + [(500 + i, f"doc {i} of many") for i in range(300)]
    rows = [(r[1], r[0], "x") for r in rows]
    df = spark.createDataFrame(rows, "text string, doc_id long, ids string")
    write_token_file(df, str(tmp_path / "f"))
    got = sorted(read_token_file(spark, str(tmp_path / "f")).collect())
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    start = 0
    assert len(got) == len(rows)
    for row, (text, doc_id, _) in zip(got, sorted(rows, key=lambda r: r[1])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids == struct.pack(f"<{len(ids)}I", *ids)
        start += len(ids)


def test_repeated_and_null_ids_and_empty_tables(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c")], "doc_id long, text string")
    write_token_file(df, str(tmp_path / "f"))
    got = read_token_file(spark, str(tmp_path / "f")).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in got] == [(None, 0), (1, 2), (1, 4), (1, 6)]
    write_token_file(df.limit(0), str(tmp_path / "g"))
    assert read_token_file(spark, str(tmp_path / "g")).collect() == []
