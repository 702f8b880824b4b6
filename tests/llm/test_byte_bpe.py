"""Byte-level BPE against the tokenizers library, and exact round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import numpy as np
import pyarrow as pa
import pytest

from mercurio.llm.byte_bpe import UNCOMMON, ByteBpe, bpe_decode, bpe_encode, default_tokenizer_path

BPE = ByteBpe(default_tokenizer_path())
LIBRARY = Tokenizer.from_file(default_tokenizer_path())

ODD = ["Hello  world!\n\n it's 1234 ", None, "", "   ", "aaaaaaaaaaaaaa bananas", "née Ⅷ ½ 日本語 🙂‍↔️ é", "\x00\x85　x",
       "a<|endoftext|>b<|endoftext|><|endoftext|>", "\0special", "<|endoftext|>", "word " * 30_000, "x" * 5_000]


def same(text):
    ids = np.frombuffer(BPE.encode([text])[0], "<u4").tolist()
    assert ids == LIBRARY.encode(text or "", add_special_tokens=False).ids
    assert BPE.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.one_of(st.text(alphabet=" \nabeinorst'dl.,19é", max_size=80), st.text(max_size=30)))
def test_random_texts_match_the_library(text):
    same(text)


def test_table_matches_the_library(spark):
    for text in ODD:
        same(text)
    df = spark.createDataFrame([(t, i, "ids", "decoded") for i, t in enumerate(ODD)],
                               "text string, doc_id long, ids string, decoded string")
    got = bpe_decode(bpe_encode(df)).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == [t or "" for t in ODD]
    assert [r.ids for r in got] == [LIBRARY.encode(t or "", add_special_tokens=False).ids for t in ODD]
    assert bpe_decode(bpe_encode(df.limit(0))).collect() == []


def test_broken_utf8_and_null_ids_decode(spark):
    df = spark.createDataFrame([([BPE.byte_ids[0xE2], BPE.byte_ids[0x41]],), (None,)], "ids array<int>")
    assert [r.decoded for r in bpe_decode(df).collect()] == ["�A", ""]


def test_lists_decode_together_as_one_by_one():
    texts = pa.array([np.frombuffer(ids, "<i4") for ids in BPE.encode(ODD)] + [None, [BPE.byte_ids[0xE2]]], pa.list_(pa.int32()))
    assert BPE.decode_all(texts) == [BPE.decode(ids.as_py() or ()) for ids in texts]
    assert BPE.decode_all(texts.slice(3, 2)) == ODD[3:5]
    with pytest.raises(KeyError):
        BPE.decode_all(pa.array([[0, None]], pa.list_(pa.int32())))


def test_every_character_is_split_as_the_library_does():
    """All code points beside a contraction, a letter, a digit and spaces."""
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}'s {c}1{c} {c}" for c in characters[at:at + 64]) for at in range(0, len(characters), 64)]
    texts += [f"a{c}'s {c}1{c} {c}" for c in characters if not UNCOMMON.match(c)][::7]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in BPE.encode(texts)]
    assert got == [e.ids for e in LIBRARY.encode_batch(texts, add_special_tokens=False)]
