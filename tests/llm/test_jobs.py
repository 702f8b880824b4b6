"""The jobs over the stored tables, and every stage of the corpus pipeline, on a small folder."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from mercurio.llm import jobs

WHITE = re.compile("[\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def docs(spark, sf_dir):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.88)])
def test_labels_kept_out_of_learning_are_predicted(spark, sf_dir, docs, job, label, least):
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    got = {r.doc_id: r for r in job(spark, sf_dir).collect()}
    assert got.keys() == docs.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in got.items())
    assert np.mean([got[i].predicted == truth[i] for i in truth if got[i].held_out]) >= least


def test_exact_duplicates_equal_a_plain_grouping(spark, sf_dir, docs):
    groups = defaultdict(list)
    for i, r in docs.items():
        groups[WHITE.sub("", r.text or "")].append((-len(r.text or ""), i))
    want = {i: (min(members)[1], len(members), hashlib.sha256(text.encode()).hexdigest())
            for text, members in groups.items() for _, i in members}
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in jobs.exact_duplicate_groups(spark, sf_dir).collect()} == want


def test_packed_pieces_hold_every_id_once(spark, sf_dir, docs):
    at, room = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, sf_dir).collect():
        at[r.doc_id].append((r.start, r.length, r.doc_tokens))
        room[r.sequence_id].append((r.offset, r.length))
    assert at.keys() == docs.keys()
    for parts, whole in [(sorted(p[:2] for p in pieces), pieces[0][2]) for pieces in at.values()] + [(sorted(p), None) for p in room.values()]:
        ends = [start + length for start, length in parts]
        assert [start for start, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] == whole if whole is not None else ends[-1] <= 4096


def test_pipeline_stages_keep_clean_documents(spark, sf_dir, docs):
    """Stages run one after the other; each drops or changes only what it is for."""
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kept = set(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = corpus_pipeline.materialize(stage(spark, rows, sf_dir))
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left = {r.doc_id for r in rows.select("doc_id").collect()}
        assert left <= kept and len(left) > 0.6 * len(kept), name
        if name == "exact dedup":
            texts = [WHITE.sub("", r.text or "") for r in rows.collect()]
            assert len(texts) == len(set(texts))
        kept = left
    packed = corpus_pipeline.STAGES[-1][1](spark, rows, sf_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
