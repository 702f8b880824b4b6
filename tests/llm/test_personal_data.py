"""Personal data against plain regular expressions; all names and numbers are made up."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mercurio.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            fine = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                    "phone": 8 <= len(digits) <= 15}[kind]
            if fine:
                out.append((kind, *m.span()))
    return out


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(alphabet="a.@-1+ 25()é", max_size=50),
                 st.lists(st.sampled_from(["4111 1111-1111 1111", "+1 (555) 010-0199", "10.0.0.255", ".7", "a.b@c.de", "@", " ", "x", "-"]),
                          max_size=8).map("".join)))
def test_forms_equal_plain_expressions(text):
    assert pd.form_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+" * 100_000, "+1" + " " * 300_000, "a1" * 100_000):
        pd.all_spans(text, {"x": 1.0})


@pytest.mark.parametrize("shared_patterns", [pd.SHARED_PATTERNS, 0], ids=["patterns in tasks", "patterns joined"])
def test_a_learned_context_finds_unseen_identifiers(spark, shared_patterns):
    texts = [f"some words here then phone: +1 555 010 {1000 + i} and the rest of it" for i in range(40)]
    texts += [f"the number is the {i} of the many things" for i in range(200)] + [None, "", "word " * 50_000]
    texts += ["ask for phone: 555-0134567 today", "the 555-0134567 alone", "é phone: AB-99 12345 x"]
    df = spark.createDataFrame([(t, i, 1) for i, t in enumerate(texts)], "text string, doc_id long, spans int")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pd.find_personal_data(df, shared_patterns=shared_patterns).collect()}
    n = len(texts)
    assert [texts[n - 3][a:b] for k, a, b in got[n - 3]] == ["555-0134567"] and got[n - 3][0][0] == "id"
    assert got[n - 2] == []
    assert [texts[n - 1][a:b] for _, a, b in got[n - 1]] == ["AB-99 12345"]
    assert all(got[i] == pd.form_spans(t) for i, t in enumerate(texts[:-3]))
    clean = {r.doc_id: r for r in pd.redact_personal_data(df, shared_patterns=shared_patterns).collect()}
    assert clean[0].text == "some words here then phone: <PHONE> and the rest of it"
    assert clean[n - 3].text == "ask for phone: <ID> today" and clean[40].text == texts[40] and clean[240].text is None
    assert pd.find_personal_data(df.limit(0)).collect() == []


def test_a_rare_context_counts_in_a_large_corpus(spark):
    """Six made-up seeds teach a context, however many seeds stand elsewhere."""
    texts = [f"mail x{i}@example.org " * 40 for i in range(3_000)]
    texts += [f"the member card: +1 555 010 {1000 + i}" for i in range(6)] + ["the member card: 55-501-77"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    last = pd.find_personal_data(df).where(f"doc_id = {len(texts) - 1}").first()
    assert [tuple(s) for s in last.spans] == [("id", 17, 26)]


def test_redaction_takes_one_python_pass(spark):
    # Made-up text.
    docs = spark.createDataFrame([(1, "write to ana@example.com now"), (2, None)], "doc_id long, text string")
    clean = pd.redact_personal_data(docs)
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted(clean.collect()) == [(1, "write to <EMAIL> now"), (2, None)]
