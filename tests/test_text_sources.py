"""Price lines in page text (against DuckDB) and delimited files (against Python's csv)."""

import csv
import io
import os

import pytest

from mercurio import jobs
from mercurio.sources import delimited, pdf_text
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (jobs.price_lines_strict, pdf_text.PRICE_LINES_STRICT_SQL),
    (jobs.price_lines_lenient, pdf_text.PRICE_LINES_LENIENT_SQL),
    (jobs.first_nonempty_source, pdf_text.FIRST_NONEMPTY_SOURCE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), sf_dir, query)


def test_line_grammar(spark):
    # Made-up page text: a priced line, a lenient-only line, a lower-case code and a title.
    text = "Lista de precios\nA-1 Lamp $ 1.234,56\nQ1 PANEL 60X60\na1 Lamp $ 5\n B/2 Tape $7\n"
    pages = spark.createDataFrame([(1, 1, text)], "doc_id long, page_no long, text string")
    strict = {r.line_no: (r.item, r.description, r.price) for r in pdf_text.price_lines_strict(pages).collect()}
    lenient = {r.line_no: (r.item, r.description, r.price) for r in pdf_text.price_lines_lenient(pages).collect()}
    assert strict == {2: ("A-1", "Lamp", 1234.56), 5: ("B/2", "Tape", 7.0)}
    assert lenient == {2: ("A-1", "Lamp", 1234.56), 3: ("Q1", "PANEL 60X", 60.0), 5: ("B/2", "Tape", 7.0)}


def _brute_force_scan(rows):
    by_file = {}
    for file, line_no, line in rows:
        by_file.setdefault(file, {})[line_no] = line
    out = []
    for file, lines in by_file.items():
        header = lines[1].lstrip("\ufeff")
        counts = [header.count(d) for d in delimited.DELIMITERS]
        best = max(counts)
        delim = delimited.DELIMITERS[counts.index(best)] if best > 0 else None

        def split(text):
            if delim is None:
                return [text]
            return next(csv.reader(io.StringIO(text), delimiter=delim, quotechar='"'))
        head = split(header)
        for no, line in lines.items():
            if no == 1 or line == "":
                continue
            for i, value in enumerate(split(line)):
                out.append((file, no, i + 1, head[i] if i < len(head) else None, value))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


def test_delimited_scan_matches_brute_force(spark, sf_dir):
    _, rows = duckdb_rows(sf_dir, "SELECT file, line_no, line FROM list_text_lines")
    expected = _brute_force_scan(rows)
    got = sorted((tuple(r) for r in jobs.delimited_scan(spark, sf_dir).collect()), key=lambda r: (r[0], r[1], r[2]))
    assert got == expected


def test_delimited_scan_quotes_and_odd_headers(spark):
    # Made-up files: a byte-order mark, quoted delimiters, doubled quotes, a header without delimiter.
    rows = [("a.csv", 1, "\ufeffITEM;PRECIO"), ("a.csv", 2, 'X1;"1.234,5"'), ("a.csv", 3, ""),
            ("a.csv", 4, '"say ""hi""";2;extra'),
            ("b.csv", 1, "ITEM"), ("b.csv", 2, "T1,5")]
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    got = sorted(tuple(r) for r in delimited.delimited_scan(df).collect())
    assert got == sorted([("a.csv", 2, 1, "ITEM", "X1"), ("a.csv", 2, 2, "PRECIO", "1.234,5"),
                          ("a.csv", 4, 1, "ITEM", 'say "hi"'), ("a.csv", 4, 2, "PRECIO", "2"),
                          ("a.csv", 4, 3, None, "extra"), ("b.csv", 2, 1, "ITEM", "T1,5")])


def test_file_without_header_line_keeps_its_lines(spark):
    # A made-up file whose first stored line is line 2.
    df = spark.createDataFrame([("c.csv", 2, "A;1")], "file string, line_no long, line string")
    assert [tuple(r) for r in delimited.delimited_scan(df).collect()] == [("c.csv", 2, 1, None, "A;1")]
