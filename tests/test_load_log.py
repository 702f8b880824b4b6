"""Loads that become visible as a whole: stops, repeats and changed files; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from mercurio.sources import delimited, workbooks
from mercurio.sources.load_log import LoadLog

HEADS = [*workbooks.INVOICE_HEADERS]


def files(spark, **prints):
    return spark.createDataFrame(list(prints.items()), "file string, fingerprint string")


def test_a_stopped_load_is_not_seen_and_runs_again(spark, tmp_path):
    log, table = LoadLog(spark, str(tmp_path / "log")), str(tmp_path / "rows")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "file string, n int")
    log.add(files(spark, a="x"), {table: rows.where("file = 'a'")})
    rows.write.parquet(f"{table}/load=load-stopped")  # written, but its load was never logged
    assert [tuple(r) for r in log.read(table).collect()] == [("a", 1)]
    assert [r.file for r in log.pending(files(spark, a="x", b="y")).collect()] == ["b"]
    log.add(files(spark, b="y"), {table: rows.where("file = 'b'")})
    log.add(files(spark, a="changed"), {table: spark.createDataFrame([("a", 7), ("a", 8)], rows.schema)})
    assert sorted(tuple(r) for r in log.read(table).collect()) == [("a", 7), ("a", 8), ("b", 2)]


def sheet(file, heads, *lines):
    rows = [(file, "Facturacion", 1, 1, i + 1, h) for i, h in enumerate(heads)]
    return rows + [(file, "Facturacion", 1, n + 2, i + 1, v) for n, line in enumerate(lines) for i, v in enumerate(line)]


CELLS = "file string, sheet string, sheet_no int, row_no long, col_no int, value string"


def test_workbooks_are_taken_in_once_and_replaced_whole(spark, tmp_path):
    """A sheet may repeat headers that are not required; a rejected one leaves stock and budget loaded."""
    line = ["2025-01-02", "A", "Lamp", "Ana", "Cali", "Valle", "LUZ", "2", "10.5", "3"]
    rows = sheet("a.xlsx", [*HEADS, "NOTAS", "NOTAS"], line, ["?", *line[1:]])
    rows += sheet("b.xlsx", HEADS[:-1], line[:-1])
    rows += [("b.xlsx", "Inventario SAI", 2, 7, c, v) for c, v in ((3, "A"), (4, "BOD"), (5, "4.5"))]
    rows += [("b.xlsx", "Ppto año", 3, 7, 7, "100.9"), ("c.xlsx", "Notas", 1, 1, 1, "x")]
    cells, folder = spark.createDataFrame(rows, CELLS), str(tmp_path)
    want = [("a.xlsx", True, 2, 1, 21, 0, 0, 0), ("b.xlsx", False, 0, 0, 0, 1, 4.5, 100), ("c.xlsx", False, 0, 0, 0, 0, 0, 0)]
    for _ in range(2):
        workbooks.take_in_workbooks(cells, folder)
        assert sorted(tuple(r) for r in workbooks.intake_totals(spark, folder).collect()) == want
    assert LoadLog(spark, f"{folder}/loads").newest().agg(F.max("number")).first()[0] == 1
    rejects = LoadLog(spark, f"{folder}/loads").read(f"{folder}/rejects")
    assert [(r.file, r.header, r.problem) for r in rejects.collect()] == [("b.xlsx", "COST", "missing")]
    workbooks.take_in_workbooks(spark.createDataFrame(sheet("a.xlsx", HEADS, line), CELLS), folder)
    got = sorted(tuple(r) for r in workbooks.intake_totals(spark, folder).collect())
    assert got == [("a.xlsx", True, 1, 0, 10.5, 0, 0, 0), *want[1:]]


def test_stopped_invoice_load_gives_every_row_once(spark, tmp_path, monkeypatch):
    line = ["2025-01-02", "A", "Lamp", "Ana", "Cali", "Valle", "LUZ", "2", "10.5", "3"]
    cells = spark.createDataFrame(sheet("a.xlsx", HEADS, line, line) + sheet("b.xlsx", HEADS, line), CELLS)
    lines, rejects = str(tmp_path / "lines"), str(tmp_path / "rejects")
    with monkeypatch.context() as stop:
        def half(self, loaded, tables):
            tables[lines].where("file = 'a.xlsx'").write.parquet(f"{lines}/load=load-half")
            raise RuntimeError("stopped for the test")
        stop.setattr(LoadLog, "add", half)
        with pytest.raises(RuntimeError):
            workbooks.ingest_new_workbooks(cells, lines, rejects)
    workbooks.ingest_new_workbooks(cells, lines, rejects)
    got = workbooks.invoice_log(spark, lines).read(lines)
    assert sorted((r.file, r.row_no) for r in got.collect()) == [("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 2)]


def test_price_files_load_once_and_changed_ones_replace_their_rows(spark, tmp_path):
    folder = str(tmp_path)
    texts = {"a.csv": "﻿codigo;Precio de lista;Detalle\nA1;\"1;5\";\"Lamp \"\"X\"\"\"\n\n;7\nA1;;\n",
             "b.txt": "PRICE|REF\r\n12|Z-9\r\n", "c.csv": "name,amount\nx,1\n", "empty.csv": ""}

    def load(held):
        delimited.load_price_files(spark.createDataFrame(list(held.items()), "file string, text string"), folder)
        rows = delimited.price_file_log(spark, folder).read(f"{folder}/rows")
        return sorted(((r.file, r.line_no, r.item, r.description, r.price_text) for r in rows.collect()))
    first = [("a.csv", 2, "A1", 'Lamp "X"', "1;5"), ("a.csv", 4, None, None, "7"), ("a.csv", 5, "A1", None, None),
             ("b.txt", 2, "Z-9", None, "12")]
    assert load(texts) == first and load(texts) == first
    rejects = delimited.price_file_log(spark, folder).read(f"{folder}/rejects").collect()
    assert sorted((r.file, r.header_fields) for r in rejects) == [("c.csv", ["name", "amount"]), ("empty.csv", [""])]
    assert load({"b.txt": "REF|PRICE\nZ-1|3\nZ-2|4\n", "d.csv": "SKU\nQ\n"}) == [
        *first[:3], ("b.txt", 2, "Z-1", None, "3"), ("b.txt", 3, "Z-2", None, "4"), ("d.csv", 2, "Q", None, None)]
