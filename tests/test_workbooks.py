"""Workbook cell operators and loaders checked against DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from mercurio import jobs
from mercurio.plans import budget
from mercurio.sources import sheets, workbooks
from tests.conftest import assert_same_rows

CASES = [
    (jobs.invoice_ingest, workbooks.INVOICE_INGEST_SQL),
    (jobs.stock_sheet_load, workbooks.STOCK_SHEET_LOAD_SQL),
    (jobs.budget_sheet, workbooks.BUDGET_SHEET_SQL),
    (jobs.budget_vs_actual, budget.BUDGET_VS_ACTUAL_SQL),
    (jobs.workbook_sheet_catalog, sheets.WORKBOOK_SHEET_CATALOG_SQL),
    (jobs.normalize_headers, sheets.NORMALIZE_HEADERS_SQL),
    (jobs.promote_header, sheets.PROMOTE_HEADER_SQL),
    (jobs.cell_range, sheets.CELL_RANGE_SQL),
    (jobs.map_columns, sheets.MAP_COLUMNS_SQL),
    (jobs.key_column_by_overlap, sheets.KEY_COLUMN_BY_OVERLAP_SQL),
    (jobs.invoice_sheet_rejects, workbooks.INVOICE_SHEET_REJECTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), sf_dir, query)


def _cells(spark, rows):
    return spark.createDataFrame(rows, "file string, sheet string, sheet_no int, row_no long, col_no int, value string")


def test_map_columns_prefers_exact_synonym(spark):
    rows = [("listas/a.xlsx", "P", 1, 1, 1, "SKU"), ("listas/a.xlsx", "P", 1, 1, 2, "PRECIO BASE"),
            ("listas/a.xlsx", "P", 1, 1, 3, " pvp ")]
    got = sheets.map_columns(_cells(spark, rows)).collect()[0]
    assert (got.code_col, got.price_col, got.description_col) == (1, 3, None)


def test_key_column_by_overlap_scores_every_candidate(spark):
    rows = [("listas/a.xlsx", "P", 1, 1, 1, "REF"), ("listas/a.xlsx", "P", 1, 1, 2, "SKU"),
            ("listas/a.xlsx", "P", 1, 2, 1, "X"), ("listas/a.xlsx", "P", 1, 2, 2, "a-1"),
            ("listas/a.xlsx", "P", 1, 3, 1, "Y"), ("listas/a.xlsx", "P", 1, 3, 2, "Z")]
    sold = spark.createDataFrame([("A1",)], "item string")
    got = sheets.key_column_by_overlap(_cells(spark, rows), sold).collect()[0]
    assert (got.code_col, got.overlap) == (2, 1)
    none_sold = spark.createDataFrame([], "item string")
    got = sheets.key_column_by_overlap(_cells(spark, rows), none_sold).collect()[0]
    assert (got.code_col, got.overlap) == (1, 0)


def test_ingest_resumes_without_loading_a_workbook_twice(spark, small_dir, tmp_path):
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    lines_path, rejects_path = str(tmp_path / "lines"), str(tmp_path / "rejects")
    first_file = cells.select(F.min("file")).first()[0]
    workbooks.ingest_new_workbooks(cells.where(F.col("file") == first_file), lines_path, rejects_path)
    workbooks.ingest_new_workbooks(cells, lines_path, rejects_path)
    workbooks.ingest_new_workbooks(cells, lines_path, rejects_path)
    loaded = spark.read.parquet(lines_path)
    expected = workbooks.invoice_ingest(cells)
    assert loaded.count() == expected.count()
    assert loaded.select("file", "row_no").distinct().count() == loaded.count()


def test_rejects_name_missing_and_repeated_headers(spark):
    # Made-up sheets: one with every header, one missing COST and repeating ITEM.
    heads = ["FECHA", "ITEM", "DESCRIPCION", "VENDEDOR", "CITY", "DEPARTAMENTO", "DESCLINEA", "QTYSHIP", "NETO", "COST"]
    rows = [("libros/a.xlsx", "Facturacion", 1, 1, i + 1, h) for i, h in enumerate(heads)]
    bad = heads[:-1] + [" item "]
    rows += [("libros/b.xlsx", "Facturacion", 1, 1, i + 1, h) for i, h in enumerate(bad)]
    rows += [("libros/b.xlsx", "Facturacion", 1, 2, 1, "2024-01-01"), ("libros/a.xlsx", "Facturacion", 1, 2, 2, "X")]
    cells = _cells(spark, rows)
    got = sorted(tuple(r) for r in workbooks.invoice_sheet_rejects(cells).collect())
    assert got == [("libros/b.xlsx", 1, "COST", "missing"), ("libros/b.xlsx", 1, "ITEM", "repeated")]
    loaded = workbooks.invoice_ingest(cells).collect()
    assert [(r.file, r.row_no, r.item) for r in loaded] == [("libros/a.xlsx", 2, "X")]
