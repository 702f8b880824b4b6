"""Table writers and incremental merges: written tables read back to the computed results."""

import datetime as dt

from pyspark.sql import functions as F

from mercurio import jobs
from mercurio.operators import current_lines
from mercurio.plans import pricing, quality
from mercurio.sources import read_table, workbooks


def test_clean_lines_round_trip_by_month(spark, small_dir, tmp_path):
    enriched = jobs.clean_invoice_lines(spark, small_dir)
    path = str(tmp_path / "clean")
    quality.write_clean_lines(enriched, path)
    back = spark.read.parquet(path).select(*enriched.columns)
    assert back.count() == enriched.count()
    assert back.exceptAll(enriched).count() == 0
    assert (tmp_path / "clean").glob("month_start=*")


def test_quarantine_written_with_reasons(spark, small_dir, tmp_path):
    lines = current_lines(read_table(spark, small_dir, "invoice_lines"))
    path = str(tmp_path / "quarantine")
    quality.write_quarantine(lines, path)
    back = spark.read.parquet(path)
    assert back.count() == quality.quarantine_lines(lines).count()
    assert back.where(F.col("reason") == "").count() == 0


def test_stock_rows_written(spark, small_dir, tmp_path):
    cells = read_table(spark, small_dir, "sheet_cells")
    path = str(tmp_path / "stock")
    workbooks.write_stock_rows(cells, path)
    assert spark.read.parquet(path).count() == workbooks.stock_sheet_load(cells).count()


def test_merging_versions_one_by_one_equals_the_batch(spark, sf_dir):
    rows = read_table(spark, sf_dir, "price_rows")
    versions = sorted({(r.list_name, r.valid_from) for r in rows.select("list_name", "valid_from").distinct().collect()},
                      key=lambda v: v[1])
    current = None
    for name, valid_from in versions:
        version = rows.where((F.col("list_name") == name) & (F.col("valid_from") == F.lit(valid_from)))
        current = pricing.price_list_current(version) if current is None else pricing.merge_price_version(current, version)
    expected = pricing.price_list_current(rows)
    assert current.count() == expected.count()
    assert current.exceptAll(expected).count() == 0
    assert isinstance(versions[0][1], dt.date)
