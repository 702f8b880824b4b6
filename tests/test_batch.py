"""The report catalogue run: every report written with a header, even an empty one."""

import csv
import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from mercurio.operators import current_lines
from mercurio.plans import batch


def test_catalogue_writes_every_report(spark, small_dir, tmp_path):
    out = str(tmp_path / "reports")
    summary = {r.report: r.rows for r in batch.run_report_catalogue(spark, small_dir, out, dt.datetime(2025, 8, 15)).collect()}
    assert set(summary) == set(batch.catalogue(dt.datetime(2025, 8, 15)))
    for name in summary:
        parts = glob.glob(os.path.join(out, name, "part-*.csv"))
        assert parts, name
        with open(sorted(parts)[0], newline="", encoding="utf-8") as fh:
            header = next(csv.reader(fh))
        assert header, name


def test_empty_report_keeps_its_header(spark, tmp_path):
    df = spark.createDataFrame([], "seller string, net decimal(28,4)")
    path = str(tmp_path / "empty")
    batch.write_csv_with_header(df, path)
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.read().strip() == "seller,net"


def test_empty_parquet_report_keeps_its_schema(spark, tmp_path):
    from mercurio.sources.sinks import write_report
    df = spark.createDataFrame([], "item string, stock decimal(12,2)")
    path = str(tmp_path / "empty_parquet")
    write_report(df, path)
    back = spark.read.parquet(path)
    assert back.count() == 0 and back.dtypes == [("item", "string"), ("stock", "decimal(12,2)")]


def test_lines_are_written_where_they_are_read(spark, small_dir, tmp_path):
    stored = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    for name in ("stock_rows", "price_rows", "sheet_cells"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    halves = [stored.where(F.col("row_no") % 2 == n).coalesce(1) for n in (0, 1)]
    for half in halves:
        half.write.mode("append").parquet(f"{tmp_path}/invoice_lines.parquet")
    batch.run_report_catalogue(spark, str(tmp_path), f"{tmp_path}/reports", dt.datetime(2025, 8, 15))
    written = spark.read.parquet(f"{tmp_path}/reports/_current_lines")
    assert written.count() == current_lines(stored).count()
    unique = stored.groupBy("source_file", "row_no").count().where("count = 1")
    # Each stored file holds every other line of all months; no written file mixes them.
    mixed = (written.withColumn("file", F.input_file_name()).join(unique, ["source_file", "row_no"])
             .groupBy("file").agg(F.count_distinct(F.col("row_no") % 2).alias("stored_files")))
    assert {r.stored_files for r in mixed.collect()} == {1}
