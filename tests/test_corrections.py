"""Cases that once went wrong: rounding, late versions, similar headers, time zones, large months."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mercurio.plans import learning, pricing, quality
from mercurio.sources import price_lists, workbooks


def _cells(spark, rows):
    return spark.createDataFrame([("b.xlsx", workbooks.BUDGET_SHEET, 3, r, c, v) for r, c, v in rows],
                                 "file string, sheet string, sheet_no int, row_no long, col_no int, value string")


def test_budget_amounts_are_truncated_not_rounded(spark):
    cells = _cells(spark, [(3, 4, "2024"), (7, 4, "Enero"), (7, 7, "1234.9999999")])
    row = workbooks.budget_sheet(cells).where("row_no = 7").first()
    assert row.budget == 1234
    assert str(workbooks.budget_by_month(cells, 2024).where("mon = 1").first().budget).startswith("1234.9999999")


def test_a_late_older_version_does_not_replace_the_newer_price(spark):
    schema = "row_no long, list_name string, valid_from date, item string, description string, price_text string"
    new = spark.createDataFrame([(1, "G", dt.date(2025, 2, 1), "A", None, "20")], schema)
    old = spark.createDataFrame([(2, "G", dt.date(2025, 1, 1), "A", None, "10"), (3, "G", dt.date(2025, 1, 1), "B", None, "5")], schema)
    merged = pricing.merge_price_version(pricing.price_list_current(new), old)
    assert {r["item"]: int(r.list_price) for r in merged.collect()} == {"A": 20, "B": 5}


def test_an_exact_price_header_goes_before_a_similar_one(spark):
    lines = spark.createDataFrame([("f", 1, "ITEM;VALOR IVA;PRECIO UNITARIO"), ("f", 2, "A1;19;12500")],
                                  "file string, line_no long, line string")
    assert [int(r.list_price) for r in price_lists._from_delimited(lines, "auto").collect()] == [12500]


def test_sale_times_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-10",), ("2024-3-1",), ("2024-02-31",)], "t string")
        got = [r[0] for r in df.select(workbooks.read_cell_timestamp(F.col("t")).cast("string")).collect()]
        assert got == ["2024-03-10 02:30:00", "2024-03-10 00:00:00", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_forecast_reads_all_history_and_is_never_negative(spark):
    rows = [("OLD", dt.datetime(2020, 1, 5), 10.0), ("BACK", dt.datetime(2025, 7, 5), -5.0)]
    lines = spark.createDataFrame(rows, "item string, sold_at timestamp_ntz, qty double")
    stock = spark.createDataFrame([(1, "OLD", 3.0)], "row_no long, item string, stock double")
    got = {r["item"]: r.forecast_units for r in learning.monthly_demand_forecast(lines, stock, dt.date(2025, 8, 1), horizon=1).collect()}
    assert got["OLD"] > 0 and got["BACK"] == 0


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        df = spark.range(0, 200_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("x"), F.when(
            F.col("id") % 100 == 0, "2024-02-01").otherwise("2024-01-01").alias("month_start"))
        quality.write_clean_lines(df, str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    files = {d: len([f for f in os.listdir(tmp_path / "out" / d) if f.endswith(".parquet")])
             for d in ("month_start=2024-01-01", "month_start=2024-02-01")}
    assert files["month_start=2024-01-01"] > 3 and files["month_start=2024-02-01"] <= 3
