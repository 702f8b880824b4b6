"""The standard price-list table built from delimited files, workbook sheets and page text."""

from pyspark.sql import functions as F

from mercurio import jobs
from mercurio.sources.price_lists import price_from_text


def test_price_readings(spark):
    texts = ["$ 12.500", "12500", "$ 1.234,56", "12,500.00", "CONSULTAR", "", "$ 99,50", "1.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (None if r.p is None else float(r.p)) for r in df.select("t", price_from_text(F.col("t")).alias("p")).collect()}
    assert got == {"$ 12.500": 12500.0, "12500": 12500.0, "$ 1.234,56": 1234.56, "12,500.00": 12500.0,
                   "CONSULTAR": None, "": None, "$ 99,50": 99.5, "1.5": 1.5}
    lenient = {r.t: r.p for r in df.select("t", price_from_text(F.col("t"), "lenient").alias("p")).collect()}
    assert float(lenient["$ 12.500"]) == 12.5 and lenient["$ 1.234,56"] is None


def test_standard_table_has_one_row_per_source_and_code(spark, sf_dir):
    df = jobs.price_list_standardize(spark, sf_dir)
    rows = df.collect()
    assert {r.source_kind for r in rows} == {"delimited", "workbook", "pdf"}
    keys = [(r.source_kind, r.source, r.item) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r.item == r.item.strip().upper() and r.item for r in rows)
    priced = [r for r in rows if r.list_price is not None]
    assert len(priced) > 0.8 * len(rows)
