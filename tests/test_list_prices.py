"""Price periods and discounts: stored merges in any order, and the same results as SQL."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercurio import jobs
from mercurio.plans import list_prices as lp
from tests.conftest import assert_same_rows

# Price rows made up for the tests.
VERSIONS = {
    1: [(1, "A-1", "10"), (2, " a-1 ", "99"), (3, "B", "5,50")],
    2: [(4, "A-1", "12"), (5, "B", "CONSULTAR"), (6, None, "3")],
    3: [(7, "A-1", "10"), (8, "B", "5.50"), (9, "C", "0")],
    4: [(10, "C", "4"), (11, "A-1", "10")],
}


def day(month):
    return dt.date(2025, month, 1)


def price_rows(spark, months):
    rows = [(no, "L", day(m), item, text) for m in months for no, item, text in VERSIONS[m]]
    return spark.createDataFrame(rows, "row_no long, list_name string, valid_from date, item string, price_text string")


@pytest.mark.parametrize("job,query", [(jobs.price_history, lp.PRICE_HISTORY_SQL),
                                       (jobs.discount_by_seller_month, lp.DISCOUNT_BY_SELLER_MONTH_SQL)])
def test_matches_sql(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), sf_dir, query)


def test_price_texts(spark):
    read = {"$ 12.500": 12500, "12,500.00": 12500, "1.234,56": 1234.56, "12500": 12500, "99,5": 99.5, "1.234.567": 1234567,
            "-3.5": -3.5, "12,": None, ",5": None, "CONSULTAR": None, "": None, None: None, "1-2": None, "0,125": 125}
    df = spark.createDataFrame([(k,) for k in read], "text string")
    got = {r.text: r.price for r in df.select("text", lp.grouped_price("text").alias("price")).collect()}
    assert got == {k: None if v is None else Decimal(str(v)) for k, v in read.items()}


def test_any_order_of_arrival_gives_the_same_table(spark, tmp_path):
    want = sorted(tuple(r) for r in lp.price_history(price_rows(spark, [1, 2, 3, 4])).collect())
    assert [r[1:5] for r in want if r[1] == "A-1"] == [("A-1", day(1), day(2), 10), ("A-1", day(2), day(3), 12), ("A-1", day(3), None, 10)]
    assert [r[1:] for r in want if r[1] == "C"] == [("C", day(3), day(4), 0, None), ("C", day(4), None, 4, None)]
    for n, order in enumerate([(1, 3, 4, 2), (4, 2, 2, 1, 3)]):
        path = str(tmp_path / f"history-{n}")
        for month in order:
            lp.merge_price_versions(price_rows(spark, [month]), path)
        assert sorted(tuple(r) for r in lp.read_price_history(spark, path).collect()) == want


def test_discounts_equal_a_lookup_per_line(spark):
    """Sales on the day of a price change take the new price; lines made up for the test."""
    history = lp.price_history(price_rows(spark, [1, 2, 3, 4]))
    lines = [(s, i, dt.datetime(2025, m, d, h), Decimal(q), Decimal(q * 9)) for s, i, (m, d, h), q in itertools.product(
        ["Ana", "ana"], ["a-1", " B", "C", None, "zz"], [(1, 31, 23), (2, 1, 0), (2, 28, 9), (3, 1, 8)], [1, 3, -2])]
    df = spark.createDataFrame(lines, "seller string, item string, sold_at timestamp_ntz, qty decimal(12,2), net decimal(18,4)")
    periods = history.collect()
    want = {}
    for seller, item, at, qty, net in lines:
        if qty <= 0:
            continue
        price = next((p.list_price for p in periods if item and p.item == item.strip().upper() and p.valid_from <= at.date()
                      and (p.valid_to is None or at.date() < p.valid_to)), None)
        sums = want.setdefault((seller, day(at.month)), [0, 0, 0, 0])
        for i, value in enumerate([1, 0, net, qty * price] if price is not None else [0, 1, 0, 0]):
            sums[i] += value
    got = {(r.seller, r.month_start): [r.priced_lines, r.unpriced_lines, r.net, r.list_value]
           for r in lp.discount_by_seller_month(df, history, "L").collect()}
    assert got == want
    none = lp.discount_by_seller_month(df, history.where(F.lit(False)), "L").collect()
    assert all(r.discount_pct is None and r.priced_lines == 0 for r in none)
