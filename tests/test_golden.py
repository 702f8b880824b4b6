"""Eight invoice lines with results worked out by hand, row order included.

All names, codes and amounts are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from mercurio.plans import inventory, periods, pricing, sales

LINE_SCHEMA = ("source_file string, row_no long, sold_at timestamp_ntz, item string, description string, "
               "seller string, city string, department string, product_line string, qty decimal(12,2), "
               "net decimal(18,4), unit_cost decimal(18,4)")
T = dt.datetime
LINES = [
    (1, T(2024, 1, 10), "A1", "Lamp", "Ana", "Cali", "Valle", "Indoor", 2, 100, 30),
    (2, T(2024, 9, 30), " a1 ", "Lamp", "Ana", "Cali", "Valle", "Indoor", 10, 1000, 90),
    (3, T(2024, 6, 30, 10), "B2-C", "Panel", "Luis", "Neiva", "Huila", "Outdoor", 4, 400, 50),
    (4, T(2024, 2, 5), "FLETE-1", "Freight", "Luis", "Cali", "Valle", "Service", 1, 50, None),
    (5, T(2024, 3, 1), "C3", "Spot", "Sin vendedor", None, None, "Indoor", -1, -80, 40),
    (6, T(2023, 3, 15), "C3", "Spot", "Eva", "Pasto", "Nariño", "Indoor", 5, 500, 40),
    (7, T(2024, 1, 20), "A1", "Lamp", None, "Cali", "Valle", "Indoor", 1, 0, 30),
    (8, T(2024, 9, 30), "A1", "Lamp", "Ana", "Cali", "Valle", "Indoor", 1, 120, 90),
]


def _dec(v):
    return None if v is None else D(v)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("FAC-1-202401.xlsx", r, t, i, d, s, c, dep, pl, _dec(q), _dec(n), _dec(uc))
            for r, t, i, d, s, c, dep, pl, q, n, uc in LINES]
    return spark.createDataFrame(rows, LINE_SCHEMA)


@pytest.fixture(scope="module")
def stock(spark):
    rows = [(1, "A1", None, D(21)), (2, "C3", None, D(0)), (3, "C3", None, D(9)), (4, "D4", None, D(5)),
            (5, "B2-C", None, D("2.9"))]
    return spark.createDataFrame(rows, "row_no long, item string, location string, stock decimal(12,2)")


@pytest.fixture(scope="module")
def price_list(spark):
    rows = [(1, "B2", "Panel", "$ 99,50"), (2, "c3", "Spot", "$ 1.234,56"), (3, "D4", "Strip", "12.500"),
            (4, "D4", "repeat", "1")]
    return spark.createDataFrame([(r, "GENERAL", dt.date(2025, 9, 1), i, d, p) for r, i, d, p in rows],
                                 "row_no long, list_name string, valid_from date, item string, "
                                 "description string, price_text string")


def rows(df):
    return [tuple(float(v) if isinstance(v, D) else (round(v, 4) if isinstance(v, float) else v) for v in r)
            for r in df.collect()]


def test_sales_by_seller(lines):
    assert rows(sales.sales_by_seller(lines, 2024)) == [("Ana", 1220, 1670), ("Luis", 450, 1670)]


def test_margin_by_seller(lines):
    assert rows(sales.margin_by_seller(lines, 2024)) == [("Luis", 450, 200, 55.5556), ("Ana", 1220, 1050, 13.9344)]


def test_top_items_by_margin(lines):
    full = sales.top_items_by_margin(lines, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert rows(full) == [("B2-C", 50.0), ("C3", 50.0), ("A1", 25.0)]
    half = sales.top_items_by_margin(lines, dt.date(2024, 1, 1), dt.date(2024, 6, 30))
    assert rows(half) == [("C3", 50.0), ("A1", 40.0)]


def test_top_items_by_value(lines):
    got = sales.top_items_by_value(lines, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert rows(got) == [("A1", 1220, 25.0, 305.0), ("B2-C", 400, 50.0, 200.0), ("C3", -80, 50.0, -72.0)]


def test_top_cities_and_departments(lines):
    assert rows(sales.top_cities(lines, 2024, 1)) == [("Cali", 1270, 1270)]
    assert rows(sales.top_departments(lines, 2024, 3)) == [("Valle", 1270, 1670), ("Huila", 400, 1670)]


def test_ytd_comparisons(lines):
    as_of = T(2024, 8, 15)
    assert rows(periods.ytd_by(lines, "seller", as_of)) == [
        ("Sin vendedor", 0, -80, -80), ("Eva", 500, 0, -500), ("Ana", 0, 100, 100), ("Luis", 0, 450, 450)]
    assert rows(periods.ytd_by(lines, "city", as_of)) == [
        ("Pasto", 500, 0, -500), ("Cali", 0, 150, 150), ("Neiva", 0, 400, 400)]
    assert rows(periods.ytd_by(lines, "department", as_of)) == [
        ("Nariño", 500, 0, -500), ("Valle", 0, 150, 150), ("Huila", 0, 400, 400)]
    assert rows(periods.ytd_by(lines, "product_line", as_of)) == [
        ("Indoor", 500, 20, -480), ("Service", 0, 50, 50), ("Outdoor", 0, 400, 400)]


def test_weekly_matrix(lines):
    got = periods.weekly_sales_matrix(lines, dt.date(2024, 8, 15)).collect()
    assert [(r.year, r.week, float(r.total)) for r in got] == [
        (2024, 1, -80), (2024, 2, 150), (2024, 3, 0), (2024, 4, 0), (2024, 5, 400), (2024, 6, 1120),
        (2023, 1, 0), (2023, 2, 0), (2023, 3, 500), (2023, 4, 0), (2023, 5, 0), (2023, 6, 0)]
    assert float(got[5].Septiembre) == 1120 and float(got[8].Marzo) == 500


def test_inventory_rotation(lines, stock):
    got = sorted(rows(inventory.inventory_rotation(lines, stock)), key=lambda r: (r[0], r[2] or 0))
    assert got == [("A1", "Lamp", 1, 2, 14, 7, 21, 3), ("B2-C", "Panel", 5, 1, 4, 4, 2, 0),
                   ("C3", "Spot", 2, 1, 4, 4, 0, 0), ("C3", "Spot", 3, 1, 4, 4, 9, 2),
                   ("FLETE-1", "Freight", None, 1, 1, 1, 0, 0)]


def test_unsold_listed_stock(lines, stock, price_list):
    got = sorted(rows(inventory.unsold_listed_stock(lines, price_list, stock, 2024)))
    assert got == [("C3", "Spot", None, 9.0), ("D4", "Strip", 12.5, 5.0)]


def test_unlisted_sold_items(lines, stock, price_list):
    got = sorted(rows(pricing.unlisted_sold_items(lines, price_list, stock)))
    assert got == [("A1", "Lamp", T(2024, 9, 30), 120.0, 21), ("B2C", "Panel", T(2024, 6, 30, 10), 100.0, 2),
                   ("FLETE1", "Freight", T(2024, 2, 5), 50.0, 0)]
    variants = sorted(r[0] for r in rows(pricing.unlisted_sold_items(lines, price_list, stock, match_variants=True)))
    assert variants == ["A1", "FLETE1"]
