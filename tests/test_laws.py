"""Totals that different reports must agree on, over the same current lines."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercurio.operators import current_lines
from mercurio.plans import periods, sales
from mercurio.sources import read_table


@pytest.fixture(scope="module")
def lines(spark, sf_dir):
    return current_lines(read_table(spark, sf_dir, "invoice_lines"))


def _year_net(lines, year, *not_null):
    kept = lines.where(F.year("sold_at") == year)
    for c in not_null:
        kept = kept.where(F.col(c).isNotNull())
    return kept.agg(F.coalesce(F.sum("net"), F.lit(0))).first()[0]


def test_weekly_matrix_totals_equal_the_yearly_net(lines):
    matrix = periods.weekly_sales_matrix(lines, dt.date(2025, 8, 15))
    per_year = {r.year: r.t for r in matrix.groupBy("year").agg(F.sum("total").alias("t")).collect()}
    assert per_year == {2025: _year_net(lines, 2025), 2024: _year_net(lines, 2024)}


def test_december_running_total_is_the_year(lines):
    rows = periods.monthly_cumulative_net(lines).where(F.col("mon") == 12).collect()
    assert rows and all(r.net_cum == _year_net(lines, r.yr) for r in rows)


def test_rollup_levels_add_up(lines):
    rolled = sales.net_rollup_by_department_city(lines, 2024).collect()
    level0 = sum((r.net for r in rolled if r.level == 0), Decimal(0))
    level1 = sum((r.net for r in rolled if r.level == 1), Decimal(0))
    (top,) = [r.net for r in rolled if r.level == 2]
    assert level0 == level1 == top == _year_net(lines, 2024, "department", "city")
    for dept in {r.department for r in rolled if r.level == 1}:
        parts = sum((r.net for r in rolled if r.level == 0 and r.department == dept), Decimal(0))
        (sub,) = [r.net for r in rolled if r.level == 1 and r.department == dept]
        assert parts == sub


def test_seller_months_add_up_to_the_year(lines):
    monthly = periods.seller_monthly_net(lines)
    total = monthly.where(F.year("month_start") == 2024).agg(F.sum("net")).first()[0]
    assert total == _year_net(lines, 2024, "seller")
