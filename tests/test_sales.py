"""Rankings and totals checked against DuckDB statements of the same reports."""

import pytest

from mercurio import jobs
from mercurio.plans import sales
from tests.conftest import assert_same_rows

CASES = [
    (jobs.sales_by_seller, sales.SALES_BY_SELLER_SQL, True),
    (jobs.margin_by_seller, sales.MARGIN_BY_SELLER_SQL, True),
    (jobs.top_items_by_margin, sales.TOP_ITEMS_BY_MARGIN_SQL, True),
    (jobs.top_items_by_value, sales.TOP_ITEMS_BY_VALUE_SQL, True),
    (jobs.top_cities, sales.TOP_CITIES_SQL, True),
    (jobs.top_departments, sales.TOP_DEPARTMENTS_SQL, True),
    (jobs.top_items_per_city, sales.TOP_ITEMS_PER_CITY_SQL, False),
    (jobs.top_sellers_per_department, sales.TOP_SELLERS_PER_DEPARTMENT_SQL, False),
    (jobs.net_rollup_by_department_city, sales.NET_ROLLUP_BY_DEPARTMENT_CITY_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query, ordered):
    assert_same_rows(job(spark, sf_dir), sf_dir, query, ordered=ordered)
