"""Period reports checked against DuckDB statements of the same reports."""

import pytest

from mercurio import jobs
from mercurio.plans import periods
from tests.conftest import assert_same_rows

CASES = [
    (jobs.ytd_by_seller, periods.YTD_BY_SELLER_SQL, True),
    (jobs.ytd_by_city, periods.YTD_BY_CITY_SQL, True),
    (jobs.ytd_by_department, periods.YTD_BY_DEPARTMENT_SQL, True),
    (jobs.ytd_by_product_line, periods.YTD_BY_PRODUCT_LINE_SQL, True),
    (jobs.ytd_by_item, periods.YTD_BY_ITEM_SQL, False),
    (jobs.weekly_sales_matrix, periods.WEEKLY_SALES_MATRIX_SQL, True),
    (jobs.weekly_sales_matrix_by_seller, periods.WEEKLY_SALES_MATRIX_BY_SELLER_SQL, False),
    (jobs.monthly_cumulative_net, periods.MONTHLY_CUMULATIVE_NET_SQL, False),
    (jobs.yoy_monthly_by_city, periods.YOY_MONTHLY_BY_CITY_SQL, False),
    (jobs.seller_monthly_net, periods.SELLER_MONTHLY_NET_SQL, False),
    (jobs.seller_active_months, periods.SELLER_ACTIVE_MONTHS_SQL, False),
    (jobs.margin_by_product_line_month, periods.MARGIN_BY_PRODUCT_LINE_MONTH_SQL, False),
    (jobs.service_revenue_by_month, periods.SERVICE_REVENUE_BY_MONTH_SQL, False),
    (jobs.monthly_units_by_item, periods.MONTHLY_UNITS_BY_ITEM_SQL, False),
    (jobs.returns_by_item, periods.RETURNS_BY_ITEM_SQL, False),
    (jobs.abc_classification, periods.ABC_CLASSIFICATION_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query, ordered):
    assert_same_rows(job(spark, sf_dir), sf_dir, query, ordered=ordered)
