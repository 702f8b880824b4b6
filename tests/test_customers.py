"""Lost customers, checked against SQL and on a few lines made up for the test."""

import datetime as dt
from decimal import Decimal

from mercurio import jobs
from mercurio.plans import customers
from tests.conftest import assert_same_rows


def test_matches_sql(spark, sf_dir):
    got = jobs.lost_customers(spark, sf_dir)
    assert dict(got.dtypes)["net_12m"] == "decimal(28,4)"
    assert_same_rows(got, sf_dir, customers.LOST_CUSTOMERS_SQL)


def test_only_regular_buyers_who_stopped(spark):
    def bought(customer, *months, qty=1):
        return [("a.xlsx", m, dt.datetime(2025, m, 5), customer, f"seller {m}", Decimal(qty), Decimal(10)) for m in months]
    rows = [*bought("stopped", 2, 3, 4), *bought("stopped", 11, qty=-1), *bought("still buys", 2, 3, 4, 12),
            *bought("rare", 2, 3), *bought(None, 2, 3, 4), *bought("at the limit", 2, 3, 10)]
    lines = spark.createDataFrame(rows, "source_file string, row_no long, sold_at timestamp_ntz, customer_tax_id string, "
                                        "seller string, qty decimal(12,2), net decimal(18,4)")
    got = [tuple(r) for r in customers.lost_customers(lines, dt.date(2026, 1, 1), 3, 3).collect()]
    assert got == [("stopped", dt.datetime(2025, 4, 5), "seller 4", 3, Decimal(30))]
    assert customers.lost_customers(lines.limit(0)).collect() == []
