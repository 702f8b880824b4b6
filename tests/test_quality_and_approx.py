"""Audits, enrichment, outliers and approximate aggregates."""

import math

import pytest
from pyspark.sql import functions as F

from mercurio import jobs
from mercurio.operators.order_stats import kth_smallest
from mercurio.plans import quality
from tests.conftest import duckdb_rows


def test_kth_smallest_matches_brute_force_on_a_hot_key(spark):
    # One key holds most rows, with ties and NULLs; small keys have 1 to 4 values.
    rows = [("hot", float(i % 97)) for i in range(20_000)] + [("hot", None)] * 50
    rows += [("a", 5.0), ("b", 2.0), ("b", 1.0), ("c", 3.0), ("c", 3.0), ("c", 1.0), ("c", 9.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    for fraction, partitions in ((0.5, None), (0.9, 50), (0.01, 10), (0.5, 3)):
        got = {r.k: (r.n, r.kth) for r in kth_smallest(df, ["k"], "v", fraction, partitions).collect()}
        by_key = {}
        for k, v in rows:
            if v is not None:
                by_key.setdefault(k, []).append(v)
        for k, vals in by_key.items():
            vals.sort()
            r = max(1, math.ceil(fraction * len(vals)))
            assert got[k] == (len(vals), vals[r - 1]), (k, fraction)


def test_distinct_customers_within_five_percent(spark, sf_dir):
    got = {(r.seller, r.month_start): (r.customers, r.lines)
           for r in jobs.approx_distinct_customers_by_seller_month(spark, sf_dir).collect()}
    _, exact = duckdb_rows(sf_dir, """
        WITH n AS (SELECT source_file, max(loaded_at) m FROM invoice_lines GROUP BY 1),
        l AS (SELECT DISTINCT i.* FROM invoice_lines i JOIN n ON i.source_file = n.source_file AND i.loaded_at = n.m)
        SELECT seller, CAST(date_trunc('month', sold_at) AS DATE), count(DISTINCT customer_tax_id), count(*)
        FROM l WHERE sold_at IS NOT NULL AND seller IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for seller, month, customers, lines in exact:
        est, n = got[(seller, month)]
        assert n == lines
        assert (est == 0) == (customers == 0)
        assert abs(est - customers) <= 0.05 * customers


def test_unit_price_quantiles_within_rank_error(spark, sf_dir):
    got = {r.item: r for r in jobs.approx_unit_price_quantiles(spark, sf_dir).collect()}
    _, rows = duckdb_rows(sf_dir, """
        WITH n AS (SELECT source_file, max(loaded_at) m FROM invoice_lines GROUP BY 1),
        l AS (SELECT DISTINCT i.* FROM invoice_lines i JOIN n ON i.source_file = n.source_file AND i.loaded_at = n.m)
        SELECT upper(regexp_replace(item, '^[\\t\\n\\x0B\\f\\r\\x85\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x85\\p{Z}]+$', '', 'g')) k,
               list(CAST(net AS DOUBLE) / CAST(qty AS DOUBLE) ORDER BY CAST(net AS DOUBLE) / CAST(qty AS DOUBLE))
        FROM l WHERE qty > 0 AND net IS NOT NULL GROUP BY 1""")
    exact = {k: v for k, v in rows if k}
    assert set(got) == set(exact)
    for k, vals in exact.items():
        n = len(vals)
        row = got[k]
        assert row.n == n and row.p50 <= row.p90
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            lo = sum(1 for v in vals if v < est) + 1
            hi = sum(1 for v in vals if v <= est)
            slack = 0 if n <= 100 else 0.01 * n
            assert lo - slack <= target <= hi + slack, (k, q)


def test_quarantine_lists_unusable_lines(spark):
    rows = [("f", 1, None, "A", 1.0, 2.0), ("f", 2, "2024-01-01 00:00:00", " ", 1.0, 2.0),
            ("f", 3, "2024-01-01 00:00:00", "A", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "source_file string, row_no long, sold_at string, item string, qty double, net double")
    df = df.withColumn("sold_at", F.col("sold_at").cast("timestamp_ntz"))
    got = {r.row_no: r.reason for r in quality.quarantine_lines(df).collect()}
    assert got == {1: "no_date", 2: "no_item"}
