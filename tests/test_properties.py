"""Laws the reports promise, checked on generated inputs."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercurio.functions import alnum_key, base_code, strip_ws, trimmed_key
from mercurio.functions.text import WHITESPACE_CHARS
from mercurio.operators import current_lines
from mercurio.plans import inventory, pricing, sales
from mercurio.sources import read_table

CODE_CHARS = "AB-c1 \t Ñé_" + " "
codes = st.lists(st.text(alphabet=CODE_CHARS, max_size=8), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(codes)
def test_key_forms_are_idempotent(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    once = df.select(trimmed_key("raw").alias("t"), alnum_key("raw").alias("a"),
                     base_code(trimmed_key("raw")).alias("b"))
    twice = once.select(trimmed_key("t").alias("t2"), alnum_key("a").alias("a2"), base_code("b").alias("b2"),
                        "t", "a", "b", alnum_key("t").alias("ta"))
    for r in twice.collect():
        assert (r.t2, r.a2) == (r.t, r.a)
        assert r.ta == r.a


@settings(max_examples=15, deadline=None)
@given(st.text(alphabet="x " + WHITESPACE_CHARS, max_size=12))
def test_strip_matches_python_whitespace(spark, text):
    got = spark.createDataFrame([(text,)], "s string").select(strip_ws("s")).first()[0]
    assert got == text.strip(WHITESPACE_CHARS)


def test_current_lines_ignore_row_order_and_repeated_loads(spark, small_dir):
    stored = read_table(spark, small_dir, "invoice_lines")
    expected = current_lines(stored)
    rng = random.Random(7)
    # Store every row again, shuffle the order and split into more partitions.
    doubled = stored.unionByName(stored).withColumn("_r", F.rand(rng.randint(0, 1000))).orderBy("_r").drop("_r")
    got = current_lines(doubled.repartition(5))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_reports_survive_repartitioning(spark, small_dir):
    lines = current_lines(read_table(spark, small_dir, "invoice_lines"))
    for parts in (1, 7):
        a = sales.sales_by_seller(lines.repartition(parts), 2024).collect()
        b = sales.sales_by_seller(lines, 2024).collect()
        assert a == b


def test_unsold_and_unlisted_share_no_key_with_their_exclusions(spark, sf_dir):
    lines = current_lines(read_table(spark, sf_dir, "invoice_lines"))
    prices, stock = read_table(spark, sf_dir, "price_rows"), read_table(spark, sf_dir, "stock_rows")
    unsold = inventory.unsold_listed_stock(lines, prices, stock, 2024)
    sold = lines.where((F.col("qty") > 0) & (F.year("sold_at") == 2024)).select(trimmed_key("item").alias("item"))
    assert unsold.join(sold, "item").count() == 0
    unlisted = pricing.unlisted_sold_items(lines, prices, stock)
    version = prices.where((F.col("list_name") == "GENERAL") & (F.col("valid_from") == F.lit(dt.date(2025, 9, 1))))
    assert unlisted.join(version.select(alnum_key("item").alias("item")), "item").count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["h", "h", "h", "a", "b"]),
                          st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6))),
                min_size=1, max_size=300),
       st.sampled_from([0.01, 0.5, 0.9, 1.0]), st.sampled_from([1, 3, 8]))
def test_kth_smallest_equals_sorting(spark, rows, fraction, partitions):
    import math

    from mercurio.operators.order_stats import kth_smallest
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.kth) for r in kth_smallest(df, ["k"], "v", fraction, partitions).collect()}
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    assert set(got) == set(by_key)
    for k, vals in by_key.items():
        vals.sort()
        assert got[k] == (len(vals), vals[max(1, math.ceil(fraction * len(vals))) - 1])
