"""Pairs of items on common invoices: same results as SQL, and large invoices spread over groups."""

import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from mercurio import jobs
from mercurio.plans import baskets
from tests.conftest import assert_same_rows


def test_matches_sql(spark, sf_dir):
    assert_same_rows(jobs.items_bought_together(spark, sf_dir), sf_dir, baskets.ITEMS_BOUGHT_TOGETHER_SQL)


def test_large_invoices_equal_a_plain_count(spark):
    """Invoices made up for the test: one with every item, one item on nearly all, services and returns."""
    rng = random.Random(4)
    items = [f"I{n:03}" for n in range(150)]
    bought = {f"F{n}": {"HOT", *rng.sample(items, rng.randrange(1, 8))} for n in range(200)} | {"BIG": {"HOT", *items}}
    rows = [(invoice, item, Decimal(1)) for invoice, held in bought.items() for item in held for _ in range(1 + (item == "HOT"))]
    rows += [("F1", "FLETE-1", Decimal(1)), (None, "I001", Decimal(1)), ("F2", " ", Decimal(1)), ("F3", "I001", Decimal(-1))]
    lines = spark.createDataFrame(rows, "invoice_no string, item string, qty decimal(12,2)")
    plain = Counter(pair for held in bought.values() for pair in itertools.combinations(sorted(held), 2))
    single = Counter(item for held in bought.values() for item in held)
    got = {(r.item_a, r.item_b): r for r in baskets.items_bought_together(lines, 2, block_items=10).collect()}
    assert {k: r.invoices for k, r in got.items()} == {k: n for k, n in plain.items() if n >= 2}
    for (a, b), r in got.items():
        assert abs(r.lift - r.invoices * len(bought) / single[a] / single[b]) < 1e-9 and r.share_a == r.invoices / single[a]
    big = lines.where("invoice_no = 'BIG'").select("invoice_no", "item").distinct()
    groups = baskets.block_pairs(big, big.groupBy("invoice_no").agg(F.count("*").alias("n_items")), 10).collect()
    assert len(groups) > 100 and max(len(g.left) for g in groups) < 40
