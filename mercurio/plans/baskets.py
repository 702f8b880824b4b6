"""Products that are often bought on the same invoice.

Items on too few invoices cannot form a frequent pair and are dropped before pairing. The items of
a large invoice are dealt into blocks of about ``BLOCK_ITEMS`` by their hash, and each pair of blocks
is a group of its own: an invoice with thousands of items becomes many groups of bounded size that
any task can pair, instead of one group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.functions import is_service, nonempty, trimmed_key
from mercurio.operators import bounded_broadcast
from mercurio.operators.current import materialize
from mercurio.plans import sql

MIN_INVOICES = 5
BLOCK_ITEMS = 100
ITEM_BROADCAST_MAX_ROWS = 1_000_000


def block_pairs(baskets: DataFrame, sizes: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(left, right)`` item lists of each pair of blocks of each invoice; both are the same for one block.

    ``baskets`` has distinct (``invoice_no``, ``item``); ``sizes`` has ``n_items`` of invoices with more
    than one block. Each list holds about ``block_items`` items.
    """
    blocks = F.coalesce(F.ceil(F.col("n_items") / block_items), F.lit(1)).cast("int")
    dealt = baskets.join(bounded_broadcast(sizes, ITEM_BROADCAST_MAX_ROWS), "invoice_no", "left").withColumn("_blocks", blocks).withColumn(
        "_own", F.pmod(F.xxhash64("item"), F.col("_blocks")).cast("int"))
    copies = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return copies.groupBy("invoice_no", low.alias("_low"), high.alias("_high")).agg(
        F.collect_list(F.when(F.col("_own") <= F.col("_other"), F.col("item"))).alias("left"),
        F.collect_list(F.when(F.col("_own") >= F.col("_other"), F.col("item"))).alias("right"))


def items_bought_together(lines: DataFrame, min_invoices: int = MIN_INVOICES, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of items on at least ``min_invoices`` common invoices, with their shares and lift."""
    sold = lines.where((F.col("qty") > 0) & F.col("invoice_no").isNotNull()).select(
        "invoice_no", nonempty(trimmed_key("item")).alias("item"))
    baskets = materialize(sold.where(F.col("item").isNotNull() & ~is_service("item")).distinct())
    counts = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_invoices)
    frequent = bounded_broadcast(counts, ITEM_BROADCAST_MAX_ROWS)
    kept = baskets.join(frequent.select("item"), "item", "left_semi")
    sizes = kept.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("n_items")).where(F.col("n_items") > block_items)
    pairs = block_pairs(kept, sizes, block_items).where((F.size("left") > 1) | (F.col("_low") != F.col("_high"))).select(
        (F.col("_low") == F.col("_high")).alias("_same"), "right", F.explode("left").alias("_a")).select(
        "_same", "_a", F.explode("right").alias("_b")).where(~F.col("_same") | (F.col("_a") < F.col("_b")))
    together = pairs.groupBy(F.least("_a", "_b").alias("item_a"), F.greatest("_a", "_b").alias("item_b")).agg(
        F.count(F.lit(1)).alias("invoices")).where(F.col("invoices") >= min_invoices)
    total = baskets.agg(F.count_distinct("invoice_no").alias("_all"))
    for side in ("a", "b"):
        together = together.join(frequent.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"_n_{side}")), f"item_{side}")
    return together.crossJoin(F.broadcast(total)).select(
        "item_a", "item_b", "invoices", (F.col("invoices") / F.col("_n_a")).alias("share_a"),
        (F.col("invoices") / F.col("_n_b")).alias("share_b"),
        (F.col("invoices").cast("double") * F.col("_all") / (F.col("_n_a").cast("double") * F.col("_n_b"))).alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {sql.CURRENT_LINES},
baskets AS (SELECT DISTINCT invoice_no, {sql.trimmed_key('item')} AS item FROM lines WHERE qty > 0 AND invoice_no IS NOT NULL
            AND {sql.trimmed_key('item')} <> '' AND NOT regexp_matches({sql.trimmed_key('item')}, 'FLETE|MANTENIMIENTO|DISEÑO')),
counts AS (SELECT item, count(*) AS n FROM baskets GROUP BY item),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS invoices
          FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.item < b.item
          GROUP BY 1, 2 HAVING count(*) >= {MIN_INVOICES})
SELECT item_a, item_b, invoices, invoices / a.n AS share_a, invoices / b.n AS share_b,
       invoices * (SELECT count(DISTINCT invoice_no) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.item = item_a JOIN counts b ON b.item = item_b
"""
