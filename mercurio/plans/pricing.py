"""Price-list reconciliation: sold items missing from a list, list drift, list history.

Reconciliation matches on the *alphanumeric* key (upper-cased, only A-Z and 0-9), so
``'cbl-0001 '`` and ``'CBL0001'`` meet. The latest sale per key is an aggregate of the
greatest ``(sold_at, source_file, row_no)``, which combines map-side and so copes with a
key that holds a large share of all lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio import params
from mercurio.functions import (alnum_key, base_alnum, base_code, clean_price,
                                comma_price, nonempty, strip_ws, trimmed_key, unit_price)
from mercurio.functions.numbers import truncate_long
from mercurio.operators import first_per_key, latest_per_key
from mercurio.plans import sql
from mercurio.plans.inventory import keyed, price_list_version

_LATEST_ORDER = ["sold_at", "source_file", "row_no"]


def real_sales(lines: DataFrame) -> DataFrame:
    """Lines that are real sales: positive quantity, a net amount and a sale time."""
    return lines.where((F.col("qty") > 0) & F.col("net").isNotNull() & F.col("sold_at").isNotNull())


def latest_sale(lines: DataFrame, key=trimmed_key, payload: tuple[str, ...] = ()) -> DataFrame:
    """Per key, the real sale with the greatest sold_at, then source_file, then row_no.

    Returns ``item`` (the key), ``sold_at``, ``source_file``, ``row_no``, ``net``, ``qty``
    and the requested payload columns. Repeated rows do not change the result.
    """
    sales = keyed(real_sales(lines), key).withColumn("_raw", F.col("item"))
    return latest_per_key(sales, ["item"], _LATEST_ORDER, ["net", "qty", *payload])


def last_sale_per_item(lines: DataFrame) -> DataFrame:
    """The latest real sale of every item key, with unit price, seller and source row."""
    last = latest_sale(lines, trimmed_key, ("seller",))
    return last.select("item", F.col("sold_at").alias("last_sold_at"),
                       unit_price().alias("last_unit_price"), "seller", "source_file", "row_no")


def _first_stock_by_alnum(stock_rows: DataFrame) -> DataFrame:
    first = first_per_key(keyed(stock_rows, alnum_key), ["item"], ["row_no"], ["stock"])
    return first.select("item", F.col("stock").alias("_stock"))


def unlisted_sold_items(lines: DataFrame, price_rows: DataFrame, stock_rows: DataFrame,
                        list_name: str = params.LIST_NAME,
                        valid_from: dt.date = params.LIST_VERSION,
                        match_variants: bool = False) -> DataFrame:
    """Items ever sold that a price list lacks, with last sale, last unit price and stock.

    With ``match_variants`` a sold key whose base code (variant suffix removed from the
    raw code of its latest sale) is the base code of a listed code counts as listed.
    Stock is that of the first stock row of the key, 0 without one, truncated. An empty
    list reports every sold key.
    """
    sales = keyed(real_sales(lines).withColumn("_raw_item", F.col("item")), alnum_key)
    last = latest_per_key(sales, ["item"], _LATEST_ORDER, ["net", "qty", "description", "_raw_item"])
    version = price_list_version(price_rows, list_name, valid_from)
    if match_variants:
        listed_bases = (version.select(nonempty(base_alnum("item")).alias("_base"))
                        .where(F.col("_base").isNotNull()).distinct())
        missing = last.withColumn("_base", base_alnum("_raw_item")).join(listed_bases, "_base", "left_anti")
    else:
        listed = keyed(version, alnum_key).select("item").distinct()
        missing = last.join(listed, "item", "left_anti")
    with_stock = missing.join(_first_stock_by_alnum(stock_rows), "item", "left")
    return with_stock.select(
        "item", strip_ws("description").alias("description"),
        F.col("sold_at").alias("last_sold_at"), unit_price().alias("last_unit_price"),
        truncate_long(F.coalesce(F.col("_stock"), F.lit(0))).alias("stock"))


def price_vs_list_deviation(lines: DataFrame, price_rows: DataFrame,
                            list_name: str = params.LIST_NAME,
                            valid_from: dt.date = params.LIST_VERSION) -> DataFrame:
    """Last invoiced unit price of each listed and sold item against its list price."""
    last = latest_per_key(keyed(real_sales(lines), alnum_key), ["item"], _LATEST_ORDER, ["net", "qty"])
    listed = first_per_key(keyed(price_list_version(price_rows, list_name, valid_from), alnum_key),
                           ["item"], ["row_no"], ["price_text"])
    joined = last.join(listed.select("item", clean_price("price_text").alias("list_price")), "item")
    lp = F.col("list_price").cast("double")
    return joined.select(
        "item", F.col("sold_at").alias("last_sold_at"), unit_price().alias("last_unit_price"),
        "list_price",
        F.when(lp != 0, (unit_price() - lp) / lp * 100.0).alias("deviation_pct"))


def price_list_current(price_rows: DataFrame) -> DataFrame:
    """Current price of every code in each list: the newest version listing it, first row.

    A code missing from a newer version keeps its older price.
    """
    rows = keyed(price_rows).withColumn("_neg_row", -F.col("row_no"))
    newest = latest_per_key(rows, ["list_name", "item"], ["valid_from", "_neg_row"],
                            ["description", "row_no", "price_text"])
    return newest.select("list_name", "item", "valid_from", "description", "row_no",
                         clean_price("price_text").alias("list_price"))


def merge_price_version(current: DataFrame, version_rows: DataFrame) -> DataFrame:
    """Merge one newly published list version into a current price table.

    ``current`` has the columns of :func:`price_list_current`; ``version_rows`` are raw
    price rows. Codes in the new version take its first row, unless their current price is of
    a newer version, as when an older one arrives late; the others keep theirs.
    """
    both = current.withColumn("_fresh", F.lit(0)).unionByName(
        price_list_current(version_rows).withColumn("_fresh", F.lit(1)))
    return latest_per_key(both, ["list_name", "item"], ["valid_from", "_fresh"],
                          ["description", "row_no", "list_price"]).select(*current.columns)


def price_list_conflicts(price_rows: DataFrame) -> DataFrame:
    """Codes listed more than once in one list version, with how far their prices disagree."""
    rows = keyed(price_rows).withColumn("_price", clean_price("price_text"))
    per = rows.groupBy("list_name", "valid_from", "item").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("row_no").alias("first_row_no"),
        F.count_distinct("_price").alias("n_prices"),
        F.min("_price").alias("min_price"), F.max("_price").alias("max_price"))
    return per.where(F.col("n_rows") >= 2)


def key_overlap(price_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Per list version: distinct listed keys, distinct sold keys, and keys in both.

    Sold keys come from every stored line with qty > 0, whatever its load.
    """
    listed = keyed(price_rows, alnum_key).select("list_name", "valid_from", "item").distinct()
    sold = keyed(lines.where(F.col("qty") > 0), alnum_key).select("item").distinct()
    flagged = listed.join(sold.withColumn("_sold", F.lit(True)), "item", "left")
    per = flagged.groupBy("list_name", "valid_from").agg(
        F.count(F.lit(1)).alias("listed_keys"), F.count("_sold").alias("shared_keys"))
    # A single-row count, so broadcasting it is always safe.
    sold_n = sold.agg(F.count(F.lit(1)).alias("sold_keys"))
    return per.crossJoin(F.broadcast(sold_n)).select(
        "list_name", "valid_from", "listed_keys", "sold_keys", "shared_keys")


def item_key_forms(*tables: DataFrame) -> DataFrame:
    """Every distinct raw code of the given tables with its trimmed, alnum and base forms."""
    raws = None
    for t in tables:
        part = t.select(F.col("item").alias("raw")).where(F.col("raw").isNotNull()).distinct()
        raws = part if raws is None else raws.unionByName(part)
    raws = raws.distinct()
    trimmed = trimmed_key("raw")
    return raws.select(
        "raw", trimmed.alias("trimmed_key"), alnum_key("raw").alias("alnum_key"),
        base_code(trimmed).alias("base_code"), alnum_key(base_code(trimmed)).alias("base_alnum"))


def price_text_parsing(price_rows: DataFrame) -> DataFrame:
    """Every distinct price text read both ways: lenient point-decimal and decimal comma."""
    texts = price_rows.select("price_text").where(F.col("price_text").isNotNull()).distinct()
    return texts.select("price_text", clean_price("price_text").alias("clean_price"),
                        comma_price("price_text").alias("comma_price"))


_LIST_SQL = f"price_rows WHERE list_name = '{params.LIST_NAME}' AND valid_from = DATE '{params.LIST_VERSION}'"

_BASE_SQL = "regexp_replace({t}, '(-C|-N|-D|-LD|-LN|-SP)$', '')"

_REAL_SALES = "qty > 0 AND net IS NOT NULL AND sold_at IS NOT NULL"

LAST_SALE_PER_ITEM_SQL = f"""
WITH {sql.CURRENT_LINES},
k AS (SELECT {sql.trimmed_key('item')} AS item, * EXCLUDE (item) FROM lines WHERE {_REAL_SALES})
SELECT item, sold_at AS last_sold_at, CAST(net AS DOUBLE) / CAST(qty AS DOUBLE) AS last_unit_price,
       seller, source_file, row_no
FROM k WHERE item <> ''
QUALIFY row_number() OVER (PARTITION BY item ORDER BY sold_at DESC, source_file DESC, row_no DESC) = 1
"""


def _unlisted_sql(variants: bool) -> str:
    if variants:
        def base(c: str) -> str:
            return sql.alnum_key(_BASE_SQL.format(t=sql.trimmed_key(c)))
        cond = (f"{base('l.raw')} NOT IN (SELECT {base('item')} FROM {_LIST_SQL} "
                f"AND {base('item')} <> '')")
    else:
        cond = (f"l.item NOT IN (SELECT {sql.alnum_key('item')} FROM {_LIST_SQL} "
                f"AND {sql.alnum_key('item')} <> '')")
    return f"""
WITH {sql.CURRENT_LINES},
k AS (SELECT {sql.alnum_key('item')} AS item, item AS raw, description, sold_at, net, qty, source_file, row_no
      FROM lines WHERE {_REAL_SALES}),
last AS (SELECT * FROM k WHERE item <> ''
         QUALIFY row_number() OVER (PARTITION BY item ORDER BY sold_at DESC, source_file DESC, row_no DESC) = 1),
stk AS (SELECT {sql.alnum_key('item')} AS item, stock FROM stock_rows WHERE {sql.alnum_key('item')} <> ''
        QUALIFY row_number() OVER (PARTITION BY {sql.alnum_key('item')} ORDER BY row_no) = 1)
SELECT l.item, {sql.strip_ws('l.description')} AS description, l.sold_at AS last_sold_at,
       CAST(l.net AS DOUBLE) / CAST(l.qty AS DOUBLE) AS last_unit_price,
       CAST(trunc(coalesce(s.stock, 0)) AS BIGINT) AS stock
FROM last l LEFT JOIN stk s ON l.item = s.item
WHERE {cond}
"""


UNLISTED_SOLD_ITEMS_SQL = _unlisted_sql(False)
UNLISTED_SOLD_VARIANTS_SQL = _unlisted_sql(True)

PRICE_VS_LIST_DEVIATION_SQL = f"""
WITH {sql.CURRENT_LINES},
k AS (SELECT {sql.alnum_key('item')} AS item, sold_at, net, qty, source_file, row_no FROM lines WHERE {_REAL_SALES}),
last AS (SELECT * FROM k WHERE item <> ''
         QUALIFY row_number() OVER (PARTITION BY item ORDER BY sold_at DESC, source_file DESC, row_no DESC) = 1),
lst AS (SELECT {sql.alnum_key('item')} AS item, {sql.clean_price('price_text')} AS list_price FROM {_LIST_SQL}
        AND {sql.alnum_key('item')} <> ''
        QUALIFY row_number() OVER (PARTITION BY {sql.alnum_key('item')} ORDER BY row_no) = 1)
SELECT l.item, l.sold_at AS last_sold_at, CAST(l.net AS DOUBLE) / CAST(l.qty AS DOUBLE) AS last_unit_price,
       p.list_price,
       (CAST(l.net AS DOUBLE) / CAST(l.qty AS DOUBLE) - CAST(p.list_price AS DOUBLE))
         / nullif(CAST(p.list_price AS DOUBLE), 0) * 100 AS deviation_pct
FROM last l JOIN lst p ON l.item = p.item
"""

PRICE_LIST_CURRENT_SQL = f"""
WITH k AS (SELECT list_name, {sql.trimmed_key('item')} AS item, valid_from, description, row_no, price_text
           FROM price_rows)
SELECT list_name, item, valid_from, description, row_no, {sql.clean_price('price_text')} AS list_price
FROM k WHERE item <> ''
QUALIFY row_number() OVER (PARTITION BY list_name, item ORDER BY valid_from DESC, row_no) = 1
"""

PRICE_LIST_CONFLICTS_SQL = f"""
WITH k AS (SELECT list_name, valid_from, {sql.trimmed_key('item')} AS item, row_no,
                  {sql.clean_price('price_text')} AS price FROM price_rows)
SELECT list_name, valid_from, item, count(*) AS n_rows, min(row_no) AS first_row_no,
       count(DISTINCT price) AS n_prices, min(price) AS min_price, max(price) AS max_price
FROM k WHERE item <> '' GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

KEY_OVERLAP_SQL = f"""
WITH listed AS (SELECT DISTINCT list_name, valid_from, {sql.alnum_key('item')} AS k FROM price_rows
                WHERE {sql.alnum_key('item')} <> ''),
sold AS (SELECT DISTINCT {sql.alnum_key('item')} AS k FROM invoice_lines WHERE qty > 0 AND {sql.alnum_key('item')} <> '')
SELECT list_name, valid_from, count(*) AS listed_keys, (SELECT count(*) FROM sold) AS sold_keys,
       count(s.k) AS shared_keys
FROM listed l LEFT JOIN sold s ON l.k = s.k GROUP BY 1, 2
"""

ITEM_KEY_FORMS_SQL = f"""
WITH raws AS (
  SELECT item AS raw FROM invoice_lines WHERE item IS NOT NULL
  UNION SELECT item FROM stock_rows WHERE item IS NOT NULL
  UNION SELECT item FROM price_rows WHERE item IS NOT NULL),
t AS (SELECT raw, {sql.trimmed_key('raw')} AS trimmed_key FROM raws)
SELECT raw, trimmed_key, {sql.alnum_key('raw')} AS alnum_key, {_BASE_SQL.format(t='trimmed_key')} AS base_code,
       {sql.alnum_key(_BASE_SQL.format(t='trimmed_key'))} AS base_alnum
FROM t
"""

PRICE_TEXT_PARSING_SQL = f"""
WITH t AS (SELECT DISTINCT price_text FROM price_rows WHERE price_text IS NOT NULL),
c AS (SELECT price_text, replace(replace({sql.strip_ws('price_text')}, '.', ''), ',', '.') AS comma FROM t)
SELECT price_text, {sql.clean_price('price_text')} AS clean_price,
       {sql.plain_number('comma', 'DOUBLE')} AS comma_price
FROM c
"""
