"""Stock reports: rotation, cover, valuation, stale stock and stock-sheet conflicts.

Stock sheets list a code on several rows (one per warehouse, sometimes repeated); each
report states which reading it uses: every row, the sum, the first row, or the first
row with positive stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio import params
from mercurio.functions import (clean_price, month_start, nonempty, strip_ws, trimmed_key,
                                ts_lit)
from mercurio.functions.calendar import months_before
from mercurio.functions.numbers import truncate_long
from mercurio.functions.measures import sum_or_zero
from mercurio.operators import first_per_key
from mercurio.plans import sql


def keyed(df: DataFrame, key=trimmed_key, col: str = "item") -> DataFrame:
    """Replace ``item`` by its key and drop rows whose key is NULL or empty."""
    return df.withColumn(col, nonempty(key("item"))).where(F.col(col).isNotNull())


def price_list_version(price_rows: DataFrame, list_name: str, valid_from: dt.date) -> DataFrame:
    """The rows of one version of one price list."""
    return price_rows.where((F.col("list_name") == list_name) & (F.col("valid_from") == F.lit(valid_from)))


def inventory_rotation(lines: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Active months, units, units per active month, stock and months of cover per item.

    Groups are (item key, trimmed description), a NULL description being its own group.
    Returns reduce units but never make a month active. Each group is paired with every
    stock row of its key, so an item listed on two stock rows shows twice. Cover is
    ``stock / (units / months)`` in double precision, truncated last.
    """
    kept = keyed(lines.where(F.col("sold_at").isNotNull() & F.col("qty").isNotNull()))
    kept = kept.withColumn("description", strip_ws("description"))
    groups = kept.groupBy("item", "description").agg(
        F.sum("qty").alias("units"),
        F.count_distinct(F.when(F.col("qty") > 0, month_start("sold_at"))).alias("active_months"))
    stock = keyed(stock_rows).select("item", F.col("row_no").alias("stock_row_no"),
                                     F.coalesce("stock", F.lit(0)).alias("stock"))
    joined = groups.join(stock, "item", "left")
    per_month = F.when(F.col("active_months") > 0,
                       F.col("units").cast("double") / F.col("active_months")).otherwise(F.lit(0.0))
    stock_d = F.coalesce(F.col("stock"), F.lit(0)).cast("double")
    cover = F.when(per_month != 0, stock_d / per_month).otherwise(F.lit(0.0))
    return joined.select(
        "item", "description", "stock_row_no", "active_months",
        truncate_long("units").alias("units_sold"),
        truncate_long(per_month).alias("units_per_month"),
        truncate_long(F.coalesce(F.col("stock"), F.lit(0))).alias("stock"),
        truncate_long(cover).alias("months_of_cover"))


def unsold_listed_stock(lines: DataFrame, price_rows: DataFrame, stock_rows: DataFrame,
                        year: int, list_name: str = params.LIST_NAME,
                        valid_from: dt.date = params.LIST_VERSION) -> DataFrame:
    """Items of a price list with positive stock and no real sale (qty > 0) in ``year``.

    The list keeps its first row per key, stock its first row with stock above zero.
    An item with only returns in the year counts as unsold.
    """
    listed = first_per_key(keyed(price_list_version(price_rows, list_name, valid_from)),
                           ["item"], ["row_no"], ["description", "price_text"])
    stocked = first_per_key(keyed(stock_rows.where(F.col("stock") > 0)), ["item"], ["row_no"], ["stock"])
    sold = keyed(lines.where((F.col("sold_at") >= ts_lit(dt.date(year, 1, 1)))
                             & (F.col("sold_at") < ts_lit(dt.date(year + 1, 1, 1)))
                             & (F.col("qty") > 0))).select("item").distinct()
    both = listed.join(stocked, "item", "inner")
    unsold = both.join(sold, "item", "left_anti")
    return unsold.select("item", "description", clean_price("price_text").alias("list_price"), "stock")


def stock_valuation(stock_rows: DataFrame, price_rows: DataFrame,
                    list_name: str = params.LIST_NAME,
                    valid_from: dt.date = params.LIST_VERSION) -> DataFrame:
    """Stock on hand summed over all warehouse rows, valued at the list's first price."""
    stock = keyed(stock_rows).groupBy("item").agg(
        sum_or_zero("stock").alias("stock"), F.count(F.lit(1)).alias("stock_rows_n"))
    listed = first_per_key(keyed(price_list_version(price_rows, list_name, valid_from)),
                           ["item"], ["row_no"], ["price_text"])
    priced = listed.select("item", clean_price("price_text").alias("list_price"))
    out = stock.join(priced, "item", "left")
    return out.withColumn("stock_value", F.col("stock") * F.col("list_price"))


def stock_without_recent_sales(lines: DataFrame, stock_rows: DataFrame, as_of: dt.date,
                               months: int = params.RECENT_MONTHS) -> DataFrame:
    """Items with positive stock and no real sale in the ``months`` before ``as_of``.

    One aggregate gives the last real sale before ``as_of``; an item is stale when that
    sale is missing or older than the window.
    """
    window_start = months_before(as_of, months)
    stocked = first_per_key(keyed(stock_rows.where(F.col("stock") > 0)), ["item"], ["row_no"], ["stock"])
    last = (keyed(lines.where((F.col("qty") > 0) & (F.col("sold_at") < ts_lit(as_of))))
            .groupBy("item").agg(F.max("sold_at").alias("last_sold_at")))
    joined = stocked.join(last, "item", "left")
    stale = F.col("last_sold_at").isNull() | (F.col("last_sold_at") < ts_lit(window_start))
    return joined.where(stale).select("item", "stock", "last_sold_at")


def stock_cover_by_item(lines: DataFrame, stock_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Months of cover from total stock and the average monthly units of the last 12 full months."""
    s = dt.date(as_of.year, as_of.month, 1)
    start = months_before(s, 12)
    units = (keyed(lines.where((F.col("sold_at") >= ts_lit(start)) & (F.col("sold_at") < ts_lit(s))))
             .groupBy("item").agg(sum_or_zero("qty").alias("units_12m")))
    stock = keyed(stock_rows).groupBy("item").agg(sum_or_zero("stock").alias("stock"))
    joined = stock.join(units, "item", "full")
    avg = F.coalesce(F.col("units_12m"), F.lit(0)).cast("double") / 12.0
    return joined.select(
        "item",
        F.coalesce(F.col("stock"), F.lit(0)).cast("decimal(22,2)").alias("stock"),
        F.coalesce(F.col("units_12m"), F.lit(0)).cast("decimal(22,2)").alias("units_12m"),
        avg.alias("avg_monthly"),
        F.when(avg > 0, F.coalesce(F.col("stock"), F.lit(0)).cast("double") / avg).alias("months_of_cover"))


def stock_code_conflicts(stock_rows: DataFrame) -> DataFrame:
    """Codes on two or more stock rows, with the figure each reading rule would give."""
    rows = keyed(stock_rows)
    first = F.min(F.struct("row_no", "stock"))
    first_positive = F.min(F.when(F.col("stock") > 0, F.struct("row_no", "stock")))
    per = rows.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_rows"), sum_or_zero("stock").alias("total_stock"),
        first.alias("_first"), first_positive.alias("_first_pos"),
        F.count_distinct("location").alias("locations"))
    return per.where(F.col("n_rows") >= 2).select(
        "item", "n_rows", "total_stock",
        F.coalesce(F.col("_first.stock"), F.lit(0)).cast("decimal(12,2)").alias("first_stock"),
        F.col("_first_pos.stock").alias("first_positive_stock"), "locations")


_STOCK_KEY = sql.trimmed_key("item")

INVENTORY_ROTATION_SQL = f"""
WITH {sql.CURRENT_LINES},
kept AS (
  SELECT {sql.trimmed_key('item')} AS item, {sql.strip_ws('description')} AS description, sold_at, qty
  FROM lines WHERE sold_at IS NOT NULL AND qty IS NOT NULL),
grp AS (
  SELECT item, description, sum(qty) AS units,
         count(DISTINCT CASE WHEN qty > 0 THEN date_trunc('month', sold_at) END) AS active_months
  FROM kept WHERE item IS NOT NULL AND item <> '' GROUP BY 1, 2),
stock AS (SELECT {_STOCK_KEY} AS item, row_no, coalesce(stock, 0) AS stock FROM stock_rows),
j AS (
  SELECT g.*, s.row_no AS stock_row_no, coalesce(s.stock, 0) AS stock,
         CASE WHEN active_months > 0 THEN CAST(units AS DOUBLE) / active_months ELSE 0.0 END AS upm
  FROM grp g LEFT JOIN stock s ON s.item = g.item AND s.item <> '')
SELECT item, description, stock_row_no, active_months, CAST(trunc(units) AS BIGINT) AS units_sold,
       CAST(trunc(upm) AS BIGINT) AS units_per_month, CAST(trunc(stock) AS BIGINT) AS stock,
       CAST(trunc(CASE WHEN upm <> 0 THEN CAST(stock AS DOUBLE) / upm ELSE 0.0 END) AS BIGINT) AS months_of_cover
FROM j
"""

_LIST_SQL = f"price_rows WHERE list_name = '{params.LIST_NAME}' AND valid_from = DATE '{params.LIST_VERSION}'"

UNSOLD_LISTED_STOCK_SQL = f"""
WITH {sql.CURRENT_LINES},
lst AS (SELECT {_STOCK_KEY} AS item, row_no, description, price_text FROM {_LIST_SQL}),
lst1 AS (SELECT * FROM lst WHERE item <> '' QUALIFY row_number() OVER (PARTITION BY item ORDER BY row_no) = 1),
stk AS (SELECT {_STOCK_KEY} AS item, row_no, stock FROM stock_rows WHERE stock > 0),
stk1 AS (SELECT * FROM stk WHERE item <> '' QUALIFY row_number() OVER (PARTITION BY item ORDER BY row_no) = 1),
sold AS (SELECT DISTINCT {sql.trimmed_key('item')} AS item FROM lines
         WHERE qty > 0 AND sold_at >= TIMESTAMP '{params.YEAR}-01-01' AND sold_at < TIMESTAMP '{params.YEAR + 1}-01-01')
SELECT l.item, l.description, {sql.clean_price('l.price_text')} AS list_price, s.stock
FROM lst1 l JOIN stk1 s ON l.item = s.item
WHERE l.item NOT IN (SELECT item FROM sold WHERE item IS NOT NULL)
"""

STOCK_VALUATION_SQL = f"""
WITH stk AS (
  SELECT {_STOCK_KEY} AS item, CAST(coalesce(sum(stock), 0) AS DECIMAL(22,2)) AS stock, count(*) AS stock_rows_n
  FROM stock_rows WHERE {_STOCK_KEY} <> '' GROUP BY 1),
lst AS (SELECT {_STOCK_KEY} AS item, row_no, price_text FROM {_LIST_SQL}),
lst1 AS (SELECT item, {sql.clean_price('price_text')} AS list_price FROM lst WHERE item <> ''
         QUALIFY row_number() OVER (PARTITION BY item ORDER BY row_no) = 1)
SELECT s.item, s.stock, s.stock_rows_n, l.list_price, CAST(s.stock * l.list_price AS DECIMAL(38,6)) AS stock_value
FROM stk s LEFT JOIN lst1 l ON s.item = l.item
"""

_AS_OF_DAY = params.AS_OF.date()

STOCK_WITHOUT_RECENT_SALES_SQL = f"""
WITH {sql.CURRENT_LINES},
stk AS (SELECT {_STOCK_KEY} AS item, row_no, stock FROM stock_rows WHERE stock > 0),
stk1 AS (SELECT * FROM stk WHERE item <> '' QUALIFY row_number() OVER (PARTITION BY item ORDER BY row_no) = 1),
last AS (SELECT {sql.trimmed_key('item')} AS item, max(sold_at) AS last_sold_at FROM lines
         WHERE qty > 0 AND sold_at < TIMESTAMP '{_AS_OF_DAY}' GROUP BY 1)
SELECT s.item, s.stock, l.last_sold_at
FROM stk1 s LEFT JOIN last l ON s.item = l.item
WHERE l.last_sold_at IS NULL OR l.last_sold_at < TIMESTAMP '{months_before(_AS_OF_DAY, params.RECENT_MONTHS)}'
"""

_S = dt.date(_AS_OF_DAY.year, _AS_OF_DAY.month, 1)

STOCK_COVER_BY_ITEM_SQL = f"""
WITH {sql.CURRENT_LINES},
u AS (SELECT {sql.trimmed_key('item')} AS item, coalesce(sum(qty), 0) AS units_12m FROM lines
      WHERE sold_at >= TIMESTAMP '{months_before(_S, 12)}' AND sold_at < TIMESTAMP '{_S}' GROUP BY 1),
s AS (SELECT {_STOCK_KEY} AS item, coalesce(sum(stock), 0) AS stock FROM stock_rows GROUP BY 1),
j AS (SELECT coalesce(s.item, u.item) AS item, coalesce(s.stock, 0) AS stock, coalesce(u.units_12m, 0) AS units_12m
      FROM s FULL JOIN u ON s.item = u.item)
SELECT item, CAST(stock AS DECIMAL(22,2)) AS stock, CAST(units_12m AS DECIMAL(22,2)) AS units_12m,
       CAST(units_12m AS DOUBLE) / 12 AS avg_monthly,
       CASE WHEN CAST(units_12m AS DOUBLE) / 12 > 0 THEN CAST(stock AS DOUBLE) / (CAST(units_12m AS DOUBLE) / 12) END
         AS months_of_cover
FROM j WHERE item IS NOT NULL AND item <> ''
"""

STOCK_CODE_CONFLICTS_SQL = f"""
WITH k AS (SELECT {_STOCK_KEY} AS item, row_no, stock, location FROM stock_rows),
g AS (SELECT item, count(*) AS n_rows, CAST(coalesce(sum(stock), 0) AS DECIMAL(22,2)) AS total_stock,
             CAST(coalesce(first(stock ORDER BY row_no), 0) AS DECIMAL(12,2)) AS first_stock,
             first(stock ORDER BY row_no) FILTER (WHERE stock > 0) AS first_positive_stock,
             count(DISTINCT location) AS locations
      FROM k WHERE item IS NOT NULL AND item <> '' GROUP BY 1)
SELECT * FROM g WHERE n_rows >= 2
"""
