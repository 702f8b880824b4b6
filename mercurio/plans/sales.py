"""Rankings and totals of net sales: sellers, margins, products, cities, departments.

Every function takes the *current* invoice lines (see
:func:`mercurio.operators.current_lines`) and returns a lazy DataFrame. Periods are
written as timestamp ranges so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio import params
from mercurio.functions import (in_year, is_service, line_cost, margin_pct, nonempty,
                                ratio, trimmed_key, ts_lit)
from mercurio.functions.measures import sum_or_zero
from mercurio.operators import top_n, top_n_per_group, with_total
from mercurio.plans import sql


def _year_lines(lines: DataFrame, year: int, *not_null: str) -> DataFrame:
    cond = in_year("sold_at", year)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return lines.where(cond)


def _allowed(col: str, deny: Sequence[str]) -> F.Column:
    return ~F.coalesce(F.col(col).isin(list(deny)), F.lit(False)) if deny else F.lit(True)


def sales_by_seller(lines: DataFrame, year: int,
                    deny: Sequence[str] = params.DENY_SELLERS) -> DataFrame:
    """Net per seller in ``year``, deny-listed names left out, with the total of all rows.

    Seller text is used as stored: case and trailing blanks make distinct sellers.
    """
    kept = _year_lines(lines, year, "seller").where(_allowed("seller", deny))
    per_seller = kept.groupBy("seller").agg(sum_or_zero("net").alias("net"))
    return with_total(per_seller, "net", "total_net").orderBy(F.desc("net"), "seller")


def margin_by_seller(lines: DataFrame, year: int,
                     deny: Sequence[str] = params.DENY_SELLERS) -> DataFrame:
    """Margin % per seller in ``year`` as a ratio of summed net and summed line cost.

    A line without cost still adds its net, which raises the seller's margin.
    """
    kept = _year_lines(lines, year, "seller").where(_allowed("seller", deny))
    per_seller = kept.groupBy("seller").agg(
        sum_or_zero("net").alias("net"), sum_or_zero(line_cost()).alias("total_cost"))
    return (per_seller
            .withColumn("margin_pct", ratio(F.col("net") - F.col("total_cost"), F.col("net")) * 100.0)
            .orderBy(F.desc_nulls_last("margin_pct"), "seller"))


def _product_lines(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lines of goods sold between ``start`` 00:00 and ``end`` 00:00, both included."""
    kept = lines.where((F.col("sold_at") >= ts_lit(start)) & (F.col("sold_at") <= ts_lit(end)))
    keyed = kept.withColumn("item", nonempty(trimmed_key("item"))).where(F.col("item").isNotNull())
    return keyed.where(~is_service("item")).withColumn("line_margin", margin_pct())


def top_items_by_margin(lines: DataFrame, start: dt.date, end: dt.date,
                        n: int = params.TOP_ITEMS) -> DataFrame:
    """Top ``n`` goods by the unweighted mean of their line margins over a date range.

    A zero-net line has no margin and is skipped by the mean; service codes are left out.
    """
    per_item = _product_lines(lines, start, end).groupBy("item").agg(
        F.avg("line_margin").alias("margin_pct"))
    return top_n(per_item, n, [F.desc_nulls_last("margin_pct"), F.asc("item")])


def top_items_by_value(lines: DataFrame, start: dt.date, end: dt.date,
                       n: int = params.TOP_ITEMS) -> DataFrame:
    """Top ``n`` goods by summed net over a date range, with mean margin and capped margin value.

    The margin value is capped at 90% of net, so one odd line cannot dominate the bar.
    """
    per_item = _product_lines(lines, start, end).groupBy("item").agg(
        sum_or_zero("net").alias("net"), F.avg("line_margin").alias("margin_pct"))
    net = F.col("net").cast("double")
    capped = F.when(F.col("margin_pct").isNotNull(),
                    F.least(F.col("margin_pct") / 100.0 * net, net * 0.9))
    return top_n(per_item.withColumn("capped_margin_value", capped), n,
                 [F.desc("net"), F.asc("item")])


def top_by_dimension(lines: DataFrame, dim: str, year: int, n: int) -> DataFrame:
    """Top ``n`` values of ``dim`` by net in ``year``, with the total of the rows kept."""
    per_value = _year_lines(lines, year, dim).groupBy(dim).agg(sum_or_zero("net").alias("net"))
    kept = top_n(per_value, n, [F.desc("net"), F.asc(dim)])
    return with_total(kept, "net", "total_net").orderBy(F.desc("net"), dim)


def top_cities(lines: DataFrame, year: int, n: int = params.TOP_CITIES) -> DataFrame:
    """Top ``n`` cities by net in ``year``; ``total_net`` sums only the cities shown."""
    return top_by_dimension(lines, "city", year, n)


def top_departments(lines: DataFrame, year: int, n: int = params.TOP_DEPARTMENTS) -> DataFrame:
    """Top ``n`` departments by net in ``year``; ``total_net`` sums only those shown."""
    return top_by_dimension(lines, "department", year, n)


def top_items_per_city(lines: DataFrame, year: int,
                       n: int = params.TOP_ITEMS_PER_CITY) -> DataFrame:
    """The ``n`` products with the greatest net in each city, ranked from 1."""
    kept = (_year_lines(lines, year, "city")
            .withColumn("item", nonempty(trimmed_key("item"))).where(F.col("item").isNotNull()))
    per_pair = kept.groupBy("city", "item").agg(sum_or_zero("net").alias("net"))
    ranked = top_n_per_group(per_pair, ["city"], n, [F.desc("net"), F.asc("item")])
    return ranked.select("city", "rank", "item", "net")


def top_sellers_per_department(lines: DataFrame, year: int,
                               n: int = params.TOP_SELLERS_PER_DEPARTMENT) -> DataFrame:
    """The ``n`` sellers with the greatest net in each department; no seller is excluded."""
    kept = _year_lines(lines, year, "department", "seller")
    per_pair = kept.groupBy("department", "seller").agg(sum_or_zero("net").alias("net"))
    ranked = top_n_per_group(per_pair, ["department"], n, [F.desc("net"), F.asc("seller")])
    return ranked.select("department", "rank", "seller", "net")


def net_rollup_by_department_city(lines: DataFrame, year: int) -> DataFrame:
    """Net of ``year`` per (department, city), per department, and overall.

    ``level`` is 0 for pairs, 1 for department subtotals (city NULL) and 2 for the grand
    total; one ROLLUP aggregate computes all three levels in a single pass.
    """
    kept = _year_lines(lines, year, "department", "city")
    rolled = kept.rollup("department", "city").agg(
        sum_or_zero("net").cast("decimal(38,4)").alias("net"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "department", "city", "net")


SALES_BY_SELLER_SQL = f"""
WITH {sql.CURRENT_LINES},
per AS (
  SELECT seller, coalesce(sum(net), 0) AS net FROM lines
  WHERE sold_at >= TIMESTAMP '{params.YEAR}-01-01' AND sold_at < TIMESTAMP '{params.YEAR + 1}-01-01'
    AND seller IS NOT NULL AND seller NOT IN ('Sin vendedor')
  GROUP BY seller)
SELECT seller, CAST(net AS DECIMAL(28,4)) AS net,
       CAST(sum(net) OVER () AS DECIMAL(38,4)) AS total_net
FROM per ORDER BY net DESC, seller
"""

MARGIN_BY_SELLER_SQL = f"""
WITH {sql.CURRENT_LINES},
per AS (
  SELECT seller, coalesce(sum(net), 0) AS net, coalesce(sum(unit_cost * qty), 0) AS total_cost
  FROM lines
  WHERE sold_at >= TIMESTAMP '{params.YEAR}-01-01' AND sold_at < TIMESTAMP '{params.YEAR + 1}-01-01'
    AND seller IS NOT NULL AND seller NOT IN ('Sin vendedor')
  GROUP BY seller)
SELECT seller, CAST(net AS DECIMAL(28,4)) AS net, CAST(total_cost AS DECIMAL(38,6)) AS total_cost,
       CAST(net - total_cost AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0) * 100 AS margin_pct
FROM per ORDER BY margin_pct DESC NULLS LAST, seller
"""

_PRODUCT_LINES_SQL = f"""
goods AS (
  SELECT {sql.trimmed_key('item')} AS k, net,
         CAST(net - unit_cost * qty AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0) * 100 AS m
  FROM lines
  WHERE sold_at >= TIMESTAMP '{params.RANGE_START}' AND sold_at <= TIMESTAMP '{params.RANGE_END}'),
items AS (
  SELECT * FROM goods
  WHERE k IS NOT NULL AND k <> '' AND NOT regexp_matches(k, 'FLETE|MANTENIMIENTO|DF-DISEÑO|DISEÑO'))"""

TOP_ITEMS_BY_MARGIN_SQL = f"""
WITH {sql.CURRENT_LINES}, {_PRODUCT_LINES_SQL}
SELECT k AS item, avg(m) AS margin_pct FROM items GROUP BY k
ORDER BY margin_pct DESC NULLS LAST, item LIMIT {params.TOP_ITEMS}
"""

TOP_ITEMS_BY_VALUE_SQL = f"""
WITH {sql.CURRENT_LINES}, {_PRODUCT_LINES_SQL},
per AS (SELECT k AS item, coalesce(sum(net), 0) AS net, avg(m) AS margin_pct FROM items GROUP BY k)
SELECT item, CAST(net AS DECIMAL(28,4)) AS net, margin_pct,
       CASE WHEN margin_pct IS NOT NULL
            THEN least(margin_pct / 100 * CAST(net AS DOUBLE), CAST(net AS DOUBLE) * 0.9) END
         AS capped_margin_value
FROM per ORDER BY net DESC, item LIMIT {params.TOP_ITEMS}
"""


def _top_dimension_sql(dim: str, n: int) -> str:
    return f"""
WITH {sql.CURRENT_LINES},
per AS (
  SELECT {dim}, coalesce(sum(net), 0) AS net FROM lines
  WHERE sold_at >= TIMESTAMP '{params.YEAR}-01-01' AND sold_at < TIMESTAMP '{params.YEAR + 1}-01-01'
    AND {dim} IS NOT NULL
  GROUP BY {dim}),
kept AS (SELECT * FROM per ORDER BY net DESC, {dim} LIMIT {n})
SELECT {dim}, CAST(net AS DECIMAL(28,4)) AS net, CAST(sum(net) OVER () AS DECIMAL(38,4)) AS total_net
FROM kept ORDER BY net DESC, {dim}
"""


TOP_CITIES_SQL = _top_dimension_sql("city", params.TOP_CITIES)
TOP_DEPARTMENTS_SQL = _top_dimension_sql("department", params.TOP_DEPARTMENTS)

TOP_ITEMS_PER_CITY_SQL = f"""
WITH {sql.CURRENT_LINES},
per AS (
  SELECT city, {sql.trimmed_key('item')} AS item, coalesce(sum(net), 0) AS net FROM lines
  WHERE sold_at >= TIMESTAMP '{params.YEAR}-01-01' AND sold_at < TIMESTAMP '{params.YEAR + 1}-01-01'
    AND city IS NOT NULL AND {sql.trimmed_key('item')} <> ''
  GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY net DESC, item) AS rank FROM per)
SELECT city, CAST(rank AS INTEGER) AS rank, item, CAST(net AS DECIMAL(28,4)) AS net
FROM ranked WHERE rank <= {params.TOP_ITEMS_PER_CITY}
"""

TOP_SELLERS_PER_DEPARTMENT_SQL = f"""
WITH {sql.CURRENT_LINES},
per AS (
  SELECT department, seller, coalesce(sum(net), 0) AS net FROM lines
  WHERE sold_at >= TIMESTAMP '{params.YEAR}-01-01' AND sold_at < TIMESTAMP '{params.YEAR + 1}-01-01'
    AND department IS NOT NULL AND seller IS NOT NULL
  GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY net DESC, seller) AS rank FROM per)
SELECT department, CAST(rank AS INTEGER) AS rank, seller, CAST(net AS DECIMAL(28,4)) AS net
FROM ranked WHERE rank <= {params.TOP_SELLERS_PER_DEPARTMENT}
"""

NET_ROLLUP_BY_DEPARTMENT_CITY_SQL = f"""
WITH {sql.CURRENT_LINES},
kept AS (
  SELECT department, city, net FROM lines
  WHERE sold_at >= TIMESTAMP '{params.YEAR}-01-01' AND sold_at < TIMESTAMP '{params.YEAR + 1}-01-01'
    AND department IS NOT NULL AND city IS NOT NULL)
SELECT 0 AS level, department, city, CAST(coalesce(sum(net), 0) AS DECIMAL(38,4)) AS net FROM kept GROUP BY 2, 3
UNION ALL
SELECT 1, department, NULL, CAST(coalesce(sum(net), 0) AS DECIMAL(38,4)) FROM kept GROUP BY 2
UNION ALL
SELECT 2, NULL, NULL, CAST(coalesce(sum(net), 0) AS DECIMAL(38,4)) FROM kept
"""
