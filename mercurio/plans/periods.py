"""Period reports: year-to-date comparisons, week-by-month matrices and monthly series.

All take the current invoice lines. Two periods are always read in one scan and split
with conditional aggregates, so a comparison never joins two aggregated halves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercurio import params
from mercurio.functions import (MONTH_NAMES, in_year, in_years, is_service, line_cost,
                                month_start, nonempty, one_year_earlier, ratio,
                                trimmed_key, ts_lit, week_of_month)
from mercurio.functions.measures import sum_or_zero
from mercurio.operators.current import materialize
from mercurio.operators.sequence import ranked_running_sum
from mercurio.plans import sql


def ytd_spans(as_of: dt.datetime) -> tuple[tuple[dt.datetime, dt.datetime], tuple[dt.datetime, dt.datetime]]:
    """(prior span, current span), both inclusive: 1 January to ``as_of``, a year apart."""
    current = (dt.datetime(as_of.year, 1, 1), as_of)
    prior = (dt.datetime(as_of.year - 1, 1, 1), one_year_earlier(as_of))
    return prior, current


def ytd_comparison(lines: DataFrame, key: str, as_of: dt.datetime) -> DataFrame:
    """Net per ``key`` year-to-date against the same span a year earlier, with the change.

    A key appears when it has a line in either span; the absent side is 0.
    """
    (p0, p1), (c0, c1) = ytd_spans(as_of)
    ts = F.col("sold_at")
    in_prior = (ts >= ts_lit(p0)) & (ts <= ts_lit(p1))
    in_current = (ts >= ts_lit(c0)) & (ts <= ts_lit(c1))
    kept = lines.where((in_prior | in_current) & F.col(key).isNotNull())
    per_key = kept.groupBy(key).agg(
        sum_or_zero(F.when(in_prior, F.col("net"))).alias("net_prior"),
        sum_or_zero(F.when(in_current, F.col("net"))).alias("net_current"))
    return per_key.withColumn("difference", F.col("net_current") - F.col("net_prior"))


def ytd_by(lines: DataFrame, dim: str, as_of: dt.datetime) -> DataFrame:
    """YTD comparison per stored text of ``dim`` (untrimmed), by ``net_current`` ascending."""
    return ytd_comparison(lines, dim, as_of).orderBy("net_current", dim)


def ytd_by_item(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """YTD comparison per trimmed item key; service codes are kept."""
    keyed = lines.withColumn("item", nonempty(trimmed_key("item")))
    return ytd_comparison(keyed, "item", as_of)


def _month_matrix(lines: DataFrame, groups: list[str], as_of: dt.date) -> DataFrame:
    """Week-of-month by month net for the year of ``as_of`` and the one before.

    The few (groups, year, week, month) cells are aggregated first; the week spine, the
    pivot and the greatest week all derive from that small aggregate.
    """
    y = as_of.year
    kept = lines.where(in_years("sold_at", y - 1, y))
    for g in groups:
        kept = kept.where(F.col(g).isNotNull())
    cells = (kept.select(*groups, F.year("sold_at").alias("year"),
                         week_of_month("sold_at").alias("week"),
                         F.month("sold_at").alias("mon"), "net")
             .groupBy(*groups, "year", "week", "mon").agg(sum_or_zero("net").alias("net")))
    top_week = cells.agg(F.max("week").alias("top_week"))
    present = cells.select(*groups, "year").distinct()
    # ``top_week`` is a single row, so broadcasting it is always safe.
    spine = (present.crossJoin(F.broadcast(top_week))
             .select(*groups, "year", F.explode(F.sequence(F.lit(1), F.col("top_week"))).alias("week")))
    pivot = cells.groupBy(*groups, "year", "week").pivot("mon", list(range(1, 13))).agg(F.first("net"))
    joined = spine.join(pivot, [*groups, "year", "week"], "left")
    months = [F.coalesce(F.col(str(m)), F.lit(0)).cast("decimal(28,4)").alias(MONTH_NAMES[m - 1])
              for m in range(1, 13)]
    out = joined.select(*groups, F.col("year").cast("int").alias("year"),
                        F.col("week").cast("int").alias("week"), *months)
    total = sum((F.col(n) for n in MONTH_NAMES[1:]), F.col(MONTH_NAMES[0]))
    return out.withColumn("total", total.cast("decimal(38,4)"))


def weekly_sales_matrix(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Matrix of net by week of month (rows) and month (columns), as-of year first.

    Each year with lines gets weeks 1 to the greatest week seen over both years; lines
    after ``as_of`` in its year are included.
    """
    m = _month_matrix(lines, [], as_of)
    return m.orderBy(F.desc("year"), "week")


def weekly_sales_matrix_by_seller(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """The weekly matrix built separately for every seller (stored text)."""
    return _month_matrix(lines, ["seller"], as_of)


def monthly_cumulative_net(lines: DataFrame) -> DataFrame:
    """Net per calendar month with the running total from January, for every year with lines.

    Months without lines are 0. The running total is a window over at most 12 rows per
    year.
    """
    dated = lines.where(F.col("sold_at").isNotNull())
    per_month = (dated.groupBy(F.year("sold_at").alias("yr"), F.month("sold_at").alias("mon"))
                 .agg(sum_or_zero("net").alias("net")))
    years = per_month.select("yr").distinct()
    spine = years.select("yr", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mon"))
    full = spine.join(per_month, ["yr", "mon"], "left").select(
        F.col("yr").cast("int").alias("yr"), F.col("mon").cast("int").alias("mon"),
        F.coalesce(F.col("net"), F.lit(0)).cast("decimal(28,4)").alias("net"))
    w = Window.partitionBy("yr").orderBy("mon").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.withColumn("net_cum", F.sum("net").over(w).cast("decimal(38,4)"))


def yoy_monthly_by_city(lines: DataFrame, year: int) -> DataFrame:
    """Net per city and month of ``year`` against the same month of the year before."""
    kept = lines.where(in_years("sold_at", year - 1, year) & F.col("city").isNotNull())
    yr = F.year("sold_at")
    per = kept.groupBy("city", F.month("sold_at").cast("int").alias("mon")).agg(
        sum_or_zero(F.when(yr == year - 1, F.col("net"))).alias("net_prior"),
        sum_or_zero(F.when(yr == year, F.col("net"))).alias("net_current"))
    return per.withColumn("difference", F.col("net_current") - F.col("net_prior"))


def seller_monthly_net(lines: DataFrame) -> DataFrame:
    """Net and line count per seller and calendar month over all history."""
    kept = lines.where(F.col("sold_at").isNotNull() & F.col("seller").isNotNull())
    return kept.groupBy("seller", month_start("sold_at").alias("month_start")).agg(
        sum_or_zero("net").alias("net"), F.count(F.lit(1)).alias("lines"))


def seller_active_months(lines: DataFrame) -> DataFrame:
    """Per seller and year: months with a real sale (qty > 0), net and lines."""
    kept = lines.where(F.col("sold_at").isNotNull() & F.col("seller").isNotNull())
    return kept.groupBy("seller", F.year("sold_at").cast("int").alias("yr")).agg(
        F.count_distinct(F.when(F.col("qty") > 0, F.month("sold_at"))).alias("active_months"),
        sum_or_zero("net").alias("net"), F.count(F.lit(1)).alias("lines"))


def margin_by_product_line_month(lines: DataFrame) -> DataFrame:
    """Net, cost and margin % per product line and calendar month."""
    kept = lines.where(F.col("sold_at").isNotNull() & F.col("product_line").isNotNull())
    per = kept.groupBy("product_line", F.year("sold_at").cast("int").alias("yr"),
                       F.month("sold_at").cast("int").alias("mon")).agg(
        sum_or_zero("net").alias("net"), sum_or_zero(line_cost()).alias("total_cost"))
    return per.withColumn("margin_pct", ratio(F.col("net") - F.col("total_cost"), F.col("net")) * 100.0)


def service_revenue_by_month(lines: DataFrame) -> DataFrame:
    """Monthly net of service codes (freight, maintenance, design) against all net."""
    kept = lines.where(F.col("sold_at").isNotNull())
    service = is_service(trimmed_key("item"))
    per = kept.groupBy(F.year("sold_at").cast("int").alias("yr"),
                       F.month("sold_at").cast("int").alias("mon")).agg(
        sum_or_zero(F.when(service, F.col("net"))).alias("service_net"),
        sum_or_zero("net").alias("total_net"))
    return per.withColumn("service_share", ratio(F.col("service_net"), F.col("total_net")))


def monthly_units_by_item(lines: DataFrame) -> DataFrame:
    """Units, net and lines per item key and calendar month: the demand series."""
    kept = (lines.where(F.col("sold_at").isNotNull())
            .withColumn("item", nonempty(trimmed_key("item"))).where(F.col("item").isNotNull()))
    return kept.groupBy("item", month_start("sold_at").alias("month_start")).agg(
        sum_or_zero("qty").alias("units"), sum_or_zero("net").alias("net"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.bool_or(F.col("qty") > 0), F.lit(False)).alias("active"))


def returns_by_item(lines: DataFrame) -> DataFrame:
    """Returned units and value per item against units shipped, for items with returns."""
    kept = (lines.where(F.col("qty").isNotNull())
            .withColumn("item", nonempty(trimmed_key("item"))).where(F.col("item").isNotNull()))
    is_return = F.col("qty") < 0
    per = kept.groupBy("item").agg(
        sum_or_zero(F.when(F.col("qty") > 0, F.col("qty"))).alias("shipped_units"),
        (-sum_or_zero(F.when(is_return, F.col("qty")))).alias("returned_units"),
        F.count(F.when(is_return, F.lit(1))).alias("return_lines"),
        (-sum_or_zero(F.when(is_return, F.col("net")))).alias("returned_net"))
    per = per.where(F.col("return_lines") > 0)
    return per.withColumn("return_rate", ratio(F.col("returned_units"), F.col("shipped_units")))


def abc_classification(lines: DataFrame, year: int) -> DataFrame:
    """A/B/C class of each item with positive net in ``year`` by cumulative share of net.

    A up to 80% of net, B up to 95%, C beyond. The global ranking uses a range-partitioned
    running sum, never a single-task window.
    """
    kept = (lines.where(in_year("sold_at", year))
            .withColumn("item", nonempty(trimmed_key("item"))).where(F.col("item").isNotNull()))
    per_item = kept.groupBy("item").agg(sum_or_zero("net").alias("net")).where(F.col("net") > 0)
    per_item = materialize(per_item)  # read for the total and for the ranking
    total = per_item.agg(F.sum("net").alias("_total"))
    ranked = ranked_running_sum(per_item, [F.desc("net"), F.asc("item")], "net")
    # ``total`` is a single row, so broadcasting it is always safe.
    out = ranked.crossJoin(F.broadcast(total))
    share = F.col("net").cast("double") / F.col("_total").cast("double")
    cum = F.col("running").cast("double") / F.col("_total").cast("double")
    out = out.select("item", "net", "rank", share.alias("share"), cum.alias("cum_share"))
    cls = F.when(F.col("cum_share") <= 0.80, "A").when(F.col("cum_share") <= 0.95, "B").otherwise("C")
    return out.withColumn("abc_class", cls)


def _ytd_sql(key_expr: str, key: str, order: bool) -> str:
    (p0, p1), (c0, c1) = ytd_spans(params.AS_OF)
    tail = f"ORDER BY net_current, {key}" if order else ""
    return f"""
WITH {sql.CURRENT_LINES},
kept AS (
  SELECT {key_expr} AS {key}, net,
         sold_at BETWEEN TIMESTAMP '{p0}' AND TIMESTAMP '{p1}' AS p,
         sold_at BETWEEN TIMESTAMP '{c0}' AND TIMESTAMP '{c1}' AS c
  FROM lines),
per AS (
  SELECT {key}, CAST(coalesce(sum(CASE WHEN p THEN net END), 0) AS DECIMAL(28,4)) AS net_prior,
         CAST(coalesce(sum(CASE WHEN c THEN net END), 0) AS DECIMAL(28,4)) AS net_current
  FROM kept WHERE (p OR c) AND {key} IS NOT NULL AND {key} <> '' GROUP BY {key})
SELECT {key}, net_prior, net_current, CAST(net_current - net_prior AS DECIMAL(29,4)) AS difference
FROM per {tail}
"""


YTD_BY_SELLER_SQL = _ytd_sql("seller", "seller", True)
YTD_BY_CITY_SQL = _ytd_sql("city", "city", True)
YTD_BY_DEPARTMENT_SQL = _ytd_sql("department", "department", True)
YTD_BY_PRODUCT_LINE_SQL = _ytd_sql("product_line", "product_line", True)
YTD_BY_ITEM_SQL = _ytd_sql(sql.trimmed_key("item"), "item", False)

_WEEK_SQL = "(day(sold_at) + isodow(date_trunc('month', sold_at)) - 2) // 7 + 1"


def _matrix_sql(groups: list[str], order: bool) -> str:
    y = params.AS_OF.year
    g = "".join(f"{c}, " for c in groups)
    not_null = "".join(f" AND {c} IS NOT NULL" for c in groups)
    months = ",\n       ".join(
        f"CAST(coalesce(sum(CASE WHEN mon = {m} THEN net END), 0) AS DECIMAL(28,4)) AS {MONTH_NAMES[m - 1]}"
        for m in range(1, 13))
    total = " + ".join(MONTH_NAMES)
    join_on = " AND ".join([f"s.{c} = k.{c}" for c in groups] + ["s.year = k.year", "s.week = k.week"])
    tail = "ORDER BY year DESC, week" if order else ""
    sg = "".join(f"s.{c}, " for c in groups)
    return f"""
WITH {sql.CURRENT_LINES},
kept AS (
  SELECT {g}CAST(year(sold_at) AS INTEGER) AS year, CAST({_WEEK_SQL} AS INTEGER) AS week,
         month(sold_at) AS mon, net
  FROM lines WHERE sold_at >= TIMESTAMP '{y - 1}-01-01' AND sold_at < TIMESTAMP '{y + 1}-01-01'{not_null}),
spine AS (
  SELECT {g}year, CAST(w AS INTEGER) AS week
  FROM (SELECT DISTINCT {g}year FROM kept), range(1, (SELECT max(week) FROM kept) + 1) t(w)),
mat AS (
  SELECT {sg}s.year, s.week,
       {months}
  FROM spine s LEFT JOIN kept k ON {join_on}
  GROUP BY {sg}s.year, s.week)
SELECT *, CAST({total} AS DECIMAL(38,4)) AS total FROM mat {tail}
"""


WEEKLY_SALES_MATRIX_SQL = _matrix_sql([], True)
WEEKLY_SALES_MATRIX_BY_SELLER_SQL = _matrix_sql(["seller"], False)

MONTHLY_CUMULATIVE_NET_SQL = f"""
WITH {sql.CURRENT_LINES},
per AS (SELECT year(sold_at) AS yr, month(sold_at) AS mon, coalesce(sum(net), 0) AS net
        FROM lines WHERE sold_at IS NOT NULL GROUP BY 1, 2),
spine AS (SELECT yr, m AS mon FROM (SELECT DISTINCT yr FROM per), range(1, 13) t(m)),
full_ AS (SELECT s.yr, s.mon, CAST(coalesce(p.net, 0) AS DECIMAL(28,4)) AS net
          FROM spine s LEFT JOIN per p ON s.yr = p.yr AND s.mon = p.mon)
SELECT CAST(yr AS INTEGER) AS yr, CAST(mon AS INTEGER) AS mon, net,
       CAST(sum(net) OVER (PARTITION BY yr ORDER BY mon) AS DECIMAL(38,4)) AS net_cum
FROM full_
"""

YOY_MONTHLY_BY_CITY_SQL = f"""
WITH {sql.CURRENT_LINES},
per AS (
  SELECT city, CAST(month(sold_at) AS INTEGER) AS mon,
         CAST(coalesce(sum(CASE WHEN year(sold_at) = {params.YEAR - 1} THEN net END), 0) AS DECIMAL(28,4)) AS net_prior,
         CAST(coalesce(sum(CASE WHEN year(sold_at) = {params.YEAR} THEN net END), 0) AS DECIMAL(28,4)) AS net_current
  FROM lines
  WHERE city IS NOT NULL AND sold_at >= TIMESTAMP '{params.YEAR - 1}-01-01'
    AND sold_at < TIMESTAMP '{params.YEAR + 1}-01-01'
  GROUP BY 1, 2)
SELECT *, CAST(net_current - net_prior AS DECIMAL(29,4)) AS difference FROM per
"""

SELLER_MONTHLY_NET_SQL = f"""
WITH {sql.CURRENT_LINES}
SELECT seller, CAST(date_trunc('month', sold_at) AS DATE) AS month_start,
       CAST(coalesce(sum(net), 0) AS DECIMAL(28,4)) AS net, count(*) AS lines
FROM lines WHERE sold_at IS NOT NULL AND seller IS NOT NULL GROUP BY 1, 2
"""

SELLER_ACTIVE_MONTHS_SQL = f"""
WITH {sql.CURRENT_LINES}
SELECT seller, CAST(year(sold_at) AS INTEGER) AS yr,
       count(DISTINCT CASE WHEN qty > 0 THEN month(sold_at) END) AS active_months,
       CAST(coalesce(sum(net), 0) AS DECIMAL(28,4)) AS net, count(*) AS lines
FROM lines WHERE sold_at IS NOT NULL AND seller IS NOT NULL GROUP BY 1, 2
"""

MARGIN_BY_PRODUCT_LINE_MONTH_SQL = f"""
WITH {sql.CURRENT_LINES},
per AS (
  SELECT product_line, CAST(year(sold_at) AS INTEGER) AS yr, CAST(month(sold_at) AS INTEGER) AS mon,
         coalesce(sum(net), 0) AS net, coalesce(sum(unit_cost * qty), 0) AS total_cost
  FROM lines WHERE sold_at IS NOT NULL AND product_line IS NOT NULL GROUP BY 1, 2, 3)
SELECT product_line, yr, mon, CAST(net AS DECIMAL(28,4)) AS net, CAST(total_cost AS DECIMAL(38,6)) AS total_cost,
       CAST(net - total_cost AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0) * 100 AS margin_pct
FROM per
"""

SERVICE_REVENUE_BY_MONTH_SQL = f"""
WITH {sql.CURRENT_LINES},
per AS (
  SELECT CAST(year(sold_at) AS INTEGER) AS yr, CAST(month(sold_at) AS INTEGER) AS mon,
         CAST(coalesce(sum(CASE WHEN regexp_matches({sql.trimmed_key('item')}, 'FLETE|MANTENIMIENTO|DISEÑO')
                                THEN net END), 0) AS DECIMAL(28,4)) AS service_net,
         CAST(coalesce(sum(net), 0) AS DECIMAL(28,4)) AS total_net
  FROM lines WHERE sold_at IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(service_net AS DOUBLE) / nullif(CAST(total_net AS DOUBLE), 0) AS service_share FROM per
"""

MONTHLY_UNITS_BY_ITEM_SQL = f"""
WITH {sql.CURRENT_LINES},
kept AS (SELECT {sql.trimmed_key('item')} AS item, sold_at, qty, net FROM lines WHERE sold_at IS NOT NULL)
SELECT item, CAST(date_trunc('month', sold_at) AS DATE) AS month_start,
       CAST(coalesce(sum(qty), 0) AS DECIMAL(22,2)) AS units, CAST(coalesce(sum(net), 0) AS DECIMAL(28,4)) AS net,
       count(*) AS lines, coalesce(bool_or(qty > 0), false) AS active
FROM kept WHERE item IS NOT NULL AND item <> '' GROUP BY 1, 2
"""

RETURNS_BY_ITEM_SQL = f"""
WITH {sql.CURRENT_LINES},
kept AS (SELECT {sql.trimmed_key('item')} AS item, qty, net FROM lines WHERE qty IS NOT NULL),
per AS (
  SELECT item,
         CAST(coalesce(sum(CASE WHEN qty > 0 THEN qty END), 0) AS DECIMAL(22,2)) AS shipped_units,
         CAST(-coalesce(sum(CASE WHEN qty < 0 THEN qty END), 0) AS DECIMAL(22,2)) AS returned_units,
         count(CASE WHEN qty < 0 THEN 1 END) AS return_lines,
         CAST(-coalesce(sum(CASE WHEN qty < 0 THEN net END), 0) AS DECIMAL(28,4)) AS returned_net
  FROM kept WHERE item IS NOT NULL AND item <> '' GROUP BY 1)
SELECT *, CAST(returned_units AS DOUBLE) / nullif(CAST(shipped_units AS DOUBLE), 0) AS return_rate
FROM per WHERE return_lines > 0
"""

ABC_CLASSIFICATION_SQL = f"""
WITH {sql.CURRENT_LINES},
per AS (
  SELECT {sql.trimmed_key('item')} AS item, coalesce(sum(net), 0) AS net FROM lines
  WHERE sold_at >= TIMESTAMP '{params.YEAR}-01-01' AND sold_at < TIMESTAMP '{params.YEAR + 1}-01-01'
  GROUP BY 1),
pos AS (SELECT * FROM per WHERE item IS NOT NULL AND item <> '' AND net > 0),
ranked AS (
  SELECT item, net, CAST(row_number() OVER (ORDER BY net DESC, item) AS INTEGER) AS rank,
         CAST(net AS DOUBLE) / CAST(sum(net) OVER () AS DOUBLE) AS share,
         CAST(sum(net) OVER (ORDER BY net DESC, item ROWS UNBOUNDED PRECEDING) AS DOUBLE)
           / CAST(sum(net) OVER () AS DOUBLE) AS cum_share
  FROM pos)
SELECT item, CAST(net AS DECIMAL(28,4)) AS net, rank, share, cum_share,
       CASE WHEN cum_share <= 0.80 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
