"""Load quality: the current lines table, enrichment, audits and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.functions import (alnum_key, is_service, line_cost, margin_pct, month_name,
                                month_start, nonempty, strip_ws, trimmed_key, unit_price,
                                week_of_month)
from mercurio.operators import current_lines
from mercurio.operators.current import LINE_COLUMNS, clustered, materialize
from mercurio.operators.order_stats import kth_smallest
from mercurio.plans import sql
from mercurio.plans.inventory import keyed
from mercurio.plans.pricing import real_sales

ENRICHED_COLUMNS = ("source_file", "row_no", "sold_at", "item_key", "alnum_key", "description",
                    "seller", "city", "department", "product_line", "qty", "net", "unit_cost",
                    "line_cost", "margin_pct", "unit_price", "is_service", "yr", "mon",
                    "month_start", "month_name", "week_of_month")


def invoice_current_lines(stored: DataFrame) -> DataFrame:
    """One row per (source_file, row_no) of every workbook's newest load, all columns kept."""
    return current_lines(stored).select(*LINE_COLUMNS)


def clean_invoice_lines(lines: DataFrame) -> DataFrame:
    """Current lines enriched once with keys, cost, margin, unit price and calendar buckets.

    Written partitioned by month (see :func:`write_clean_lines`), this table lets every
    report skip de-duplication and read only the months it needs.
    """
    key = trimmed_key("item")
    return lines.select(
        "source_file", "row_no", "sold_at",
        nonempty(key).alias("item_key"), nonempty(alnum_key("item")).alias("alnum_key"),
        strip_ws("description").alias("description"),
        "seller", "city", "department", "product_line", "qty", "net", "unit_cost",
        line_cost().alias("line_cost"), margin_pct().alias("margin_pct"),
        unit_price().alias("unit_price"),
        (F.coalesce(nonempty(key).rlike("FLETE|MANTENIMIENTO|DISEÑO"), F.lit(False))).alias("is_service"),
        F.year("sold_at").cast("int").alias("yr"), F.month("sold_at").cast("int").alias("mon"),
        month_start("sold_at").alias("month_start"), month_name("sold_at").alias("month_name"),
        week_of_month("sold_at").alias("week_of_month"))


def write_clean_lines(enriched: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the enriched lines as Parquet partitioned by ``month_start``.

    Lines are clustered by month before writing, so a month's folder gets few files, and a
    month too large for one task is split among several.
    """
    (clustered(enriched, "month_start").write.mode(mode)
     .partitionBy("month_start").parquet(path))


def _file_month(source_file: str = "source_file") -> F.Column:
    digits = F.regexp_extract(F.col(source_file), r"([0-9]{6})\.xlsx$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMM"))


def invoice_quality_audit(lines: DataFrame) -> DataFrame:
    """Per workbook: lines, and counts of missing or suspect values and late-posted lines.

    A line is late when sold before the first day of the month its workbook covers
    (the ``yyyymm`` before ``.xlsx`` in its name).
    """
    no_item = nonempty(strip_ws("item")).isNull()
    late = F.col("sold_at") < _file_month().cast("timestamp_ntz")
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("sold_at").isNull(), 1)).alias("no_date"),
        F.count(F.when(no_item, 1)).alias("no_item"),
        F.count(F.when(F.col("qty").isNull(), 1)).alias("no_qty"),
        F.count(F.when(F.col("net").isNull(), 1)).alias("no_net"),
        F.count(F.when(F.col("unit_cost").isNull(), 1)).alias("no_cost"),
        F.count(F.when(F.col("net") == 0, 1)).alias("zero_net"),
        F.count(F.when(F.col("qty") < 0, 1)).alias("returns"),
        F.count(F.when(late, 1)).alias("late"))


def write_quarantine(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the lines set aside by :func:`quarantine_lines`, partitioned by workbook."""
    clustered(quarantine_lines(lines), "source_file").write.mode(mode).partitionBy("source_file").parquet(path)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines no report can use (no sale time, item, quantity or net), with the reasons."""
    reasons = F.concat_ws(",",
                          F.when(F.col("sold_at").isNull(), F.lit("no_date")),
                          F.when(nonempty(strip_ws("item")).isNull(), F.lit("no_item")),
                          F.when(F.col("qty").isNull(), F.lit("no_qty")),
                          F.when(F.col("net").isNull(), F.lit("no_net")))
    return lines.withColumn("reason", reasons).where(F.col("reason") != "")


def duplicate_line_audit(stored: DataFrame) -> DataFrame:
    """Per workbook: loads, stored rows, exact repeats, superseded rows and current rows.

    Rows equal in (source_file, row_no, loaded_at) are copies, so distinct rows are
    counted on those keys; everything is a chain of aggregates, with no join.
    """
    copies = stored.groupBy("source_file", "loaded_at", "row_no").agg(F.count(F.lit(1)).alias("copies"))
    per_load = copies.groupBy("source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").alias("stored_rows"))
    per_file = per_load.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loads"), F.sum("stored_rows").alias("stored_rows"),
        F.sum("distinct_rows").alias("all_distinct"),
        F.max_by("distinct_rows", "loaded_at").alias("current_rows"))
    return per_file.select(
        "source_file", "loads", F.col("stored_rows").cast("long").alias("stored_rows"),
        (F.col("stored_rows") - F.col("all_distinct")).cast("long").alias("repeated_rows"),
        (F.col("all_distinct") - F.col("current_rows")).cast("long").alias("superseded_rows"),
        F.col("current_rows").cast("long").alias("current_rows"))


def unit_price_outliers(lines: DataFrame, min_lines: int = 5, factor: float = 3.0) -> DataFrame:
    """Real-sale lines whose unit price is over ``factor`` times, or under 1/``factor`` of,
    the item's median unit price (the ceil(n/2)-th smallest), for items with at least
    ``min_lines`` lines and a positive median.
    """
    # The narrow priced lines are read twice (medians, outliers): compute once.
    priced = materialize(keyed(real_sales(lines)).select(
        "source_file", "row_no", "item", "sold_at", unit_price().alias("unit_price")))
    medians = kth_smallest(priced, ["item"], "unit_price", 0.5)
    # As a written table its size in bytes decides how it is joined, and a frequent item can be split.
    medians = materialize(medians.where((F.col("n") >= min_lines) & (F.col("kth") > 0)).select(
        "item", F.col("kth").alias("median_price")))
    joined = priced.join(medians, "item")
    far = (F.col("unit_price") > F.col("median_price") * factor) | \
          (F.col("unit_price") < F.col("median_price") / factor)
    return joined.where(far).select(
        "source_file", "row_no", "item", "sold_at", "unit_price", "median_price",
        (F.col("unit_price") / F.col("median_price")).alias("ratio"))


INVOICE_CURRENT_LINES_SQL = f"""
WITH {sql.CURRENT_LINES}
SELECT * FROM lines
"""

CLEAN_INVOICE_LINES_SQL = f"""
WITH {sql.CURRENT_LINES},
k AS (SELECT *, {sql.trimmed_key('item')} AS tk, {sql.alnum_key('item')} AS ak FROM lines)
SELECT source_file, row_no, sold_at, nullif(tk, '') AS item_key, nullif(ak, '') AS alnum_key,
       {sql.strip_ws('description')} AS description, seller, city, department, product_line, qty, net,
       unit_cost, CAST(unit_cost * qty AS DECIMAL(31,6)) AS line_cost,
       CAST(net - unit_cost * qty AS DOUBLE) / nullif(CAST(net AS DOUBLE), 0) * 100 AS margin_pct,
       CAST(net AS DOUBLE) / nullif(CAST(qty AS DOUBLE), 0) AS unit_price,
       coalesce(regexp_matches(nullif(tk, ''), 'FLETE|MANTENIMIENTO|DISEÑO'), false) AS is_service,
       CAST(year(sold_at) AS INTEGER) AS yr, CAST(month(sold_at) AS INTEGER) AS mon,
       CAST(date_trunc('month', sold_at) AS DATE) AS month_start,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre',
        'Noviembre','Diciembre'][month(sold_at)] AS month_name,
       CAST((day(sold_at) + isodow(date_trunc('month', sold_at)) - 2) // 7 + 1 AS INTEGER) AS week_of_month
FROM k
"""

INVOICE_QUALITY_AUDIT_SQL = f"""
WITH {sql.CURRENT_LINES},
k AS (SELECT *, CAST(strptime(regexp_extract(source_file, '([0-9]{{6}})\\.xlsx$', 1), '%Y%m') AS TIMESTAMP) AS fm
      FROM lines)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE sold_at IS NULL) AS no_date,
       count(*) FILTER (WHERE item IS NULL OR {sql.strip_ws('item')} = '') AS no_item,
       count(*) FILTER (WHERE qty IS NULL) AS no_qty, count(*) FILTER (WHERE net IS NULL) AS no_net,
       count(*) FILTER (WHERE unit_cost IS NULL) AS no_cost, count(*) FILTER (WHERE net = 0) AS zero_net,
       count(*) FILTER (WHERE qty < 0) AS returns, count(*) FILTER (WHERE sold_at < fm) AS late
FROM k GROUP BY source_file
"""

DUPLICATE_LINE_AUDIT_SQL = """
WITH newest AS (SELECT source_file, max(loaded_at) AS m FROM invoice_lines GROUP BY 1),
d AS (SELECT DISTINCT * FROM invoice_lines),
per AS (
  SELECT d.source_file, count(DISTINCT d.loaded_at) AS loads,
         count(*) FILTER (WHERE d.loaded_at < n.m) AS superseded_rows,
         count(*) FILTER (WHERE d.loaded_at = n.m) AS current_rows
  FROM d JOIN newest n ON d.source_file = n.source_file GROUP BY 1),
stored AS (SELECT source_file, count(*) AS stored_rows FROM invoice_lines GROUP BY 1)
SELECT p.source_file, p.loads, s.stored_rows,
       s.stored_rows - p.superseded_rows - p.current_rows AS repeated_rows,
       p.superseded_rows, p.current_rows
FROM per p JOIN stored s ON p.source_file = s.source_file
"""

UNIT_PRICE_OUTLIERS_SQL = f"""
WITH {sql.CURRENT_LINES},
k AS (SELECT source_file, row_no, {sql.trimmed_key('item')} AS item, sold_at,
             CAST(net AS DOUBLE) / CAST(qty AS DOUBLE) AS unit_price
      FROM lines WHERE qty > 0 AND net IS NOT NULL AND sold_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY unit_price) AS rn, count(*) OVER (PARTITION BY item) AS n
      FROM k WHERE item <> ''),
med AS (SELECT item, unit_price AS median_price FROM r WHERE n >= 5 AND rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT k.source_file, k.row_no, k.item, k.sold_at, k.unit_price, m.median_price, k.unit_price / m.median_price AS ratio
FROM k JOIN med m ON k.item = m.item
WHERE m.median_price > 0 AND (k.unit_price > 3 * m.median_price OR k.unit_price < m.median_price / 3)
"""

INVOICE_QUARANTINE_SQL = f"""
WITH {sql.CURRENT_LINES},
r AS (SELECT *, concat_ws(',', CASE WHEN sold_at IS NULL THEN 'no_date' END,
                          CASE WHEN item IS NULL OR {sql.strip_ws('item')} = '' THEN 'no_item' END,
                          CASE WHEN qty IS NULL THEN 'no_qty' END, CASE WHEN net IS NULL THEN 'no_net' END) AS reason
      FROM lines)
SELECT * FROM r WHERE reason <> ''
"""
