"""Price lines in the text of price-list PDF pages.

A priced line is a code (A-Z, digits, ``-``, ``/``, ``.``), whitespace, the shortest
description, and a price of digits, points and commas at the end; the strict reading
requires a ``$`` before the price, the lenient one does not (so ``Q1 PANEL 60X60``
reads as a price of 60). Prices use points for thousands and a comma for decimals.
Pages are split into lines with built-in functions and matched with Java regular
expressions, entirely on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.functions import digits_price, strip_ws

_WS = r"[\t\n\x0B\f\r\x85\p{Z}]"
# Code, whitespace, shortest description, optional whitespace, '$', digits.
STRICT_LINE = rf"(?s)^([A-Z0-9\-/.]+){_WS}+(.*?){_WS}*\${_WS}*([0-9.,]+)$"
# The same with the '$' optional.
LENIENT_LINE = rf"(?s)^([A-Z0-9\-/.]+){_WS}+(.*?){_WS}*\$?{_WS}*([0-9.,]+)$"

COLUMNS = ["doc_id", "page_no", "line_no", "item", "description", "price"]


def page_lines(pages: DataFrame) -> DataFrame:
    """Every line of every page, numbered from 1 and stripped of outer whitespace."""
    exploded = pages.select("doc_id", "page_no", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    return exploded.select("doc_id", "page_no", (F.col("pos") + 1).cast("long").alias("line_no"),
                           strip_ws("line").alias("line"))


def _extract(pages: DataFrame, pattern: str) -> DataFrame:
    lines = page_lines(pages).where(F.col("line").rlike(pattern))
    return lines.select(
        "doc_id", "page_no", "line_no",
        F.regexp_extract("line", pattern, 1).alias("item"),
        strip_ws(F.regexp_extract("line", pattern, 2)).alias("description"),
        digits_price(F.regexp_extract("line", pattern, 3)).alias("price"))


def price_lines_strict(pages: DataFrame) -> DataFrame:
    """Priced lines that print a ``$`` before the price."""
    return _extract(pages, STRICT_LINE)


def price_lines_lenient(pages: DataFrame) -> DataFrame:
    """Priced lines with or without ``$``: trailing digits may be read as the price."""
    return _extract(pages, LENIENT_LINE)


def first_nonempty_source(pages: DataFrame) -> DataFrame:
    """Per document, the strict lines if the strict reading finds any, else the lenient ones."""
    strict = price_lines_strict(pages).withColumn("source", F.lit("strict"))
    lenient = price_lines_lenient(pages).withColumn("source", F.lit("lenient"))
    strict_docs = strict.select("doc_id").distinct()
    return strict.unionByName(lenient.join(strict_docs, "doc_id", "left_anti"))


_SQL_WS = _WS
_SQL_STRICT = rf"^([A-Z0-9\-/.]+){_SQL_WS}+(.*?){_SQL_WS}*\${_SQL_WS}*([0-9.,]+)$"
_SQL_LENIENT = rf"^([A-Z0-9\-/.]+){_SQL_WS}+(.*?){_SQL_WS}*\$?{_SQL_WS}*([0-9.,]+)$"


def _lines_sql(pattern: str) -> str:
    return f"""
WITH parts AS (SELECT doc_id, page_no, string_split(text, chr(10)) AS parts FROM price_pages),
l AS (
  SELECT doc_id, page_no, CAST(i AS BIGINT) AS line_no, parts[i] AS raw
  FROM (SELECT doc_id, page_no, parts, unnest(generate_series(1, len(parts))) AS i FROM parts)),
s AS (SELECT doc_id, page_no, line_no,
             regexp_replace(raw, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'gs') AS line FROM l),
m AS (SELECT *, regexp_extract(line, '(?s){pattern}', ['item', 'd', 'p']) AS g FROM s
      WHERE regexp_full_match(line, '(?s){pattern}')),
p AS (SELECT doc_id, page_no, line_no, g.item AS item,
             regexp_replace(g.d, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'gs') AS description,
             replace(replace(g.p, '.', ''), ',', '.') AS pt FROM m)
SELECT doc_id, page_no, line_no, item, description,
       CASE WHEN regexp_matches(pt, '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(pt AS DOUBLE) END AS price
FROM p
"""


PRICE_LINES_STRICT_SQL = _lines_sql(_SQL_STRICT)
PRICE_LINES_LENIENT_SQL = _lines_sql(_SQL_LENIENT)

FIRST_NONEMPTY_SOURCE_SQL = f"""
WITH s AS ({PRICE_LINES_STRICT_SQL}),
l AS ({PRICE_LINES_LENIENT_SQL})
SELECT *, 'strict' AS source FROM s
UNION ALL
SELECT *, 'lenient' AS source FROM l WHERE doc_id NOT IN (SELECT doc_id FROM s)
"""
