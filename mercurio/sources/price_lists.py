"""One standard price-list table from every kind of source file.

Delimited files, price-list workbook sheets and PDF page text each yield rows of
``(source_kind, source, position, item, description, list_price)``; codes become trimmed,
upper-cased keys and the first row per (source, key) in source order is kept.

Prices: by default (``reading="auto"``) a text grouped in thousands is read with its
grouping, ``$ 12.500`` and ``1.234,56`` with points for thousands and ``12,500.00`` with
commas for thousands; anything else is read leniently (:func:`clean_price`). Callers can
force ``"lenient"`` or ``"comma"`` instead. PDF prices are decimal-comma numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.functions import clean_price, comma_price, nonempty, strip_ws, trimmed_key
from mercurio.operators import bounded_broadcast, first_per_key
from mercurio.sources.delimited import price_file_roles, price_file_rows
from mercurio.sources.pdf_text import first_nonempty_source
from mercurio.sources.sheets import HEADER_BROADCAST_MAX_ROWS, PRICE_LIST_PREFIX, key_column_by_overlap, map_columns

STANDARD_COLUMNS = ["source_kind", "source", "page", "position", "item", "description", "list_price"]

# Thousands grouped with points, optional decimal comma: '12.500', '1.234,56'; or a bare
# decimal comma: '99,50'.
_POINT_GROUPS = r"^-?([0-9]{1,3}(\.[0-9]{3})+(,[0-9]+)?|[0-9]+,[0-9]+)$"
# Thousands grouped with commas, optional decimal point: '12,500.00'.
_COMMA_GROUPS = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$"


def price_from_text(text: F.Column, reading: str = "auto") -> F.Column:
    """List price of a typed price text, as decimal(18,4); NULL when unreadable."""
    if reading == "lenient":
        return clean_price(text)
    number = F.regexp_replace(strip_ws(text), r"^\$[\t\n\x0B\f\r\x85\p{Z}]*", "")
    as_comma = comma_price(number).cast("decimal(18,4)")
    if reading == "comma":
        return as_comma
    if reading != "auto":
        raise ValueError(f"unknown price reading {reading!r}")
    return (F.when(number.rlike(_POINT_GROUPS), as_comma)
            .when(number.rlike(_COMMA_GROUPS), clean_price(F.regexp_replace(number, ",", "")))
            .otherwise(clean_price(text)))


def _from_delimited(list_lines: DataFrame, reading: str) -> DataFrame:
    rows = price_file_rows(list_lines, price_file_roles(list_lines))
    return rows.select(F.lit("delimited").alias("source_kind"), F.col("file").alias("source"),
                       F.lit(1).cast("long").alias("page"), F.col("line_no").alias("position"), F.col("item").alias("code"),
                       "description", price_from_text(F.col("price_text"), reading).alias("list_price"))


def _from_sheets(cells: DataFrame, reading: str, sold_keys: DataFrame | None) -> DataFrame:
    lists = cells.where(F.col("file").startswith(PRICE_LIST_PREFIX))
    roles = map_columns(cells)
    if sold_keys is not None:
        by_overlap = key_column_by_overlap(cells, sold_keys).select("file", "sheet_no", F.col("code_col").alias("_oc"))
        roles = roles.join(by_overlap, ["file", "sheet_no"], "left").select(
            "file", "sheet_no", F.coalesce("_oc", "code_col").alias("code_col"), "price_col", "description_col")
    body = lists.where(F.col("row_no") > 1).join(bounded_broadcast(roles, HEADER_BROADCAST_MAX_ROWS),
                                                 ["file", "sheet_no"])
    rows = body.groupBy("file", "sheet_no", "row_no").agg(
        F.max(F.when(F.col("col_no") == F.col("code_col"), F.col("value"))).alias("code"),
        F.max(F.when(F.col("col_no") == F.col("price_col"), F.col("value"))).alias("price_text"),
        F.max(F.when(F.col("col_no") == F.col("description_col"), F.col("value"))).alias("description"))
    return rows.select(F.lit("workbook").alias("source_kind"),
                       F.concat_ws("#", "file", F.col("sheet_no").cast("string")).alias("source"),
                       F.lit(1).cast("long").alias("page"), F.col("row_no").alias("position"), "code", "description",
                       price_from_text(F.col("price_text"), reading).alias("list_price"))


def _from_pages(pages: DataFrame) -> DataFrame:
    rows = first_nonempty_source(pages)
    return rows.select(F.lit("pdf").alias("source_kind"),
                       F.concat(F.lit("doc-"), F.col("doc_id").cast("string")).alias("source"),
                       F.col("page_no").alias("page"), F.col("line_no").alias("position"),
                       F.col("item").alias("code"), "description",
                       F.col("price").cast("decimal(18,4)").alias("list_price"))


def price_list_standardize(list_lines: DataFrame, cells: DataFrame, pages: DataFrame,
                           reading: str = "auto", sold_keys: DataFrame | None = None) -> DataFrame:
    """Standard price rows of every list, the first row per (source, item key).

    With ``sold_keys`` (one column ``item`` of alphanumeric keys of sold items), the code
    column of each workbook sheet is the candidate sharing most codes with sales;
    otherwise it is found by header synonyms alone.
    """
    rows = (_from_delimited(list_lines, reading).unionByName(_from_sheets(cells, reading, sold_keys))
            .unionByName(_from_pages(pages)))
    keyed = rows.withColumn("item", nonempty(trimmed_key("code"))).where(F.col("item").isNotNull())
    keyed = keyed.withColumn("description", strip_ws("description"))
    first = first_per_key(keyed, ["source_kind", "source", "item"], ["page", "position"], ["description", "list_price"])
    return first.select(*STANDARD_COLUMNS)
