"""Operators over workbook cells: one long table ``(file, sheet, sheet_no, row_no, col_no, value)``.

Workbooks are read into this long form once (see :mod:`mercurio.sources.xlsx`); sheets
are then named, sliced and given headers with joins and aggregates on the cells, so a
directory of thousands of workbooks is processed in parallel like any other table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercurio.functions import alnum_key, nonempty, normalize_header
from mercurio.operators import bounded_broadcast

SHEET = ["file", "sheet_no"]

# Header synonyms of the price-list columns, as the lists write them.
CODE_SYNONYMS = ("ITEM", "CODIGO", "CÓDIGO", "SKU", "REFERENCIA", "REF", "CÓDIGO ITEM")
PRICE_SYNONYMS = ("PRECIO", "PRECIO_LISTA", "PRICE", "PVP", "VALOR", "LISTA", "PRECIO UNITARIO",
                  "PRECIO VENTA")
DESCRIPTION_SYNONYMS = ("DESCRIPCION", "DESCRIPCIÓN", "NOMBRE", "PRODUCTO", "DETALLE")

PRICE_LIST_PREFIX = "listas/"

# Largest number of header cells broadcast to the tasks that label body cells.
HEADER_BROADCAST_MAX_ROWS = 2_000_000


def workbook_sheet_catalog(cells: DataFrame) -> DataFrame:
    """Every sheet with its name, cell count, used rows and columns and header width."""
    return cells.groupBy(*SHEET).agg(
        F.max("sheet").alias("sheet"), F.count(F.lit(1)).alias("cells"),
        F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"),
        F.max("col_no").alias("last_col"),
        F.count(F.when(F.col("row_no") == 1, 1)).alias("header_cells"))


def header_cells(cells: DataFrame) -> DataFrame:
    """Row-1 cells with their normalised ``name``."""
    return cells.where(F.col("row_no") == 1).select(
        "file", "sheet", "sheet_no", "col_no", F.col("value").alias("raw"),
        normalize_header("value").alias("name"))


def normalize_headers(cells: DataFrame) -> DataFrame:
    """Every header cell, its normalised name, and whether the name repeats in its sheet."""
    heads = header_cells(cells)
    repeats = Window.partitionBy("file", "sheet_no", "name")
    return heads.select("file", "sheet_no", "col_no", "raw", "name",
                        (F.count(F.lit(1)).over(repeats) > 1).alias("collides"))


def promote_header(cells: DataFrame) -> DataFrame:
    """Every cell below row 1 with the text of its column's row-1 cell as ``header``."""
    heads = cells.where(F.col("row_no") == 1).select(*SHEET, "col_no", F.col("value").alias("header"))
    body = cells.where(F.col("row_no") > 1)
    joined = body.join(bounded_broadcast(heads, HEADER_BROADCAST_MAX_ROWS), [*SHEET, "col_no"], "left")
    return joined.select("file", "sheet", "sheet_no", "row_no", "col_no", "header", "value")


def cell_range(cells: DataFrame, sheet: str = "Inventario SAI", first_row: int = 7,
               last_row: int = 1200, first_col: int = 3, last_col: int = 5) -> DataFrame:
    """One row per sheet row of a block, ``cells`` holding the block's values left to right.

    Rows of the block without any cell are absent; absent cells are NULL.
    """
    block = cells.where((F.col("sheet") == sheet)
                        & F.col("row_no").between(first_row, last_row)
                        & F.col("col_no").between(first_col, last_col))
    per_row = block.groupBy(*SHEET, "row_no").agg(
        F.map_from_entries(F.array_distinct(F.collect_list(F.struct("col_no", "value")))).alias("_m"))
    values = F.transform(F.sequence(F.lit(first_col), F.lit(last_col)),
                         lambda c: F.try_element_at(F.col("_m"), c))
    return per_row.select(*SHEET, "row_no", values.alias("cells"))


def pivot_columns(cells: DataFrame, columns: dict[int, str], keys: Sequence[str] = ("file", "sheet_no", "row_no")) -> DataFrame:
    """Turn chosen columns of each sheet row into named columns (absent cells NULL)."""
    picked = cells.where(F.col("col_no").isin(list(columns)))
    wide = picked.groupBy(*keys).pivot("col_no", list(columns)).agg(F.first("value"))
    return wide.select(*keys, *[F.col(str(c)).alias(name) for c, name in columns.items()])


def _role_patterns(synonyms: Sequence[str]) -> tuple[F.Column, F.Column]:
    name = F.col("name")
    exact = name.isin(list(synonyms))
    contains = F.lit(False)
    for s in synonyms:
        contains = contains | F.contains(name, F.lit(s))
    return exact, contains


def map_columns(cells: DataFrame, prefix: str = PRICE_LIST_PREFIX) -> DataFrame:
    """Code, price and description column of each price-list sheet, by header synonyms.

    Per role, the leftmost header equal to a synonym wins, else the leftmost header
    containing one; one column may fill two roles.
    """
    heads = header_cells(cells.where(F.col("file").startswith(prefix)))
    aggs = []
    for role, synonyms in (("code", CODE_SYNONYMS), ("price", PRICE_SYNONYMS),
                           ("description", DESCRIPTION_SYNONYMS)):
        exact, contains = _role_patterns(synonyms)
        aggs += [F.min(F.when(exact, F.col("col_no"))).alias(f"_{role}_exact"),
                 F.min(F.when(contains, F.col("col_no"))).alias(f"_{role}_part")]
    per = heads.groupBy(*SHEET).agg(*aggs)
    return per.select(*SHEET, *[F.coalesce(f"_{r}_exact", f"_{r}_part").cast("int").alias(f"{r}_col")
                                for r in ("code", "price", "description")])


def key_column_by_overlap(cells: DataFrame, sold_keys: DataFrame,
                          prefix: str = PRICE_LIST_PREFIX) -> DataFrame:
    """For each price-list sheet, the code column sharing most distinct keys with sales.

    Candidates are headers containing a code synonym; all are scored in one pass, a
    candidate with no overlap scoring 0. Ties go to the leftmost column. ``sold_keys`` is
    a one-column frame ``item`` of alphanumeric keys.
    """
    listed = cells.where(F.col("file").startswith(prefix))
    _, contains = _role_patterns(CODE_SYNONYMS)
    candidates = header_cells(listed).where(contains).select(*SHEET, "col_no")
    body = (listed.where(F.col("row_no") > 1)
            .join(bounded_broadcast(candidates, HEADER_BROADCAST_MAX_ROWS), [*SHEET, "col_no"], "left_semi")
            .select(*SHEET, "col_no", nonempty(alnum_key("value")).alias("item"))
            .where(F.col("item").isNotNull()).distinct())
    hits = body.join(sold_keys.select("item").distinct(), "item", "left_semi")
    scores = hits.groupBy(*SHEET, "col_no").agg(F.count(F.lit(1)).alias("overlap"))
    scored = candidates.join(scores, [*SHEET, "col_no"], "left").withColumn(
        "overlap", F.coalesce(F.col("overlap"), F.lit(0)).cast("long"))
    # Greatest overlap first, then the leftmost column (greatest negated col_no).
    best = scored.groupBy(*SHEET).agg(
        F.max(F.struct("overlap", (-F.col("col_no")).alias("neg_col"))).alias("_b"))
    return best.select(*SHEET, (-F.col("_b.neg_col")).cast("int").alias("code_col"),
                       F.col("_b.overlap").alias("overlap"))


_WS = r"[\t\n\x0B\f\r\x85\p{Z}]"
_NAME_SQL = f"replace(upper(regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g')), chr(160), '')"


def _in_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def _contains_any(values) -> str:
    return " OR ".join(f"contains(name, '{v}')" for v in values)


WORKBOOK_SHEET_CATALOG_SQL = """
SELECT file, sheet_no, max(sheet) AS sheet, count(*) AS cells, min(row_no) AS first_row, max(row_no) AS last_row,
       max(col_no) AS last_col, count(*) FILTER (WHERE row_no = 1) AS header_cells
FROM sheet_cells GROUP BY file, sheet_no
"""

NORMALIZE_HEADERS_SQL = f"""
WITH h AS (SELECT file, sheet_no, col_no, value AS raw, {_NAME_SQL} AS name FROM sheet_cells WHERE row_no = 1)
SELECT *, count(*) OVER (PARTITION BY file, sheet_no, name) > 1 AS collides FROM h
"""

PROMOTE_HEADER_SQL = """
SELECT c.file, c.sheet, c.sheet_no, c.row_no, c.col_no, h.value AS header, c.value
FROM sheet_cells c
LEFT JOIN (SELECT file, sheet_no, col_no, value FROM sheet_cells WHERE row_no = 1) h
  ON h.file = c.file AND h.sheet_no = c.sheet_no AND h.col_no = c.col_no
WHERE c.row_no > 1
"""

CELL_RANGE_SQL = """
SELECT file, sheet_no, row_no,
       [max(value) FILTER (WHERE col_no = 3), max(value) FILTER (WHERE col_no = 4),
        max(value) FILTER (WHERE col_no = 5)] AS cells
FROM sheet_cells
WHERE sheet = 'Inventario SAI' AND row_no BETWEEN 7 AND 1200 AND col_no BETWEEN 3 AND 5
GROUP BY file, sheet_no, row_no
"""

MAP_COLUMNS_SQL = f"""
WITH h AS (SELECT file, sheet_no, col_no, {_NAME_SQL} AS name FROM sheet_cells
           WHERE row_no = 1 AND starts_with(file, 'listas/'))
SELECT file, sheet_no,
       CAST(coalesce(min(col_no) FILTER (WHERE name IN ({_in_list(CODE_SYNONYMS)})),
                     min(col_no) FILTER (WHERE {_contains_any(CODE_SYNONYMS)})) AS INTEGER) AS code_col,
       CAST(coalesce(min(col_no) FILTER (WHERE name IN ({_in_list(PRICE_SYNONYMS)})),
                     min(col_no) FILTER (WHERE {_contains_any(PRICE_SYNONYMS)})) AS INTEGER) AS price_col,
       CAST(coalesce(min(col_no) FILTER (WHERE name IN ({_in_list(DESCRIPTION_SYNONYMS)})),
                     min(col_no) FILTER (WHERE {_contains_any(DESCRIPTION_SYNONYMS)})) AS INTEGER) AS description_col
FROM h GROUP BY file, sheet_no
"""

KEY_COLUMN_BY_OVERLAP_SQL = f"""
WITH h AS (SELECT file, sheet_no, col_no, {_NAME_SQL} AS name FROM sheet_cells
           WHERE row_no = 1 AND starts_with(file, 'listas/')),
cand AS (SELECT file, sheet_no, col_no FROM h WHERE {_contains_any(CODE_SYNONYMS)}),
sold AS (SELECT DISTINCT regexp_replace(upper(item), '[^A-Z0-9]', '', 'g') AS k FROM invoice_lines
         WHERE qty > 0 AND net IS NOT NULL AND sold_at IS NOT NULL),
vals AS (SELECT DISTINCT c.file, c.sheet_no, c.col_no, regexp_replace(upper(c.value), '[^A-Z0-9]', '', 'g') AS k
         FROM sheet_cells c JOIN cand USING (file, sheet_no, col_no) WHERE c.row_no > 1),
score AS (SELECT cand.file, cand.sheet_no, cand.col_no,
                 count(DISTINCT v.k) FILTER (WHERE v.k <> '' AND v.k IN (SELECT k FROM sold)) AS overlap
          FROM cand LEFT JOIN vals v USING (file, sheet_no, col_no) GROUP BY 1, 2, 3)
SELECT file, sheet_no, CAST(col_no AS INTEGER) AS code_col, overlap FROM score
QUALIFY row_number() OVER (PARTITION BY file, sheet_no ORDER BY overlap DESC, col_no) = 1
"""
