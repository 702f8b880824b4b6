"""Loading branch workbooks from their cells: invoice sheets, stock blocks and budget blocks.

Each loader reads the long cell table, so every workbook of a directory is handled in
the same distributed job; no workbook is opened on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurio.functions import read_cell_number, strip_ws
from mercurio.functions.numbers import truncate_long
from mercurio.operators import bounded_broadcast
from mercurio.operators.current import discard, materialize
from mercurio.sources.load_log import LoadLog
from mercurio.sources.sheets import HEADER_BROADCAST_MAX_ROWS, SHEET, header_cells, pivot_columns

INVOICE_SHEET = "Facturacion"
STOCK_SHEET = "Inventario SAI"
BUDGET_SHEET = "Ppto año"

# Invoice sheet headers the loader requires, and the column each one fills.
INVOICE_HEADERS = {"FECHA": "sold_at", "ITEM": "item", "DESCRIPCION": "description",
                   "VENDEDOR": "seller", "CITY": "city", "DEPARTAMENTO": "department",
                   "DESCLINEA": "product_line", "QTYSHIP": "qty", "NETO": "net", "COST": "unit_cost"}

# Budget amounts keep their decimals until they are truncated or summed.
AMOUNT = "decimal(38,18)"

# Budget block D7:M18: sheet column number and the field it holds.
BUDGET_AMOUNTS = {5: "prior", 6: "prior_cum", 7: "budget", 8: "budget_cum", 9: "actual",
                  10: "actual_cum"}
BUDGET_RATIOS = {11: "attainment", 12: "cum_vs_prior", 13: "cum_vs_budget"}


def read_cell_timestamp(c) -> F.Column:
    """A date or date-time cell (``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``) as timestamp_ntz."""
    text = strip_ws(c)
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")
    # Read without a time zone, so hours that daylight saving skips stay as written.
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def _invoice_headers(cells: DataFrame) -> DataFrame:
    return header_cells(cells.where(F.col("sheet") == INVOICE_SHEET))


def invoice_sheet_rejects(cells: DataFrame) -> DataFrame:
    """Invoice sheets that cannot load: each required header that is missing or repeated."""
    heads = _invoice_headers(cells).where(F.col("name").isin(list(INVOICE_HEADERS)))
    sheets = cells.where(F.col("sheet") == INVOICE_SHEET).select(*SHEET).distinct()
    present = heads.groupBy(*SHEET).agg(F.collect_set("name").alias("_names"))
    missing = (sheets.join(present, SHEET, "left")
               .select(*SHEET, F.explode(F.array_except(
                   F.array(*[F.lit(h) for h in INVOICE_HEADERS]),
                   F.coalesce(F.col("_names"), F.array().cast("array<string>")))).alias("header"))
               .withColumn("problem", F.lit("missing")))
    repeated = (heads.groupBy(*SHEET, F.col("name").alias("header")).count()
                .where(F.col("count") > 1).drop("count").withColumn("problem", F.lit("repeated")))
    return missing.unionByName(repeated)


def invoice_ingest(cells: DataFrame) -> DataFrame:
    """Typed invoice lines from every accepted 'Facturacion' sheet.

    Headers are matched after trimming, upper-casing and deleting non-breaking spaces.
    A sheet that lacks a required header, or has one twice, is left out whole (see
    :func:`invoice_sheet_rejects`); other headers may repeat. Every later row with any cell gives one line;
    dates and numbers that do not read cleanly become NULL.
    """
    sheet_cells = cells.where(F.col("sheet") == INVOICE_SHEET)
    rejected = invoice_sheet_rejects(cells).select(*SHEET).distinct()
    heads = _invoice_headers(cells).join(rejected, SHEET, "left_anti")
    roles = heads.where(F.col("name").isin(list(INVOICE_HEADERS))).select(*SHEET, "col_no", "name")
    body = (sheet_cells.where(F.col("row_no") > 1)
            .join(heads.select(*SHEET).distinct(), SHEET, "left_semi")
            .join(bounded_broadcast(roles, HEADER_BROADCAST_MAX_ROWS), [*SHEET, "col_no"], "left"))
    wide = body.groupBy(*SHEET, "row_no").pivot("name", list(INVOICE_HEADERS)).agg(F.first("value"))
    return wide.select(
        "file", "row_no",
        read_cell_timestamp(F.col("FECHA")).alias("sold_at"),
        F.col("ITEM").alias("item"), F.col("DESCRIPCION").alias("description"),
        F.col("VENDEDOR").alias("seller"), F.col("CITY").alias("city"),
        F.col("DEPARTAMENTO").alias("department"), F.col("DESCLINEA").alias("product_line"),
        read_cell_number(F.col("QTYSHIP"), "decimal(12,2)").alias("qty"),
        read_cell_number(F.col("NETO"), "decimal(18,4)").alias("net"),
        read_cell_number(F.col("COST"), "decimal(18,4)").alias("unit_cost"))


def ingest_new_workbooks(cells: DataFrame, lines_path: str, rejects_path: str) -> None:
    """Load the invoice lines and rejects of workbooks not loaded before.

    Both become visible together through the log beside ``lines_path`` (see :func:`invoice_log`), so a
    run that stops part-way resumes with its workbooks and never loads one twice.
    """
    log = invoice_log(cells.sparkSession, lines_path)
    files = cells.where(F.col("sheet") == INVOICE_SHEET).select("file", F.lit("").alias("fingerprint")).distinct()
    new = materialize(log.pending(files))
    if not new.isEmpty():
        fresh = cells.join(bounded_broadcast(new.select("file"), HEADER_BROADCAST_MAX_ROWS), "file", "left_semi")
        log.add(new, {rejects_path: invoice_sheet_rejects(fresh), lines_path: invoice_ingest(fresh)})
    discard(new)


def invoice_log(spark: SparkSession, lines_path: str) -> LoadLog:
    """Log of the loads of :func:`ingest_new_workbooks`; read its tables with ``log.read(path)``."""
    return LoadLog(spark, f"{lines_path.rstrip('/')}-loads")


def take_in_workbooks(cells: DataFrame, folder: str) -> None:
    """Load the invoice lines, stock and budget of whole workbooks into typed tables under ``folder``.

    ``cells`` are all cells of the arriving workbooks. Each of them replaces its earlier rows in every
    table at one moment (see :class:`LoadLog`); a rejected invoice sheet does not hold back the others.
    """
    log = LoadLog(cells.sparkSession, f"{folder}/loads")
    files = cells.groupBy("file").agg(F.sum(F.xxhash64(*cells.columns).cast("decimal(38,0)")).cast("string").alias("fingerprint"))
    new = materialize(log.pending(files))
    if not new.isEmpty():
        fresh = cells.join(bounded_broadcast(new.select("file"), HEADER_BROADCAST_MAX_ROWS), "file", "left_semi")
        sheets = fresh.where(F.col("sheet") == INVOICE_SHEET).select(*SHEET).distinct()
        log.add(new, {f"{folder}/invoice_sheets": sheets, f"{folder}/rejects": invoice_sheet_rejects(fresh),
                      f"{folder}/lines": invoice_ingest(fresh), f"{folder}/stock": stock_sheet_load(fresh),
                      f"{folder}/budget": budget_sheet(fresh)})
    discard(new)


def intake_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Control totals of every workbook taken in: lines and net, stock and budget; 0 for what is missing."""
    log = LoadLog(spark, f"{folder}/loads")

    def per_file(table: str, **sums: F.Column) -> DataFrame:
        return log.read(f"{folder}/{table}").groupBy("file").agg(*[value.alias(name) for name, value in sums.items()])

    rejected = log.read(f"{folder}/rejects").select(*SHEET).distinct()
    accepted = log.read(f"{folder}/invoice_sheets").join(rejected, SHEET, "left_anti").select(
        "file", F.lit(True).alias("sales_accepted")).distinct()
    totals = log.newest().select("file").join(accepted, "file", "left")
    for part in (per_file("lines", lines=F.count(F.lit(1)), undated_lines=F.count_if(F.col("sold_at").isNull()), net=F.sum("net")),
                 per_file("stock", stock_lines=F.count(F.lit(1)), stock=F.sum("stock")),
                 per_file("budget", budget=F.sum("budget"))):
        totals = totals.join(part, "file", "left")

    def known(name: str, to: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(to).alias(name)

    return totals.select("file", F.coalesce("sales_accepted", F.lit(False)).alias("sales_accepted"), known("lines", "long"),
                         known("undated_lines", "long"), known("net", "decimal(28,4)"), known("stock_lines", "long"),
                         known("stock", "decimal(22,2)"), known("budget", "long"))


def stock_sheet_load(cells: DataFrame, first_row: int = 7) -> DataFrame:
    """Typed rows of every 'Inventario SAI' block: code (C), warehouse (D), stock (E).

    Rows without a code cell are skipped; there is no last-row limit, and a code such as
    ``TOTAL`` is kept as text.
    """
    block = cells.where((F.col("sheet") == STOCK_SHEET) & (F.col("row_no") >= first_row))
    wide = pivot_columns(block, {3: "item", 4: "location", 5: "_stock"})
    return wide.where(F.col("item").isNotNull()).select(
        "file", "row_no", "item", "location",
        read_cell_number(F.col("_stock"), "decimal(12,2)").alias("stock"))


def write_stock_rows(cells: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the typed stock rows of every stock sheet as a Parquet table."""
    stock_sheet_load(cells).write.mode(mode).parquet(path)


def budget_sheet(cells: DataFrame) -> DataFrame:
    """The typed twelve-month block D7:M18 of every 'Ppto año' sheet, absent cells included.

    Amounts read as numbers (0 when unreadable) and truncate toward zero; ratios stay
    NULL when unreadable.
    """
    sheet = cells.where(F.col("sheet") == BUDGET_SHEET)
    spine = (sheet.select(*SHEET).distinct()
             .select(*SHEET, F.explode(F.sequence(F.lit(7).cast("long"), F.lit(18).cast("long"))).alias("row_no")))
    block = sheet.where(F.col("row_no").between(7, 18) & F.col("col_no").between(4, 13))
    wide = pivot_columns(block, {4: "month", **{c: f"_{n}" for c, n in {**BUDGET_AMOUNTS, **BUDGET_RATIOS}.items()}})
    joined = spine.join(wide, [*SHEET, "row_no"], "left")
    amounts = [truncate_long(F.coalesce(read_cell_number(F.col(f"_{n}"), AMOUNT), F.lit(0))).alias(n)
               for n in BUDGET_AMOUNTS.values()]
    ratios = [read_cell_number(F.col(f"_{n}"), "double").alias(n) for n in BUDGET_RATIOS.values()]
    return joined.select("file", "row_no", "month", *amounts, *ratios)


def budget_by_month(cells: DataFrame, year: int) -> DataFrame:
    """Budget per month of ``year``: column G of the budget block, summed over workbooks.

    A workbook counts for ``year`` when cell D3 of its budget sheet reads that year.
    """
    sheet = cells.where(F.col("sheet") == BUDGET_SHEET)
    for_year = (sheet.where((F.col("row_no") == 3) & (F.col("col_no") == 4)
                            & (strip_ws("value") == F.lit(str(year))))
                .select(*SHEET).distinct())
    g = (sheet.where((F.col("col_no") == 7) & F.col("row_no").between(7, 18))
         .join(for_year, SHEET, "left_semi"))
    return g.groupBy((F.col("row_no") - 6).cast("int").alias("mon")).agg(
        F.sum(F.coalesce(read_cell_number("value", AMOUNT), F.lit(0))).alias("budget"))


_NUM = "^-?[0-9]+(\\.[0-9]+)?$"
_WS = r"[\t\n\x0B\f\r\x85\p{Z}]"


def _cell_number_sql(c: str, to: str) -> str:
    t = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '{_NUM}') THEN TRY_CAST({t} AS {to}) END"


def _norm_header_sql(c: str) -> str:
    return f"replace(upper(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')), chr(160), '')"


_REQUIRED_SQL = ", ".join(f"'{h}'" for h in INVOICE_HEADERS)

INVOICE_INGEST_SQL = f"""
WITH heads AS (SELECT file, sheet_no, col_no, {_norm_header_sql('value')} AS name FROM sheet_cells
               WHERE sheet = 'Facturacion' AND row_no = 1),
bad AS (SELECT file, sheet_no FROM (SELECT *, name IN ({_REQUIRED_SQL}) AS required FROM heads) GROUP BY 1, 2
        HAVING count(DISTINCT name) FILTER (WHERE required) < 10 OR count(*) FILTER (WHERE required) > 10),
ok AS (SELECT DISTINCT file, sheet_no FROM heads WHERE (file, sheet_no) NOT IN (SELECT (file, sheet_no) FROM bad)),
body AS (SELECT c.file, c.sheet_no, c.row_no, h.name, c.value FROM sheet_cells c
         JOIN ok USING (file, sheet_no)
         LEFT JOIN heads h ON h.file = c.file AND h.sheet_no = c.sheet_no AND h.col_no = c.col_no
         WHERE c.sheet = 'Facturacion' AND c.row_no > 1),
wide AS (SELECT file, row_no,
                max(value) FILTER (WHERE name = 'FECHA') AS fecha, max(value) FILTER (WHERE name = 'ITEM') AS item,
                max(value) FILTER (WHERE name = 'DESCRIPCION') AS description,
                max(value) FILTER (WHERE name = 'VENDEDOR') AS seller, max(value) FILTER (WHERE name = 'CITY') AS city,
                max(value) FILTER (WHERE name = 'DEPARTAMENTO') AS department,
                max(value) FILTER (WHERE name = 'DESCLINEA') AS product_line,
                max(value) FILTER (WHERE name = 'QTYSHIP') AS qty, max(value) FILTER (WHERE name = 'NETO') AS net,
                max(value) FILTER (WHERE name = 'COST') AS cost
         FROM body GROUP BY file, sheet_no, row_no),
t AS (SELECT *, regexp_replace(fecha, '^{_WS}+|{_WS}+$', '', 'g') AS f FROM wide)
SELECT file, row_no,
       CASE WHEN regexp_matches(f, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$')
            THEN coalesce(try_strptime(f, '%Y-%m-%d %H:%M:%S'), try_strptime(f, '%Y-%m-%d')) END AS sold_at,
       item, description, seller, city, department, product_line,
       {_cell_number_sql('qty', 'DECIMAL(12,2)')} AS qty, {_cell_number_sql('net', 'DECIMAL(18,4)')} AS net,
       {_cell_number_sql('cost', 'DECIMAL(18,4)')} AS unit_cost
FROM t
"""

STOCK_SHEET_LOAD_SQL = f"""
WITH b AS (SELECT file, sheet_no, row_no, max(value) FILTER (WHERE col_no = 3) AS item,
                  max(value) FILTER (WHERE col_no = 4) AS location, max(value) FILTER (WHERE col_no = 5) AS s
           FROM sheet_cells WHERE sheet = 'Inventario SAI' AND row_no >= 7 GROUP BY 1, 2, 3)
SELECT file, row_no, item, location, {_cell_number_sql('s', 'DECIMAL(12,2)')} AS stock FROM b WHERE item IS NOT NULL
"""

BUDGET_SHEET_SQL = f"""
WITH sheets AS (SELECT DISTINCT file, sheet_no FROM sheet_cells WHERE sheet = 'Ppto año'),
spine AS (SELECT file, sheet_no, r AS row_no FROM sheets, range(7, 19) t(r)),
b AS (SELECT file, sheet_no, row_no, col_no, value FROM sheet_cells
      WHERE sheet = 'Ppto año' AND row_no BETWEEN 7 AND 18 AND col_no BETWEEN 4 AND 13),
w AS (SELECT s.file, s.row_no,
             max(value) FILTER (WHERE col_no = 4) AS month,
             {', '.join(f"max(value) FILTER (WHERE col_no = {c}) AS c{c}" for c in range(5, 14))}
      FROM spine s LEFT JOIN b ON b.file = s.file AND b.sheet_no = s.sheet_no AND b.row_no = s.row_no
      GROUP BY s.file, s.sheet_no, s.row_no)
SELECT file, row_no, month,
       {', '.join(f"CAST(trunc(coalesce({_cell_number_sql(f'c{c}', AMOUNT.upper())}, 0)) AS BIGINT) AS {n}"
                  for c, n in BUDGET_AMOUNTS.items())},
       {', '.join(f"{_cell_number_sql(f'c{c}', 'DOUBLE')} AS {n}" for c, n in BUDGET_RATIOS.items())}
FROM w
"""

INVOICE_SHEET_REJECTS_SQL = f"""
WITH sheets AS (SELECT DISTINCT file, sheet_no FROM sheet_cells WHERE sheet = 'Facturacion'),
heads AS (SELECT file, sheet_no, {_norm_header_sql('value')} AS name FROM sheet_cells
          WHERE sheet = 'Facturacion' AND row_no = 1),
req AS (SELECT unnest(['FECHA','ITEM','DESCRIPCION','VENDEDOR','CITY','DEPARTAMENTO','DESCLINEA','QTYSHIP',
                       'NETO','COST']) AS header)
SELECT s.file, s.sheet_no, r.header, 'missing' AS problem
FROM sheets s, req r
WHERE NOT EXISTS (SELECT 1 FROM heads h WHERE h.file = s.file AND h.sheet_no = s.sheet_no AND h.name = r.header)
UNION ALL
SELECT file, sheet_no, name, 'repeated' FROM heads WHERE name IN ({_REQUIRED_SQL}) GROUP BY file, sheet_no, name HAVING count(*) > 1
"""
