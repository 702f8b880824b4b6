"""Run the report catalogue for one as-of date and write every result to its own folder.

The current invoice lines are de-duplicated once and written as a Parquet table; every
report then reads that table instead of repeating the de-duplication. Lines are written by
the tasks that read them, as moving all of them to put each sale month together would cost
more than the reports save by it. Each result is written as CSV with a header, even when it
has no rows (an empty result is written as one header-only file), so downstream readers
always find a schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercurio.operators.current import LINE_COLUMNS, current_lines
from mercurio.plans import budget, inventory, periods, pricing, sales
from mercurio.sources import read_table
from mercurio.sources.sinks import write_report
from mercurio.sources.workbooks import budget_sheet

Report = Callable[[DataFrame, dict[str, DataFrame]], DataFrame]


def catalogue(as_of: dt.datetime) -> dict[str, Report]:
    """The scheduled reports and how each is computed from the lines and the other tables.

    Year reports use the last complete year before ``as_of``; range reports run from
    1 January of ``as_of``'s year to ``as_of``.
    """
    year = as_of.year - 1
    start, end = dt.date(as_of.year, 1, 1), as_of.date()
    return {
        "sales_by_seller": lambda l, t: sales.sales_by_seller(l, year),
        "margin_by_seller": lambda l, t: sales.margin_by_seller(l, year),
        "top_items_by_margin": lambda l, t: sales.top_items_by_margin(l, start, end),
        "top_items_by_value": lambda l, t: sales.top_items_by_value(l, start, end),
        "top_cities": lambda l, t: sales.top_cities(l, year),
        "top_departments": lambda l, t: sales.top_departments(l, year),
        "ytd_by_seller": lambda l, t: periods.ytd_by(l, "seller", as_of),
        "ytd_by_city": lambda l, t: periods.ytd_by(l, "city", as_of),
        "ytd_by_department": lambda l, t: periods.ytd_by(l, "department", as_of),
        "ytd_by_product_line": lambda l, t: periods.ytd_by(l, "product_line", as_of),
        "weekly_sales_matrix": lambda l, t: periods.weekly_sales_matrix(l, as_of.date()),
        "budget_sheet": lambda l, t: budget_sheet(t["sheet_cells"]),
        "budget_vs_actual": lambda l, t: budget.budget_vs_actual(l, t["sheet_cells"], as_of.year),
        "inventory_rotation": lambda l, t: inventory.inventory_rotation(l, t["stock_rows"]),
        "unsold_listed_stock": lambda l, t: inventory.unsold_listed_stock(
            l, t["price_rows"], t["stock_rows"], year),
        "unlisted_sold_items": lambda l, t: pricing.unlisted_sold_items(l, t["price_rows"], t["stock_rows"]),
    }


def write_csv_with_header(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV with a header line, also when it has no rows; returns the row count."""
    return write_report(df, path, "csv")


def run_report_catalogue(spark: SparkSession, data_dir: str, out_dir: str,
                         as_of: dt.datetime) -> DataFrame:
    """Write every catalogue report under ``out_dir/<name>``; returns (report, path, rows).

    ``out_dir`` should be a new folder per run: existing outputs are never replaced.
    """
    out = out_dir.rstrip("/")
    lines_path = f"{out}/_current_lines"
    current_lines(read_table(spark, data_dir, "invoice_lines")).select(*LINE_COLUMNS).write.parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    tables = {n: read_table(spark, data_dir, n) for n in ("stock_rows", "price_rows", "sheet_cells")}
    summary = []
    for name, report in catalogue(as_of).items():
        path = f"{out}/{name}"
        summary.append((name, path, write_csv_with_header(report(lines, tables), path)))
    return spark.createDataFrame(summary, "report string, path string, rows long")
