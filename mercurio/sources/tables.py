"""Reading the stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the business, each stored as ``<folder>/<name>.parquet``.
TABLES = ("invoice_lines", "stock_rows", "price_rows", "price_pages", "list_text_lines",
          "sheet_cells")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; the Parquet schema is used as written."""
    return spark.read.parquet(table_path(data_dir, name))
