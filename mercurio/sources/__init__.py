"""Sources and sinks: stored tables, workbook cells, delimited text and price-list text."""

from mercurio.sources.tables import TABLES, read_table, table_path

__all__ = ["TABLES", "read_table", "table_path"]
