"""Sales, margin and inventory analytics for a building-supplies distributor, on Spark.

The library turns invoice lines, stock sheets, price lists and workbook cells into
rankings, period comparisons, stock-cover figures and reconciliation reports. Every
report is a lazy ``DataFrame -> DataFrame`` function (see :mod:`mercurio.plans`);
:mod:`mercurio.jobs` binds them to tables stored as Parquet in one folder.
"""

__version__ = "0.1.0"
