"""Scheduled jobs: each reads the stored tables from one folder and runs one report.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame computed with the defaults of
:mod:`mercurio.params`. The reports themselves live in :mod:`mercurio.plans` and take
DataFrames, so they can equally run on a curated table such as the enriched lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mercurio import params
from mercurio.operators import current_lines
from mercurio.operators.current import LINE_COLUMNS
from mercurio.functions import alnum_key, nonempty
from mercurio.plans import (approx, baskets, batch, budget, customers, families, inventory, learning, list_prices,
                            periods, pricing, quality, sales)
from mercurio.session import checkpoint_root
from mercurio.sources import delimited, pdf_text, price_lists, sheets, workbooks
from mercurio.sources import read_table


def _lines(spark: SparkSession, data_dir: str, *columns: str, distinct: bool = True) -> DataFrame:
    """Current invoice lines, narrowed to ``columns`` when given."""
    return current_lines(read_table(spark, data_dir, "invoice_lines"),
                         columns=list(columns) or None, distinct=distinct)


_ITEM_MEASURES = ("sold_at", "item", "net", "unit_cost", "qty")


def sales_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net per seller for the default year, without the default deny list."""
    return sales.sales_by_seller(_lines(spark, data_dir, "sold_at", "seller", "net"), params.YEAR)


def margin_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.margin_by_seller(_lines(spark, data_dir, "sold_at", "seller", "net", "unit_cost", "qty"), params.YEAR)


def top_items_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_items_by_margin(_lines(spark, data_dir, *_ITEM_MEASURES), params.RANGE_START, params.RANGE_END)


def top_items_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_items_by_value(_lines(spark, data_dir, *_ITEM_MEASURES), params.RANGE_START, params.RANGE_END)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_cities(_lines(spark, data_dir, "sold_at", "city", "net"), params.YEAR)


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_departments(_lines(spark, data_dir, "sold_at", "department", "net"), params.YEAR)


def top_items_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_items_per_city(_lines(spark, data_dir, "sold_at", "city", "item", "net"), params.YEAR)


def top_sellers_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_sellers_per_department(_lines(spark, data_dir, "sold_at", "department", "seller", "net"), params.YEAR)


def net_rollup_by_department_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.net_rollup_by_department_city(_lines(spark, data_dir, "sold_at", "department", "city", "net"), params.YEAR)


def ytd_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.ytd_by(_lines(spark, data_dir, "sold_at", "seller", "net"), "seller", params.AS_OF)


def ytd_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.ytd_by(_lines(spark, data_dir, "sold_at", "city", "net"), "city", params.AS_OF)


def ytd_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.ytd_by(_lines(spark, data_dir, "sold_at", "department", "net"), "department",
                          params.AS_OF)


def ytd_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.ytd_by(_lines(spark, data_dir, "sold_at", "product_line", "net"), "product_line",
                          params.AS_OF)


def ytd_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.ytd_by_item(_lines(spark, data_dir, "sold_at", "item", "net"), params.AS_OF)


def weekly_sales_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.weekly_sales_matrix(_lines(spark, data_dir, "sold_at", "net"), params.AS_OF.date())


def weekly_sales_matrix_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.weekly_sales_matrix_by_seller(_lines(spark, data_dir, "sold_at", "seller", "net"),
                                                 params.AS_OF.date())


def monthly_cumulative_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.monthly_cumulative_net(_lines(spark, data_dir, "sold_at", "net"))


def yoy_monthly_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.yoy_monthly_by_city(_lines(spark, data_dir, "sold_at", "city", "net"), params.YEAR)


def seller_monthly_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.seller_monthly_net(_lines(spark, data_dir, "sold_at", "seller", "net"))


def seller_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.seller_active_months(_lines(spark, data_dir, "sold_at", "seller", "qty", "net"))


def margin_by_product_line_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.margin_by_product_line_month(
        _lines(spark, data_dir, "sold_at", "product_line", "net", "unit_cost", "qty"))


def service_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.service_revenue_by_month(_lines(spark, data_dir, "sold_at", "item", "net"))


def monthly_units_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.monthly_units_by_item(_lines(spark, data_dir, "sold_at", "item", "qty", "net"))


def returns_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.returns_by_item(_lines(spark, data_dir, "item", "qty", "net"))


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.abc_classification(_lines(spark, data_dir, "sold_at", "item", "net"), params.YEAR)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def inventory_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_rotation(_lines(spark, data_dir, "sold_at", "item", "description", "qty"),
                                        _table(spark, data_dir, "stock_rows"))


def unsold_listed_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.unsold_listed_stock(
        _lines(spark, data_dir, "sold_at", "item", "qty", distinct=False),
        _table(spark, data_dir, "price_rows"), _table(spark, data_dir, "stock_rows"), params.YEAR)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_valuation(_table(spark, data_dir, "stock_rows"), _table(spark, data_dir, "price_rows"))


def stock_without_recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_without_recent_sales(
        _lines(spark, data_dir, "sold_at", "item", "qty", distinct=False),
        _table(spark, data_dir, "stock_rows"), params.AS_OF.date())


def stock_cover_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_cover_by_item(_lines(spark, data_dir, "sold_at", "item", "qty"),
                                         _table(spark, data_dir, "stock_rows"), params.AS_OF.date())


def stock_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_code_conflicts(_table(spark, data_dir, "stock_rows"))


_SALE_COLUMNS = ("sold_at", "item", "description", "qty", "net")


def last_sale_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.last_sale_per_item(_lines(spark, data_dir, *_SALE_COLUMNS, "seller", distinct=False))


def unlisted_sold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.unlisted_sold_items(_lines(spark, data_dir, *_SALE_COLUMNS, distinct=False),
                                       _table(spark, data_dir, "price_rows"),
                                       _table(spark, data_dir, "stock_rows"))


def unlisted_sold_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.unlisted_sold_items(_lines(spark, data_dir, *_SALE_COLUMNS, distinct=False),
                                       _table(spark, data_dir, "price_rows"),
                                       _table(spark, data_dir, "stock_rows"), match_variants=True)


def price_vs_list_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_vs_list_deviation(_lines(spark, data_dir, *_SALE_COLUMNS, distinct=False),
                                           _table(spark, data_dir, "price_rows"))


def price_list_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_list_current(_table(spark, data_dir, "price_rows"))


def price_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_list_conflicts(_table(spark, data_dir, "price_rows"))


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.key_overlap(_table(spark, data_dir, "price_rows"), _table(spark, data_dir, "invoice_lines"))


def item_key_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.item_key_forms(_table(spark, data_dir, "invoice_lines"),
                                  _table(spark, data_dir, "stock_rows"), _table(spark, data_dir, "price_rows"))


def price_text_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_text_parsing(_table(spark, data_dir, "price_rows"))


def invoice_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invoice_current_lines(_table(spark, data_dir, "invoice_lines"))


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_invoice_lines(_lines(spark, data_dir))


def invoice_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invoice_quality_audit(
        _lines(spark, data_dir, "sold_at", "item", "qty", "net", "unit_cost"))


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_line_audit(_table(spark, data_dir, "invoice_lines"))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unit_price_outliers(_lines(spark, data_dir, "sold_at", "item", "qty", "net"))


def approx_distinct_customers_by_seller_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_seller_month(
        _lines(spark, data_dir, "sold_at", "seller", "customer_tax_id"))


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unit_price_quantiles(_lines(spark, data_dir, "item", "qty", "net"))


def approx_heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_items(_lines(spark, data_dir, "item"), params.HEAVY_HITTER_SHARE)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.invoice_ingest(_cells(spark, data_dir))


def stock_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.stock_sheet_load(_cells(spark, data_dir))


def budget_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.budget_sheet(_cells(spark, data_dir))


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.budget_vs_actual(_lines(spark, data_dir, "sold_at", "net"), _cells(spark, data_dir),
                                   params.YEAR)


def workbook_sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.workbook_sheet_catalog(_cells(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.normalize_headers(_cells(spark, data_dir))


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.promote_header(_cells(spark, data_dir))


def cell_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.cell_range(_cells(spark, data_dir))


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.map_columns(_cells(spark, data_dir))


def sold_alnum_keys(stored: DataFrame) -> DataFrame:
    """Distinct alphanumeric keys of stored lines that are real sales (any load)."""
    return (pricing.real_sales(stored).select(nonempty(alnum_key("item")).alias("item"))
            .where("item IS NOT NULL").distinct())


def key_column_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.key_column_by_overlap(_cells(spark, data_dir),
                                        sold_alnum_keys(_table(spark, data_dir, "invoice_lines")))


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.delimited_scan(_table(spark, data_dir, "list_text_lines"))


def price_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return pdf_text.price_lines_strict(_table(spark, data_dir, "price_pages"))


def price_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return pdf_text.price_lines_lenient(_table(spark, data_dir, "price_pages"))


def first_nonempty_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return pdf_text.first_nonempty_source(_table(spark, data_dir, "price_pages"))


def price_list_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard price table; workbook code columns are chosen by overlap with sales."""
    return price_lists.price_list_standardize(
        _table(spark, data_dir, "list_text_lines"), _cells(spark, data_dir), _table(spark, data_dir, "price_pages"),
        sold_keys=sold_alnum_keys(_table(spark, data_dir, "invoice_lines")))


def code_variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return families.code_variant_families(_table(spark, data_dir, "invoice_lines"),
                                          _table(spark, data_dir, "stock_rows"),
                                          _table(spark, data_dir, "price_rows"))


def product_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.product_line_classifier(
        _lines(spark, data_dir, "sold_at", "item", "description", "product_line"), params.CLASSIFIER_CUTOFF)


def monthly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.monthly_demand_forecast(_lines(spark, data_dir, "sold_at", "item", "qty"),
                                            _table(spark, data_dir, "stock_rows"), params.AS_OF.date(),
                                            params.FORECAST_MONTHS)


def _new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, under the cluster's checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of one price for every code of every list, from a newly stored history table."""
    path = _new_folder(spark, "price-history")
    list_prices.merge_price_versions(_table(spark, data_dir, "price_rows"), path)
    return list_prices.read_price_history(spark, path)


def discount_by_seller_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each seller's prices lie below the list price of the day, per month."""
    return list_prices.discount_by_seller_month(_lines(spark, data_dir, "sold_at", "item", "seller", "qty", "net"),
                                                price_history(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share invoices more often than the default bound."""
    return baskets.items_bought_together(_lines(spark, data_dir, "invoice_no", "item", "qty"))


REPORTS_DIR_SETTING = "spark.mercurio.reports.dir"


def report_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report catalogue for the default as-of date.

    Results go to the folder named by the session setting ``spark.mercurio.reports.dir``,
    or else to a new folder under the cluster's checkpoint folder.
    """
    out = spark.conf.get(REPORTS_DIR_SETTING, None)
    if not out:
        root = checkpoint_root(spark)
        if not root:
            raise ValueError(f"set {REPORTS_DIR_SETTING} or spark.checkpoint.dir")
        out = f"{root.rstrip('/')}/reports-{uuid.uuid4().hex}"
    return batch.run_report_catalogue(spark, data_dir, out, params.AS_OF)


def lost_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who used to buy regularly and have stopped."""
    return customers.lost_customers(_lines(spark, data_dir, "sold_at", "customer_tax_id", "seller", "qty", "net"))


def invoice_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines no report can use (no sale time, item, quantity or net), with reasons."""
    return quality.quarantine_lines(_lines(spark, data_dir, *LINE_COLUMNS))


def invoice_sheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice sheets left out of loading, with each missing or repeated header."""
    return workbooks.invoice_sheet_rejects(_cells(spark, data_dir))
