"""Stock and price-list reports checked against DuckDB statements of the same reports."""

import pytest

from mercurio import jobs
from mercurio.plans import inventory, pricing
from tests.conftest import assert_same_rows

CASES = [
    (jobs.inventory_rotation, inventory.INVENTORY_ROTATION_SQL),
    (jobs.unsold_listed_stock, inventory.UNSOLD_LISTED_STOCK_SQL),
    (jobs.stock_valuation, inventory.STOCK_VALUATION_SQL),
    (jobs.stock_without_recent_sales, inventory.STOCK_WITHOUT_RECENT_SALES_SQL),
    (jobs.stock_cover_by_item, inventory.STOCK_COVER_BY_ITEM_SQL),
    (jobs.stock_code_conflicts, inventory.STOCK_CODE_CONFLICTS_SQL),
    (jobs.last_sale_per_item, pricing.LAST_SALE_PER_ITEM_SQL),
    (jobs.unlisted_sold_items, pricing.UNLISTED_SOLD_ITEMS_SQL),
    (jobs.unlisted_sold_variants, pricing.UNLISTED_SOLD_VARIANTS_SQL),
    (jobs.price_vs_list_deviation, pricing.PRICE_VS_LIST_DEVIATION_SQL),
    (jobs.price_list_current, pricing.PRICE_LIST_CURRENT_SQL),
    (jobs.price_list_conflicts, pricing.PRICE_LIST_CONFLICTS_SQL),
    (jobs.key_overlap, pricing.KEY_OVERLAP_SQL),
    (jobs.item_key_forms, pricing.ITEM_KEY_FORMS_SQL),
    (jobs.price_text_parsing, pricing.PRICE_TEXT_PARSING_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, query):
    assert_same_rows(job(spark, sf_dir), sf_dir, query)
