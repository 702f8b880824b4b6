"""Column expressions: code keys, number reading, calendar buckets and measures."""

from mercurio.functions.calendar import (MONTH_NAMES, in_year, in_years, month_name,
                                         month_start, one_year_earlier, ts_lit,
                                         week_of_month)
from mercurio.functions.measures import line_cost, margin_pct, ratio, unit_price
from mercurio.functions.numbers import (clean_price, comma_price, digits_price,
                                        read_cell_number, read_plain_number)
from mercurio.functions.text import (alnum_key, base_alnum, base_code, is_service,
                                     nonempty, normalize_header, strip_ws, trimmed_key)

__all__ = [
    "MONTH_NAMES", "alnum_key", "base_alnum", "base_code", "clean_price", "comma_price",
    "digits_price", "in_year", "in_years", "is_service", "line_cost", "margin_pct",
    "month_name", "month_start", "nonempty", "normalize_header", "one_year_earlier",
    "ratio", "read_cell_number", "read_plain_number", "strip_ws", "trimmed_key",
    "ts_lit", "unit_price", "week_of_month",
]
