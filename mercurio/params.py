"""Default parameters of the scheduled jobs.

Reports take their parameters explicitly; these are the values :mod:`mercurio.jobs`
uses when a job is run without arguments (the last full year, a half-year range, and an
as-of date late in the most recent year of data).
"""

import datetime as dt

YEAR = 2024
RANGE_START = dt.date(2024, 1, 1)
RANGE_END = dt.date(2024, 6, 30)
AS_OF = dt.datetime(2025, 8, 15)
LIST_NAME = "GENERAL"
LIST_VERSION = dt.date(2025, 9, 1)
DENY_SELLERS = ("Sin vendedor",)
TOP_ITEMS = 10
TOP_CITIES = 10
TOP_DEPARTMENTS = 3
TOP_ITEMS_PER_CITY = 5
TOP_SELLERS_PER_DEPARTMENT = 3
RECENT_MONTHS = 12
LATE_DAYS = 45
HEAVY_HITTER_SHARE = 0.01
CLASSIFIER_CUTOFF = dt.date(2025, 7, 1)
FORECAST_MONTHS = 3
CUSTOMERS_AS_OF = dt.date(2026, 1, 1)
QUIET_MONTHS = 3
ACTIVE_MONTHS = 3
