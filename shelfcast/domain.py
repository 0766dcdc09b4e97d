"""Domain constants shared by all jobs.

Sales are reported monthly by retailer and state, with one column for each product category.
Per-category column names are written as templates: ``SALES_TEMPLATE.format(FOOD)``.
"""

from datetime import date, datetime

# NAICS codes for food and beverage stores and for clothing stores.
FOOD = "445"
CLOTHING = "448"
CATEGORIES = (FOOD, CLOTHING)

SALES_TEMPLATE = "category_{}_sales"
SHARE_TEMPLATE = "category_{}_share"
NATIONAL_TOTAL_TEMPLATE = "national_{}_total"
FORECAST_TEMPLATE = "forecast_{}_sales"

SALES_COLUMNS = tuple(SALES_TEMPLATE.format(category) for category in CATEGORIES)
SHARE_COLUMNS = tuple(SHARE_TEMPLATE.format(category) for category in CATEGORIES)

# A series has at most one row per month, so its size is bounded regardless of how large the
# retailer or state is. This makes it a safe window partition key.
SERIES_KEY = ("retailer_id", "state")
SALES_KEY = ("retailer_id", "month", "state")

INDICATORS = (
    "consumer_confidence",
    "unemployment_rate",
    "inflation_rate",
    "gdp_growth_rate",
    "federal_funds_rate",
    "retail_sales",
)
# Indicators shown alongside sales in marts and dashboards.
HEADLINE_INDICATORS = ("consumer_confidence", "unemployment_rate", "inflation_rate")

# A forecast meets the accuracy target when its mean absolute percentage error is below this value.
MAPE_TARGET = 15.0

# Results never depend on the system clock, so runs are reproducible. These are the default run
# timestamps before and after the pending payloads are loaded into the sources.
PRE_LOAD_TIME = datetime(2025, 2, 6)
POST_LOAD_TIME = datetime(2025, 5, 6)
# Default forecast and planning month: the first month after the initial sales data.
NEXT_MONTH = date(2025, 1, 1)
# A series counts as active, and a stock report as current, for this many months.
RECENT_MONTHS = 2
