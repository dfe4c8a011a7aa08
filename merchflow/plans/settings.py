"""Business settings."""

from datetime import date

# A product is premium if its price is more than this many population standard deviations above the mean.
PREMIUM_THRESHOLD = 2.0

# Snapshot date of the current extracts.
CURRENT_EXTRACT_DATE = date(2026, 7, 15)

# Control totals for the merchant's audited month: row counts per table and total revenue in euros.
CONTROL_METRICS = {
    "raw_erp": 825,
    "raw_web": 1513,
    "raw_liaison": 825,
    "erp_clean": 825,
    "liaison_clean": 825,
    "web_without_missing_sku": 1428,
    "web_clean": 714,
    "products_merged": 714,
    "duplicate_skus": 0,
    "total_revenue": 70568.60,
    "premium_wines": 30,
    "ordinary_wines": 684,
}
