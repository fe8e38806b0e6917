"""Data quality checks for the source data and a stored warehouse."""

from tallystar.quality.column_profile import source_column_profile
from tallystar.quality.duplicates import duplicate_customer_groups
from tallystar.quality.log_agreement import change_log_agreement
from tallystar.quality.order_lines import line_price_outliers, repeated_order_lines
from tallystar.quality.orphans import orphan_keys
from tallystar.quality.rejects import load_rejects, revenue_reconciliation

__all__ = [
    "load_rejects",
    "revenue_reconciliation",
    "orphan_keys",
    "source_column_profile",
    "repeated_order_lines",
    "line_price_outliers",
    "duplicate_customer_groups",
    "change_log_agreement",
]
