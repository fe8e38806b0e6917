"""Jobs that incrementally update stored tables from change logs, without a full reload."""

from tallystar.incremental.customer_history import dim_customer_history
from tallystar.incremental.customer_summary import summary_incremental_refresh
from tallystar.incremental.customers import dim_customer_upsert, late_customer_members
from tallystar.incremental.fact import fact_sales_merge
from tallystar.incremental.order_lifecycle import order_lifecycle_fact
from tallystar.incremental.restatements import revenue_restatements

__all__ = [
    "dim_customer_upsert",
    "late_customer_members",
    "dim_customer_history",
    "fact_sales_merge",
    "summary_incremental_refresh",
    "revenue_restatements",
    "order_lifecycle_fact",
]
