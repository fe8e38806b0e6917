"""Customer value and retention analyses."""

from tallystar.plans.customers.caseless import revenue_by_customer_caseless
from tallystar.plans.customers.firms import revenue_by_firm
from tallystar.plans.customers.loyalty import cohort_retention, customer_reorder_gaps
from tallystar.plans.customers.value import customer_rfm_scores, revenue_by_customer

__all__ = [
    "revenue_by_customer",
    "customer_rfm_scores",
    "revenue_by_customer_caseless",
    "cohort_retention",
    "customer_reorder_gaps",
    "revenue_by_firm",
]
