"""Employee sales performance and reporting hierarchy."""

from tallystar.plans.staff.organisation import (
    employee_reporting_chain,
    team_revenue_rollup,
)
from tallystar.plans.staff.sellers import employee_sales_ranking

__all__ = [
    "employee_sales_ranking",
    "employee_reporting_chain",
    "team_revenue_rollup",
]
