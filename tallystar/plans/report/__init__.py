"""The sales report: its summary, headline KPIs and chart datasets."""

from tallystar.plans.report.job import sales_report
from tallystar.plans.report.queries import (
    alltime_summary,
    latest_summary_rows,
    monthly_summary,
    monthly_summary_by_order_date,
    report_labels,
    revenue_by_category,
    revenue_by_year,
    revenue_hierarchy,
    sales_kpis,
    sales_star_lines,
    summary_preview,
    summary_profile,
    top_customer_share,
)

__all__ = [
    "sales_report",
    "sales_star_lines",
    "monthly_summary",
    "monthly_summary_by_order_date",
    "alltime_summary",
    "latest_summary_rows",
    "summary_preview",
    "summary_profile",
    "sales_kpis",
    "report_labels",
    "revenue_by_year",
    "top_customer_share",
    "revenue_by_category",
    "revenue_hierarchy",
]
