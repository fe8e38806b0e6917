"""Revenue analysis by time, geography and price."""

from tallystar.plans.revenue.cube import category_quarter_pivot, sales_cube
from tallystar.plans.revenue.geography import revenue_by_country_as_of
from tallystar.plans.revenue.pricing import discount_impact, price_volume_bridge
from tallystar.plans.revenue.trends import monthly_revenue_growth, rolling_daily_revenue

__all__ = [
    "sales_cube",
    "category_quarter_pivot",
    "monthly_revenue_growth",
    "rolling_daily_revenue",
    "discount_impact",
    "price_volume_bridge",
    "revenue_by_country_as_of",
]
