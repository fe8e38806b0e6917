"""Fast approximate metrics from sketches and samples, each with a known error."""

from tallystar.plans.estimates.distinct import (
    approx_distinct_kpis,
    approx_rolling_active_customers,
)
from tallystar.plans.estimates.distributions import (
    approx_basket_quantiles,
    approx_frequent_products,
)
from tallystar.plans.estimates.sampling import sampled_revenue_estimate

__all__ = [
    "approx_distinct_kpis",
    "approx_rolling_active_customers",
    "approx_basket_quantiles",
    "approx_frequent_products",
    "sampled_revenue_estimate",
]
