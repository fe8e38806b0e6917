"""Product analyses: best sellers, market baskets, suppliers and stock."""

from tallystar.plans.products.baskets import (
    frequent_product_sets,
    product_pair_affinity,
)
from tallystar.plans.products.rankings import (
    product_abc_classes,
    top_products_per_country,
)
from tallystar.plans.products.supply import stock_reorder_alerts, supplier_scorecard

__all__ = [
    "top_products_per_country",
    "product_abc_classes",
    "product_pair_affinity",
    "frequent_product_sets",
    "supplier_scorecard",
    "stock_reorder_alerts",
]
