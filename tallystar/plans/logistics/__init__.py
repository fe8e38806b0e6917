"""Delivery and freight analyses."""

from tallystar.plans.logistics.allocation import open_order_allocation
from tallystar.plans.logistics.delivery import (
    daily_order_backlog,
    open_order_aging,
    shipper_delivery_performance,
)
from tallystar.plans.logistics.freight import freight_allocation

__all__ = [
    "shipper_delivery_performance",
    "open_order_aging",
    "open_order_allocation",
    "daily_order_backlog",
    "freight_allocation",
]
