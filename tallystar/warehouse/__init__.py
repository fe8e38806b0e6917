"""The star schema and its full-load jobs."""

from tallystar.warehouse.date_dimension import dim_date_load
from tallystar.warehouse.order_fact import order_fact_load
from tallystar.warehouse.surrogate_keys import fact_surrogate_keys

__all__ = [
    "dim_date_load",
    "order_fact_load",
    "fact_surrogate_keys",
]
