"""Registry of built-in queries by name. Each takes a session and source and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallystar import incremental, models, quality, streaming, warehouse
from tallystar.plans import (
    customers,
    estimates,
    logistics,
    products,
    report,
    revenue,
    staff,
)

_ETL_PACKAGES = (warehouse, incremental, streaming, quality)
_ANALYTICS_PACKAGES = (
    report,
    revenue,
    products,
    customers,
    logistics,
    staff,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (*_ETL_PACKAGES, *_ANALYTICS_PACKAGES)
    for name in package.__all__
}
