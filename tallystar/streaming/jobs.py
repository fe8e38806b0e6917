"""Job entry points that run each streaming query on files added to a source folder.

A job processes the files added since its last run on the same `target`, then returns its output
table. With a trigger `interval` such as "1 minute", it polls for new files until stopped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallystar.clock import EXTRACT_TIME
from tallystar.sources import (
    FolderPath,
    ParquetFolder,
    StoreTarget,
    open_source,
    open_store,
)
from tallystar.streaming import fact, orders, revenue


def stream_fact_load(
    spark: SparkSession,
    source: FolderPath,
    target: StoreTarget = None,
    interval: str | None = None,
    load_time: datetime | None = EXTRACT_TIME,
) -> DataFrame:
    """Append new order lines to the streaming fact table exactly once, quarantining invalid ones."""
    tables = open_source(spark, source)
    store = open_store(spark, target)
    lines = ParquetFolder(spark, source).stream("order_details")
    fact.start_fact_load(lines, tables, store, interval, load_time).awaitTermination()
    return store.read(fact.STREAMING_FACT_TABLE)


def stream_daily_revenue(
    spark: SparkSession,
    source: FolderPath,
    target: StoreTarget = None,
    interval: str | None = None,
) -> DataFrame:
    """Update revenue per order date and category from new order lines, including late data."""
    tables = open_source(spark, source)
    store = open_store(spark, target)
    lines = ParquetFolder(spark, source).stream("order_details")
    revenue.start_daily_revenue(lines, tables, store, interval).awaitTermination()
    return store.read(revenue.DAILY_REVENUE_TABLE)


def stream_top_customers(
    spark: SparkSession,
    source: FolderPath,
    target: StoreTarget = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each country's top ten customers by revenue from new order lines."""
    tables = open_source(spark, source)
    store = open_store(spark, target)
    lines = ParquetFolder(spark, source).stream("order_details")
    revenue.start_top_customers(lines, tables, store, interval).awaitTermination()
    return store.read(revenue.TOP_CUSTOMERS_TABLE)


def stream_order_line_match(
    spark: SparkSession,
    source: FolderPath,
    target: StoreTarget = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally join order lines to their headers, within and across micro-batches."""
    folder = ParquetFolder(spark, source)
    store = open_store(spark, target)
    lines = folder.stream("order_details")
    headers = folder.stream("order_headers")
    fact.start_line_header_join(lines, headers, store, interval).awaitTermination()
    return store.read(fact.MATCHED_LINES_TABLE)


def stream_order_state(
    spark: SparkSession,
    source: FolderPath,
    target: StoreTarget = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply new order changes to a stored copy of the headers and return the active orders."""
    tables = open_source(spark, source)
    store = open_store(spark, target)
    changes = ParquetFolder(spark, source).stream("order_updates")
    orders.start_order_state(
        changes, tables.order_headers, store, interval
    ).awaitTermination()
    return orders.read_active_orders(store)


def stream_late_shipment_alerts(
    spark: SparkSession,
    source: FolderPath,
    target: StoreTarget = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit one alert for each late shipment first detected in new order changes."""
    store = open_store(spark, target)
    changes = ParquetFolder(spark, source).stream("order_updates")
    orders.start_late_shipment_alerts(changes, store, interval).awaitTermination()
    return store.read(orders.LATE_SHIPMENT_ALERTS_TABLE)


def stream_order_intake(
    spark: SparkSession,
    source: FolderPath,
    target: StoreTarget = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate newly inserted orders per shipper over 24-hour sliding windows."""
    store = open_store(spark, target)
    changes = ParquetFolder(spark, source).stream("order_updates")
    orders.start_order_intake(changes, store, interval).awaitTermination()
    return store.read(orders.ORDER_INTAKE_TABLE)
