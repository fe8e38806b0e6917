"""Shipper performance, open order aging and order backlog."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME
from tallystar.functions.dates import (
    days_late,
    timestamp_ntz_literal,
    whole_days_between,
)
from tallystar.functions.money import freight_tax, money_sum, safe_ratio
from tallystar.operators.series import get_date_range, fill_missing_days
from tallystar.scratch import checkpoint_frame
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import get_customer_names, build_line_sales, sum_revenue


def shipper_delivery_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return delays, freight and freight tax per shipper and month, counting each order once.

    The 90th percentile is exact. It is computed from a histogram of orders per whole day of delay,
    which avoids skew in the sort when one shipper handles a large share of the orders.
    """
    tables = open_source(spark, source)
    group_keys = ["ShipperID", "Annee", "Mois"]
    delay = F.col("delay")
    delay_count = F.col("timed")
    delay_histogram = (
        tables.order_headers.where(F.isnotnull("OrderDate"))
        .groupBy(
            F.col("ShipVia").alias("ShipperID"),
            F.year("OrderDate").alias("Annee"),
            F.month("OrderDate").alias("Mois"),
            days_late().alias("delay"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count("ShippedDate").alias("shipped"),
            F.sum("Freight").alias("freight"),
            F.sum(freight_tax(F.col("Freight"))).alias("tax"),
        )
        .withColumn("timed", F.when(delay.isNull(), 0).otherwise(F.col("orders")))
    )
    month_window = Window.partitionBy(*group_keys)
    reaches_p90 = (
        F.sum(delay_count).over(month_window.orderBy(delay)) * 10
        >= F.sum(delay_count).over(month_window) * 9
    )
    monthly_stats = (
        delay_histogram.withColumn("in_last_tenth", reaches_p90)
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("shipped").alias("shipped_count"),
            F.sum(F.when(delay > 0, delay_count).otherwise(0)).alias("late_count"),
            safe_ratio(F.sum(delay * delay_count), F.sum(delay_count)).alias(
                "mean_delay"
            ),
            F.min(F.when(F.col("in_last_tenth"), delay)).alias("p90_delay"),
            money_sum("freight").alias("FraisTransport"),
            money_sum("tax").alias("TaxeTransport"),
        )
    )
    return monthly_stats.join(tables.shippers, "ShipperID", "left").select(
        *group_keys,
        F.col("CompanyName").alias("shipper_name"),
        *monthly_stats.columns[len(group_keys) :],
    )


def open_order_aging(
    spark: SparkSession, source: Source, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return unshipped orders with their revenue, days overdue and aging band."""
    tables = open_source(spark, source)
    # Few orders are open, so filter their lines before aggregating.
    open_orders = (
        build_line_sales(tables)
        .where(F.isnull("ShippedDate"))
        .groupBy("OrderID", "CustomerID", "RequiredDate")
        .agg(sum_revenue())
        .withColumn(
            "days_overdue",
            whole_days_between(F.col("RequiredDate"), timestamp_ntz_literal(as_of)),
        )
    )
    days_overdue = F.col("days_overdue")
    age_band = (
        F.when(days_overdue.isNull(), "no_due_date")
        .when(days_overdue <= 0, "not_late")
        .when(days_overdue <= 30, "1_30")
        .when(days_overdue <= 90, "31_90")
        .otherwise("over_90")
    )
    return open_orders.join(get_customer_names(tables), "CustomerID", "left").select(
        "OrderID",
        "CustomerID",
        "Client",
        "ChiffreAffaires",
        days_overdue,
        age_band.alias("age_band"),
    )


def daily_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of open and overdue orders per shipper and day.

    Each order emits +1 on the day it becomes open or overdue and -1 on the day it ships. Running
    totals of these deltas give the daily counts without a range join between orders and days.
    """
    headers = open_source(spark, source).order_headers.where(F.isnotnull("OrderDate"))
    orders = headers.withColumn("ordered", F.to_date("OrderDate"))
    order_date = F.col("ordered")
    shipped_date = F.to_date("ShippedDate")
    day_after_due = F.date_add("RequiredDate", 1)
    overdue_from = F.when(
        day_after_due.isNotNull(), F.greatest(order_date, day_after_due)
    )

    def build_deltas(counter: str, start: Column) -> list[Column]:
        increment = F.coalesce(start < shipped_date, start.isNotNull()).cast("int")
        return [
            F.struct(
                F.lit(counter).alias("counter"),
                day.alias("backlog_day"),
                delta.alias("step"),
            )
            for day, delta in ((start, increment), (shipped_date, -increment))
        ]

    start_dates = {"open_orders": order_date, "overdue_orders": overdue_from}
    deltas = F.array(
        *(
            delta
            for name, start in start_dates.items()
            for delta in build_deltas(name, start)
        )
    )
    daily_deltas = checkpoint_frame(
        orders.select(F.col("ShipVia").alias("ShipperID"), F.inline(deltas))
        .groupBy("ShipperID", "backlog_day")
        .agg(
            *(
                F.expr(f"sum(step) FILTER (WHERE counter = '{name}') AS {name}")
                for name in start_dates
            )
        )
    )
    series = fill_missing_days(
        daily_deltas, ["ShipperID"], "backlog_day", get_date_range(orders, "ordered")
    )
    running_window = Window.partitionBy("ShipperID").orderBy("backlog_day")
    return series.withColumns(
        {name: F.zeroifnull(F.sum(name).over(running_window)) for name in start_dates}
    )
