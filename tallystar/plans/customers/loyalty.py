"""Customer retention and reorder intervals.

Orders are reduced to one row per customer and month or day before any window is applied.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME
from tallystar.functions.dates import date_literal, absolute_month_index
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_order_sales, sum_revenue


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active customers, retention and revenue for each first-purchase cohort."""
    active_months = (
        build_order_sales(open_source(spark, source))
        .where(F.isnotnull("CustomerID"))
        .groupBy("CustomerID", F.trunc("OrderDate", "month").alias("month"))
        .agg(sum_revenue())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("CustomerID"))
        )
    )
    months_since = absolute_month_index("month") - absolute_month_index("cohort_month")
    cohort_activity = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("active_customers"), sum_revenue())
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "ChiffreAffaires",
    )


def customer_reorder_gaps(
    spark: SparkSession, source: Source, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each customer's activity status and statistics on the days between their orders.

    A customer is `lapsed` when the time since their last order exceeds their longest gap.
    """
    tables = open_source(spark, source)
    order_days = tables.order_headers.select(
        "CustomerID", F.to_date("OrderDate").alias("day")
    )
    previous_day = F.lag("day").over(Window.partitionBy("CustomerID").orderBy("day"))
    gap_stats = (
        order_days.dropna()
        .distinct()
        .withColumn("gap", F.datediff("day", previous_day))
        .groupBy("CustomerID")
        .agg(
            F.count("*").alias("order_days"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.datediff(date_literal(as_of), F.max("day")).alias("idle_days"),
        )
    )
    status = (
        F.when(F.isnull("order_days"), "never")
        .when(F.col("order_days") == 1, "once")
        .when(F.col("idle_days") > F.col("longest_gap"), "lapsed")
        .otherwise("active")
    )
    all_customers = tables.customers.select("CustomerID").join(
        gap_stats, "CustomerID", "left"
    )
    return all_customers.withColumns(
        {"order_days": F.zeroifnull("order_days"), "status": status}
    )
