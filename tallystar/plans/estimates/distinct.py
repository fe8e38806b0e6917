"""Approximate distinct counts from fixed-size, mergeable HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import spread_out
from tallystar.operators.series import (
    get_date_range,
    fill_missing_days,
    trailing_days_window,
)
from tallystar.sources import Source, StoreTarget, open_source, publish_table
from tallystar.warehouse.sales import build_line_sales

DAILY_CUSTOMERS_TABLE = "Clients_Actifs"

# 2^14 registers take 16 kB at most and give a standard error of 0.8%.
_REGISTER_BITS = 14


def _hll_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return F.hll_sketch_agg(F.xxhash64(column), _REGISTER_BITS)


def approx_distinct_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct orders, customers and products per country and in total."""
    tables = open_source(spark, source)
    metric_keys = {
        "approx_orders": "OrderID",
        "approx_customers": "CustomerID",
        "approx_products": "ProductID",
    }
    country_sketches = (
        build_line_sales(tables, customers=True, products=True)
        .groupBy("Pays")
        .agg(
            F.count("*").alias("lines"),
            *(_hll_sketch(key).alias(key) for key in metric_keys.values()),
        )
    )
    level = F.col("level")
    empty_total = spark.range(1).select(
        F.lit("total").alias("level"), F.lit(0).alias("lines")
    )
    return (
        country_sketches.withColumn("level", F.explode(F.lit(["country", "total"])))
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy(level, F.when(level == "country", F.col("Pays")).alias("Pays"))
        .agg(
            F.sum("lines").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(key, True)).alias(name)
                for name, key in metric_keys.items()
            ),
        )
    )


def build_daily_customer_sketches(headers: DataFrame) -> DataFrame:
    """Return the order count and a customer sketch per day, excluding orders with no customer."""
    orders = headers.dropna(subset=["OrderDate", "CustomerID"])
    return orders.groupBy(F.to_date("OrderDate").alias("order_day")).agg(
        F.count("*").alias("order_count"), _hll_sketch("CustomerID").alias("customers")
    )


def estimate_active_customers(
    sketches: DataFrame, periods: Sequence[int] = (30, 90)
) -> DataFrame:
    """For every day, estimate the distinct customers in each trailing period from daily sketches.

    Days are partitioned into blocks as long as the longest period. Each day is also replicated
    into the next block as lookback data, so the blocks can be processed in parallel.
    """
    daily_sketches = fill_missing_days(
        sketches, [], "order_day", get_date_range(sketches, "order_day")
    )
    block_id = F.floor(F.unix_date("order_day") / max(periods))
    replicated = daily_sketches.withColumn(
        "block", F.explode(F.array(block_id, block_id + 1))
    )
    estimates = {
        f"active_{period}d": F.hll_sketch_estimate(
            F.hll_union_agg("customers").over(
                trailing_days_window(["block"], "order_day", period)
            )
        )
        for period in periods
    }
    return (
        spread_out(replicated, "block")
        .withColumns(estimates)
        .where(F.col("block") == block_id)
        .select(
            "order_day", F.zeroifnull("order_count").alias("order_count"), *estimates
        )
    )


def approx_rolling_active_customers(
    spark: SparkSession, source: Source, target: StoreTarget = None
) -> DataFrame:
    """Publish daily sketches and estimate 30- and 90-day active customers from the stored table."""
    sketches = build_daily_customer_sketches(open_source(spark, source).order_headers)
    return estimate_active_customers(
        publish_table(target, DAILY_CUSTOMERS_TABLE, sketches)
    )
