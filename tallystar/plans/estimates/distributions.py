"""Approximate percentiles and frequent items from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.joins import attach
from tallystar.scratch import checkpoint_frame
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_order_sales

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A percentile's rank error is at most the group's order count divided by this value.
_RANK_ACCURACY = 1000

# Tracking this many products bounds the error of each count to 0.05% of all order lines.
_MAX_TRACKED_PRODUCTS = 6000
_MIN_REPORTED_SHARE = 0.0015
_MERGE_TASKS = 256


def approx_basket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per country and year.

    The sketch stores doubles, which are less precise than the decimal money type, so each
    percentile is mapped back to the exact value of an order.
    """
    group_keys = ["Pays", "Annee"]
    revenue = F.col("ChiffreAffaires")
    orders = checkpoint_frame(
        build_order_sales(open_source(spark, source), customers=True).select(
            *group_keys, revenue
        )
    )
    revenue_double = revenue.cast("double")
    approx_percentiles = orders.groupBy(*group_keys).agg(
        F.percentile_approx(
            revenue_double, list(_PERCENTILES.values()), _RANK_ACCURACY
        ).alias("marks")
    )
    percentiles = [
        F.min(F.when(revenue_double == F.col("marks")[index], revenue)).alias(name)
        for index, name in enumerate(_PERCENTILES)
    ]
    joined = attach(orders, approx_percentiles, group_keys)
    return joined.groupBy(*group_keys).agg(
        F.count("*").alias("NombreCommandes"), *percentiles
    )


def approx_frequent_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequent products in the order lines, with estimated line counts.

    Every product with at least 0.2% of the lines is reported, and none with less than 0.1%. Each
    task emits one frequent-items sketch. These are merged in two stages so that no single task
    receives them all.
    """
    lines = open_source(spark, source).order_details
    sketches = lines.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.expr(f"approx_top_k_accumulate(ProductID, {_MAX_TRACKED_PRODUCTS})").alias(
            "sketch"
        ),
        F.count("*").alias("lines"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS})").alias(
            "sketch"
        ),
        F.sum("lines").alias("total_lines"),
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_PRODUCTS})")
    products = merged.select(
        F.inline(estimates).alias("ProductID", "approx_lines"), "total_lines"
    )
    return products.where(
        F.col("approx_lines") >= F.col("total_lines") * _MIN_REPORTED_SHARE
    )
