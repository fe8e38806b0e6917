"""Models that predict an order's shipping delay and freight cost."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import TRAINING_CUTOFF
from tallystar.functions.dates import days_late, timestamp_ntz_literal
from tallystar.functions.text import fold_case
from tallystar.models.linear import (
    FeatureSpec,
    fit_log_linear_regression,
    fit_logistic_regression,
)
from tallystar.sources import Source, SourceTables, open_source


def late_shipment_prediction(
    spark: SparkSession, source: Source, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each order from `cutoff` on ships at least one day late.

    The model is trained on orders shipped before the cutoff. It uses only features known at order
    entry: lead time, shipper, destination country, month, weekday and freight.
    """
    orders = (
        _get_orders_with_country(open_source(spark, source))
        .where(F.isnotnull("RequiredDate"))
        .withColumn("is_late", days_late() >= 1)
    )
    lead_days = F.datediff("RequiredDate", "OrderDate")
    features = FeatureSpec(
        numbers={
            "lead": _clipped_log1p(lead_days),
            "freight": _clipped_log1p(F.col("Freight")),
        },
        categories={
            "shipper": F.col("ShipVia"),
            "country": F.col("country"),
            "month": F.month("OrderDate"),
            "weekday": F.weekday("OrderDate"),
        },
    )
    cutoff_ts = timestamp_ntz_literal(cutoff)
    training_orders = orders.where(
        (F.col("OrderDate") < cutoff_ts) & (F.col("ShippedDate") < cutoff_ts)
    )
    late_probability = fit_logistic_regression(
        training_orders, F.col("is_late"), features
    )
    orders_to_score = orders.where(F.col("OrderDate") >= cutoff_ts)
    return orders_to_score.select(
        "OrderID", "is_late", late_probability.alias("late_probability")
    )


def missing_freight_estimate(
    spark: SparkSession, source: Source, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate freight from an order's size, shipper and destination.

    Orders with null freight are scored so that their lines can be released from quarantine. All
    orders from `cutoff` on are scored too, as a holdout set for measuring accuracy.
    """
    tables = open_source(spark, source)
    order_sizes = tables.order_details.groupBy("OrderID").agg(
        F.count("*").alias("lines"),
        F.sum(F.abs(F.col("Quantity").cast("int"))).alias("units"),
    )
    orders = _get_orders_with_country(tables).join(order_sizes, "OrderID", "left")
    log_units = _clipped_log1p(F.col("units"))
    features = FeatureSpec(
        numbers={"units": log_units, "lines": _clipped_log1p(F.col("lines"))},
        categories={
            "shipper": F.col("ShipVia"),
            "country": F.col("country"),
            # Size buckets allow a non-linear fit, so mistyped quantities cannot bias the slope.
            "size": F.ceil(log_units),
        },
    )
    freight = F.col("Freight")
    is_holdout = F.col("OrderDate") >= timestamp_ntz_literal(cutoff)
    estimate = fit_log_linear_regression(
        orders.where((freight > 0) & ~is_holdout), freight, features
    )
    orders_to_score = orders.where(freight.isNull() | is_holdout)
    return orders_to_score.select(
        "OrderID", freight, estimate.alias("estimated_freight")
    )


def _get_orders_with_country(tables: SourceTables) -> DataFrame:
    countries = tables.customers.select(
        "CustomerID", fold_case(F.trim("Country")).alias("country")
    )
    return tables.order_headers.join(countries, "CustomerID", "left")


def _clipped_log1p(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))
