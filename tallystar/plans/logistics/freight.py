"""Pro rata allocation of an order's freight to its products."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE
from tallystar.operators.joins import attach
from tallystar.operators.windows import OrderedGroups
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import (
    sum_revenue,
    get_complete_lines,
    get_complete_orders,
)

# Freight is allocated in integer multiples of the money type's smallest unit.
_MONEY_UNIT = Decimal("0.0001")
_UNITS_PER_EURO = 10_000


def freight_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Prorate each order's freight across its products by revenue, preserving the exact total.

    Products without positive revenue get nothing, unless no product in the order has any, in which
    case freight is split evenly. In product ID order, each product gets the rounded cumulative
    freight including it minus the rounded cumulative freight before it, so rounding errors do not
    accumulate. Running totals are computed per slice, which distributes large orders across tasks.
    """
    tables = open_source(spark, source)
    order_products = (
        get_complete_lines(tables.order_details)
        .groupBy("OrderID", "ProductID")
        .agg(sum_revenue())
        .withColumn("gain", F.greatest("ChiffreAffaires", F.lit(0)))
    )
    order_groups = OrderedGroups(["OrderID"], ["ProductID"])
    sliced = order_groups.split(order_products)
    order_totals = (
        sliced.groupBy("OrderID")
        .agg(F.sum("gain").alias("all_gain"), F.count("*").alias("all_products"))
        .join(
            get_complete_orders(tables.order_headers).select("OrderID", "Freight"),
            "OrderID",
        )
    )
    cumulative = order_groups.totals_before(
        sliced, gain_before=F.col("gain"), products_before=F.lit(1)
    )

    revenue_split = _prorate_freight(
        F.col("gain_before"), F.col("gain"), F.col("all_gain")
    )
    even_split = _prorate_freight(
        F.col("products_before"), F.lit(1), F.col("all_products")
    )
    return attach(cumulative, order_totals, ["OrderID"]).select(
        "OrderID",
        "ProductID",
        "ChiffreAffaires",
        F.col("Freight").alias("FraisTransport"),
        F.when(F.col("all_gain") > 0, revenue_split)
        .otherwise(even_split)
        .alias("allocated_freight"),
    )


def _prorate_freight(
    preceding_weight: Column, row_weight: Column, total: Column
) -> Column:
    """Return the freight for `row_weight` out of `total`, using cumulative rounding."""
    freight_units = (F.col("Freight") * _UNITS_PER_EURO).cast("decimal(19,0)")

    def prorate_units(weight: Column) -> Column:
        return (
            freight_units * weight.cast(MONEY_TOTAL_TYPE) / total.cast(MONEY_TOTAL_TYPE)
        ).cast("decimal(19,0)")

    return (
        (prorate_units(preceding_weight + row_weight) - prorate_units(preceding_weight))
        * _MONEY_UNIT
    ).cast(MONEY_TYPE)
