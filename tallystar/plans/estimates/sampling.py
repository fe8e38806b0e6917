"""Unbiased revenue estimates from an order-level sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import money_sum
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import get_complete_lines, get_complete_orders


def sampled_revenue_estimate(
    spark: SparkSession, source: Source, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate yearly revenue from a 1/`one_in` sample of orders, with the exact order count.

    Sampling hashes the order ID, so it includes either all or none of an order's lines and is
    deterministic regardless of row order. Amounts are computed for the sampled lines only.
    """
    tables = open_source(spark, source)
    is_sampled = F.pmod(F.xxhash64(F.lit(seed), "OrderID"), F.lit(one_in)) == 0
    orders = (
        get_complete_lines(tables.order_details)
        .groupBy("OrderID")
        .agg(
            money_sum(F.when(is_sampled, F.col("ChiffreAffaires"))).alias(
                "sampled_revenue"
            )
        )
        .join(get_complete_orders(tables.order_headers), "OrderID")
    )
    return orders.groupBy("Annee").agg(
        F.count("*").alias("NombreCommandes"),
        F.count_if(is_sampled).alias("sampled_orders"),
        money_sum(F.col("sampled_revenue") * one_in).alias("estimated_revenue"),
    )
