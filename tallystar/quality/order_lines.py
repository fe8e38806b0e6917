"""Checks for order lines that look like extraction or data entry errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.joins import attach
from tallystar.operators.windows import compute_lower_median
from tallystar.scratch import materialize
from tallystar.sources import Source, open_source


def repeated_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find products that appear more than once in an order and count the exact duplicates."""
    lines = open_source(spark, source).order_details
    distinct_lines = lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
    duplicate_count = F.col("copies") - 1
    return (
        distinct_lines.groupBy("OrderID", "ProductID")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.sum(duplicate_count).alias("surplus_rows"),
            F.sum(duplicate_count * F.zeroifnull("Quantity")).alias("surplus_quantity"),
        )
        .where(F.col("row_count") > 1)
    )


def line_price_outliers(
    spark: SparkSession, source: Source, factor: int = 3
) -> DataFrame:
    """Find lines priced more than `factor` times above or below their product's median price."""
    price = F.col("UnitPrice")
    median = F.col("median_price")
    priced_lines = open_source(spark, source).order_details.where(price > 0)
    # Materialize so Spark knows the actual size and can broadcast a small table of medians.
    medians = materialize(
        compute_lower_median(
            priced_lines, "median_price", "UnitPrice", per=["ProductID"]
        )
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        attach(priced_lines, medians, ["ProductID"])
        .select("OrderID", "ProductID", price, median, direction.alias("direction"))
        .where(F.col("direction").isNotNull())
    )
