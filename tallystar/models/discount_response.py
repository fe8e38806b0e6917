"""Estimate how order quantities respond to discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_line_sales

# A discount range smaller than this is treated as floating-point noise.
_MIN_SPAN = 0.000001


def discount_response_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of log quantity on discount for each category.

    A slope of 2 means about 2% more units per percentage point of discount. Returns, surcharges and
    free goods are excluded. A category with a constant discount gets a null slope and intercept.
    """
    tables = open_source(spark, source)
    discount = F.col("Discount")
    log_quantity = F.log("Quantity")
    discount_varies = F.max(discount) - F.min(discount) >= _MIN_SPAN
    return (
        build_line_sales(tables, categories=True)
        .where((F.col("Quantity") > 0) & (discount >= 0) & (discount < 1))
        .groupBy("Categorie")
        .agg(
            F.count("*").alias("line_count"),
            F.when(discount_varies, F.regr_slope(log_quantity, discount)).alias(
                "slope"
            ),
            F.when(discount_varies, F.regr_intercept(log_quantity, discount)).alias(
                "intercept"
            ),
        )
    )
