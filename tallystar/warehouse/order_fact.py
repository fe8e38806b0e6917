"""A fact table at order grain, where freight is an additive measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import date_key
from tallystar.functions.money import MONEY_TOTAL_TYPE, freight_tax
from tallystar.sources import Source, Target, open_source, publish_table
from tallystar.warehouse.sales import build_order_sales

ORDER_FACT_TABLE = "Fact_Commandes"


def order_fact_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load `Fact_Commandes` with each order's revenue, counting its freight and tax once."""
    orders = build_order_sales(
        open_source(spark, source), F.count_distinct("ProductID").alias("product_count")
    )
    freight = F.col("Freight")
    tax = freight_tax(freight)
    fact = orders.select(
        "OrderID",
        "CustomerID",
        "EmployeeID",
        F.col("ShipVia").alias("ShipperID"),
        date_key("OrderDate").alias("TempsID"),
        "line_count",
        "product_count",
        "QuantiteVendue",
        "ChiffreAffaires",
        freight.alias("FraisTransport"),
        tax.alias("TaxeTransport"),
        (F.col("ChiffreAffaires") + freight + tax)
        .cast(MONEY_TOTAL_TYPE)
        .alias("order_total"),
    )
    return publish_table(target, ORDER_FACT_TABLE, fact)
