"""Supplier scorecards and stock reorder alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import money_or_zero, money_sum
from tallystar.operators.frames import spread_out, estimate_num_partitions
from tallystar.operators.joins import attach
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_line_sales, sum_revenue
from tallystar.warehouse.star import DEFAULT_SUPPLIER


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supplier's total and unsold products, stock at list price, revenue and orders."""
    tables = open_source(spark, source)
    catalog_stats = tables.products.groupBy("SupplierID").agg(
        F.count("*").alias("product_count"),
        money_sum(F.col("UnitsInStock") * F.col("UnitPrice")).alias("stock_value"),
    )
    # Compute the two distinct counts separately; one aggregation would expand each row into three.
    lines = build_line_sales(tables, products=True)
    num_partitions = estimate_num_partitions(tables.order_details)
    sold_product_counts = lines.groupBy("SupplierID").agg(
        F.count_distinct("ProductID").alias("sold_products")
    )
    sales = (
        spread_out(lines, "SupplierID", "OrderID", tasks=num_partitions)
        .groupBy("SupplierID")
        .agg(sum_revenue(), F.count_distinct("OrderID").alias("orders"))
        .transform(attach, sold_product_counts, ["SupplierID"])
    )
    suppliers = catalog_stats.join(tables.suppliers, "SupplierID", "left")
    return attach(suppliers, sales, ["SupplierID"], "left").select(
        "SupplierID",
        F.coalesce("CompanyName", F.lit(DEFAULT_SUPPLIER)).alias("SupplierName"),
        "product_count",
        (F.col("product_count") - F.zeroifnull("sold_products")).alias(
            "unsold_products"
        ),
        "stock_value",
        money_or_zero("ChiffreAffaires").alias("ChiffreAffaires"),
        F.zeroifnull("orders").alias("NombreCommandes"),
    )


def stock_reorder_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return active products that fall below their reorder level once open orders are fulfilled."""
    tables = open_source(spark, source)
    unshipped = tables.order_headers.where(F.isnull("ShippedDate"))
    commitments = (
        tables.order_details.where(F.col("Quantity") > 0)
        .join(unshipped, "OrderID", "semi")
        .groupBy("ProductID")
        .agg(F.sum("Quantity").alias("committed"))
    )
    committed = F.zeroifnull("committed")
    available = F.zeroifnull("UnitsInStock") + F.zeroifnull("UnitsOnOrder") - committed
    return (
        tables.products.where(~F.col("Discontinued").eqNullSafe(True))
        .join(commitments, "ProductID", "left")
        .select(
            "ProductID",
            "ProductName",
            "SupplierID",
            committed.alias("committed_units"),
            available.alias("available_units"),
            (F.zeroifnull("ReorderLevel") - available).alias("shortfall"),
        )
        .where(F.col("shortfall") > 0)
    )
