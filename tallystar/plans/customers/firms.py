"""Revenue per deduplicated firm. The sales report itself only groups by customer name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.quality.duplicates import duplicate_customer_groups
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import get_customer_names, build_order_sales, sum_revenue


def revenue_by_firm(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per group of linked accounts, labelled with the master account's name.

    Unlike grouping by name, this merges a firm's spelling variants and keeps different firms with
    the same name separate.
    """
    tables = open_source(spark, source)
    orders = build_order_sales(tables)
    account_totals = orders.groupBy("CustomerID").agg(
        sum_revenue(), F.count("*").alias("orders")
    )
    firm_totals = (
        account_totals.join(duplicate_customer_groups(spark, tables), "CustomerID")
        .groupBy("master_id", "group_size")
        .agg(sum_revenue(), F.sum("orders").alias("NombreCommandes"))
    )
    master_names = get_customer_names(tables).withColumnRenamed(
        "CustomerID", "master_id"
    )
    return master_names.join(firm_totals, "master_id")
