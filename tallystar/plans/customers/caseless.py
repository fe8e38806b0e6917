"""Customer revenue aggregated as it would be under a case-insensitive database collation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import money_sum
from tallystar.functions.text import fold_case
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_order_sales, sum_revenue


def revenue_by_customer_caseless(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per customer name, ignoring case and trailing spaces in IDs and names.

    A sale counts once for every account that matches its normalized customer ID. Both sides are
    pre-aggregated by that key, so revenue is multiplied by the match count instead of fanning out
    rows in the join.
    """
    tables = open_source(spark, source)
    join_key = _case_insensitive_key("CustomerID").alias("code")
    sales = (
        build_order_sales(tables)
        .groupBy(join_key)
        .agg(sum_revenue(), F.count("*").alias("orders"))
    )
    account_counts = tables.customers.groupBy(
        join_key, _case_insensitive_key("CompanyName").alias("client_key")
    ).count()
    return (
        sales.join(account_counts, "code")
        .groupBy("client_key")
        .agg(
            money_sum(F.col("ChiffreAffaires") * F.col("count")).alias(
                "ChiffreAffaires"
            ),
            F.sum("orders").alias("NombreCommandes"),
            F.sum("count").alias("account_count"),
        )
    )


def _case_insensitive_key(column: str) -> Column:
    return fold_case(F.rtrim(column))
