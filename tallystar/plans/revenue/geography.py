"""Revenue by customer country as of the order date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import money_sum
from tallystar.operators.changes import is_deletion, with_state_as_of
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_order_sales, sum_revenue


def revenue_by_country_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate yearly revenue by the customer's country as of each order date.

    Orders with no change logged by that date fall back to the current country. `moved_revenue` is
    the portion that the customer table alone would attribute to a different country.
    """
    tables = open_source(spark, source)
    orders = build_order_sales(tables, customers=True).selectExpr(
        "OrderID",
        "CustomerID",
        "OrderDate",
        "Annee",
        "Pays AS Country",
        "ChiffreAffaires",
    )
    changes = tables.customer_updates.where(~is_deletion())
    orders_as_of = with_state_as_of(
        orders, changes, "CustomerID", "OrderDate", ["Country"], "OrderID"
    )
    country = F.when(F.isnull("as_of"), F.col("Country")).otherwise(
        F.col("as_of.Country")
    )
    moved_revenue = F.when(
        ~country.eqNullSafe(F.col("Country")), F.col("ChiffreAffaires")
    )
    return orders_as_of.groupBy("Annee", country.alias("Pays")).agg(
        sum_revenue(),
        F.count("*").alias("NombreCommandes"),
        money_sum(moved_revenue).alias("moved_revenue"),
    )
