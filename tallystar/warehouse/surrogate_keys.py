"""Deterministic surrogate keys for the fact table and the dimensions it references."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.concurrency import run_together
from tallystar.operators.numbering import number_rows_with_ties, number_rows
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import get_complete_lines, get_complete_orders

UNKNOWN_MEMBER_KEY = -1

# Maps each surrogate key to its source table and that table's natural key.
_DIMENSION_KEY_SOURCES = {
    "ClientID": ("customers", "CustomerID"),
    "ProduitID": ("products", "ProductID"),
    "EmployeID": ("employees", "EmployeeID"),
    "TransporteurID": ("shippers", "ShipperID"),
}
_SALE_SORT_COLUMNS = ["OrderID", "ProductID", "PrixUnitaire", "Quantite", "Remise"]


def fact_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each sale a surrogate key and look up its dimension surrogate keys by natural key.

    Keys depend only on sort order, not on the input's partitioning or row order. A null or unknown
    dimension member gets the key -1.
    """
    tables = open_source(spark, source)
    key_assignment_tasks = [
        partial(
            number_rows, tables[table].select(natural_key), surrogate_key, [natural_key]
        )
        for surrogate_key, (table, natural_key) in _DIMENSION_KEY_SOURCES.items()
    ]
    customers, products, employees, shippers = run_together(spark, key_assignment_tasks)
    orders = (
        get_complete_orders(tables.order_headers)
        .withColumnRenamed("ShipVia", "ShipperID")
        .join(shippers, "ShipperID", "left")
        .join(employees, "EmployeeID", "left")
        .join(customers, "CustomerID", "left")
    )
    sales = (
        get_complete_lines(tables.order_details)
        .join(products, "ProductID", "left")
        .join(orders, "OrderID")
        .select(
            "OrderID",
            "ProductID",
            F.col("UnitPrice").alias("PrixUnitaire"),
            F.col("Quantity").alias("Quantite"),
            F.col("Discount").alias("Remise"),
            *(
                F.coalesce(key, F.lit(UNKNOWN_MEMBER_KEY)).alias(key)
                for key in _DIMENSION_KEY_SOURCES
            ),
        )
    )
    return number_rows_with_ties(sales, "VenteID", _SALE_SORT_COLUMNS).select(
        "VenteID", *sales.columns
    )
