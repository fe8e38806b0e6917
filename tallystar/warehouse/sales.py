"""Sales views over the source tables, for queries that do not need a loaded warehouse.

A sale is an order line with a quantity, a price and a finite discount, whose header has an
employee, a shipper, an order date and freight. Lines are not deduplicated. Text length limits do
not apply, since nothing is written to a size-limited column.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import money_sum
from tallystar.sources import SourceTables
from tallystar.warehouse.star import (
    DEFAULT_CATEGORY,
    REQUIRED_ORDER_COLUMNS,
    line_amount,
    line_is_complete,
)


def sum_revenue() -> Column:
    """Return an aggregate expression that sums `ChiffreAffaires` over lines or subtotals."""
    return money_sum("ChiffreAffaires").alias("ChiffreAffaires")


def get_complete_lines(lines: DataFrame) -> DataFrame:
    """Return the complete order lines, with their net amount as `ChiffreAffaires`."""
    return lines.where(line_is_complete()).withColumn("ChiffreAffaires", line_amount())


def order_is_complete() -> Column:
    """Return a predicate that is true when all required order header columns are non-null."""
    return reduce(and_, map(F.isnotnull, REQUIRED_ORDER_COLUMNS))


def get_complete_orders(headers: DataFrame) -> DataFrame:
    """Return the complete order headers, with the order year and month as `Annee` and `Mois`."""
    complete_orders = headers.where(order_is_complete())
    return complete_orders.withColumns(
        {"Annee": F.year("OrderDate"), "Mois": F.month("OrderDate")}
    )


def get_customer_names(tables: SourceTables) -> DataFrame:
    """Return `CustomerID` with the columns that reports group by: `Client` and `Pays`."""
    return tables.customers.selectExpr(
        "CustomerID", "CompanyName AS Client", "Country AS Pays"
    )


def get_product_names(tables: SourceTables) -> DataFrame:
    """Return `ProductID`, the product name as `Produit`, `SupplierID` and `CategoryID`."""
    products = tables.products.withColumnRenamed("ProductName", "Produit")
    return products.select("ProductID", "Produit", "SupplierID", "CategoryID")


def build_line_sales(
    tables: SourceTables,
    customers: bool = False,
    products: bool = False,
    categories: bool = False,
) -> DataFrame:
    """Return one row per sale, with its order line and header columns.

    `customers` inner-joins `get_customer_names`, dropping sales of unknown customers; `products`
    does the same with `get_product_names`. `categories` implies `products` and adds `Categorie`.

    Customers are joined once per order, not per line. The join on `OrderID` is the last shuffle,
    so a downstream distinct count of orders reuses its partitioning.
    """
    sales = _prepare_lines(tables, products or categories).join(
        _prepare_orders(tables, customers), "OrderID"
    )
    return _with_category_name(sales, tables) if categories else sales


def build_order_sales(
    tables: SourceTables,
    *measures: Column,
    customers: bool = False,
    products: bool = False,
    categories: bool = False,
) -> DataFrame:
    """Aggregate sales per order: header columns, `ChiffreAffaires`, `QuantiteVendue`, `line_count`.

    `measures` are additional aggregates over the lines, and the flags work as in `build_line_sales`.
    Lines are partially aggregated before the shuffle by order, so large orders do not cause skew.
    """
    lines = _prepare_lines(tables, products or categories)
    lines_by_order = (
        _with_category_name(lines, tables) if categories else lines
    ).groupBy("OrderID")
    return lines_by_order.agg(
        sum_revenue(),
        F.sum("Quantity").alias("QuantiteVendue"),
        F.count("*").alias("line_count"),
        *measures,
    ).join(_prepare_orders(tables, customers), "OrderID")


def aggregate_by_customer(
    orders: DataFrame, tables: SourceTables, *measures: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate revenue and `measures` for each known customer, joined to `get_customer_names`.

    Aggregating before the join prevents skew from customers with many orders.
    """
    totals = orders.groupBy("CustomerID", *per).agg(sum_revenue(), *measures)
    return totals.join(get_customer_names(tables), "CustomerID")


def _prepare_lines(tables: SourceTables, products: bool) -> DataFrame:
    lines = get_complete_lines(tables.order_details)
    return lines.join(get_product_names(tables), "ProductID") if products else lines


def _prepare_orders(tables: SourceTables, customers: bool) -> DataFrame:
    orders = get_complete_orders(tables.order_headers)
    return (
        orders.join(get_customer_names(tables), "CustomerID") if customers else orders
    )


def _with_category_name(sales: DataFrame, tables: SourceTables) -> DataFrame:
    """Add `Categorie`. Apply last so shuffles carry only the ID and size estimates are not inflated."""
    joined = sales.join(tables.categories, "CategoryID", "left")
    return joined.withColumn(
        "Categorie", F.coalesce("CategoryName", F.lit(DEFAULT_CATEGORY))
    )
