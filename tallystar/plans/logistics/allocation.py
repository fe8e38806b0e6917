"""Stock allocation for open orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.joins import attach
from tallystar.operators.windows import OrderedGroups
from tallystar.scratch import materialize
from tallystar.sources import Source, open_source


def open_order_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each product's stock, then its on-order units, to unshipped orders by due date.

    Orders without a due date come last, and ties go to the lower order ID. Partial allocations are
    allowed. An order is `short` if any of its products has a shortfall, `waiting` if it needs
    on-order units, and `ready` otherwise. Null or negative supply is treated as zero.
    """
    tables = open_source(spark, source)
    unshipped = tables.order_headers.where(F.isnull("ShippedDate")).select(
        "OrderID", "RequiredDate", F.isnull("RequiredDate").alias("can_wait")
    )
    demand = (
        tables.order_details.where(F.col("Quantity") > 0)
        .join(unshipped, "OrderID")
        .groupBy("ProductID", *unshipped.columns)
        .agg(F.sum("Quantity").alias("wanted_units"))
    )
    product_groups = OrderedGroups(
        ["ProductID"], ["can_wait", "RequiredDate", "OrderID"]
    )
    cumulative_demand = product_groups.totals_before(
        product_groups.split(demand), ahead=F.col("wanted_units")
    )
    from_stock = _allocated_quantity("UnitsInStock")
    total_allocated = _allocated_quantity("UnitsInStock", "UnitsOnOrder")
    allocations = materialize(
        cumulative_demand.join(tables.products, "ProductID", "left").select(
            "OrderID",
            "ProductID",
            "wanted_units",
            from_stock.alias("from_stock"),
            (total_allocated - from_stock).alias("from_awaited"),
            (F.col("wanted_units") - total_allocated).alias("short_units"),
        )
    )
    status = F.when(F.max("short_units") > 0, "short").when(
        F.max("from_awaited") > 0, "waiting"
    )
    order_statuses = allocations.groupBy("OrderID").agg(
        status.otherwise("ready").alias("order_status")
    )
    return attach(allocations, order_statuses, ["OrderID"])


def _allocated_quantity(*supply_cols: str) -> Column:
    """Return the units allocated to a row from `supply_cols` after higher-priority demand."""
    total_supply = sum(
        F.greatest(F.col(column).cast("long"), F.lit(0)) for column in supply_cols
    )
    return F.least(F.greatest(total_supply - F.col("ahead"), F.lit(0)), "wanted_units")
