"""Restatements of previously reported revenue caused by late-arriving order changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import month_key
from tallystar.functions.money import money_sum
from tallystar.operators.changes import is_deletion, get_latest_changes
from tallystar.operators.joins import attach
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import order_is_complete, sum_revenue, get_complete_lines


def revenue_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue added or removed by merging the order changes, per order month and cause.

    A month loses orders that are `cancelled`, `invalidated` or `moved_out`, and gains those that
    have `arrived` late, are `repaired` or are `moved_in`. A month's revenue in the extract plus its
    `revenue_change` is its revenue after the merge.
    """
    tables = open_source(spark, source)
    sales_month = F.when(order_is_complete(), month_key("OrderDate"))
    before = tables.order_headers.select(
        "OrderID", F.struct(sales_month.alias("month")).alias("old")
    )
    after = get_latest_changes(tables.order_updates, "OrderID").select(
        "OrderID", "Operation", F.when(~is_deletion(), sales_month).alias("new_month")
    )
    old_month = F.col("old.month")
    new_month = F.col("new_month")
    restated = after.join(before, "OrderID", "left").where(
        ~old_month.eqNullSafe(new_month)
    )
    lines_by_order = attach(
        get_complete_lines(tables.order_details), restated, ["OrderID"]
    ).groupBy(*restated.columns)

    loss_cause = F.when(is_deletion(), "cancelled").when(
        new_month.isNull(), "invalidated"
    )
    gain_cause = F.when(F.isnull("old"), "arrived").when(old_month.isNull(), "repaired")
    adjustments = F.array(
        _adjustment_struct(
            old_month, loss_cause.otherwise("moved_out"), -F.col("ChiffreAffaires")
        ),
        _adjustment_struct(
            new_month, gain_cause.otherwise("moved_in"), F.col("ChiffreAffaires")
        ),
    )
    return (
        lines_by_order.agg(sum_revenue())
        .select(F.inline(adjustments))
        .where(F.isnotnull("order_month"))
        .groupBy("order_month", "cause")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("amount").alias("revenue_change"),
        )
    )


def _adjustment_struct(month: Column, cause: Column, amount: Column) -> Column:
    return F.struct(
        month.alias("order_month"), cause.alias("cause"), amount.alias("amount")
    )
