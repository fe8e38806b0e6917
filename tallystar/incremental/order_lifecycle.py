"""Accumulating snapshot fact of order milestones, from entry to shipment or cancellation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME
from tallystar.functions.dates import (
    days_late,
    timestamp_ntz_literal,
    whole_days_between,
)
from tallystar.operators.changes import is_deletion
from tallystar.operators.windows import OrderedGroups
from tallystar.sources import Source, SourceTables, Target, open_source, publish_table

ORDER_LIFECYCLE_TABLE = "Fact_Cycle_Commandes"

_TIMELINE = OrderedGroups(["OrderID"], ["ChangedAt", "is_extract", "ChangeID"])
_DATE_COLUMNS = ("RequiredDate", "ShippedDate")


def order_lifecycle_fact(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    load_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Load `Fact_Cycle_Commandes`, which tracks shipping delays against original and latest due dates.

    `DelaiLivraison` is the number of days from an order's latest due date to its shipment, and
    `first_due_delay` the number from its original due date; each is 0 if either date is null.
    `postponements` counts how many times the due date was postponed. The extract is treated as each
    order's version as of `load_time`.
    """
    milestones_df = _aggregate_milestones(
        _build_order_history(open_source(spark, source), load_time)
    )
    shipped_date = F.col("ShippedDate")
    status = F.when(F.isnotnull("cancelled_at"), "cancelled").when(
        shipped_date.isNotNull(), "shipped"
    )
    fact_df = milestones_df.select(
        "OrderID",
        status.otherwise("open").alias("status"),
        "entered_at",
        "cancelled_at",
        "first_due",
        *_DATE_COLUMNS,
        "postponements",
        F.zeroifnull(days_late()).alias("DelaiLivraison"),
        F.zeroifnull(whole_days_between(F.col("first_due"), shipped_date)).alias(
            "first_due_delay"
        ),
    )
    return publish_table(target, ORDER_LIFECYCLE_TABLE, fact_df)


def _build_order_history(tables: SourceTables, extract_time: datetime) -> DataFrame:
    """Return every order version and deletion, with the preceding version's due date in `previous`."""
    changes_df = tables.order_updates.select(
        "OrderID", "ChangedAt", "ChangeID", "Operation", *_DATE_COLUMNS
    )
    extract_df = tables.order_headers.select("OrderID", *_DATE_COLUMNS).withColumns(
        {"ChangedAt": timestamp_ntz_literal(extract_time), "Operation": F.lit("U")}
    )
    events_df = changes_df.distinct().unionByName(extract_df, allowMissingColumns=True)
    partitioned_df = _TIMELINE.split(
        events_df.withColumn("is_extract", F.isnull("ChangeID"))
    )
    version = F.when(~is_deletion(), F.struct("RequiredDate"))
    return _TIMELINE.last_before(partitioned_df, previous=version)


def _aggregate_milestones(history_df: DataFrame) -> DataFrame:
    sort_key = F.struct(*_TIMELINE.order)
    due_date = F.when(~is_deletion(), F.col("RequiredDate"))

    def get_operation_time(operation: str) -> Column:
        return F.when(F.col("Operation") == operation, F.col("ChangedAt"))

    return history_df.groupBy("OrderID").agg(
        F.min_by(get_operation_time("I"), sort_key).alias("entered_at"),
        F.max_by(get_operation_time("D"), sort_key).alias("cancelled_at"),
        F.min_by(due_date, F.when(due_date.isNotNull(), sort_key)).alias("first_due"),
        *(
            F.max_by(name, F.when(~is_deletion(), sort_key)).alias(name)
            for name in _DATE_COLUMNS
        ),
        F.count_if(due_date > F.col("previous.RequiredDate")).alias("postponements"),
    )
