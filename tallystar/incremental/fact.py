"""Incremental merges and backfills for the sales fact table.

A merge writes only the rows of changed orders, superseding their existing rows. A reload overwrites
whole months and keeps the table partitioned by order month. A full load leaves the table
unpartitioned, so the first reload after it repartitions the entire table by month.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME, MERGE_TIME
from tallystar.functions.dates import date_key_to_month_key, timestamp_ntz_literal
from tallystar.incremental.progress import (
    read_applied_changes,
    get_max_surrogate_key,
    consume_new_changes,
)
from tallystar.operators.changes import is_deletion
from tallystar.operators.joins import attach, prefilter_by_keys
from tallystar.operators.numbering import number_rows
from tallystar.scratch import materialize
from tallystar.sources import (
    Source,
    SourceTables,
    StoreTarget,
    TableStore,
    open_source,
    open_store,
)
from tallystar.sources.schemas import TABLE_SCHEMAS
from tallystar.warehouse.checking import check_rows
from tallystar.warehouse.refresh import fact_sales_load
from tallystar.warehouse.star import FACT_SALES, build_fact_candidates

_TABLE_NAME = FACT_SALES.name
_QUARANTINE_TABLE = FACT_SALES.quarantine_name


def order_month() -> Column:
    """Return a fact row's order month as yyyymm."""
    return date_key_to_month_key(F.col("TempsID"))


def merge_order_changes(
    store: TableStore,
    order_lines: DataFrame,
    change_log: DataFrame,
    load_time: datetime,
) -> None:
    """Merge each order's latest header change into the fact table and its quarantine table.

    Existing rows keep their surrogate key and take the new header's values. Order lines are inserted,
    with keys above all previous ones, when their header arrives or becomes valid. They are removed
    when the header is deleted, and quarantined when it becomes invalid.
    """
    with store.update() as update:
        changes_df = consume_new_changes(update, _TABLE_NAME, change_log, "OrderID")
        if changes_df is None:
            return
        changed_ids_df = changes_df.select("OrderID")
        headers_df = _get_upserted_headers(changes_df)
        existing_df = materialize(
            _sales_to_order_lines(
                update.read(_TABLE_NAME).join(changed_ids_df, "OrderID", "semi")
            )
        )
        candidates_df = materialize(build_fact_candidates(order_lines, headers_df))
        is_rejected = FACT_SALES.is_rejected()

        max_key = get_max_surrogate_key(update, FACT_SALES)
        existing_ids_df = existing_df.select("OrderID").distinct()
        new_lines_df = attach(
            candidates_df.where(~is_rejected), existing_ids_df, ["OrderID"], "anti"
        )
        inserts_df = number_rows(new_lines_df, "VenteID", first=max_key + 1)
        updates_df = build_fact_candidates(existing_df, headers_df).where(~is_rejected)
        merged_df = FACT_SALES.to_stored(updates_df.unionByName(inserts_df), load_time)

        update.remove(_TABLE_NAME, existing_ids_df)
        update.append(_TABLE_NAME, _with_order_month(merged_df), "order_month")
        update.note(_TABLE_NAME, highest_key=max_key + inserts_df.count())
        update.remove(_QUARANTINE_TABLE, changed_ids_df)
        update.append(
            _QUARANTINE_TABLE,
            FACT_SALES.to_quarantined(candidates_df.where(is_rejected), load_time),
        )


def reload_months(
    store: TableStore,
    tables: SourceTables,
    load_time: datetime,
    first_month: int | None = None,
    last_month: int | None = None,
) -> None:
    """Overwrite the order months from `first_month` to `last_month` (yyyymm, inclusive; None if unbounded).

    A month in the range that no longer has sales is emptied. Orders with a null date belong to no
    month, so every reload re-evaluates them for quarantine.

    Previously merged changes override the source headers, so a reload never reverts them. An order
    whose date has moved into or out of the range is reloaded under its new date only. Even then, the
    existing files of other partitions are not rewritten.
    """
    in_scope = F.isnull("OrderDate") | _order_date_filter(first_month, last_month)
    months = range(first_month or 0, (last_month or 999_912) + 1)
    in_range = order_month().between(months[0], months[-1])
    with store.update() as update:
        order_lines, headers_df = tables.order_details, tables.order_headers
        if (applied_df := read_applied_changes(update, _TABLE_NAME)) is not None:
            headers_df = headers_df.join(applied_df, "OrderID", "anti").unionByName(
                _get_upserted_headers(applied_df)
            )
        reload_df, table_exists = headers_df.where(in_scope), _TABLE_NAME in update
        if table_exists:
            existing_df = update.read(_TABLE_NAME, partitions=months)
            quarantine_df = update.read(_QUARANTINE_TABLE)
            existing_ids_df = existing_df.where(in_range).select("OrderID")
            existing_ids_df = existing_ids_df.union(
                quarantine_df.where(in_scope).select("OrderID")
            ).distinct()
            moved_out_df = headers_df.where(~in_scope).join(
                existing_ids_df, "OrderID", "semi"
            )
            reload_df = materialize(reload_df.unionByName(moved_out_df))
            order_lines = prefilter_by_keys(order_lines, reload_df, "OrderID")

        validated = check_rows(
            FACT_SALES, build_fact_candidates(order_lines, reload_df)
        )
        max_key = get_max_surrogate_key(update, FACT_SALES)
        sales_df, rejected_df = validated.stored(
            load_time, max_key + 1
        ), validated.quarantined(load_time)
        if table_exists:
            out_of_range_df = (
                update.read(_TABLE_NAME).where(~in_range).select("OrderID")
            )
            out_of_range_df = prefilter_by_keys(out_of_range_df, reload_df, "OrderID")
            moved_in_df = materialize(
                out_of_range_df.join(reload_df, "OrderID", "semi")
            )
            if not moved_in_df.isEmpty():
                update.remove(_TABLE_NAME, moved_in_df)
            sales_df = sales_df.unionByName(
                update.read(_TABLE_NAME, partitions=months).where(~in_range)
            )
            rejected_df = rejected_df.unionByName(
                quarantine_df.where(~in_scope).join(reload_df, "OrderID", "anti")
            )
        update.rewrite(_TABLE_NAME, _with_order_month(sales_df), "order_month", months)
        update.note(_TABLE_NAME, highest_key=max_key + validated.accepted_count)
        update.rewrite(_QUARANTINE_TABLE, rejected_df)


def _get_upserted_headers(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(~is_deletion()).select(
        *TABLE_SCHEMAS["order_headers"].names
    )


def _order_date_filter(first_month: int | None, last_month: int | None) -> Column:
    """Build a predicate on the raw `OrderDate` column so that it can be pushed down to skip files."""
    predicate = F.lit(True)
    if first_month is not None:
        predicate &= F.col("OrderDate") >= _month_start(first_month)
    if last_month is not None:
        predicate &= F.col("OrderDate") < _month_start(last_month) + F.expr(
            "INTERVAL 1 MONTH"
        )
    return predicate


def _month_start(month: int) -> Column:
    return timestamp_ntz_literal(datetime(*divmod(month, 100), 1))


def _sales_to_order_lines(sales_df: DataFrame) -> DataFrame:
    """Map fact rows back to the order line schema, keeping their surrogate key."""
    return sales_df.select(
        "VenteID",
        "OrderID",
        "ProductID",
        F.col("PrixUnitaire").alias("UnitPrice"),
        F.col("Quantite").alias("Quantity"),
        F.col("Remise").alias("Discount"),
    )


def _with_order_month(sales_df: DataFrame) -> DataFrame:
    return sales_df.withColumn("order_month", order_month())


def compute_monthly_totals(fact_df: DataFrame) -> DataFrame:
    """Aggregate lines, orders and revenue by order month and load time, to show what a reload replaced."""
    return fact_df.groupBy(order_month().alias("order_month"), "DateChargement").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("OrderID").alias("order_count"),
        F.sum("MontantVente").alias("ChiffreAffaires"),
    )


def fact_sales_merge(
    spark: SparkSession,
    source: Source,
    target: StoreTarget = None,
    load_time: datetime = EXTRACT_TIME,
    merge_time: datetime = MERGE_TIME,
) -> DataFrame:
    """Load the fact table from the extract, merge the order change log and return the stored table."""
    tables = open_source(spark, source)
    store = open_store(spark, target)
    fact_sales_load(spark, tables, store, load_time)
    merge_order_changes(store, tables.order_details, tables.order_updates, merge_time)
    return store.read(_TABLE_NAME)
