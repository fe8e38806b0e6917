"""In-place (SCD type 1) updates to the customer dimension.

Only changed members are written, and their surrogate keys never change.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME, MERGE_TIME
from tallystar.incremental.progress import get_max_surrogate_key, consume_new_changes
from tallystar.operators.changes import is_deletion, get_latest_changes
from tallystar.operators.numbering import number_rows
from tallystar.scratch import materialize
from tallystar.sources import Source, StoreTarget, TableStore, open_source, open_store
from tallystar.sources.schemas import TABLE_SCHEMAS
from tallystar.sources.store import Update
from tallystar.warehouse.refresh import load_table
from tallystar.warehouse.spec import TableSpec
from tallystar.warehouse.star import DIM_CUSTOMER

# SourceSystem value for an inferred member: orders reference it, but its record has not arrived.
PLACEHOLDER = "Placeholder"

_TABLE_NAME = DIM_CUSTOMER.name
_UNVALIDATED_SPEC = DIM_CUSTOMER.without_rules()
_SOURCE_COLUMNS = TABLE_SCHEMAS["customers"].names


def merge_customer_changes(
    store: TableStore,
    change_log: DataFrame,
    load_time: datetime,
    spec: TableSpec = DIM_CUSTOMER,
) -> None:
    """Upsert each customer's latest change into the dimension.

    Deletions are soft deletes: the member is marked inactive and keeps its attributes. Any other
    change overwrites all attributes or inserts a new member. A change that fails a validation rule
    in `spec` is quarantined instead.

    Active members do not depend on how the log is split into batches. A deleted member keeps the
    values stored when its deletion was merged, so updates delivered in the same batch or later are
    not reflected.
    """
    with store.update() as update:
        changes_df = consume_new_changes(update, _TABLE_NAME, change_log, "CustomerID")
        if changes_df is None:
            return
        records_df = changes_df.where(~is_deletion()).select(*_SOURCE_COLUMNS)
        if spec.rules:
            rejected_df = spec.to_quarantined(
                records_df.where(spec.is_rejected()), load_time
            )
            update.append(spec.quarantine_name, rejected_df)
        deleted_df = update.read(_TABLE_NAME).join(
            changes_df.where(is_deletion()), "CustomerID", "semi"
        )
        valid_df = _to_dimension_rows(
            update, records_df.where(~spec.is_rejected()), load_time, spec
        )
        upserts_df = valid_df.unionByName(deleted_df.withColumn("Actif", F.lit(False)))
        update.upsert(_TABLE_NAME, materialize(upserts_df), ["CustomerID"])


def add_placeholders(
    store: TableStore, orders_df: DataFrame, load_time: datetime
) -> None:
    """Insert a placeholder for each `CustomerID` in `orders_df` that is missing from the dimension."""
    with store.update() as update:
        customer_ids_df = orders_df.select("CustomerID").dropna().distinct()
        missing_ids_df = customer_ids_df.join(
            update.read(_TABLE_NAME), "CustomerID", "anti"
        )
        placeholders_df = _assign_surrogate_keys(update, missing_ids_df).withColumns(
            dict.fromkeys(_SOURCE_COLUMNS[1:], F.lit(None))
        )
        members_df = DIM_CUSTOMER.to_stored(placeholders_df, load_time)
        update.append(
            _TABLE_NAME, members_df.withColumn("SourceSystem", F.lit(PLACEHOLDER))
        )


def resolve_placeholders(
    store: TableStore,
    change_log: DataFrame,
    load_time: datetime,
    spec: TableSpec = DIM_CUSTOMER,
) -> None:
    """Populate the placeholders whose latest change is an insert or update that is valid under `spec`."""
    with store.update() as update:
        placeholders_df = update.read(_TABLE_NAME).where(
            F.col("SourceSystem") == PLACEHOLDER
        )
        changes_df = get_latest_changes(
            change_log.join(placeholders_df, "CustomerID", "semi"), "CustomerID"
        )
        valid_df = changes_df.where(~is_deletion() & ~spec.is_rejected()).select(
            *_SOURCE_COLUMNS
        )
        resolved_df = _to_dimension_rows(update, valid_df, load_time, spec)
        update.upsert(_TABLE_NAME, materialize(resolved_df), ["CustomerID"])


def _to_dimension_rows(
    update: Update, records_df: DataFrame, load_time: datetime, spec: TableSpec
) -> DataFrame:
    """Build dimension rows, reusing surrogate keys by `CustomerID` and assigning keys to new customers."""
    key_lookup_df = update.read(_TABLE_NAME).select("CustomerID", "ClientID")
    new_members_df = _assign_surrogate_keys(
        update, records_df.join(key_lookup_df, "CustomerID", "anti")
    )
    return spec.to_stored(
        records_df.join(key_lookup_df, "CustomerID").unionByName(new_members_df),
        load_time,
    )


def _assign_surrogate_keys(update: Update, records_df: DataFrame) -> DataFrame:
    next_key = get_max_surrogate_key(update, DIM_CUSTOMER) + 1
    return number_rows(records_df, "ClientID", ["CustomerID"], next_key)


def dim_customer_upsert(
    spark: SparkSession,
    source: Source,
    target: StoreTarget = None,
    load_time: datetime = EXTRACT_TIME,
    merge_time: datetime = MERGE_TIME,
) -> DataFrame:
    """Load all customers without length validation, merge the change log and return the dimension."""
    store = open_store(spark, target)
    load_table(spark, _UNVALIDATED_SPEC, source, store, load_time)
    change_log = open_source(spark, source).customer_updates
    merge_customer_changes(store, change_log, merge_time, _UNVALIDATED_SPEC)
    return store.read(_TABLE_NAME).drop("DateDebut", "SourceSystem")


def late_customer_members(
    spark: SparkSession,
    source: Source,
    target: StoreTarget = None,
    load_time: datetime = EXTRACT_TIME,
    merge_time: datetime = MERGE_TIME,
) -> DataFrame:
    """Load the dimension, then add and resolve placeholders for late-arriving customers.

    Returns the late-arriving members with their order count, their first order date and whether
    their record has arrived.
    """
    tables = open_source(spark, source)
    store = open_store(spark, target)
    initial_members_df = load_table(spark, _UNVALIDATED_SPEC, tables, store, load_time)
    add_placeholders(store, tables.order_headers, load_time)
    resolve_placeholders(store, tables.customer_updates, merge_time, _UNVALIDATED_SPEC)
    order_stats_df = tables.order_headers.groupBy("CustomerID").agg(
        F.count("*").alias("order_count"), F.min("OrderDate").alias("first_order")
    )
    late_members_df = store.read(_TABLE_NAME).join(
        initial_members_df, "CustomerID", "anti"
    )
    return late_members_df.join(order_stats_df, "CustomerID").select(
        "CustomerID",
        "order_count",
        "first_order",
        (F.col("SourceSystem") != PLACEHOLDER).alias("resolved"),
        "CompanyName",
        "Country",
    )
