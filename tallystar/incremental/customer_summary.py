"""A summary table by month and customer, maintained incrementally from order changes.

Each order belongs to exactly one group, so all three measures, including the distinct order count,
can be updated by retracting an order's old contribution and adding its new one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.incremental.progress import consume_new_changes
from tallystar.operators.changes import is_deletion
from tallystar.operators.joins import attach
from tallystar.scratch import materialize
from tallystar.sources import (
    Frames,
    Source,
    SourceTables,
    StoreTarget,
    TableStore,
    open_source,
    open_store,
)
from tallystar.warehouse.sales import build_order_sales, sum_revenue
from tallystar.warehouse.spec import METADATA_TABLE_PREFIX

CUSTOMER_SUMMARY_TABLE = "Ventes_Mensuelles"

# Each order's contribution when the summary was built, plus the signed deltas applied since.
_CONTRIBUTIONS_TABLE = f"{METADATA_TABLE_PREFIX}orders_{CUSTOMER_SUMMARY_TABLE}"
_GROUP_KEYS = ("Annee", "Mois", "CustomerID")
_MEASURES = ("ChiffreAffaires", "QuantiteVendue", "NombreCommandes")


def build_customer_summary(store: TableStore, tables: SourceTables) -> None:
    """Write revenue, quantity and order count per month and `CustomerID`, partitioned by month."""
    with store.update() as update:
        update.write(_CONTRIBUTIONS_TABLE, _compute_order_contributions(tables))
        summary_df = _aggregate_measures(
            update.read(_CONTRIBUTIONS_TABLE), *_GROUP_KEYS
        )
        update.write(CUSTOMER_SUMMARY_TABLE, _with_month_key(summary_df), "month")


def refresh_customer_summary(
    store: TableStore, order_lines: DataFrame, change_log: DataFrame
) -> None:
    """Apply order changes to the summary, rewriting only the affected groups."""
    with store.update() as update:
        changes_df = consume_new_changes(
            update, CUSTOMER_SUMMARY_TABLE, change_log, "OrderID"
        )
        if changes_df is None:
            return
        previous_df = update.read(_CONTRIBUTIONS_TABLE).join(
            changes_df, "OrderID", "semi"
        )
        retractions_df = previous_df.withColumns(
            {measure: -F.col(measure) for measure in _MEASURES}
        )
        changed_tables = {
            "order_headers": changes_df.where(~is_deletion()),
            "order_details": order_lines.join(changes_df, "OrderID", "semi"),
        }
        deltas_df = _compute_order_contributions(
            SourceTables(Frames(changed_tables))
        ).unionByName(retractions_df)
        net_deltas_df = _aggregate_measures(deltas_df, "OrderID", *_GROUP_KEYS).where(
            " OR ".join(f"{measure} != 0" for measure in _MEASURES)
        )
        corrections_df = materialize(net_deltas_df)
        update.append(_CONTRIBUTIONS_TABLE, corrections_df)

        affected_keys_df = corrections_df.select(*_GROUP_KEYS).distinct()
        existing_df = attach(
            update.read(CUSTOMER_SUMMARY_TABLE), affected_keys_df, _GROUP_KEYS, "semi"
        )
        updated_df = _aggregate_measures(
            existing_df.unionByName(corrections_df.drop("OrderID")), *_GROUP_KEYS
        )
        non_empty_df = updated_df.where(F.col("NombreCommandes") > 0)
        update.remove(CUSTOMER_SUMMARY_TABLE, affected_keys_df)
        update.append(CUSTOMER_SUMMARY_TABLE, _with_month_key(non_empty_df), "month")


def _compute_order_contributions(tables: SourceTables) -> DataFrame:
    orders_df = build_order_sales(tables).withColumn(
        "NombreCommandes", F.lit(1).cast("long")
    )
    return orders_df.select("OrderID", *_GROUP_KEYS, *_MEASURES)


def _aggregate_measures(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        sum_revenue(), *(F.sum(name).alias(name) for name in _MEASURES[1:])
    )


def _with_month_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.col("Annee") * 100 + F.col("Mois"))


def summary_incremental_refresh(
    spark: SparkSession, source: Source, target: StoreTarget = None
) -> DataFrame:
    """Build the summary from the extract, apply the order changes and return the stored table."""
    tables = open_source(spark, source)
    store = open_store(spark, target)
    build_customer_summary(store, tables)
    refresh_customer_summary(store, tables.order_details, tables.order_updates)
    return store.read(CUSTOMER_SUMMARY_TABLE)
