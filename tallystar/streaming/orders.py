"""Tables maintained from the order CDC stream, whose events can be late, duplicated or unordered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.dates import days_late
from tallystar.functions.money import money_sum
from tallystar.operators.changes import (
    is_deletion,
    get_latest_changes,
    filter_newer_changes,
)
from tallystar.operators.frames import conform_to_schema, collect_distinct_values
from tallystar.operators.joins import attach
from tallystar.scratch import checkpoint_frame
from tallystar.sources import TableStore, publish_table
from tallystar.sources.schemas import CHANGE_LOG_SCHEMAS, TABLE_SCHEMAS
from tallystar.sources.store import Update
from tallystar.streaming.sink import start_stream

ORDER_STATE_TABLE = "Etat_Commandes"
LATE_SHIPMENT_ALERTS_TABLE = "Alertes_Retard"
ORDER_INTAKE_TABLE = "Entrees_Commandes"


def start_order_state(
    changes: DataFrame,
    headers: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each order's latest change into `Etat_Commandes`, which is seeded from `headers`.

    Deleted orders are kept as tombstones so that an older change cannot restore them. Read the
    table with `read_active_orders`. Each micro-batch writes only the orders that it changes.
    """
    if ORDER_STATE_TABLE not in store.snapshot():
        cdc_defaults = {
            "ChangeID": F.lit(None),
            "ChangedAt": F.lit(None),
            "Operation": F.lit("I"),
        }
        initial_state = conform_to_schema(
            headers.withColumns(cdc_defaults), CHANGE_LOG_SCHEMAS["order_updates"]
        )
        publish_table(store, ORDER_STATE_TABLE, initial_state)

    def upsert_batch(batch_df: DataFrame, update: Update) -> None:
        applied_changes = update.read(ORDER_STATE_TABLE).where(F.isnotnull("ChangeID"))
        newer_changes = checkpoint_frame(
            filter_newer_changes(
                get_latest_changes(batch_df, "OrderID"), applied_changes, "OrderID"
            )
        )
        update.upsert(ORDER_STATE_TABLE, newer_changes, ["OrderID"])

    return start_stream(changes, store, ORDER_STATE_TABLE, upsert_batch, interval)


def read_active_orders(store: TableStore) -> DataFrame:
    """Return the non-deleted order headers, each with the ID of its last applied change, if any."""
    orders = store.read(ORDER_STATE_TABLE).where(~is_deletion())
    columns = TABLE_SCHEMAS["order_headers"].names
    return orders.select(*columns, F.col("ChangeID").alias("last_change_id"))


def start_late_shipment_alerts(
    changes: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append to `Alertes_Retard` when a change first shows an order shipped a day or more late.

    Alerts are deduplicated by order, required date and ship date, and are never retracted.
    """
    alerts = (
        changes.where(~is_deletion())
        .select(
            "OrderID",
            "RequiredDate",
            "ShippedDate",
            days_late().alias("DelaiLivraison"),
        )
        .where(F.col("DelaiLivraison") >= 1)
        .dropDuplicates(["OrderID", "RequiredDate", "ShippedDate"])
    )

    def append_batch(batch_df: DataFrame, update: Update) -> None:
        update.append(LATE_SHIPMENT_ALERTS_TABLE, batch_df.hint("rebalance"))

    return start_stream(
        alerts, store, LATE_SHIPMENT_ALERTS_TABLE, append_batch, interval
    )


def start_order_intake(
    changes: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain the new order count and total freight per shipper in `Entrees_Commandes`.

    Uses 24-hour windows that slide every six hours, aligned to midnight.
    """
    totals = (
        changes.where(F.col("Operation") == "I")
        .select("ChangeID", "ChangedAt", F.col("ShipVia").alias("ShipperID"), "Freight")
        .dropDuplicates(["ChangeID"])
        .groupBy(F.window("ChangedAt", "24 hours", "6 hours"), "ShipperID")
        .agg(
            F.count("*").alias("entry_count"),
            money_sum("Freight").alias("FraisTransport"),
        )
        .selectExpr(
            "window.start AS period_start", "ShipperID", "entry_count", "FraisTransport"
        )
    )

    def upsert_batch(batch_df: DataFrame, update: Update) -> None:
        year = F.year("period_start")
        window_totals = checkpoint_frame(batch_df)
        affected_years = collect_distinct_values(window_totals, year)
        if ORDER_INTAKE_TABLE in update:
            existing_totals = update.read(ORDER_INTAKE_TABLE, partitions=affected_years)
            window_totals = window_totals.unionByName(
                attach(
                    existing_totals,
                    window_totals,
                    ["period_start", "ShipperID"],
                    "anti",
                )
            )
        update.rewrite(
            ORDER_INTAKE_TABLE,
            window_totals.withColumn("year", year),
            "year",
            affected_years,
        )

    return start_stream(
        totals, store, ORDER_INTAKE_TABLE, upsert_batch, interval, output_mode="update"
    )
