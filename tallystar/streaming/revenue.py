"""Revenue aggregates maintained incrementally from a stream of order lines.

The stored totals serve as the state. Each micro-batch is aggregated as a batch job, with the usual
skew handling for hot order, customer and product keys, and then merged into the affected totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.operators.frames import conform_to_schema, collect_distinct_values
from tallystar.operators.joins import attach, filter_by_key_range
from tallystar.operators.numbering import top_n_rows
from tallystar.plans.report.charts import revenue_ranking_order
from tallystar.scratch import checkpoint_frame
from tallystar.sources import SourceTables, TableStore
from tallystar.sources.store import Update
from tallystar.streaming.sink import start_stream
from tallystar.warehouse.sales import (
    build_line_sales,
    build_order_sales,
    sum_revenue,
    aggregate_by_customer,
)

DAILY_REVENUE_TABLE = "Ventes_Quotidiennes"
CUSTOMER_REVENUE_TABLE = "Ventes_Par_Client"
TOP_CUSTOMERS_TABLE = "Meilleurs_Clients"


def start_daily_revenue(
    lines: DataFrame,
    tables: SourceTables,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain line count, units sold and revenue per day and category in `Ventes_Quotidiennes`."""
    keys = ["order_day", "Categorie"]

    def upsert_batch(batch_df: DataFrame, update: Update) -> None:
        sales = build_line_sales(_build_batch_tables(tables, batch_df), categories=True)
        deltas = (
            sales.withColumn("order_day", F.to_date("OrderDate"))
            .groupBy(*keys)
            .agg(
                F.count("*").alias("line_count"),
                F.sum("Quantity").alias("QuantiteVendue"),
                sum_revenue(),
            )
        )
        _upsert_totals(
            update, DAILY_REVENUE_TABLE, deltas, keys, partition=F.year("order_day")
        )

    return start_stream(lines, store, DAILY_REVENUE_TABLE, upsert_batch, interval)


def start_top_customers(
    lines: DataFrame,
    tables: SourceTables,
    store: TableStore,
    interval: str | None = None,
    top_n: int = 10,
) -> StreamingQuery:
    """Maintain each country's top customers by revenue in `Meilleurs_Clients`.

    Product returns can drop a top customer to any rank, so every customer's total is also stored in
    `Ventes_Par_Client`. Each micro-batch writes the changed totals and reranks only their countries.
    """
    keys = ["Pays", "Client"]

    def update_rankings(batch_df: DataFrame, update: Update) -> None:
        orders = build_order_sales(_build_batch_tables(tables, batch_df), products=True)
        deltas = checkpoint_frame(
            aggregate_by_customer(orders, tables).groupBy(*keys).agg(sum_revenue())
        )
        totals = deltas
        if CUSTOMER_REVENUE_TABLE in update:
            existing_totals = attach(
                update.read(CUSTOMER_REVENUE_TABLE), deltas.select(*keys), keys, "semi"
            )
            totals = checkpoint_frame(
                deltas.unionByName(existing_totals).groupBy(*keys).agg(sum_revenue())
            )
        update.upsert(CUSTOMER_REVENUE_TABLE, totals, keys)
        affected_countries = deltas.select("Pays").distinct()
        candidates = attach(
            update.read(CUSTOMER_REVENUE_TABLE), affected_countries, ["Pays"], "semi"
        )
        top_customers = top_n_rows(
            candidates, top_n, revenue_ranking_order("Client"), per=["Pays"]
        )
        ranking = checkpoint_frame(
            top_customers.select("Pays", "sort_position", "Client", "ChiffreAffaires")
        )
        update.upsert(TOP_CUSTOMERS_TABLE, ranking, ["Pays"])

    return start_stream(lines, store, TOP_CUSTOMERS_TABLE, update_rankings, interval)


def _build_batch_tables(tables: SourceTables, lines: DataFrame) -> SourceTables:
    headers = filter_by_key_range(tables.order_headers, lines, "OrderID")
    return tables.replacing(order_details=lines, order_headers=headers)


def _upsert_totals(
    update: Update,
    table: str,
    deltas: DataFrame,
    keys: Sequence[str],
    partition: Column,
) -> None:
    partial_totals = checkpoint_frame(deltas)
    affected_partitions = collect_distinct_values(partial_totals, partition)
    if table in update:
        partial_totals = partial_totals.unionByName(
            update.read(table, partitions=affected_partitions)
        )
    sum_exprs = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
    totals = conform_to_schema(
        partial_totals.groupBy(*keys).agg(*sum_exprs), deltas.schema
    )
    update.rewrite(
        table, totals.withColumn("part", partition), "part", affected_partitions
    )
