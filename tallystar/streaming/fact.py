"""Streaming ingestion of order lines: the sales fact load and the line-to-header join."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.operators.joins import filter_by_key_range
from tallystar.scratch import checkpoint_frame
from tallystar.sources import SourceTables, TableStore
from tallystar.sources.schemas import TABLE_SCHEMAS
from tallystar.sources.store import Update
from tallystar.streaming.sink import start_stream
from tallystar.warehouse.spec import METADATA_TABLE_PREFIX
from tallystar.warehouse.star import FACT_SALES, build_fact_candidates

STREAMING_FACT_TABLE = "Fact_Ventes_Flux"
STREAMING_QUARANTINE_TABLE = f"{METADATA_TABLE_PREFIX}quarantine_{STREAMING_FACT_TABLE}"
MATCHED_LINES_TABLE = "Lignes_Appariees"
PENDING_LINES_TABLE = f"{METADATA_TABLE_PREFIX}waiting_{MATCHED_LINES_TABLE}"

_SEEN_HEADERS_TABLE = f"{METADATA_TABLE_PREFIX}headers_{MATCHED_LINES_TABLE}"
_LINE_COLUMNS = TABLE_SCHEMAS["order_details"].names
_HEADER_COLUMNS = ["OrderID", "CustomerID", "OrderDate", "Freight"]


def start_fact_load(
    lines: DataFrame,
    tables: SourceTables,
    store: TableStore,
    interval: str | None = None,
    load_time: datetime | None = None,
) -> StreamingQuery:
    """Append valid order lines to `Fact_Ventes_Flux` and quarantine invalid ones.

    The output has the sales fact schema without the surrogate key. If `load_time` is None, each
    micro-batch uses its processing time.
    """

    def append_batch(batch_df: DataFrame, update: Update) -> None:
        batch_time = load_time or datetime.now()
        headers = filter_by_key_range(tables.order_headers, batch_df, "OrderID")
        candidates = checkpoint_frame(build_fact_candidates(batch_df, headers))
        is_rejected = FACT_SALES.is_rejected()
        sales = FACT_SALES.to_stored(
            candidates.where(~is_rejected), batch_time, keyed=False
        )
        quarantined_lines = FACT_SALES.to_quarantined(
            candidates.where(is_rejected), batch_time
        )
        update.append(STREAMING_FACT_TABLE, sales)
        update.append(STREAMING_QUARANTINE_TABLE, quarantined_lines)

    return start_stream(lines, store, STREAMING_FACT_TABLE, append_batch, interval)


def start_line_header_join(
    lines: DataFrame, headers: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append each line to `Lignes_Appariees` once both it and its header have arrived.

    Either side can arrive arbitrarily late, so a stream-stream join would keep every line in state
    indefinitely, with all lines of an order in one task. Since each order has a single header, only
    the headers and unmatched lines are retained, in tables committed together with the matches.
    """

    def join_batch(batch_df: DataFrame, update: Update) -> None:
        new_headers = batch_df.where("is_header").select(*_HEADER_COLUMNS)
        unmatched = batch_df.where("NOT is_header").select(*_LINE_COLUMNS)
        known_headers = new_headers
        if MATCHED_LINES_TABLE in update:
            # Pending lines were already checked against earlier headers, so only new lines need them.
            known_headers = known_headers.union(
                filter_by_key_range(
                    update.read(_SEEN_HEADERS_TABLE), unmatched, "OrderID"
                )
            )
            unmatched = unmatched.union(update.read(PENDING_LINES_TABLE))
        joined = checkpoint_frame(
            unmatched.join(
                known_headers.withColumn("found", F.lit(True)), "OrderID", "left"
            )
        )
        update.append(_SEEN_HEADERS_TABLE, new_headers)
        update.append(MATCHED_LINES_TABLE, joined.where("found").drop("found"))
        update.write(
            PENDING_LINES_TABLE, joined.where(F.isnull("found")).select(*_LINE_COLUMNS)
        )

    combined_stream = lines.withColumn("is_header", F.lit(False)).unionByName(
        headers.select(*_HEADER_COLUMNS, F.lit(True).alias("is_header")),
        allowMissingColumns=True,
    )
    return start_stream(
        combined_stream, store, MATCHED_LINES_TABLE, join_batch, interval
    )
