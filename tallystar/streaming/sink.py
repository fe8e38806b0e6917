"""Exactly-once streaming sink for a `TableStore`.

Each micro-batch is committed as one store version, which records the batch ID. When Spark replays
the last batch after a restart, the recorded ID shows whether it was already committed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallystar.errors import CheckpointMismatchError
from tallystar.operators.frames import create_local_dataframe
from tallystar.session import set_default_conf
from tallystar.sources import TableStore
from tallystar.sources.store import Update

_QUERY_ID_KEY = "sql.streaming.queryId"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    apply_batch: Callable[[DataFrame, Update], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that writes to `table`, resuming from its checkpoint.

    `apply_batch` performs a micro-batch's writes and must create `table` if it is missing. A new
    table is initialized from an empty batch, so it can be read before any input arrives. With an
    `interval` such as "1 minute", the query runs until stopped. Otherwise it stops after processing
    all available data.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.update() as update:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_KEY
            )
            last_commit = {"query": query_id, "batch": -1, **update.notes(table)}
            if last_commit["query"] != query_id or batch_id - last_commit[
                "batch"
            ] not in (0, 1):
                raise CheckpointMismatchError(
                    f"The checkpoint of {table} does not match its stored rows"
                )
            if batch_id == last_commit["batch"]:
                # Already committed, but Spark only updates its state store if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            apply_batch(batch_df, update)
            update.note(table, query=query_id, batch=batch_id)

    if table not in store.snapshot():
        with store.update() as update:
            apply_batch(
                create_local_dataframe(store.spark, [], stream_df.schema), update
            )

    # Late rows are never dropped (no watermark), so use RocksDB to let state grow beyond the heap.
    set_default_conf(
        stream_df.sparkSession,
        "spark.sql.streaming.stateStore.providerClass",
        _ROCKSDB_PROVIDER,
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.stream_checkpoint(table))
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
