"""Checkpoint and materialize intermediate results to shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Set by `materialize_and_clean_up` so that `materialize` can register its tables for deletion.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir` and make checkpoints possible.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallystar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame`, preserving its partitions and the row order within them."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch Parquet table and return a DataFrame that reads it.

    Unlike `checkpoint_frame`, this does not preserve row order, but it allows column pruning and
    gives the planner accurate size statistics. Use it for reused results and iterative algorithms.
    """
    spark = frame.sparkSession
    folder = new_scratch_path(spark, "table")
    frame.write.parquet(folder)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(_delete_scratch_table, spark, folder)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_and_clean_up(
    build_fn: Callable[[], DataFrame],
    persist_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Persist the result of `build_fn`, then delete the intermediate tables it materialized."""
    with ExitStack() as cleanup:
        token = _cleanup_stack.set(cleanup)
        try:
            frame = build_fn()
        finally:
            _cleanup_stack.reset(token)
        return persist_fn(frame)


def _delete_scratch_table(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
        path, True
    )
