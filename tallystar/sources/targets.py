"""Helpers for resolving a job's output target and writing tables to it."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.errors import JobError
from tallystar.scratch import new_scratch_path
from tallystar.session import enable_skew_join_optimization
from tallystar.sources.catalog import Catalog
from tallystar.sources.database import Database
from tallystar.sources.store import Snapshot, TableStore
from tallystar.sources.tables import FolderPath

# Every backend has an `update()` context manager for writes and `snapshot()` to list and read tables.
Warehouse = TableStore | Database | Catalog
WarehouseView = Snapshot | Database | Catalog

Target = FolderPath | Warehouse | None
StoreTarget = FolderPath | TableStore | None


def open_target(spark: SparkSession, target: Target) -> Warehouse:
    """Open a warehouse. A path opens a `TableStore`; None creates one in the shared scratch folder."""
    enable_skew_join_optimization(spark)
    if target is None:
        target = new_scratch_path(spark, "warehouse")
    return TableStore(spark, target) if isinstance(target, FolderPath) else target


def open_store(spark: SparkSession, target: StoreTarget) -> TableStore:
    """Like `open_target`, but require a `TableStore`, for jobs that update tables incrementally."""
    store = open_target(spark, target)
    if not isinstance(store, TableStore):
        raise JobError(
            f"This job needs a folder or TableStore, not a {type(store).__name__}"
        )
    return store


def publish_table(target: Target, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a warehouse table and return the stored result."""
    warehouse = open_target(df.sparkSession, target)
    with warehouse.update() as update:
        update.write(name, df)
    return warehouse.snapshot().read(name, df.schema)
