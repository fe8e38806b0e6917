"""Data sources and targets: Parquet directories, SQL databases and Spark catalogs."""

from tallystar.sources.catalog import Catalog
from tallystar.sources.database import Database
from tallystar.sources.store import TableStore
from tallystar.sources.tables import (
    FolderPath,
    Frames,
    ParquetFolder,
    Source,
    SourceTables,
    open_source,
)
from tallystar.sources.targets import (
    StoreTarget,
    Target,
    open_store,
    open_target,
    publish_table,
)

__all__ = [
    "Catalog",
    "Database",
    "FolderPath",
    "Frames",
    "ParquetFolder",
    "Source",
    "SourceTables",
    "StoreTarget",
    "TableStore",
    "Target",
    "open_source",
    "open_store",
    "open_target",
    "publish_table",
]
