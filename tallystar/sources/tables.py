"""Readers that expose the source tables as DataFrames, independent of the storage backend."""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.operators.frames import conform_to_schema
from tallystar.session import enable_skew_join_optimization
from tallystar.sources.filesystem import HadoopFolder
from tallystar.sources.schemas import SOURCE_SCHEMAS

FolderPath = str | os.PathLike


class TableReader(Protocol):
    """Interface for reading a table by name with a given schema."""

    def read(self, name: str, schema: StructType) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """Reader for a folder that stores each table as a `<name>.parquet` file or directory."""

    spark: SparkSession
    path: FolderPath

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def size(self, name: str) -> int:
        """Return the size of a table in bytes."""
        return HadoopFolder(self.spark, str(self.path)).size(f"{name}.parquet")

    def stream(self, name: str, max_batch_bytes: int = 64 << 30) -> DataFrame:
        """Read a source table as a file stream, splitting any backlog into size-limited batches."""
        # A glob pattern lets the path match a single file as well as a directory.
        path_glob = f"{self.path}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path_glob)


@dataclass(frozen=True)
class Frames:
    """Reader for caller-supplied DataFrames. Other tables are read from `fallback`."""

    frames: Mapping[str, DataFrame]
    fallback: TableReader | None = None

    def read(self, name: str, schema: StructType) -> DataFrame:
        if name not in self.frames and self.fallback is not None:
            return self.fallback.read(name, schema)
        return conform_to_schema(self.frames[name], schema)


@dataclass(frozen=True)
class SourceTables:
    """Expose each table and change log in `SOURCE_SCHEMAS` as an attribute of the same name."""

    reader: TableReader

    def __getitem__(self, name: str) -> DataFrame:
        return self.reader.read(name, SOURCE_SCHEMAS[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(f"No source table is named {name}")
        return self[name]

    def replacing(self, **overrides: DataFrame) -> "SourceTables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return SourceTables(Frames(overrides, self.reader))


Source = FolderPath | TableReader | SourceTables


def open_source(spark: SparkSession, source: Source) -> SourceTables:
    """Open a Parquet folder, `Database`, `Catalog` or `Frames` as source tables."""
    enable_skew_join_optimization(spark)
    if isinstance(source, SourceTables):
        return source
    return SourceTables(
        ParquetFolder(spark, source) if isinstance(source, FolderPath) else source
    )
