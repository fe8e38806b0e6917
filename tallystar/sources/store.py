"""Versioned Parquet tables with atomic multi-table commits.

Overwriting Parquet in place exposes partial data to readers and loses the old table if the job
fails. Instead, every write goes to a new directory, `<table>/<write id>/`, and a small manifest in
`_versions/`, written last, lists the current directories. This module never deletes files;
`TableStore.retired_folders` lists the directories that a retention policy may remove.

Row deletes are merge-on-read and rewrite no data files. They write the deleted keys as tombstones,
and readers filter out older rows with those keys until `TableStore.compact` drops them permanently.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.errors import ConcurrentUpdateError, MissingTableError
from tallystar.operators.frames import create_local_dataframe
from tallystar.sources.filesystem import HadoopFolder
from tallystar.sources.tables import FolderPath

_VERSIONS_DIR = "_versions"
# Hidden column: the table's number of delete operations when a row was written. Null counts as 0.
_GENERATION = "_generation"


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry.

    `folders` maps each data directory to its partition value, or to None if it is unpartitioned.
    `removed` lists one tombstone directory per delete operation, holding the deleted `key` values.
    """

    schema: dict
    folders: dict[str, int | None]
    notes: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    removed: list[str] = field(default_factory=list)
    generation: int = 0

    def folders_with(self, partitions: Collection[int] | None) -> list[str]:
        return [
            folder
            for folder, partition in self.folders.items()
            if partitions is None or partition is None or partition in partitions
        ]


class Snapshot:
    """A committed version of a store, isolated from later updates."""

    def __init__(
        self,
        spark: SparkSession,
        root: HadoopFolder,
        version: int,
        tables: dict[str, _ManifestEntry],
    ):
        self.spark = spark
        self.version = version
        self.tables = tables
        self._root = root

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def table_names(self) -> list[str]:
        return sorted(self.tables)

    def row_count(self, name: str) -> int:
        return self.read(name).count()

    def size(self, name: str) -> int:
        """Return a table's size in bytes, or 0 if it has not been loaded."""
        return (
            sum(map(self._root.size, self.tables[name].folders)) if name in self else 0
        )

    def notes(self, name: str) -> dict:
        """Return the metadata that jobs have recorded for a table since its last full overwrite."""
        return dict(self.tables[name].notes) if name in self else {}

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to directories that may hold rows of `partitions`."""
        return self._live_rows(name, schema, self._table(name).folders_with(partitions))

    def _live_rows(
        self,
        name: str,
        schema: StructType | None,
        folders: Sequence[str],
        **extra_columns: Column,
    ) -> DataFrame:
        table = self.tables[name]
        stored_schema = StructType.fromJson(table.schema)
        schema = schema or stored_schema
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        if not table.removed:
            return self._scan(folders, schema).withColumns(extra_columns)
        key_fields = [stored_schema[column] for column in table.key]
        scan_fields = [
            *schema,
            *(column for column in key_fields if column.name not in schema.names),
        ]
        data_df = self._scan(
            folders, StructType(scan_fields).add(_GENERATION, "integer")
        )
        tombstones_df = self._scan(
            table.removed, StructType(key_fields).add(_GENERATION, "integer")
        )
        key_conditions = [
            data_df[column].eqNullSafe(tombstones_df[column]) for column in table.key
        ]
        predates_delete = (
            F.zeroifnull(data_df[_GENERATION]) < tombstones_df[_GENERATION]
        )
        live_df = data_df.withColumns(extra_columns).join(
            tombstones_df, [*key_conditions, predates_delete], "anti"
        )
        return live_df.select(*schema.names, *extra_columns)

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        # Partition values can be derived from the rows, so partition discovery is disabled.
        paths = map(self._root.locate, folders)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _table(self, name: str) -> _ManifestEntry:
        if name not in self:
            raise MissingTableError(f"{self._root.locate(name)} has not been loaded")
        return self.tables[name]


class Update(Snapshot):
    """An uncommitted version that reads its own writes, which other readers cannot see yet.

    `partition_by`, where accepted, must name a non-null integer column of the DataFrame. Each
    value is written to its own directory, and the column itself is not stored.
    """

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Create or fully overwrite a table."""
        self.tables[name] = self._save(name, df, partition_by)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self._add(name, df, partition_by, dropped=[])

    def remove(self, name: str, keys_df: DataFrame) -> None:
        """Delete existing rows that match a row of `keys_df`, using null-safe equality.

        Only the keys are written, so the cost scales with the change rather than the table size.
        """
        table = self._table(name)
        if table.removed and table.key != keys_df.columns:
            raise ValueError(
                f"Compact {name} before removing rows by another key than {table.key}"
            )
        generation = table.generation + 1
        tombstone_folders = [
            *table.removed,
            *self._save(name, keys_df.distinct(), None, generation).folders,
        ]
        self.tables[name] = replace(
            table, key=keys_df.columns, removed=tombstone_folders, generation=generation
        )

    def upsert(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert rows, replacing existing rows that match on `key_columns`. Reads `df` twice."""
        if name in self:
            self.remove(name, df.select(*key_columns))
        self.append(name, df)

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Overwrite the rows `read` returns for `partitions`, keeping other files and metadata."""
        dropped = self.tables[name].folders_with(partitions) if name in self else []
        self._add(name, df, partition_by, dropped)

    def compact(self, name: str) -> None:
        """Purge deleted rows and merge the small files created by appends.

        Rows stay in their partitions. Partitioned data is only rewritten if there are tombstones.
        """
        table = self._table(name)
        unpartitioned_folders = table.folders_with(partitions=())
        partitioned_folders = [
            folder
            for folder, partition in table.folders.items()
            if partition is not None
        ]
        if unpartitioned_folders:
            self._add(
                name,
                self._live_rows(name, None, unpartitioned_folders).hint("rebalance"),
                None,
                unpartitioned_folders,
            )
        if partitioned_folders and table.removed:
            partition_value = F.regexp_extract(
                "_metadata.file_path", r"=(-?\d+)/[^/]+$", 1
            ).cast("long")
            live_df = self._live_rows(
                name, None, partitioned_folders, stored_partition=partition_value
            )
            self._add(name, live_df, "stored_partition", partitioned_folders)
        self.tables[name] = replace(self.tables[name], removed=[])

    def note(self, name: str, **metadata) -> None:
        """Record JSON metadata for a table, such as the last processed key or micro-batch ID."""
        table = self._table(name)
        self.tables[name] = replace(table, notes={**table.notes, **metadata})

    def _add(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        dropped: Collection[str],
    ) -> None:
        generation = self.tables[name].generation if name in self else 0
        new_entry = self._save(name, df, partition_by, generation)
        current_entry = self.tables.get(name, new_entry)
        retained_folders = {
            folder: partition
            for folder, partition in current_entry.folders.items()
            if folder not in dropped
        }
        tombstone_folders = current_entry.removed if retained_folders else []
        self.tables[name] = replace(
            current_entry,
            folders=retained_folders | new_entry.folders,
            removed=tombstone_folders,
        )

    def _save(
        self, name: str, df: DataFrame, partition_by: str | None, generation: int = 0
    ) -> _ManifestEntry:
        folder = f"{name}/{self.version:08d}-{uuid.uuid4().hex}"
        data_df = df.drop(partition_by) if partition_by else df
        schema = data_df.schema.toNullable().jsonValue()
        if generation:
            df = df.withColumn(_GENERATION, F.lit(generation))
        if partition_by is None:
            df.write.parquet(self._root.locate(folder))
            return _ManifestEntry(schema, {folder: None})
        # Rebalance to write each small partition as one file and split large ones across tasks.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        writer.parquet(self._root.locate(folder))
        prefix = f"{partition_by}="
        partition_folders = {
            f"{folder}/{child}": int(child.removeprefix(prefix))
            for child in self._root.children(folder)
            if child.startswith(prefix)
        }
        return _ManifestEntry(schema, partition_folders)


class TableStore:
    """A directory of Parquet tables that supports concurrent readers and a single writer.

    A commit fails if another writer has already committed the same version. This is best-effort
    conflict detection, not a lock; see `HadoopFolder.create_text`.
    """

    def __init__(self, spark: SparkSession, path: FolderPath):
        self.spark = spark
        self._root = HadoopFolder(spark, str(path))

    def newest_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        manifest_name = self._root.last_match(f"{_VERSIONS_DIR}/*.json")
        return int(manifest_name.removesuffix(".json")) if manifest_name else 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version` (default: latest). A new store has an empty snapshot."""
        if version is None:
            version = self.newest_version()
        manifest = (
            json.loads(self._root.read_text(_manifest_path(version))) if version else {}
        )
        tables = {name: _ManifestEntry(**entry) for name, entry in manifest.items()}
        return Snapshot(self.spark, self._root, version, tables)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table. Use `snapshot` for consistent multi-table reads."""
        return self.snapshot().read(name)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Stage writes and commit them atomically, unless the block raises an exception."""
        base_snapshot = self.snapshot()
        update = Update(
            self.spark,
            self._root,
            base_snapshot.version + 1,
            dict(base_snapshot.tables),
        )
        yield update
        if update.tables == base_snapshot.tables:
            return
        manifest = {name: asdict(table) for name, table in update.tables.items()}
        try:
            self._root.create_text(_manifest_path(update.version), json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{error} was published by another job"
            ) from error

    def compact(self, name: str) -> None:
        """Compact a table and commit the result as a new version; see `Update.compact`."""
        with self.update() as update:
            update.compact(name)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location, inside the store, of the stream that writes a table."""
        return self._root.locate(f"_streams/{name}")

    def retired_folders(self, keep_versions: int = 2) -> list[str]:
        """List the write directories not referenced by the latest `keep_versions` versions.

        Directories of an update that may still be in progress are excluded.
        """
        if keep_versions < 1:
            raise ValueError("The newest version must be kept")
        latest_version = self.newest_version()
        retained_snapshots = [
            self.snapshot(version)
            for version in range(latest_version + 1)[-keep_versions:]
        ]
        referenced_writes = {
            tuple(folder.split("/")[:2])
            for snapshot in retained_snapshots
            for table in snapshot.tables.values()
            for folder in (*table.folders, *table.removed)
        }
        return [
            self._root.locate(f"{name}/{write_id}")
            for name in retained_snapshots[-1].table_names()
            for write_id in self._root.children(name)
            if (name, write_id) not in referenced_writes
            and write_id[:8] <= f"{latest_version:08d}"
        ]


def _manifest_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:08d}.json"
