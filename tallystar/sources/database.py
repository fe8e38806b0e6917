"""Parallel JDBC reads and writes of SQL database tables."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime
from threading import Lock
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallystar.errors import (
    IncompleteWriteError,
    ReferencedTableError,
    UnrepresentableTimestampError,
)
from tallystar.functions.dates import timestamp_ntz_literal
from tallystar.functions.money import is_finite
from tallystar.operators.frames import conform_to_schema, collect_aggregates
from tallystar.sources.key_ranges import (
    KeyRangeStats,
    build_code_predicates,
    build_id_predicates,
)
from tallystar.sources.schemas import DOUBLE, MAX_WIDTH, PRIMARY_KEY, TEXT, TIMESTAMP

_MAX_WRITE_ATTEMPTS = 3

# Avoids overflow in databases where `COUNT(*)` returns a 32-bit integer.
_ROW_COUNT_SQL = "SUM(CAST(1 AS DECIMAL(19, 0)))"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """Connection settings for a SQL database, used as a source or a warehouse target.

    Attributes:
        url: The JDBC URL.
        options: Additional Spark JDBC options, such as `user` and `password`.
        names: Maps this library's table names to their SQL identifiers, where they differ.
        connections: Maximum number of concurrent connections per read or write.
        batch_size: Rows per insert batch.
        quote: The quote character for column identifiers.
        sized_text: Whether to create text columns as `VARCHAR` of their declared width instead of
            the database's unbounded text type. Requires a `VARCHAR` type that supports Unicode.
        times_as_text: Whether to store timestamps as strings. JDBC converts timestamps using the
            JVM time zone, so unless that is UTC, times in a daylight saving gap cannot be stored.
        drop_foreign_keys: Whether a write may permanently drop foreign keys that reference its
            table. If false, writing to a referenced table raises an error.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    batch_size: int = 1000
    quote: str = '"'
    sized_text: bool = False
    times_as_text: bool = False
    drop_foreign_keys: bool = False
    # Serialize writes, because creating tables concurrently can deadlock the database.
    _writing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def table(self, name: str) -> str:
        """Return the SQL identifier for a table."""
        return self.names.get(name, name)

    def column(self, name: str) -> str:
        """Return the quoted SQL identifier for a column."""
        return f"{self.quote}{name}{self.quote}"

    def table_names(self) -> list[str]:
        """List the base tables in the connection's schema, as stored unless mapped in `names`."""
        logical_names = {
            db_name.casefold(): name for name, db_name in self.names.items()
        }
        return sorted(
            logical_names.get(name.casefold(), name) for name in self._stored_names()
        )

    def foreign_keys_to(self, name: str) -> list[tuple[str, str]]:
        """Return quoted (table, constraint) names for each foreign key that references a table."""
        unquoted_name = self.table(name).strip(f"[]{self.quote}").casefold()
        foreign_keys = set()
        for db_name in (
            db_name
            for db_name in self._stored_names()
            if db_name.casefold() == unquoted_name
        ):
            for fk_row in self._catalog_rows("getExportedKeys", db_name):
                name_parts = filter(
                    None, map(fk_row.getString, ("FKTABLE_SCHEM", "FKTABLE_NAME"))
                )
                table = ".".join(map(self.column, name_parts))
                foreign_keys.add((table, self.column(fk_row.getString("FK_NAME"))))
        return sorted(foreign_keys)

    def row_count(self, name: str) -> int:
        (count,) = self._aggregate(name, [_ROW_COUNT_SQL])
        return count

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table in parallel, range-partitioned on the schema's first column."""
        return self._scan(self.table(name), schema, keys_from=name)

    def query(self, sql: str, schema: StructType, keys_from: str) -> DataFrame:
        """Push a query down to the database, once per key range of the schema's first column.

        Partition bounds come from that column in the table `keys_from`, so computing them does not
        execute `sql`.
        """
        return self._scan(f"({sql}) extracted", schema, keys_from)

    def write(self, name: str, df: DataFrame) -> None:
        """Drop and recreate a table from `df`, inserting in batches, then add its primary key.

        Each task commits independently, so a task that fails just after committing inserts
        duplicates when retried. The row count is therefore verified, and the write is retried on a
        mismatch. Timestamps that JDBC would shift are rejected before anything is dropped.
        """
        expected_count, shifted_timestamp = collect_aggregates(
            df, rows=F.count("*"), time=F.min(self._shifted_time(df))
        )
        if shifted_timestamp:
            raise UnrepresentableTimestampError(
                f"{name} holds the time {shifted_timestamp}, which does not exist in {self._zone()}."
                " Run Spark with -Duser.timezone=UTC, or set times_as_text"
            )
        options = {
            "batchsize": self.batch_size,
            "numPartitions": self.connections,
            **self.options,
        }
        varchar_columns = [
            f"{column.name} VARCHAR({column.metadata[MAX_WIDTH]})"
            for column in df.schema
            if self.sized_text and MAX_WIDTH in column.metadata
        ]
        if varchar_columns:
            options["createTableColumnTypes"] = ", ".join(varchar_columns)
        output_df = df.select(*(self._storable(column) for column in df.schema))
        primary_key = ", ".join(
            self.column(c.name) for c in df.schema if PRIMARY_KEY in c.metadata
        )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            with self._writing:
                will_truncate = self._make_way_for(name)
                output_df.write.options(**options).jdbc(
                    self.url, self.table(name), mode="overwrite"
                )
                actual_count = self.row_count(name)
                if actual_count == expected_count:
                    if primary_key and not will_truncate:
                        self.execute(
                            f"ALTER TABLE {self.table(name)} ADD PRIMARY KEY ({primary_key})"
                        )
                    return
        raise IncompleteWriteError(
            f"{name} holds {actual_count} rows instead of {expected_count}"
        )

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no result set, such as `CREATE INDEX`."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def snapshot(self) -> Self:
        return self

    def update(self) -> AbstractContextManager[Self]:
        """Return a no-op context. Updates are not atomic, so readers may see a mix of two loads."""
        return nullcontext(self)

    def _stored_names(self) -> list[str]:
        return [
            table.getString("TABLE_NAME")
            for table in self._catalog_rows("getTables", "%", None)
            if table.getString("TABLE_TYPE") in ("TABLE", "BASE TABLE")
        ]

    def _catalog_rows(self, method_name: str, *args: str | None) -> Iterator:
        """Iterate over the result of a JDBC `DatabaseMetaData` call for the connection's schema."""
        with self._connection() as connection:
            metadata_method = getattr(connection.getMetaData(), method_name)
            result_set = metadata_method(
                connection.getCatalog(), connection.getSchema(), *args
            )
            while result_set.next():
                yield result_set

    def _make_way_for(self, name: str) -> bool:
        """Drop foreign keys that reference a table and return whether a write will truncate it."""
        for table, constraint in self.foreign_keys_to(name):
            if not self.drop_foreign_keys:
                raise ReferencedTableError(
                    f"{name} cannot be replaced while the foreign key {constraint} of {table} refers to"
                    " it. Set drop_foreign_keys to have such keys dropped"
                )
            self.execute(f"ALTER TABLE {table} DROP CONSTRAINT {constraint}")
            _log.warning(
                "Dropped the foreign key %s from %s to %s", constraint, table, name
            )
        table_exists = name.casefold() in map(str.casefold, self.table_names())
        return table_exists and self.options.get("truncate") == "true"

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**{"fetchsize": 10_000, **self.options})

    def _scan(self, relation: str, schema: StructType, keys_from: str) -> DataFrame:
        # Fetch timestamps as strings, because JDBC converts them using the JVM time zone.
        custom_schema = ", ".join(
            f"{column.name} string" for column in schema if column.dataType == TIMESTAMP
        )
        predicates = self._key_ranges(keys_from, schema[0])
        reader = self._reader().option("customSchema", custom_schema)
        return conform_to_schema(
            reader.jdbc(self.url, relation, predicates=predicates), schema
        )

    def _key_ranges(self, name: str, key_field: StructField) -> list[str]:
        column = self.column(key_field.name)
        if key_field.dataType == TEXT:
            return build_code_predicates(column, self.connections)

        def get_range_stats(predicate: str) -> KeyRangeStats:
            aggregates = [f"MIN({column})", f"MAX({column})", _ROW_COUNT_SQL]
            return KeyRangeStats(*self._aggregate(name, aggregates, predicate))

        return build_id_predicates(column, self.connections, get_range_stats)

    def _aggregate(
        self, name: str, aggregates: list[str], predicate: str = "1 = 1"
    ) -> list[int]:
        """Compute integer aggregates over a table in the database, returning 0 for null."""
        sql = (
            f"SELECT {', '.join(aggregates)} FROM {self.table(name)} WHERE {predicate}"
        )
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(sql)
            result_set.next()
            return [
                result_set.getLong(index) for index in range(1, len(aggregates) + 1)
            ]

    def _storable(self, column: StructField) -> Column:
        value = F.col(column.name)
        if PRIMARY_KEY in column.metadata:
            # Spark only declares a column NOT NULL if its expression is non-nullable.
            value = F.coalesce(value, F.lit(0))
        elif column.dataType == DOUBLE:
            # Most databases do not support NaN or infinity.
            value = F.when(is_finite(value), value)
        elif column.dataType == TIMESTAMP:
            value = value.cast("string") if self.times_as_text else self._instant(value)
        return value.alias(column.name)

    def _shifted_time(self, df: DataFrame) -> Column:
        """Return the first timestamp in each row that JDBC would shift, as a string, or null."""
        shifted_timestamps = []
        for column in df.schema:
            if column.dataType == TIMESTAMP and not self.times_as_text:
                timestamp = F.col(column.name)
                epoch_seconds = F.unix_seconds(self._instant(timestamp))
                utc_timestamp = timestamp_ntz_literal(
                    datetime(1970, 1, 1)
                ) + F.make_dt_interval(secs=epoch_seconds)
                round_tripped = F.convert_timezone(
                    F.lit("UTC"), F.lit(self._zone()), utc_timestamp
                )
                shifted_timestamps.append(
                    F.when(round_tripped > timestamp, timestamp.cast("string"))
                )
        return F.coalesce(*shifted_timestamps, F.lit(None).cast("string"))

    def _instant(self, timestamp: Column) -> Column:
        """Interpret a timestamp in the JVM time zone so that JDBC preserves its wall-clock time."""
        return F.concat(timestamp.cast("string"), F.lit(f" {self._zone()}")).cast(
            "timestamp"
        )

    def _zone(self) -> str:
        return self.spark.sparkContext._jvm.java.util.TimeZone.getDefault().getID()

    @contextmanager
    def _connection(self) -> Iterator:
        """Connect through Spark's JDBC connection factory, so the same JARs and options apply."""
        jvm = self.spark.sparkContext._jvm
        scala_options = jvm.PythonUtils.toScalaMap(dict(self.options))
        sql_package = jvm.org.apache.spark.sql
        jdbc_options = sql_package.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_options
        )
        connection = (
            sql_package.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(jdbc_options)
            .apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()
