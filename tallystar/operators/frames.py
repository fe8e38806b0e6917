"""DataFrame helpers for schemas, literals, collecting small results and repartitioning."""

import json
import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from tallystar.session import get_shuffle_partitions

# A task can aggregate this many rows in a few hundred megabytes, even if every key is distinct.
ROWS_PER_TASK = 500_000


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in schema order and cast to the schema's types."""
    return frame.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array as a single expression, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def collect_aggregates(frame: DataFrame, **aggregates: Column) -> Row:
    """Evaluate the named aggregates over the whole DataFrame and return them as one row."""
    return frame.agg(*(expr.alias(name) for name, expr in aggregates.items())).first()


def collect_distinct_values(frame: DataFrame, column: Column | str) -> set:
    """Collect the distinct non-null values of a low-cardinality expression, such as a month."""
    return set(collect_aggregates(frame, found=F.collect_set(column)).found)


def estimate_num_partitions(table: DataFrame, weight: float = 1) -> int:
    """Estimate the number of partitions needed to aggregate a table in bounded memory.

    Uses the row count because file size is a poor proxy: an order line takes a few bytes in Parquet
    and over a hundred in a hash table. Pass a materialized table, not the result of a join. Use
    `weight` to scale the row count for wider rows.
    """
    num_partitions = math.ceil(table.count() * weight / ROWS_PER_TASK)
    return max(num_partitions, table.sparkSession.sparkContext.defaultParallelism)


def spread_out(frame: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Repartition into `tasks` partitions before a step that explodes rows or holds them in memory.

    Adaptive query execution would otherwise coalesce them into a few partitions based on their
    current size. Defaults to the configured number of shuffle partitions.
    """
    return frame.repartition(tasks or get_shuffle_partitions(frame.sparkSession), *keys)


def in_shares(frame: DataFrame, *keys: str, tasks: int) -> DataFrame:
    """Repartition like `spread_out`, and add each row's partition id as the salt column `_share`.

    An aggregation whose keys include `_share` needs no shuffle and yields at most one row per
    partition for even the largest group. These partial aggregates can then be repartitioned by
    group without skew.
    """
    partition_id = F.pmod(F.xxhash64(*keys), F.lit(tasks)).cast("int")
    return frame.withColumn("_share", partition_id).repartitionById(tasks, "_share")
