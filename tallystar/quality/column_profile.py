"""Null counts, distinct counts and string lengths for every source column."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallystar.functions.text import utf16_length
from tallystar.operators.frames import (
    in_shares,
    create_local_dataframe,
    build_schema,
    spread_out,
    estimate_num_partitions,
)
from tallystar.sources import Source, open_source
from tallystar.sources.schemas import BIGINT, DOUBLE, BOOLEAN, TABLE_SCHEMAS, TEXT

_COLUMN_STATS_SCHEMA = build_schema(
    table_name=TEXT, column_name=TEXT, is_text=BOOLEAN, rows=BIGINT, is_null=BOOLEAN
)

# Number of value counts that use about as much memory as one aggregated order line.
_VALUES_PER_ROW = 3


def source_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the eight source tables to assess data quality before a load."""
    tables = open_source(spark, source)
    return profile_columns(spark, {name: tables[name] for name in TABLE_SCHEMAS})


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for each column of the given DataFrames. NaN is treated as null."""
    # A placeholder row per column keeps the columns of empty tables in the result.
    placeholders = [
        (name, field.name, field.dataType == TEXT, 0, True)
        for name, table in tables.items()
        for field in table.schema
    ]
    value_counts = reduce(
        DataFrame.unionByName, map(_count_column_values, tables, tables.values())
    )
    frequency = F.col("rows")
    empty_count = F.sum(F.when(F.col("width") == 0, frequency).otherwise(0))
    return (
        value_counts.unionByName(
            create_local_dataframe(spark, placeholders, _COLUMN_STATS_SCHEMA),
            allowMissingColumns=True,
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(F.col("is_null"), frequency)).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.when(F.bool_or("is_text"), empty_count).alias("empty_count"),
            F.max("width").alias("max_width"),
        )
    )


def _count_column_values(name: str, table: DataFrame) -> DataFrame:
    """Return one row per distinct value of each column, with its frequency.

    Columns of the same type are unpivoted into one value column to keep the grouping key narrow.
    Values are pre-aggregated per partition, so neither unique nor constant columns overload a task.
    """
    data_types = dict.fromkeys(field.dataType for field in table.schema)
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(data_types)}

    def to_value_struct(field: StructField) -> Column:
        field_type = field.dataType
        value = (
            F.nanvl(field.name, F.lit(None))
            if field_type == DOUBLE
            else F.col(field.name)
        )
        typed_values = (
            (value if dtype == field_type else F.lit(None)).alias(value_cols[dtype])
            for dtype in value_cols
        )
        return F.struct(F.lit(field.name).alias("column_name"), *typed_values)

    group_cols = ["column_name", *value_cols.values()]
    num_partitions = estimate_num_partitions(
        table, weight=len(table.columns) / _VALUES_PER_ROW
    )
    text_value = (
        F.col(value_cols[TEXT]) if TEXT in value_cols else F.lit(None).cast(TEXT)
    )
    return (
        in_shares(table, *table.columns, tasks=num_partitions)
        .select("_share", F.inline(F.array(*map(to_value_struct, table.schema))))
        .groupBy("_share", *group_cols)
        .count()
        .transform(spread_out, *group_cols, tasks=num_partitions)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("rows"))
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            "rows",
            F.least(F.lit(True), *map(F.isnull, value_cols.values())).alias("is_null"),
            utf16_length(text_value).alias("width"),
        )
    )
