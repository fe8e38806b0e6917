"""Referential integrity checks for sales, as the warehouse does not enforce foreign keys."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import money_sum
from tallystar.operators.frames import create_local_dataframe, build_schema
from tallystar.sources import Source, open_source
from tallystar.sources.schemas import TEXT
from tallystar.sources.targets import WarehouseView
from tallystar.warehouse.sales import build_line_sales
from tallystar.warehouse.star import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_SHIPPER,
    DIMENSIONS,
    FACT_SALES,
)


def count_orphans(
    fact_df: DataFrame, dimension_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the orphaned fact rows for each dimension and sum their `MontantVente`.

    `dimension_keys` maps each dimension name to a DataFrame containing only its key column, named
    as in the fact table. The fact table is scanned once and aggregated to one row per dimension
    and key before the join.
    """
    key_columns = {dimension: df.columns[0] for dimension, df in dimension_keys.items()}
    dimension_name = F.coalesce(
        *(F.when(F.grouping(key) == 0, name) for name, key in key_columns.items())
    )
    fact_keys_df = (
        fact_df.groupingSets(
            [[key] for key in key_columns.values()], *key_columns.values()
        )
        .agg(
            dimension_name.alias("dimension"),
            F.count("*").alias("rows"),
            money_sum("MontantVente").alias("amount"),
        )
        .withColumn(
            "key",
            F.coalesce(*(F.col(key).cast("string") for key in key_columns.values())),
        )
    )
    valid_key_dfs = [
        df.select(
            F.lit(name).alias("dimension"),
            F.col(key_columns[name]).cast("string").alias("key"),
        )
        for name, df in dimension_keys.items()
    ]
    orphans_df = fact_keys_df.join(
        reduce(DataFrame.unionByName, valid_key_dfs), ["dimension", "key"], "anti"
    )
    dimensions_df = create_local_dataframe(
        fact_df.sparkSession, zip(dimension_keys), build_schema(dimension=TEXT)
    )
    return (
        orphans_df.unionByName(dimensions_df, allowMissingColumns=True)
        .groupBy("dimension")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("orphan_rows"),
            F.zeroifnull(F.sum(F.when(F.isnull("key"), F.col("rows")))).alias(
                "null_key_rows"
            ),
            F.count("key").alias("missing_keys"),
            money_sum("amount").alias("orphan_revenue"),
        )
    )


def count_warehouse_orphans(warehouse: WarehouseView) -> DataFrame:
    """Count orphans in a loaded warehouse, including those caused by quarantined dimension rows."""
    dimension_keys = {
        spec.name: warehouse.read(spec.name, spec.schema).select(*spec.natural_key)
        for spec in DIMENSIONS
    }
    return count_orphans(
        warehouse.read(FACT_SALES.name, FACT_SALES.schema), dimension_keys
    )


def orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and revenue of sales with a null or unmatched key, per dimension."""
    tables = open_source(spark, source)
    sales_df = build_line_sales(tables).withColumnsRenamed(
        {"ShipVia": "ShipperID", "ChiffreAffaires": "MontantVente"}
    )
    dimension_keys = {
        DIM_CUSTOMER.name: tables.customers.select("CustomerID"),
        DIM_PRODUCT.name: tables.products.select("ProductID"),
        DIM_EMPLOYEE.name: tables.employees.select("EmployeeID"),
        DIM_SHIPPER.name: tables.shippers.select("ShipperID"),
    }
    return count_orphans(sales_df, dimension_keys)
