"""Rejected records and source-to-report reconciliation of order lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import MONEY_TYPE, money_or_zero, money_sum
from tallystar.operators.frames import create_local_dataframe, build_schema
from tallystar.sources import Source, SourceTables, open_source
from tallystar.sources.schemas import TEXT
from tallystar.warehouse.spec import TableSpec
from tallystar.warehouse.star import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    STAR_SCHEMA,
    line_amount,
)

OUTCOMES = ("no_header", "quarantined", "no_customer", "no_product", "reported")


def load_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return the record key, column and reason for every value a refresh would reject."""
    tables = open_source(spark, source)
    violation_dfs = [
        spec.extract(tables)
        .where(spec.is_rejected())
        .select(
            F.lit(spec.name).alias("table_name"),
            F.concat_ws("/", *spec.natural_key).alias("record_key"),
            F.inline(spec.faults()),
        )
        for spec in STAR_SCHEMA
    ]
    return (
        reduce(DataFrame.unionByName, violation_dfs)
        .groupBy("table_name", "record_key", "column_name", "reason")
        .agg(F.count("*").alias("row_count"))
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate order lines by outcome: the first step that drops them, or `reported`."""
    tables = open_source(spark, source)
    headers_df = tables.order_headers.withColumn("has_header", F.lit(True)).join(
        _get_accepted_keys(DIM_CUSTOMER, tables, "has_customer"), "CustomerID", "left"
    )
    lines_df = (
        tables.order_details.join(
            _get_accepted_keys(DIM_PRODUCT, tables, "has_product"), "ProductID", "left"
        )
        .join(headers_df, "OrderID", "left")
        .withColumn("MontantVente", line_amount().try_cast(MONEY_TYPE))
    )
    outcome = (
        F.when(F.isnull("has_header"), "no_header")
        .when(FACT_SALES.is_rejected(), "quarantined")
        .when(F.isnull("has_customer"), "no_customer")
        .when(F.isnull("has_product"), "no_product")
        .otherwise("reported")
    )
    totals_df = lines_df.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("OrderID").alias("order_count"),
        money_sum("MontantVente").alias("amount"),
    )
    outcomes_df = create_local_dataframe(
        spark, zip(OUTCOMES), build_schema(outcome=TEXT)
    )
    return outcomes_df.join(totals_df, "outcome", "left").select(
        "outcome",
        F.zeroifnull("line_count").alias("line_count"),
        F.zeroifnull("order_count").alias("order_count"),
        money_or_zero("amount").alias("amount"),
    )


def _get_accepted_keys(
    spec: TableSpec, tables: SourceTables, flag_column: str
) -> DataFrame:
    accepted_df = spec.extract(tables).where(~spec.is_rejected())
    return accepted_df.select(*spec.natural_key, F.lit(True).alias(flag_column))
