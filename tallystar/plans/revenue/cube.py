"""Revenue by year, country and category, as a cube or a pivot table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import MONEY_TOTAL_TYPE, money_sum
from tallystar.operators.frames import in_shares, spread_out, estimate_num_partitions
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_line_sales, sum_revenue

# The bit each dimension sets in `level` (the grouping ID) when it is rolled up.
_GROUPING_BITS = {"Annee": 4, "Pays": 2, "Categorie": 1}


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, quantity and exact distinct orders and customers for all eight grouping sets.

    A plain `cube` with two distinct counts would shuffle 24 copies of each sale. An order has one
    year and one customer, and a customer has one country, so each dimension can instead be rolled
    up after the distinct counts that are additive across it, on progressively fewer rows. Both
    counts keep nearly one entry per sale in memory, so the partition count scales with the input.
    """
    tables = open_source(spark, source)
    num_partitions = estimate_num_partitions(tables.order_details)
    group_cols = ["level", *_GROUPING_BITS]
    quantity_sum, order_sum, customer_sum = (
        F.sum(name).alias(name)
        for name in ("QuantiteVendue", "NombreCommandes", "customer_count")
    )
    return (
        _load_sales(spark, tables)
        .transform(in_shares, "OrderID", tasks=num_partitions)
        .withColumns({"level": F.lit(0), "QuantiteVendue": F.col("Quantity")})
        .transform(_add_rollup_rows, "Categorie")
        .groupBy(*group_cols, "CustomerID", "_share")
        .agg(
            sum_revenue(),
            quantity_sum,
            F.count_distinct("OrderID").alias("NombreCommandes"),
        )
        .transform(spread_out, "CustomerID", tasks=num_partitions)
        .transform(_add_rollup_rows, "Annee")
        .groupBy(*group_cols)
        .agg(
            sum_revenue(),
            quantity_sum,
            order_sum,
            F.count_distinct("CustomerID").alias("customer_count"),
        )
        .transform(_add_rollup_rows, "Pays")
        .groupBy(*group_cols)
        .agg(sum_revenue(), quantity_sum, order_sum, customer_sum)
    )


def _add_rollup_rows(rows: DataFrame, axis: str) -> DataFrame:
    """Add a copy of each row with `axis` set to null and its grouping bit set in `level`."""
    grouping_bit = F.col("step")
    return rows.withColumn(
        "step", F.explode(F.lit([0, _GROUPING_BITS[axis]]))
    ).withColumns(
        {
            "level": F.col("level") + grouping_bit,
            axis: F.when(grouping_bit == 0, F.col(axis)),
        }
    )


def category_quarter_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot revenue into one column per quarter. A quarter without sales is null, not 0."""
    quarter_totals = [
        F.sum(F.when(F.quarter("OrderDate") == quarter, F.col("ChiffreAffaires")))
        .cast(MONEY_TOTAL_TYPE)
        .alias(f"q{quarter}")
        for quarter in (1, 2, 3, 4)
    ]
    year_total = money_sum("ChiffreAffaires").alias("year_total")
    return (
        _load_sales(spark, source)
        .groupBy(*_GROUPING_BITS)
        .agg(*quarter_totals, year_total)
    )


def _load_sales(spark: SparkSession, source: Source) -> DataFrame:
    tables = open_source(spark, source)
    return build_line_sales(tables, customers=True, categories=True)
