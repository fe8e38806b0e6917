"""Employee sales rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.joins import attach
from tallystar.operators.windows import rank_distinct_values
from tallystar.scratch import materialize
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_order_sales, sum_revenue
from tallystar.warehouse.star import NO_MANAGER_ID


def employee_sales_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank employees by yearly revenue, company-wide and among those with the same manager."""
    tables = open_source(spark, source)
    employees = tables.employees.select(
        "EmployeeID",
        "LastName",
        F.coalesce("ReportsTo", F.lit(NO_MANAGER_ID)).alias("ReportsTo"),
    )
    totals = (
        build_order_sales(tables)
        .groupBy("EmployeeID", "Annee")
        .agg(
            sum_revenue(),
            F.count("*").alias("NombreCommandes"),
            F.count_distinct("CustomerID").alias("customer_count"),
        )
    )
    yearly_df = materialize(
        totals.join(employees, "EmployeeID").select(
            "EmployeeID", "Annee", "LastName", "ReportsTo", *totals.columns[2:]
        )
    )
    ranked_df = yearly_df
    for rank_col, partition_cols in (
        ("company_rank", ["Annee"]),
        ("team_rank", ["Annee", "ReportsTo"]),
    ):
        ranks = rank_distinct_values(
            yearly_df, rank_col, "ChiffreAffaires", per=partition_cols
        )
        ranked_df = attach(ranked_df, ranks, [*partition_cols, "ChiffreAffaires"])
    return ranked_df
