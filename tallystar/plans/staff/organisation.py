"""Queries on the reporting hierarchy, which may have multiple roots, unknown managers and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import MONEY_TOTAL_TYPE, money_or_zero
from tallystar.operators.hierarchy import resolve_root_paths, compute_subtree_totals
from tallystar.sources import Source, SourceTables, open_source
from tallystar.warehouse.sales import build_order_sales, sum_revenue


def employee_reporting_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's root manager, depth and path from the root.

    The status is `rooted` if the root has no manager, `dangling` if the root's manager is unknown,
    and `loop` if the chain leads into a cycle.
    """
    path = F.col("path")
    status = F.when(path.isNull(), "loop").when(F.isnull("missing_parent"), "rooted")
    return resolve_root_paths(_get_hierarchy_edges(open_source(spark, source))).select(
        F.col("id").alias("EmployeeID"),
        status.otherwise("dangling").alias("status"),
        path[0].alias("top_id"),
        (F.array_size(path) - 1).alias("depth"),
        path.alias("id_path"),
    )


def team_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's own revenue, plus the headcount and revenue of their entire subtree."""
    tables = open_source(spark, source)
    employee_revenue = (
        build_order_sales(tables)
        .groupBy(F.col("EmployeeID").alias("id"))
        .agg(sum_revenue())
    )
    employees = _get_hierarchy_edges(tables).join(employee_revenue, "id", "left")
    return compute_subtree_totals(
        employees.withColumn("value", money_or_zero("ChiffreAffaires"))
    ).select(
        F.col("id").alias("EmployeeID"),
        F.col("size").alias("team_size"),
        F.col("value").alias("own_revenue"),
        F.col("total").cast(MONEY_TOTAL_TYPE).alias("team_revenue"),
    )


def _get_hierarchy_edges(tables: SourceTables) -> DataFrame:
    return tables.employees.selectExpr("EmployeeID AS id", "ReportsTo AS parent")
