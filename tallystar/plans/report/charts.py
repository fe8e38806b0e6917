"""Datasets for the report's four charts.

Each chart function takes the summary, or any DataFrame with `ChiffreAffaires` and the columns it
groups by.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import safe_ratio
from tallystar.operators.numbering import number_rows, top_n_rows
from tallystar.warehouse.sales import sum_revenue


def revenue_ranking_order(*tiebreak_cols: str) -> list[Column]:
    """Return the ranking order: revenue descending, then `tiebreak_cols` ascending, nulls last."""
    return [F.desc("ChiffreAffaires"), *map(F.asc_nulls_last, tiebreak_cols)]


def yearly_revenue(summary: DataFrame) -> DataFrame:
    """Return bar chart data: revenue per year."""
    return summary.groupBy("Annee").agg(sum_revenue())


def top_customers(summary: DataFrame, count: int = 10) -> DataFrame:
    """Return pie chart data: the top `count` customers by revenue.

    Shares are relative to these customers' combined revenue, not to total revenue.
    """
    top_n = top_n_rows(
        summary.groupBy("Client").agg(sum_revenue()),
        count,
        revenue_ranking_order("Client"),
    )
    revenue = F.col("ChiffreAffaires")
    share = safe_ratio(revenue, F.sum(revenue).over(Window.partitionBy()))
    return top_n.select("sort_position", "Client", revenue, share.alias("share"))


def category_ranking(summary: DataFrame) -> DataFrame:
    """Return bar chart data: categories ranked by descending revenue."""
    totals = summary.groupBy("Categorie").agg(sum_revenue())
    ranked = number_rows(totals, "sort_position", revenue_ranking_order("Categorie"))
    return ranked.withColumn("sort_position", F.col("sort_position").cast("int"))


def country_tree(summary: DataFrame) -> DataFrame:
    """Return treemap data: one tile per customer, nested within one tile per country.

    A customer's colour value is its revenue. A country's is the revenue-weighted mean of its
    customers' colour values.
    """
    revenue = F.col("ChiffreAffaires").cast("double")
    customers = summary.groupBy("Pays", "Client").agg(sum_revenue())
    tiles = customers.groupingSets(
        [["Pays", "Client"], ["Pays"]], "Pays", "Client"
    ).agg(
        F.when(F.grouping("Client") == 1, "country")
        .otherwise("customer")
        .alias("level"),
        sum_revenue(),
        F.sum(revenue * revenue).alias("squares"),
    )
    colour = F.when(F.col("level") == "customer", revenue).otherwise(
        safe_ratio(F.col("squares"), revenue)
    )
    return tiles.select(
        "level", "Pays", "Client", "ChiffreAffaires", colour.alias("colour_value")
    )
