"""The report's headline KPIs and their display labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import divide_money, money_sum, safe_ratio
from tallystar.functions.text import (
    count_label,
    money_label,
    name_label,
    format_time_label,
)
from tallystar.warehouse.sales import sum_revenue

# Maps each order count column to its average basket column. `NombreCommandes` is summed across the
# summary's groups, so an order with three products counts three times; `distinct_orders` counts
# it once.
_AVERAGE_BASKET_COLUMNS = {
    "NombreCommandes": "PanierMoyen",
    "distinct_orders": "true_basket",
}


def compute_headline_kpis(summary: DataFrame) -> DataFrame:
    """Return one row with revenue, order count, average basket and the top customer and country.

    `summary` must have `Client`, `Pays`, `ChiffreAffaires` and `NombreCommandes`. If it also has an
    additive `distinct_orders`, the result includes `true_basket`. Ties go to the name that sorts
    first.
    """
    count_cols = [
        column for column in _AVERAGE_BASKET_COLUMNS if column in summary.columns
    ]
    totals = summary.groupingSets([["Client"], ["Pays"]], "Client", "Pays").agg(
        (F.grouping("Client") == 1).alias("is_country"),
        sum_revenue(),
        *(F.sum(column).alias(column) for column in count_cols),
    )
    is_country = F.col("is_country")
    overall = totals.agg(
        money_sum(F.when(is_country, F.col("ChiffreAffaires"))).alias(
            "ChiffreAffaires"
        ),
        *(
            F.zeroifnull(F.sum(F.when(is_country, F.col(column)))).alias(column)
            for column in count_cols
        ),
        *_top_by_revenue("best_customer", "Client", among=~is_country),
        *_top_by_revenue("best_country", "Pays", among=is_country),
    )
    revenue = F.col("ChiffreAffaires")
    return overall.withColumns(
        {
            _AVERAGE_BASKET_COLUMNS[column]: F.zeroifnull(
                safe_ratio(revenue, F.col(column))
            )
            for column in count_cols
        }
    )


def _top_by_revenue(output_col: str, name_col: str, among: Column) -> list[Column]:
    """Return aggregates for the name and revenue of the highest-revenue row matching `among`."""
    sort_key = F.struct(
        -F.col("ChiffreAffaires"), F.col(name_col).isNull(), name_col, "ChiffreAffaires"
    )
    top_row = F.min(F.when(among, sort_key))
    return [
        top_row[name_col].alias(output_col),
        top_row["ChiffreAffaires"].alias(f"{output_col}_revenue"),
    ]


def exact_average_basket() -> Column:
    """Return the average basket as a decimal that is safe to round, or 0 if there are no orders."""
    return F.zeroifnull(
        divide_money(F.col("ChiffreAffaires"), F.col("NombreCommandes"))
    )


def format_headline_labels(report_time: datetime) -> list[Column]:
    """Return the display label columns for the row from `compute_headline_kpis`."""
    return [
        money_label(F.col("ChiffreAffaires")).alias("revenue_label"),
        count_label(F.col("NombreCommandes")).alias("orders_label"),
        money_label(exact_average_basket()).alias("basket_label"),
        name_label(F.col("best_customer")).alias("customer_label"),
        format_time_label(report_time).alias("updated_label"),
    ]
