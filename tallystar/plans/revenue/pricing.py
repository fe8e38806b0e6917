"""Price, discount and volume effects on category revenue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.money import (
    MONEY_TOTAL_TYPE,
    MIN_DISCOUNT,
    money_or_zero,
    divide_money,
    money_sum,
    safe_ratio,
)
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_line_sales, sum_revenue


def discount_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the discount amount and effective discount rate by year and category."""
    totals = (
        _load_sales(spark, source)
        .groupBy("Annee", "Categorie")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("Discount") >= MIN_DISCOUNT).alias("discounted_lines"),
            money_sum(F.col("Quantity") * F.col("UnitPrice")).alias("gross_amount"),
            sum_revenue(),
        )
    )
    gross_amount = F.col("gross_amount")
    discount_amount = (gross_amount - F.col("ChiffreAffaires")).cast(MONEY_TOTAL_TYPE)
    return totals.withColumns(
        {
            "discount_amount": discount_amount,
            "effective_rate": safe_ratio(discount_amount, gross_amount),
        }
    )


def price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Split each category's year-over-year revenue change into volume, price and range effects.

    For products with a positive quantity in both years, the volume effect is the quantity change at
    the previous year's average price, and the price effect is the remainder. The range effect is
    the revenue change of all other products: those launched, discontinued or only returned.
    """
    product_totals = (
        _load_sales(spark, source)
        .groupBy("Categorie", "ProductID", "Annee")
        .agg(sum_revenue(), F.sum("Quantity").alias("quantity"))
        .withColumns(
            {
                "old_amount": _previous_year_value("ChiffreAffaires", "ProductID"),
                "old_quantity": _previous_year_value("quantity", "ProductID"),
            }
        )
    )
    amount = F.col("ChiffreAffaires")
    quantity = F.col("quantity")
    old_amount = F.col("old_amount")
    old_quantity = F.col("old_quantity")

    def sum_comparable(value: Column) -> Column:
        return money_sum(
            F.when((quantity > 0) & (old_quantity > 0), value.cast(MONEY_TOTAL_TYPE))
        )

    volume_effect = divide_money((quantity - old_quantity) * old_amount, old_quantity)
    price_effect = divide_money(
        amount * old_quantity - old_amount * quantity, old_quantity
    )
    category_totals = product_totals.groupBy("Categorie", "Annee").agg(
        sum_revenue(),
        sum_comparable(volume_effect).alias("volume_effect"),
        sum_comparable(price_effect).alias("price_effect"),
        sum_comparable(amount - old_amount).alias("comparable_change"),
    )
    previous_revenue = money_or_zero(
        _previous_year_value("ChiffreAffaires", "Categorie")
    )
    return category_totals.select(
        "Categorie",
        "Annee",
        amount,
        previous_revenue.alias("previous_revenue"),
        "volume_effect",
        "price_effect",
        (amount - previous_revenue - F.col("comparable_change"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("range_effect"),
    )


def _previous_year_value(measure: str, partition_col: str) -> Column:
    return F.max(measure).over(
        Window.partitionBy(partition_col).orderBy("Annee").rangeBetween(-1, -1)
    )


def _load_sales(spark: SparkSession, source: Source) -> DataFrame:
    tables = open_source(spark, source)
    return build_line_sales(tables, categories=True)
