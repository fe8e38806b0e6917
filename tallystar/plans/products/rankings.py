"""Product revenue rankings and ABC classification."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import (
    MONEY_TOTAL_TYPE,
    money_or_zero,
    money_sum,
    safe_ratio,
)
from tallystar.operators.frames import collect_aggregates
from tallystar.operators.numbering import top_n_rows
from tallystar.operators.windows import OrderedGroups
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_line_sales, get_product_names, sum_revenue


def top_products_per_country(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return the top products by revenue per country and year. Ties go to the lower product ID."""
    tables = open_source(spark, source)
    totals = (
        build_line_sales(tables, customers=True)
        .groupBy("Pays", "Annee", "ProductID")
        .agg(sum_revenue(), F.sum("Quantity").alias("QuantiteVendue"))
        .join(get_product_names(tables), "ProductID")
    )
    group_keys = ["Pays", "Annee"]
    return top_n_rows(
        totals, count, [F.desc("ChiffreAffaires"), "ProductID"], per=group_keys
    ).select(
        *group_keys,
        "sort_position",
        "ProductID",
        "Produit",
        "ChiffreAffaires",
        "QuantiteVendue"
    )


def product_abc_classes(
    spark: SparkSession,
    source: Source,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share.

    A product is A if higher-ranked products account for less than `a_share`, B if less than
    `b_share`, and C otherwise. Negative revenue counts as 0 in the shares.
    """
    tables = open_source(spark, source)
    product_revenue = build_line_sales(tables).groupBy("ProductID").agg(sum_revenue())
    revenue = money_or_zero("ChiffreAffaires")
    ranking = OrderedGroups([], ["negated", "ProductID"])
    products = ranking.split(
        tables.products.join(product_revenue, "ProductID", "left").select(
            "ProductID",
            revenue.alias("ChiffreAffaires"),
            (-revenue).alias("negated"),
            F.greatest(revenue, F.lit(0)).alias("gain"),
        )
    )
    total = F.lit(collect_aggregates(products, total=money_sum("gain")).total)
    cumulative = ranking.totals_before(
        products, products_ahead=F.lit(1), gain_ahead=F.col("gain")
    )
    preceding_revenue = F.col("gain_ahead").cast(MONEY_TOTAL_TYPE)
    abc_class = F.when(preceding_revenue < total * a_share, "A").when(
        preceding_revenue < total * b_share, "B"
    )
    return cumulative.select(
        "ProductID",
        "ChiffreAffaires",
        (F.col("products_ahead") + 1).alias("sort_position"),
        safe_ratio(preceding_revenue + F.col("gain"), total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )
