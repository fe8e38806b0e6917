"""Market basket analysis: products that are frequently bought together.

A basket is the set of products with a positive quantity in an order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import safe_ratio
from tallystar.operators.cooccurrence import find_frequent_pairs, find_frequent_itemsets
from tallystar.operators.joins import attach
from tallystar.scratch import materialize
from tallystar.sources import Source, open_source


def build_basket_entries(lines: DataFrame) -> DataFrame:
    """Materialize and return the distinct (`basket`, `item`) pairs in the order lines."""
    purchased_lines = lines.where(F.col("Quantity") > 0)
    return materialize(
        purchased_lines.selectExpr("OrderID AS basket", "ProductID AS item").distinct()
    )


def product_pair_affinity(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Return product pairs in at least `min_orders` baskets, with lift and both confidences."""
    entries = build_basket_entries(open_source(spark, source).order_details)
    pairs = find_frequent_pairs(entries, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    item_counts = entries.groupBy("item").count()
    for side in "ab":
        side_counts = item_counts.toDF(f"product_{side}", f"orders_{side}")
        pairs = attach(pairs, side_counts, [f"product_{side}"])
    count_ab, count_a, count_b = (
        F.col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    lift = count_ab * _count_baskets(entries) / (count_a * count_b)
    return pairs.withColumns(
        {
            "confidence_ab": count_ab / count_a,
            "confidence_ba": count_ab / count_b,
            "lift": lift,
        }
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, min_orders: int = 20
) -> DataFrame:
    """Return bundle candidates: every itemset that appears in at least `min_orders` baskets."""
    entries = build_basket_entries(open_source(spark, source).order_details)
    return find_frequent_itemsets(entries, min_orders).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        safe_ratio(F.col("baskets"), F.lit(_count_baskets(entries))).alias("support"),
    )


def _count_baskets(entries: DataFrame) -> int:
    return entries.select("basket").distinct().count()
