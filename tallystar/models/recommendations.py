"""Product recommendations for each customer, based on association rules mined from orders.

Any two products in the same order form a rule in which one recommends the other. The full rule set
is never enumerated. Each product's rules are scanned strongest first, to a greater depth on each
iteration, and only for customers whose top recommendations the remaining rules could still change
(the threshold algorithm of Fagin, Lotem and Naor, 2001). Each iteration sets a score threshold per
customer and generates no candidates below it; unresolved customers get a lower threshold in the
next. The result is the same as if every rule had been applied.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.clock import TRAINING_CUTOFF
from tallystar.functions.dates import timestamp_ntz_literal
from tallystar.operators.cooccurrence import find_frequent_pairs
from tallystar.operators.frames import spread_out, estimate_num_partitions
from tallystar.operators.joins import attach
from tallystar.operators.numbering import number_rows, top_n_rows
from tallystar.scratch import materialize
from tallystar.sources import Source, open_source

# Smoothing term added to a product's order count to down-weight rules from rarely ordered products.
_DAMPING = 10
# Scan depth multiplier per iteration. Affects the number of iterations but never the result.
_DEPTH_GROWTH_FACTOR = 4
_RANKS_PER_ROW = 10_000

_PURCHASE_KEYS = ["CustomerID", "ProductID"]
# Within the model, a product is identified by `place`, its popularity rank by number of buyers.
_CANDIDATE_KEYS = ["CustomerID", "place"]


def product_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = TRAINING_CUTOFF,
    count: int = 5,
) -> DataFrame:
    """Recommend `count` products that others bought before `cutoff` but the customer did not.

    A product is scored by the strongest rule leading to it from one of the customer's purchases:
    the fraction of the purchased product's orders that also contain it, times the square of how
    often the customer ordered the purchased product. Popularity (number of buyers) breaks ties and
    fills any remaining slots. `bought_later` indicates whether the customer went on to buy the
    product and does not affect the ranking.
    """
    tables = open_source(spark, source)
    orders = tables.order_headers.join(tables.customers, "CustomerID", "semi")
    lines = tables.order_details.where(F.col("Quantity") > 0)
    is_past = (F.col("OrderDate") < timestamp_ntz_literal(cutoff)).alias("is_past")
    # A sort-merge join co-locates each order's lines, so baskets are aggregated before the shuffle.
    flagged_lines = lines.join(orders.hint("merge"), "OrderID").select(
        "OrderID", *_PURCHASE_KEYS, is_past
    )
    purchases = materialize(flagged_lines.distinct())

    history = purchases.where("is_past")
    # Range partitioning splits a high-volume customer across tasks while keeping similar rows
    # adjacent, so they compress well.
    grouped = history.repartitionByRange(
        estimate_num_partitions(history), *_PURCHASE_KEYS
    ).groupBy(*_PURCHASE_KEYS)
    order_counts = grouped.agg(F.count("*").alias("orders"))
    order_counts = materialize(order_counts.sortWithinPartitions(*_PURCHASE_KEYS))
    product_stats = order_counts.groupBy("ProductID").agg(
        F.count("*").alias("buyers"), F.sum("orders").alias("all_orders")
    )
    # Unknown products get no rank, which excludes them from both sides of every rule.
    known_products = product_stats.join(tables.products, "ProductID", "semi")
    product_ranks = materialize(
        number_rows(known_products, "place", [F.desc("buyers"), "ProductID"])
    )
    weight = F.col("orders") ** 2 / (F.col("all_orders") + _DAMPING)
    weighted_purchases = materialize(
        order_counts.join(product_ranks, "ProductID").select(
            *_CANDIDATE_KEYS, weight.alias("weight")
        )
    )
    basket_items = history.join(product_ranks, "ProductID").selectExpr(
        "OrderID AS basket", "place AS item"
    )

    rule_candidates = _recommend_from_rules(
        materialize(basket_items), weighted_purchases, count
    )
    candidates = rule_candidates.unionByName(
        _get_best_seller_fallbacks(weighted_purchases, rule_candidates, count)
    )
    later_purchases = (
        purchases.where("NOT is_past")
        .select(*_PURCHASE_KEYS, F.lit(True).alias("later"))
        .distinct()
    )
    return (
        _select_top_candidates(candidates, count)
        .join(product_ranks, "place")
        .join(later_purchases, _PURCHASE_KEYS, "left")
        .selectExpr(
            "CustomerID",
            "sort_position",
            "ProductID",
            "later IS NOT NULL AS bought_later",
        )
    )


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    scored = candidates.groupBy(*_CANDIDATE_KEYS).agg(F.max("score").alias("score"))
    return top_n_rows(scored, count, [F.desc("score"), "place"], per=["CustomerID"])


def _recommend_from_rules(
    basket_items: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return up to `count` unpurchased products per customer, chosen by highest rule `score`."""
    directed_pairs = find_frequent_pairs(basket_items, 2).selectExpr(
        "stack(2, first, second, second, first) AS (place, suggested)", "baskets"
    )
    rank_window = Window.partitionBy("place").orderBy(F.desc("baskets"), "suggested")
    frequent_rules = materialize(
        directed_pairs.withColumn("rank", F.row_number().over(rank_window))
    )
    results = []
    pending_purchases = purchases
    depth = 3 * count
    width = 1
    while True:
        seed_purchases = materialize(
            _prune_purchases(pending_purchases, frequent_rules, depth, width)
        )
        rules = materialize(
            _select_top_rules(basket_items, frequent_rules, seed_purchases, depth)
        )
        top_candidates = materialize(
            _select_top_candidates(
                _generate_candidates(seed_purchases, rules, pending_purchases), count
            )
        )
        unresolved = materialize(
            _find_unresolved_customers(
                seed_purchases, rules, top_candidates, count, depth
            )
        )
        results.append(
            top_candidates.join(unresolved, "CustomerID", "anti").drop("sort_position")
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, results)
        pending_purchases = materialize(
            pending_purchases.join(unresolved, "CustomerID", "semi")
        )
        depth = depth * _DEPTH_GROWTH_FACTOR
        width = width * len(results)


def _rule_score(basket_count: Column) -> Column:
    """Multiply a purchase's `weight` by a rule's basket count, where null means one basket."""
    return F.col("weight") * F.coalesce(basket_count, F.lit(1))


def _prune_purchases(
    purchases: DataFrame, frequent_rules: DataFrame, depth: int, width: int
) -> DataFrame:
    """Keep the purchases whose strongest rule may meet the customer's score threshold (`floor`).

    The threshold is the highest score at which either one purchase has exhausted `depth` of its
    `frequent_rules`, or `width` purchases have exhausted all their rules. It defaults to 0.
    `needs_singles` flags purchases whose top rules can include single-basket rules that meet the
    threshold.
    """
    support_bounds = frequent_rules.groupBy("place").agg(
        F.max("baskets").alias("strongest"),
        F.max(F.when(F.col("rank") == depth, F.col("baskets"))).alias("weakest"),
    )
    min_score = _rule_score(F.col("weakest"))
    reaches_depth = F.isnotnull("weakest")
    threshold = F.max(
        F.when(reaches_depth | (F.col("turn") == width), min_score).otherwise(0)
    )
    needs_singles = ~reaches_depth & (F.col("weight") >= F.col("floor"))
    # The window is bounded: a customer has one row per product, regardless of order count.
    customer_window = Window.partitionBy("CustomerID")
    return (
        purchases.join(materialize(support_bounds), "place", "left")
        .withColumn(
            "turn", F.row_number().over(customer_window.orderBy(min_score.desc()))
        )
        .withColumn("floor", threshold.over(customer_window))
        .where(_rule_score(F.col("strongest")) >= F.col("floor"))
        .select(*purchases.columns, "floor", needs_singles.alias("needs_singles"))
    )


def _select_top_rules(
    basket_items: DataFrame,
    frequent_rules: DataFrame,
    seed_purchases: DataFrame,
    depth: int,
) -> DataFrame:
    """Return the top `depth` `suggested` products, as an array, for each seed purchase's `place`.

    The `frequent_rules` come first, with their counts in `baskets`, followed by single-basket rules
    where needed. A single-basket suggestion can only make the top `depth` if it is among that
    basket's most popular products, which avoids a full self-join of any basket.
    """
    sorted_rules = F.sort_array(
        F.collect_list(F.struct("rank", "suggested", "baskets"))
    )
    top_frequent_rules = (
        frequent_rules.where(F.col("rank") <= depth)
        .join(materialize(seed_purchases.select("place").distinct()), "place", "semi")
        .groupBy("place")
        .agg(sorted_rules.alias("rules"))
        .select("place", "rules.suggested", "rules.baskets")
    )
    items_needing_singles = (
        seed_purchases.where("needs_singles").selectExpr("place AS item").distinct()
    )
    matching_items = materialize(
        basket_items.join(materialize(items_needing_singles), "item", "semi")
    )
    top_basket_items = (
        top_n_rows(
            basket_items.join(matching_items, "basket", "semi"),
            depth + 1,
            ["item"],
            per=["basket"],
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    cooccurring_items = F.array_sort(
        F.array_remove(F.flatten(F.collect_set("items")), F.col("place"))
    )
    single_basket_rules = (
        attach(
            matching_items.withColumnRenamed("item", "place"),
            top_basket_items.hint("merge"),
            ["basket"],
        )
        .groupBy("place")
        .agg(cooccurring_items.alias("met"))
    )
    all_suggestions = F.array_union(
        *(F.coalesce(column, F.array()) for column in ("suggested", "met"))
    )
    top_suggestions = F.filter(all_suggestions, lambda _, position: position < depth)
    return top_frequent_rules.join(single_basket_rules, "place", "full").select(
        "place", top_suggestions.alias("suggested"), "baskets"
    )


def _generate_candidates(
    seed_purchases: DataFrame, rules: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return the unpurchased products that meet each customer's threshold, with their max `score`.

    Most suggestions are duplicates or already purchased, so they are shuffled as arrays and only
    exploded afterwards.
    """

    def meets_threshold(_: Column, position: Column) -> Column:
        return _rule_score(F.get("baskets", position)) >= F.col("floor")

    filtered_arrays = (
        F.filter(name, meets_threshold).alias(name) for name in ("suggested", "baskets")
    )
    # Avoid broadcasting the rules: they are small on disk but large as a hash table.
    suggestions = seed_purchases.join(rules.hint("merge"), "place").select(
        "CustomerID", "weight", *filtered_arrays
    )
    exclusions = purchases.select("CustomerID", F.array("place").alias("suggested"))
    score = _rule_score(F.get("baskets", "position"))
    return (
        suggestions.unionByName(exclusions, allowMissingColumns=True)
        .transform(spread_out, "CustomerID", tasks=estimate_num_partitions(purchases))
        .select("*", F.posexplode("suggested").alias("position", "place"))
        .groupBy(*_CANDIDATE_KEYS)
        .agg(
            F.max(score).alias("score"), F.bool_or(F.isnull("weight")).alias("is_owned")
        )
        .where("NOT is_owned")
    )


def _find_unresolved_customers(
    seed_purchases: DataFrame,
    rules: DataFrame,
    top_candidates: DataFrame,
    count: int,
    depth: int,
) -> DataFrame:
    """Find customers whose results a rule below their threshold or beyond `depth` could change."""
    last_candidates = top_candidates.where(F.col("sort_position") == count).select(
        "CustomerID", F.struct(-F.col("score"), "place").alias("to_beat")
    )
    last_scanned_rules = rules.where(F.array_size("suggested") == depth).select(
        "place",
        F.try_element_at("suggested", F.lit(-1)).alias("offer"),
        F.try_element_at("baskets", F.array_size("suggested")).alias("baskets"),
    )
    score = _rule_score(F.col("baskets"))
    depth_limited = (
        seed_purchases.join(materialize(last_scanned_rules), "place")
        .where(score >= F.col("floor"))
        .join(last_candidates, "CustomerID", "left")
        .where(F.isnull("to_beat") | (F.struct(-score, "offer") < F.col("to_beat")))
        .select("CustomerID")
    )
    threshold_limited = (
        seed_purchases.where(F.col("floor") > 0).select("CustomerID").distinct()
    )
    return (
        threshold_limited.join(last_candidates, "CustomerID", "anti")
        .union(depth_limited)
        .distinct()
    )


def _get_best_seller_fallbacks(
    purchases: DataFrame, rule_candidates: DataFrame, count: int
) -> DataFrame:
    """Return enough best sellers, scored 0, to backfill customers with too few recommendations.

    For a customer who bought n products, the top n + `count` always include `count` new ones.
    """
    complete_customers = (
        rule_candidates.groupBy("CustomerID").count().where(F.col("count") == count)
    )
    depths = purchases.groupBy("CustomerID").agg((F.count("*") + count).alias("depth"))
    incomplete_customers = materialize(
        depths.join(complete_customers, "CustomerID", "anti")
    )
    chunk_end = F.least(F.col("start") + _RANKS_PER_ROW - 1, "depth")
    return (
        incomplete_customers.withColumn(
            "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
        )
        .transform(spread_out, "CustomerID", "start")
        .select("CustomerID", F.explode(F.sequence("start", chunk_end)).alias("place"))
        .join(
            purchases.join(incomplete_customers, "CustomerID", "semi"),
            _CANDIDATE_KEYS,
            "anti",
        )
        .withColumn("score", F.lit(0.0))
    )
