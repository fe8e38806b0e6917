"""Exact frequent pair and itemset counts for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so large baskets use the prefix filter from
set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). For a minimum support of t baskets, each
item is excluded from the t - 1 largest of its large baskets. A frequent pair still co-occurs in the
smallest basket it shares, and only those candidate pairs are verified against the excluded baskets.
A single huge basket therefore generates no pairs, but still counts towards every frequent pair.

The input has one row per distinct `basket` and `item`. It is read several times and should be
materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.frames import spread_out
from tallystar.operators.joins import attach
from tallystar.operators.numbering import top_n_rows
from tallystar.scratch import materialize

# Baskets with more items than this are large. Their items left after prefix filtering are paired in
# blocks of about this size.
BLOCK_SIZE = 100


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find item pairs `first` < `second` that share at least `min_baskets`, counted in `baskets`."""
    search = _PairSearch([], min_baskets, block_size)
    counts, _ = search.run(basket_items, search.in_large_baskets(basket_items))
    return counts


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find sorted arrays of two or more `items` in at least `min_baskets`, counted in `baskets`.

    Itemsets grow by one item per iteration. Two frequent itemsets in one basket that differ only in
    their last item form an occurrence of the next larger itemset, so each iteration is again a
    search for pairs.
    """
    search = _PairSearch([], min_baskets, block_size)
    large_baskets = search.in_large_baskets(basket_items)
    levels = []
    while True:
        counts, cooccurrences = search.run(basket_items, large_baskets)
        counts = materialize(counts)
        levels.append(counts.select(F.array(*search.pair).alias("items"), "baskets"))
        # A set of n + 1 items can only be frequent if its n + 1 subsets of n items are.
        if counts.count() <= len(search.pair):
            return reduce(DataFrame.unionByName, levels)
        prefix = [*search.stem, f"item_{len(levels)}"]
        frequent_occurrences = cooccurrences.join(counts, search.pair, "semi")
        basket_items = materialize(
            frequent_occurrences.withColumnsRenamed(
                {"first": prefix[-1], "second": "item"}
            )
        )
        search = _PairSearch(prefix, min_baskets, block_size)
        if large_baskets is not None:
            large_baskets = search.in_large_baskets(basket_items)


@dataclass(frozen=True)
class _PairSearch:
    """A search for frequent pairs among rows with the same itemset prefix (the `stem` columns)."""

    stem: Sequence[str]
    min_baskets: int
    block_size: int

    @property
    def basket(self) -> list[str]:
        return ["basket", *self.stem]

    @property
    def pair(self) -> list[str]:
        return [*self.stem, "first", "second"]

    def in_large_baskets(self, basket_items: DataFrame) -> DataFrame | None:
        """Return the rows of large baskets with their basket's `size`, or None if there are none."""
        sizes = basket_items.groupBy(*self.basket).agg(F.count("*").alias("size"))
        sizes = materialize(sizes.where(F.col("size") > self.block_size))
        return (
            None
            if sizes.isEmpty()
            else materialize(basket_items.join(sizes, self.basket))
        )

    def run(
        self, basket_items: DataFrame, large_baskets: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the frequent pairs' counts and a superset of their (basket, pair) occurrences."""
        if large_baskets is None:
            cooccurrences = self._pairs_within(
                _collect_item_blocks(basket_items, self.basket)
            )
            partial_counts = cooccurrences.withColumn("baskets", F.lit(1))
        else:
            largest_first = [F.desc("size"), "basket"]
            excluded_items = top_n_rows(
                large_baskets, self.min_baskets - 1, largest_first, [*self.stem, "item"]
            )
            small_baskets = basket_items.join(large_baskets, self.basket, "anti")
            enumerated_pairs = self._pairs_within(
                _collect_item_blocks(small_baskets, self.basket)
            ).unionByName(
                self._pairs_by_block(
                    large_baskets.join(excluded_items, [*self.basket, "item"], "anti")
                )
            )
            candidates = materialize(self._candidates(enumerated_pairs, excluded_items))
            verified_pairs = self._hidden_meetings(candidates, large_baskets)
            cooccurrences = enumerated_pairs.unionByName(verified_pairs)
            partial_counts = candidates.unionByName(
                verified_pairs.withColumn("baskets", F.lit(1)), allowMissingColumns=True
            )
        counts = partial_counts.groupBy(*self.pair).agg(
            F.sum("baskets").alias("baskets")
        )
        return counts.where(F.col("baskets") >= self.min_baskets), cooccurrences

    def _pairs_within(self, blocks: DataFrame) -> DataFrame:
        later_items = F.slice("items", F.col("position") + 2, F.size("items"))
        exploded = blocks.select("*", F.posexplode("items").alias("position", "first"))
        return exploded.select(
            *self.basket, "first", F.explode(later_items).alias("second")
        )

    def _pairs_by_block(self, basket_items: DataFrame) -> DataFrame:
        """Enumerate the pairs left in large baskets, with each pair of blocks as a unit of work."""
        block_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / self.block_size))
        blocks = _collect_item_blocks(
            basket_items.withColumn("block", block_id), [*self.basket, "block"]
        )
        other_blocks = blocks.withColumnsRenamed(
            {"block": "other_block", "items": "other_items"}
        )
        cross_block_pairs = (
            blocks.join(other_blocks, self.basket)
            .where(F.col("block") < F.col("other_block"))
            .transform(spread_out, *self.basket, "block", "other_block")
            .select(*self.basket, "other_items", F.explode("items").alias("a"))
            .select(*self.basket, "a", F.explode("other_items").alias("b"))
            .selectExpr(
                *self.basket, "least(a, b) AS first", "greatest(a, b) AS second"
            )
        )
        return self._pairs_within(blocks).unionByName(cross_block_pairs)

    def _candidates(
        self, enumerated_pairs: DataFrame, excluded_items: DataFrame
    ) -> DataFrame:
        """Return the pairs that may be frequent, with the baskets left to verify in `unchecked`."""
        exclusions = materialize(
            excluded_items.groupBy(*self.stem, "item").agg(F.collect_list("basket"))
        )
        pairs = enumerated_pairs.groupBy(*self.pair).agg(F.count("*").alias("baskets"))
        # Either item's exclusions give an upper bound on the pair's uncounted baskets, so most
        # pairs are pruned after the first join.
        for side in ("second", "first"):
            side_exclusions = exclusions.toDF(*self.stem, side, f"{side}_absences")
            max_uncounted = F.zeroifnull(F.array_size(f"{side}_absences"))
            pairs = attach(pairs, side_exclusions, [*self.stem, side], "left")
            pairs = pairs.where(F.col("baskets") + max_uncounted >= self.min_baskets)
        unchecked = F.array_union("first_absences", "second_absences")
        return pairs.select(*self.pair, "baskets", unchecked.alias("unchecked"))

    def _hidden_meetings(
        self, candidates: DataFrame, large_baskets: DataFrame
    ) -> DataFrame:
        """Return each candidate pair's `unchecked` baskets that contain both of its items."""
        cooccurrences = candidates.select(
            *self.pair, F.explode("unchecked").alias("basket")
        )
        for side in ("first", "second"):
            side_items = large_baskets.withColumnRenamed("item", side)
            cooccurrences = cooccurrences.join(side_items, [*self.basket, side], "semi")
        return cooccurrences


def _collect_item_blocks(basket_items: DataFrame, keys: Sequence[str]) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
