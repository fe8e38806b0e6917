"""Tests comparing the generic operators with brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tallystar.operators import cooccurrence
from tallystar.operators.components import find_components_from_memberships
from tallystar.operators.frames import create_local_dataframe, build_schema
from tallystar.operators.hierarchy import resolve_root_paths, compute_subtree_totals
from tallystar.operators.joins import prefilter_by_keys
from tallystar.operators.numbering import number_rows_with_ties, number_rows
from tallystar.operators.windows import (
    SLICE_COLUMN,
    OrderedGroups,
    compute_lower_median,
    rank_distinct_values,
)
from tallystar.sources.schemas import BIGINT
from tests.support.comparison import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("spread")


def numbers(spark, columns, rows):
    return create_local_dataframe(
        spark, rows, build_schema(**dict.fromkeys(columns.split(), BIGINT))
    )


@pytest.fixture
def skewed():
    """Return (key, step, value) rows where about half have key 1 and some have a null key."""
    rng = random.Random(1)
    keys = [1, 1, 1, 1, None, 2, 3, 4]
    return [(rng.choice(keys), step, rng.randrange(-5, 30)) for step in range(600)]


def test_row_numbers_follow_sort_order_from_start_value(spark, skewed):
    df = numbers(spark, "key step value", skewed)
    numbered_df = number_rows(df, "position", [F.desc("value"), "step"], first=100)
    sorted_rows = sorted(skewed, key=lambda row: (-row[2], row[1]))
    assert_same_rows(
        collect_rows(numbered_df), [(*row, i) for i, row in enumerate(sorted_rows, 100)]
    )


def test_unordered_row_numbers_are_contiguous_with_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).where("id BETWEEN 25 AND 40 OR id = 77")
    assert sorted(collect_rows(number_rows(df, "n"), "n")) == [
        (n,) for n in range(1, 18)
    ]


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    numbered_df = number_rows_with_ties(
        spark.range(4000).selectExpr("id div 3900 AS x"), "n", ["x"]
    )
    assert sorted(collect_rows(numbered_df)) == [
        (i // 3900, i + 1) for i in range(4000)
    ]
    assert (
        max(
            dict(numbered_df.groupBy(F.spark_partition_id()).count().collect()).values()
        )
        < 1000
    )


def test_running_totals_and_last_values_carry_across_slice_boundaries(spark, skewed):
    groups = OrderedGroups(["key"], ["step"])
    df = groups.split(numbers(spark, "key step value", skewed))
    assert df.where("key = 1").select(SLICE_COLUMN).distinct().count() > 2
    # Sparse enough that some slices are all null and must forward-fill from an earlier slice.
    sparse_col = F.when(F.col("step") % 150 == 7, F.col("value"))
    result_df = groups.last_before(
        groups.totals_before(df, total=F.col("value")), last=sparse_col
    )

    totals, last_values, expected = Counter(), {}, []
    for key, step, value in skewed:
        expected.append((step, totals[key], last_values.get(key)))
        totals[key] += value
        if step % 150 == 7:
            last_values[key] = value
    assert_same_rows(collect_rows(result_df, "step", "total", "last"), expected)


def test_ranks_and_medians(spark, skewed):
    df = numbers(spark, "key step value", skewed)
    values_by_key = defaultdict(list)
    for key, _, value in skewed:
        values_by_key[key].append(value)
    ranks = {
        (key, value, 1 + sum(other > value for other in values))
        for key, values in values_by_key.items()
        for value in values
    }
    assert_same_rows(
        collect_rows(rank_distinct_values(df, "rank", "value", per=["key"])), ranks
    )
    medians = [(key, median_low(values)) for key, values in values_by_key.items()]
    assert_same_rows(
        collect_rows(compute_lower_median(df, "median", "value", per=["key"])), medians
    )


@pytest.fixture
def parents():
    """Return a node-to-parent mapping that covers hierarchy edge cases.

    Includes a long chain, a long cycle with a tail, a self-loop, a missing parent
    and a node with high fan-out.
    """
    cycle = random.Random(2).sample(range(100, 137), 37)
    return {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        **dict(zip(cycle, cycle[1:] + cycle[:1], strict=True)),
        **{node: node + 1 for node in range(80, 100)},
        200: 200,
        201: 200,
        300: 999,
        **dict.fromkeys(range(301, 400), 300),
    }


def get_ancestor_chain(node, parents):
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def test_root_paths_handle_deep_chains_and_cycles(spark, parents):
    expected = []
    for node in parents:
        chain = get_ancestor_chain(node, parents)
        last_parent = parents[chain[-1]]
        expected.append(
            (node, None, None)
            if last_parent in parents
            else (node, chain[::-1], last_parent)
        )
    assert_same_rows(
        collect_rows(resolve_root_paths(numbers(spark, "id parent", parents.items()))),
        expected,
    )


def test_subtree_totals_count_each_node_once(spark, parents):
    subtrees = defaultdict(list)
    for node in parents:
        for ancestor in get_ancestor_chain(node, parents):
            subtrees[ancestor].append(node)
    nodes_df = numbers(spark, "id parent", parents.items()).withColumn(
        "value", F.col("id")
    )
    expected = [
        (root, root, len(subtree), sum(subtree)) for root, subtree in subtrees.items()
    ]
    assert_same_rows(collect_rows(compute_subtree_totals(nodes_df)), expected)


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    chain = random.Random(3).sample(range(60), 60)
    chain_rows = [(member, key) for key in range(59) for member in chain[key : key + 2]]
    hot_key_rows = [(member, 1000) for member in range(100, 400)]
    singleton_rows = [(500, 2000)]
    components_df = find_components_from_memberships(
        numbers(spark, "id key", chain_rows + hot_key_rows + singleton_rows)
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 400), 100)
    assert_same_rows(collect_rows(components_df), expected.items())


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return numbers(spark, "basket item", rows)


@pytest.mark.parametrize("min_baskets", [1, 3, 6])
def test_frequent_pairs_are_exact_with_overlapping_large_baskets(spark, min_baskets):
    rng = random.Random(4)
    sizes = [60, 50, 50, 40, 30, 20, 9, 6, *rng.choices(range(1, 6), k=300)]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    result_df = cooccurrence.find_frequent_pairs(
        make_basket_items(spark, baskets), min_baskets, block_size=5
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_frequent_itemsets_are_exact_with_large_baskets(spark):
    rng = random.Random(5)
    sizes = [12, 10, 9, *rng.choices(range(1, 6), k=120)]
    baskets = [sorted(rng.sample(range(12), size)) for size in sizes]
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 13)
        for items in combinations(basket, size)
    )
    expected = [(list(items), count) for items, count in counts.items() if count >= 5]
    assert max(len(items) for items, _ in expected) >= 4
    result_df = cooccurrence.find_frequent_itemsets(
        make_basket_items(spark, baskets), 5, block_size=4
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_huge_basket_is_counted_without_enumerating_its_pairs(spark):
    huge_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    basket_items_df = make_basket_items(spark, [[1, 2], [1, 2], [3, 4]]).union(
        huge_basket_df
    )
    assert collect_rows(cooccurrence.find_frequent_pairs(basket_items_df, 3)) == [
        (1, 2, 3)
    ]


def test_undersized_key_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("tallystar.operators.joins._SIEVE_WORDS", 8)
    table_df = spark.range(-1_000, 1_000).union(spark.range(-1_000, 1_000))
    batch_df = spark.range(-1_000, 1_000, 20).select(F.col("id").cast("int"))
    key_counts = Counter(
        key for (key,) in collect_rows(prefilter_by_keys(table_df, batch_df, "id"))
    )
    assert all(key_counts[key] == 2 for key in range(-1_000, 1_000, 20))
    assert len(key_counts) < 600
