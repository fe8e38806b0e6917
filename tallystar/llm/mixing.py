"""Resample a corpus to hierarchical mixture weights, such as domain, then language, then source.

The token budget is allocated top-down from the root. Each node is capped at the capacity of its
subtree, and the excess is redistributed among its siblings by weight. A shortfall therefore only
spills over to an ancestor's siblings once all closer nodes are exhausted. Each leaf then reads its
documents, reshuffled for every epoch, until its budget is spent.

This module uses only built-in DataFrame operations; no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.corpus import deduplicate_by_doc_id
from tallystar.operators.frames import collect_aggregates
from tallystar.operators.joins import attach
from tallystar.operators.windows import OrderedGroups
from tallystar.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column of node names and their weights relative to siblings.

    `weights` is keyed by node name, such as "de", or by full path, such as "news/de", which takes
    precedence. Unlisted nodes and the null node use `default`. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative"
            )

    def weight(self, path_cols: Sequence[str]) -> Column:
        """Look up a node's weight. `path_cols` hold its ancestors' names followed by its own."""
        entries = chain.from_iterable(
            (name, float(w)) for name, w in self.weights.items()
        )
        weight_map = F.create_map(*map(F.lit, entries)).cast("map<string, double>")
        full_path = F.array_join(F.array(*path_cols), "/", "")
        return F.coalesce(
            weight_map[full_path],
            weight_map[F.col(path_cols[-1])],
            F.lit(float(self.default)),
        )


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and zero-based `epoch` in which it is read.

    Also adds `n_tokens` and `reading_order`, the sort key within an epoch. Existing columns with
    these three names are replaced. `tokens` is the token count per row and defaults to the word
    count of `text`. The budget defaults to the corpus size and is capped at what `max_epochs` can
    supply. Each leaf stops at the document boundary nearest to its budget.

    Null is treated as a regular node name. Rows with no tokens or a null `doc_id` are never
    sampled. Rows are deduplicated by id first (see `deduplicate_by_doc_id`).
    """
    docs = deduplicate_by_doc_id(docs)
    path_cols = _path(levels)
    node_names = [
        F.col(level.column).cast("string").alias(name)
        for level, name in zip(levels, path_cols)
    ]
    n_tokens = (
        (word_count("text") if tokens is None else tokens)
        .cast("long")
        .alias("n_tokens")
    )
    token_counts = materialize(docs.select("doc_id", *node_names, n_tokens))
    token_counts = token_counts.where(
        F.col("doc_id").isNotNull() & (F.col("n_tokens") > 0)
    )
    leaves = materialize(
        token_counts.groupBy(*path_cols).agg(F.sum("n_tokens").alias("supply"))
    )
    if total_tokens is None:
        total_tokens = collect_aggregates(
            leaves, tokens=F.zeroifnull(F.sum("supply"))
        ).tokens
    budgets = materialize(
        compute_leaf_budgets(leaves, levels, total_tokens, max_epochs)
    )
    sampled = _explode_epochs(attach(token_counts, budgets, path_cols), path_cols, seed)
    return (
        docs.drop("n_tokens", "epoch")
        .join(sampled, "doc_id")
        .withColumn("epoch", F.explode("epoch"))
        .withColumn("reading_order", _shuffle_key(seed, F.col("epoch")))
    )


def compute_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: int,
) -> DataFrame:
    """Add an integer token `budget` to each leaf.

    `leaves` has one row per leaf, with its path in `level_0`, `level_1` and so on, and its token
    count in `supply`. Leaves with a weight of 0 anywhere on their path are dropped.
    """
    path_cols = _path(levels)
    weights = [
        level.weight(path_cols[: depth + 1]) for depth, level in enumerate(levels)
    ]
    leaves = leaves.where(reduce(and_, (weight > 0 for weight in weights)))
    budgets = None
    for depth, weight in enumerate(weights):
        parent_cols = path_cols[:depth]
        node_cols = path_cols[: depth + 1]
        nodes = leaves.groupBy(*node_cols).agg(
            (F.sum("supply") * max_epochs).alias("capacity")
        )
        if budgets is None:
            with_parent_budget = nodes.withColumn(
                "budget", F.lit(total_tokens).cast("long")
            )
        else:
            with_parent_budget = attach(nodes, budgets, parent_cols)
        budgets = _allocate_child_budgets(
            with_parent_budget.withColumn("weight", weight), parent_cols, node_cols[-1]
        )
    return attach(leaves, budgets, path_cols)


def _path(levels: Sequence[MixtureLevel]) -> list[str]:
    return [f"level_{depth}" for depth in range(len(levels))]


def _shuffle_key(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("int"), "doc_id")


def _allocate_child_budgets(
    nodes: DataFrame, parent_cols: Sequence[str], child_col: str
) -> DataFrame:
    """Split each parent's `budget` among its children by weighted water-filling.

    Each child gets `rate` tokens per unit of weight, capped at its capacity. Children saturate in
    ascending order of capacity / weight. Assuming that all children before a given one are
    saturated yields a lower bound on the rate. The bound is exact for one child, so the true rate
    is the maximum.
    """
    budget = F.col("budget")
    capacity = F.col("capacity")
    weight = F.col("weight")
    sibling_window = Window.partitionBy(*parent_cols)
    asc_window = sibling_window.orderBy(capacity / weight, child_col)
    prefix_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = sibling_window.orderBy((capacity / weight).desc(), F.desc(child_col))
    suffix_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_budget = budget - F.sum(capacity).over(prefix_window) + capacity
    return (
        nodes.withColumn("rate", remaining_budget / F.sum(weight).over(suffix_window))
        .withColumn(
            "share", F.least(capacity, weight * F.max("rate").over(sibling_window))
        )
        # Round the running total instead of each share so that no tokens are lost to rounding.
        .withColumn("reached", F.round(F.sum("share").over(prefix_window)).cast("long"))
        .withColumn(
            "budget", F.col("reached") - F.lag("reached", 1, 0).over(asc_window)
        )
        .select(*parent_cols, child_col, F.least(budget, capacity).alias("budget"))
    )


def _explode_epochs(docs: DataFrame, path_cols: Sequence[str], seed: int) -> DataFrame:
    """List each document's epochs: every full epoch, plus the last partial one if it is included.

    Running totals are computed in slices, so even a very large leaf is spread across many tasks.
    """
    leaf_groups = OrderedGroups(path_cols, ["turn", "doc_id"])
    full_epochs = F.expr("budget div supply")
    remainder = F.col("budget") % F.col("supply")
    ordered = leaf_groups.split(
        docs.withColumn("turn", _shuffle_key(seed, full_epochs))
    )
    with_offsets = leaf_groups.totals_before(ordered, before=F.col("n_tokens"))
    n_epochs = (
        full_epochs
        + (2 * F.col("before") + F.col("n_tokens") <= 2 * remainder).cast("int")
    ).cast("int")
    return with_offsets.where(n_epochs > 0).select(
        "doc_id", "n_tokens", F.sequence(F.lit(0), n_epochs - 1).alias("epoch")
    )
