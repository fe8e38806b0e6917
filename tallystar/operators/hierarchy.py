"""Operators for parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer jumping, so a chain of n edges takes about log2(n) iterations over one
row per node. Their input has the columns `id`, which is unique, and `parent`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.frames import collect_aggregates
from tallystar.operators.joins import attach
from tallystar.scratch import materialize


def resolve_root_paths(nodes: DataFrame) -> DataFrame:
    """Resolve each node's path from its root, the highest ancestor that exists.

    Returns `id`, `path` (the ids from the root down to the node) and `missing_parent` (the root's
    own parent: null or a dangling id). Both are null for a node that is on or leads into a cycle.
    """
    state = nodes.select(
        "id",
        F.array("id").alias("path"),
        F.col("parent").alias("next"),
        F.col("parent").isNull().alias("ended"),
    )
    prev_unresolved_count = None
    while True:
        state = materialize(_extend_paths(state))
        unresolved_count = state.where(~F.col("ended")).count()
        # Each iteration resolves at least one acyclic path, so no progress means only cycles remain.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    return state.select(
        "id",
        F.when(F.col("ended"), F.col("path")).alias("path"),
        F.when(F.col("ended"), F.col("next")).alias("missing_parent"),
    )


def _extend_paths(state: DataFrame) -> DataFrame:
    """Prepend the next ancestor's path to each unresolved path."""
    ancestors = state.select(
        F.col("id").alias("next"), F.struct("path", "next", "ended").alias("up")
    )
    has_ancestor = F.col("up").isNotNull()
    extended = (
        state.where(~F.col("ended"))
        .join(ancestors, "next", "left")
        .select(
            "id",
            F.when(has_ancestor, F.concat("up.path", "path"))
            .otherwise(F.col("path"))
            .alias("path"),
            F.when(has_ancestor, F.col("up.next"))
            .otherwise(F.col("next"))
            .alias("next"),
            (~has_ancestor | F.col("up.ended")).alias("ended"),
        )
    )
    return state.where("ended").unionByName(extended).hint("rebalance")


def compute_subtree_totals(nodes: DataFrame) -> DataFrame:
    """Compute the node count and value total of each node's subtree, including the node itself.

    `nodes` also has a numeric `value`. Returns `id`, `value`, `size` and `total`. The nodes on a
    cycle are all reachable from each other, so each gets the totals of everything that leads into
    the cycle. Avoids enumerating (ancestor, descendant) pairs, which is quadratic for a long chain.
    """
    state = materialize(nodes.select("id", "parent", "value")).select(
        "id",
        "value",
        F.col("parent").alias("jump"),
        F.col("id").alias("least"),
        F.lit(1).cast("long").alias("size"),
        F.col("value").alias("total"),
    )
    prev_reached_count = None
    while True:
        state = materialize(_pointer_jump_step(state.drop("cycle")))
        jump_stats = collect_aggregates(
            state.where("reached"), on=F.count("*"), relabelled=F.max("relabelled")
        )
        # Once the number of jump targets stops shrinking, all remaining targets are on cycles.
        if jump_stats.on in (0, prev_reached_count) and not jump_stats.relabelled:
            break
        prev_reached_count = jump_stats.on

    cycle_totals = (
        state.where(F.col("cycle").isNotNull())
        .groupBy("cycle")
        .agg(F.count("*").alias("size"), F.sum("value").alias("total"))
    )
    cycle_nodes = state.where("reached").select("id", "value", "cycle")
    non_cycle_nodes = state.where(~F.col("reached")).select(
        "id", "value", "size", "total"
    )
    return non_cycle_nodes.unionByName(
        attach(cycle_nodes, cycle_totals, ["cycle"]).drop("cycle")
    )


def _pointer_jump_step(state: DataFrame) -> DataFrame:
    """Double the jump distance from k edges to 2k.

    `jump` is the ancestor k edges up, `least` is the minimum id on the path to it, and `size` and
    `total` cover the descendants fewer than k edges down. When the jump target is on a cycle of
    length at most k, the target's `least` identifies that cycle.
    """
    jump_targets = state.select(
        F.col("id").alias("jump"),
        F.col("jump").alias("onward"),
        F.col("least").alias("cycle"),
    )
    descendant_totals = (
        state.where(F.col("jump").isNotNull())
        .groupBy(F.col("jump").alias("id"))
        .agg(F.sum("size").alias("deeper_size"), F.sum("total").alias("deeper_total"))
    )
    return (
        state.join(jump_targets, "jump", "left")
        .join(descendant_totals, "id", "left")
        .select(
            "id",
            "value",
            "cycle",
            F.col("onward").alias("jump"),
            F.least("least", "cycle").alias("least"),
            (F.col("size") + F.coalesce("deeper_size", F.lit(0))).alias("size"),
            (F.col("total") + F.coalesce("deeper_total", F.lit(0))).alias("total"),
            F.col("deeper_size").isNotNull().alias("reached"),
            (F.col("cycle") < F.col("least")).alias("relabelled"),
        )
    )
