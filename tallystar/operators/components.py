"""Connected components of records that share match keys.

Each iteration applies the connect, shortcut and alter steps from Liu and Tarjan, "Simple Concurrent
Labeling Algorithms for Connected Components" (2019). The number of edges never grows, and long
chains converge in a number of iterations that is roughly logarithmic in their length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import attach
from tallystar.scratch import materialize


def find_components_from_memberships(memberships: DataFrame) -> DataFrame:
    """Find the minimum id of each component of ids linked, directly or not, by shared keys.

    `memberships` has the columns `id` and `key`. Returns `id` and `leader` (the component's minimum
    id) for every id other than the leader itself. Ids that share a key are linked only to the
    smallest of them, never pairwise.
    """
    shared_keys = (
        memberships.groupBy("key")
        .agg(F.min("id").alias("leader"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = attach(memberships, shared_keys, ["key"]).where(
        F.col("id") != F.col("leader")
    )
    return find_components_from_edges(materialize(edges.select("id", "leader")))


def find_components_from_edges(edges: DataFrame) -> DataFrame:
    """Find components from materialized edges that link an `id` to a smaller `leader`.

    The output has the same form as that of `find_components_from_memberships`.
    """
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id that has a leader appears in no other edge."""
    endpoints = edges.selectExpr("stack(2, id, true, leader, false) AS (node, is_led)")
    nodes = endpoints.groupBy("node").agg(
        (F.max("is_led") & (F.count("*") > 1)).alias("is_tangled")
    )
    return nodes.where("is_tangled").isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Link each id to its grandparent, and move both ends of every other edge to their parents.
    An id's parent is its minimum leader. Edges always point to a smaller id."""
    parents = edges.groupBy("id").agg(F.min("leader").alias("parent"))
    src = F.when(F.col("leader") == F.col("parent"), F.col("id")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("onward", "leader")
    return (
        attach(edges, parents, ["id"])
        .transform(attach, parents.toDF("leader", "onward"), ["leader"], "left")
        .where(src != dst)
        .select(F.greatest(src, dst).alias("id"), F.least(src, dst).alias("leader"))
        .distinct()
    )
