"""Operators for change data capture (CDC) logs with late, duplicate or same-timestamp rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.numbering import top_n_rows
from tallystar.operators.windows import OrderedGroups

CHANGE_ORDER_COLUMNS = ("ChangedAt", "ChangeID")


def is_deletion() -> Column:
    """Return true for a delete operation; every other change carries the full new row."""
    return F.col("Operation") == "D"


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change for each key."""
    newest_first = [F.desc_nulls_last(column) for column in CHANGE_ORDER_COLUMNS]
    return top_n_rows(changes, 1, newest_first, per=keys).drop("sort_position")


def filter_newer_changes(
    changes: DataFrame, applied_changes: DataFrame, key: str
) -> DataFrame:
    """Drop the changes that are no newer than the one already applied to their key."""
    applied_versions = applied_changes.select(
        key, F.struct(*CHANGE_ORDER_COLUMNS).alias("_applied")
    )
    is_newer = F.col("_applied").isNull() | (
        F.struct(*CHANGE_ORDER_COLUMNS) > F.col("_applied")
    )
    return changes.join(applied_versions, key, "left").where(is_newer).drop("_applied")


def with_state_as_of(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    time_column: str,
    attributes: Sequence[str],
    event_id_column: str,
) -> DataFrame:
    """As-of join each event to the latest change for its key at or before `time_column`.

    The change's `attributes` are added as the struct `as_of`, which is null if there is no such
    change. Events and changes are unioned into one timeline instead of joined, so the cost is
    linear even for a hot key with many of both. `event_id_column` is a tiebreaker that lets events
    with the same timestamp be split across tasks too.
    """
    states = changes.select(
        key,
        F.col("ChangedAt").alias(time_column),
        F.lit(False).alias("_is_event"),
        F.col("ChangeID").alias("_change"),
        F.struct(*attributes).alias("_state"),
    )
    timeline = states.unionByName(
        events.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
    )
    groups = OrderedGroups(
        [key], [time_column, "_is_event", "_change", event_id_column]
    )
    forward_filled = groups.last_before(groups.split(timeline), as_of=F.col("_state"))
    return forward_filled.where("_is_event").select(*events.columns, "as_of")
