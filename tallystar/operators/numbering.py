"""Consecutive row numbering and top-n selection without sorting a whole table in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.frames import array_literal
from tallystar.scratch import checkpoint_frame

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def global_row_number(partition_sizes: Mapping[int, int], first: int = 1) -> Column:
    """Return consecutive row numbers for a checkpointed DataFrame, given its partition sizes."""
    sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    partition_offsets = array_literal(accumulate(sizes, initial=first), "bigint")
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(
        _ROW_IN_PARTITION_MASK
    )
    return F.get(partition_offsets, F.spark_partition_id()) + row_in_partition


def number_rows(
    frame: DataFrame, name: str, order: Sequence[Column | str] = (), first: int = 1
) -> DataFrame:
    """Number the rows consecutively from `first`: in `order` if given, else without a shuffle.

    The rows are checkpointed, so a retried task assigns the same numbers. Only one count per
    partition is collected to the driver.
    """
    checkpointed = checkpoint_frame(frame.orderBy(*order) if order else frame)
    partition_sizes = dict(
        checkpointed.groupBy(F.spark_partition_id()).count().collect()
    )
    return checkpointed.withColumn(name, global_row_number(partition_sizes, first))


def number_rows_with_ties(
    frame: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Number the rows like `number_rows`, for a sort order with many ties.

    Range partitioning sends equal sort keys to one task, so each row first gets a stable, unique
    tiebreaker.
    """
    with_tiebreaker = checkpoint_frame(
        frame.withColumn("_tag", F.monotonically_increasing_id())
    )
    return number_rows(with_tiebreaker, name, [*order, "_tag"]).drop("_tag")


def top_n_rows(
    frame: DataFrame, n: int, order: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Keep the first `n` rows, overall or `per` group, numbered in `sort_position`.

    Each task applies the limit locally before the shuffle, so a large group costs no more than a
    small one.
    """
    if not per:
        frame = frame.orderBy(*order).limit(n)
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return frame.withColumn("sort_position", position).where(
        F.col("sort_position") <= n
    )
