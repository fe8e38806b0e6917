"""Running totals, last values, ranks and medians that scale to large or skewed groups.

A Spark window sorts each group in a single task. `OrderedGroups.split` instead range-partitions
the rows into slices of about equal size. Windows then run per slice, and the few groups that span
a slice boundary are combined with the aggregate carried over from preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.operators.joins import attach
from tallystar.scratch import checkpoint_frame

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over rows grouped by `keys` and sorted ascending by `order`.

    `totals_before` and `last_before` take a DataFrame returned by `split`, or one derived from it
    that still has `SLICE_COLUMN`.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the partition ID as `SLICE_COLUMN`.

        Range boundaries are sampled, so the result is checkpointed to keep them stable.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return checkpoint_frame(
            partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
        )

    def totals_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the sum of each named value over the group's preceding rows, 0 if there are none."""
        return self._look_back(df, values, F.sum, F.sum, _add)

    def last_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the last non-null of each named value among the group's preceding rows."""

        def last_non_null_in_slice(value: Column) -> Column:
            return F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))

        last_non_null = partial(F.last, ignorenulls=True)
        return self._look_back(
            df, values, last_non_null, last_non_null_in_slice, F.coalesce
        )

    def _look_back(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        window_agg: Callable[[Column], Column],
        slice_agg: Callable[[Column], Column],
        combine: Callable[..., Column],
    ) -> DataFrame:
        """Aggregate the preceding rows in each slice and combine with the preceding slices."""
        slice_keys = [*self.keys, SLICE_COLUMN]
        within_slice = _preceding_rows_window(slice_keys, self.order)
        windowed = df.withColumns(
            {name: window_agg(values[name]).over(within_slice) for name in values}
        )

        carry_cols = {name: f"_carried_{name}" for name in values}
        preceding_slices = _preceding_rows_window(self.keys, [SLICE_COLUMN])
        carryover = (
            df.groupBy(*slice_keys)
            .agg(*(slice_agg(values[name]).alias(carry_cols[name]) for name in values))
            .withColumns(
                {
                    name: window_agg(name).over(preceding_slices)
                    for name in carry_cols.values()
                }
            )
            .dropna(how="all", subset=list(carry_cols.values()))
        )
        # Safe to broadcast: only a slice's first group can start in an earlier slice, so there is
        # at most one carryover row per partition.
        windowed = attach(windowed, F.broadcast(carryover), slice_keys, "left")
        combined = windowed.withColumns(
            {name: combine(name, carry_cols[name]) for name in values}
        )
        return combined.drop(*carry_cols.values())


def _add(*parts: str) -> Column:
    return reduce(add, map(F.zeroifnull, parts))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def compute_value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Per group and distinct value, count the rows equal to it and below it.

    Returns the keys, the value, `rows_equal` and `rows_below`. Equal values are aggregated into
    one row before sorting.
    """
    groups = OrderedGroups(keys, [value_col])
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows_equal"))
    return groups.totals_before(
        groups.split(counts), rows_below=F.col("rows_equal")
    ).drop(SLICE_COLUMN)


def rank_distinct_values(
    df: DataFrame, output_col: str, value_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Rank distinct values descending: 1 plus the number of rows in the group that are greater."""
    negated = df.select(*per, (-F.col(value_col)).alias(value_col))
    return compute_value_distribution(negated, per, value_col).select(
        *per,
        (-F.col(value_col)).alias(value_col),
        (F.col("rows_below") + 1).alias(output_col),
    )


def compute_lower_median(
    df: DataFrame, output_col: str, value_col: str, per: Sequence[str]
) -> DataFrame:
    """Return each group's exact lower median: position ceil(n/2) of n values sorted ascending."""
    groups = OrderedGroups(per, [value_col])
    counts = groups.split(df.groupBy(*per, value_col).agg(F.count("*").alias("_equal")))
    median_positions = counts.groupBy(*per).agg(
        F.shiftright(F.sum("_equal") + 1, 1).alias("_middle")
    )
    cumulative = attach(
        groups.totals_before(counts, _below=F.col("_equal")), median_positions, per
    )
    is_median = (F.col("_middle") - F.col("_below")).between(1, F.col("_equal"))
    return cumulative.where(is_median).select(*per, F.col(value_col).alias(output_col))
