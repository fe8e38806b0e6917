"""Index-friendly key range predicates for partitioning JDBC reads across connections."""

import string
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

_CODE_ALPHABET = string.digits + string.ascii_uppercase


class KeyRangeStats(NamedTuple):
    """The minimum key, maximum key and count of the rows matching a predicate."""

    low: int
    high: int
    rows: int


def build_code_predicates(column: str, num_partitions: int) -> list[str]:
    """Build predicates that partition uppercase alphanumeric codes by their first character."""
    prefix_predicates = [f"{column} LIKE '{prefix}%'" for prefix in _CODE_ALPHABET]
    boundaries = sorted(
        {len(prefix_predicates) * i // num_partitions for i in range(num_partitions)}
        - {0}
    )
    return _to_partition_predicates(
        column, [" OR ".join(prefix_predicates[:boundary]) for boundary in boundaries]
    )


def build_id_predicates(
    column: str, num_partitions: int, get_range_stats: Callable[[str], KeyRangeStats]
) -> list[str]:
    """Build predicates that partition integer IDs into ranges with similar row counts.

    IDs have gaps, and with equal-width ranges a single outlier would skew all other rows into the
    first partition. Oversized ranges are therefore bisected until their row counts are low enough.
    """
    pending_ranges = [get_range_stats(f"{column} IS NOT NULL")]
    rows_per_partition = max(pending_ranges[0].rows / num_partitions, 1)
    lower_bounds: dict[int, int] = {}
    cumulative_rows = 0
    while pending_ranges:
        low, high, row_count = pending_ranges.pop()
        if row_count > 1.5 * rows_per_partition and low < high:
            midpoint = (low + high) // 2
            subranges = [(midpoint + 1, high), (low, midpoint)]
            pending_ranges += [
                get_range_stats(f"{column} BETWEEN {start} AND {end}")
                for start, end in subranges
            ]
        else:
            lower_bounds.setdefault(
                int((cumulative_rows + row_count / 2) / rows_per_partition), low
            )
            cumulative_rows += row_count
    return _to_partition_predicates(
        column, [f"{column} < {start}" for start in lower_bounds.values()][1:]
    )


def _to_partition_predicates(
    column: str, cumulative_predicates: list[str]
) -> list[str]:
    """Convert cumulative predicates into disjoint ones that cover all rows, including null keys."""
    if not cumulative_predicates:
        return ["1 = 1"]
    inner_predicates = [
        f"({upper}) AND NOT ({lower})"
        for lower, upper in pairwise(cumulative_predicates)
    ]
    return [
        cumulative_predicates[0],
        *inner_predicates,
        f"NOT ({cumulative_predicates[-1]})",
        f"{column} IS NULL",
    ]
