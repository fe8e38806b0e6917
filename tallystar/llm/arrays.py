"""Vectorised NumPy helpers that process all rows of a batch at once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Large arrays are updated in blocks of this size to avoid allocating a full-size temporary.
_STRIDE = 1 << 16


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_lists(column: pa.Array) -> "Ragged":
        """Build from an Arrow list column. Null rows become empty."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return Ragged(column.flatten().to_numpy(), lengths_to_offsets(lengths))

    @staticmethod
    def from_bytes(column: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary column. Null rows become empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return Ragged(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), as_int64(self.values)
        )

    def to_bytes(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Broadcast one scalar per row to each of that row's values."""
        return np.repeat(per_row, self.lengths())

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each given position in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def room(self) -> np.ndarray:
        """Return, for each value, the number of values remaining in its row, including itself."""
        return self.spread(self.offsets[1:]) - np.arange(len(self.values))

    def positions(self, rows: np.ndarray) -> "Ragged":
        """Return the indices into `values` for each of the given rows."""
        return ragged_ranges(self.offsets[rows], self.offsets[rows + 1])

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def places_in(self, vocabulary: np.ndarray) -> "Ragged":
        """Map each value to its index in the sorted `vocabulary`, dropping unknown values."""
        indices = np.searchsorted(vocabulary, self.values).astype(np.int32)
        is_known = indices < len(vocabulary)
        is_known[is_known] = vocabulary[indices[is_known]] == self.values[is_known]
        return self.with_values(indices).where(is_known)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum `per_value` within each row. Empty rows sum to 0."""
        totals = np.zeros(
            len(self), np.int64 if per_value.dtype == bool else per_value.dtype
        )
        non_empty = self.lengths() > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of True in `mask`, split at row boundaries."""
        padded = np.concatenate([[False], mask, [False]])
        before, after = padded[:-1], padded[1:]
        is_boundary = before != after
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return one row `range(start, end)` for each start and end."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    for block_start in range(0, len(values), _STRIDE):
        block = values[block_start : block_start + _STRIDE]
        block += np.arange(block_start, block_start + len(block))
    return Ragged(values, offsets)


def ragged_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return one row `values[start:end]` for each start and end."""
    indices = ragged_ranges(starts, ends)
    return indices.with_values(values[indices.values])


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is True inside any of the spans, which may overlap."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(ends[order])
    clipped_starts = np.maximum(starts[order], np.concatenate([[0], max_ends[:-1]]))
    boundaries = np.concatenate(
        [[0], np.column_stack([clipped_starts, max_ends]).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is many times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each value, the index of its first occurrence."""
    order = np.argsort(values)
    starts = np.flatnonzero(run_start_mask(values[order]))
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(order))
    )
    return first_indices


def min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each value, the minimum of its group. Groups are numbered from 0."""
    group_mins = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, groups, values)
    return group_mins[groups]


def as_int64(values: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned 64-bit hashes as the signed integers that Spark stores."""
    return values.view(np.int64) if values.dtype == np.uint64 else values


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))
