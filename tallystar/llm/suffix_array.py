"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and shard merging."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallystar.llm.arrays import (
    Ragged,
    span_coverage_mask,
    run_start_mask,
    ragged_slices,
)
from tallystar.llm.hashing import read_uint64_windows

# A position and two ranks are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_SIZE = (1 << _POSITION_BITS) - 1


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of `symbols`, sorted by at least the first `depth` symbols.

    Uses prefix doubling as in Larsson and Sadakane, "Faster suffix sorting" (2007). The first sort
    packs several symbols into a key. Each later pass doubles the sorted depth, using the group
    ranks of the suffixes at that offset as keys, and skips singleton groups.
    """
    size = len(symbols)
    if size > MAX_SHARD_SIZE:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SIZE} symbols, not {size}")
    keys, sorted_depth = _pack_prefixes(symbols, 64 - _POSITION_BITS)
    suffix_array = np.arange(size)
    rank = np.zeros(size + 1, np.uint64)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys = np.sort(keys << _POSITION_BITS | suffixes.view(np.uint64))
        suffix_array[slots] = suffixes = (keys & MAX_SHARD_SIZE).view(np.int64)
        if sorted_depth >= depth:
            break
        is_group_start = run_start_mask(keys >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate((slots + 1) * is_group_start).view(
            np.uint64
        )
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            group_ranks[tied] << _POSITION_BITS
            | rank[np.minimum(suffixes + sorted_depth, size)]
        )
        sorted_depth *= 2
    return suffix_array


def _pack_prefixes(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Encode symbols as dense codes from 1 and pack as many as fit into a key for each position."""
    codes = np.cumsum(np.bincount(symbols, minlength=1) > 0, dtype=np.uint64)
    base = max(int(codes[-1]), 1) + 1
    prefix_length = max(n for n in range(1, bits + 1) if base**n <= 1 << bits)
    encoded = np.concatenate([codes[symbols], np.zeros(prefix_length, np.uint64)])
    keys = np.zeros(len(symbols), np.uint64)
    for offset in range(prefix_length):
        keys *= base
        keys += encoded[offset : offset + len(symbols)]
    return keys, prefix_length


def compute_lcp_lengths(
    data: np.ndarray,
    suffix_array: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return each suffix's LCP length with its sorted predecessor, indexed by text position.

    Lengths are in bytes and capped at `limit`. `suffix_array` contains the suffixes in the ranges
    from `starts` to `ends`. All ranges are scanned in lockstep as in Kasai et al. (2001), where
    the LCP length decreases by at most one from one position to the next.
    """
    size = len(data)
    uint64_windows = read_uint64_windows(data)
    rank = np.full(size + 2, size)
    rank[suffix_array] = np.arange(len(suffix_array))
    predecessors = np.append(size, suffix_array)
    lcp = np.zeros(size, np.int64)
    pos = starts
    match_len = np.zeros(len(starts), np.int64)
    while (active := pos < ends).any():
        pos = pos[active]
        ends = ends[active]
        match_len = match_len[active]
        prev_pos = predecessors[rank[pos]]
        max_len = np.minimum(size - np.maximum(pos, prev_pos), limit)
        pending = np.arange(len(pos))
        while len(pending):
            offset = match_len[pending]
            diff_bits = (
                uint64_windows[pos[pending] + offset]
                ^ uint64_windows[prev_pos[pending] + offset]
            )
            match_len[pending] = offset + (
                np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            )
            pending = pending[(diff_bits == 0) & (offset + 8 < max_len[pending])]
        lcp[pos] = match_len = np.minimum(match_len, max_len)
        # Kasai's lower bound only holds if suffix `prev_pos + 1` also sorts before suffix `pos + 1`.
        pos, match_len = pos + 1, np.maximum(match_len - 1, 0) * (
            rank[prev_pos + 1] < rank[pos + 1]
        )
    return lcp


@dataclass(frozen=True)
class ShardWindows:
    """An index of the fixed-length substrings in a shard. `ranks` has one row per text, containing
    the dense rank of the substring that starts at each position."""

    texts: Ragged
    length: int
    ranks: Ragged

    @staticmethod
    def of(texts: Ragged, length: int) -> "ShardWindows":
        """Build the index. Each text must be at least `length` bytes long."""
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:] - length + 1
        suffix_array = sort_suffixes(texts.values, length)
        suffix_array = suffix_array[
            span_coverage_mask(len(suffix_array), starts, ends)[suffix_array]
        ]
        is_new = (
            compute_lcp_lengths(texts.values, suffix_array, starts, ends, length)[
                suffix_array
            ]
            < length
        )
        rank = np.empty(len(texts.values), np.int64)
        rank[suffix_array] = np.cumsum(is_new) - 1
        return ShardWindows(texts, length, ragged_slices(rank, starts, ends))

    def strings_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks and bytes of the distinct substrings in `rows`, in sorted order."""
        positions = self.ranks.positions(rows)
        ranks, first_indices = np.unique(
            self.ranks.values[positions.values], return_index=True
        )
        starts = positions.values + positions.spread(
            self.texts.offsets[rows] - self.ranks.offsets[rows]
        )
        strings = sliding_window_view(self.texts.values, self.length)[
            starts[first_indices]
        ]
        return ranks, strings.view(f"S{self.length}").ravel()


@dataclass(frozen=True)
class SortedStrings:
    """Sorted, distinct fixed-length strings, each with the lowest ID of a document containing it."""

    strings: np.ndarray
    holders: np.ndarray

    def holders_of(self, strings: np.ndarray) -> np.ndarray:
        """Look up the lowest document ID for each string. All strings must be present."""
        return self.holders[np.searchsorted(self.strings, strings)]

    def merged(self, other: "SortedStrings") -> "SortedStrings":
        """Merge with another shard's strings by binary search, keeping the lower ID on a match."""
        positions = np.searchsorted(self.strings, other.strings)
        matched = positions < np.searchsorted(self.strings, other.strings, "right")
        min_doc_ids = self.holders.copy()
        min_doc_ids[positions[matched]] = np.minimum(
            min_doc_ids[positions[matched]], other.holders[matched]
        )
        return SortedStrings(
            np.insert(self.strings, positions[~matched], other.strings[~matched]),
            np.insert(min_doc_ids, positions[~matched], other.holders[~matched]),
        )
