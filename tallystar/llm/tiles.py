"""Pairwise text comparison within bounded-size tiles, using an inverted index of their keys.

All tiles in a chunk are processed in lockstep: in step `n`, the n-th row of each is the probe.
A probe is compared with later rows that share a key with it, skipping those already in its cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import (
    Ragged,
    distinct,
    first_occurrence_indices,
    min_per_group,
    ragged_ranges,
    run_start_mask,
)
from tallystar.llm.batches import Columns
from tallystar.llm.hashing import mix64
from tallystar.llm.words import (
    first_occurrence_in_row,
    lower_ascii,
    hash_shingles,
    split_words,
)

# Takes left and right row indices and each pair's shared key count; returns a mask of pairs to link.
PairPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
# Builds a `PairPredicate` for a batch with `tile`, `keys` and `text` columns.
PairPredicateFactory = Callable[[pa.RecordBatch], PairPredicate]


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard index of their shingle sets is at least `threshold`.

    Words are whitespace-delimited and ASCII-lowercased. A shingle is `shingle_words` consecutive
    words, or all words of a shorter text. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold lies above 0 and up to 1"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        words = split_words(lower_ascii(Ragged.from_bytes(texts)))
        shingles = hash_shingles(words.hashes, self.shingle_words)
        return shingles.where(
            first_occurrence_in_row(shingles) == np.arange(len(shingles.values))
        )

    def judge(self, rows: pa.RecordBatch) -> PairPredicate:
        """Build an exact Jaccard predicate, using integer math so pairs at the threshold match."""
        shingle_sets = self.sets(rows["text"])
        threshold = Fraction(self.threshold).limit_denominator()
        bitmaps = _Bitmaps(shingle_sets, mix64(rows["tile"].to_numpy()))
        sizes = shingle_sets.lengths()

        def is_similar(
            left: np.ndarray, right: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            intersection = bitmaps.common(distinct(left), right)
            union = sizes[left] + sizes[right] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        return is_similar


def link_tiles(rows: pa.RecordBatch, judge: PairPredicateFactory) -> Columns:
    """Cluster the row pairs accepted by `judge`, returning one edge per merged class and tile.

    Each edge links a class `id` to its `leader`, the lowest class ID in the cluster. Rows must be
    sorted by `tile`, with `probe` rows first. Only `posted` rows are indexed and can be matched.
    Rows with the same `class_id` start in the same cluster.
    """
    is_tile_start = run_start_mask(rows["tile"].to_numpy())
    tile_ids = np.cumsum(is_tile_start) - 1
    tile_starts = np.flatnonzero(is_tile_start)
    salt = mix64(tile_ids)
    class_ids = rows["class_id"].to_numpy()
    is_probe, is_indexed = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("probe", "posted")
    )
    index = _InvertedIndex(Ragged.from_lists(rows["keys"]), salt, is_indexed)
    is_match = judge(rows)

    labels = class_first_rows = first_occurrence_indices(mix64(class_ids) ^ mix64(salt))
    probes = tile_starts
    probe_ends = tile_starts + np.bincount(
        tile_ids[is_probe], minlength=len(tile_starts)
    )
    while True:
        has_multiple_clusters = np.minimum.reduceat(
            labels, tile_starts
        ) < np.maximum.reduceat(labels, tile_starts)
        active_probes = probes[(probes < probe_ends) & has_multiple_clusters]
        if not len(active_probes):
            break
        collisions = index.collisions(active_probes)
        candidates = np.flatnonzero(collisions)
        candidates = candidates[
            labels[candidates] != labels[probes[tile_ids[candidates]]]
        ]
        candidates = candidates[
            is_match(probes[tile_ids[candidates]], candidates, collisions[candidates])
        ]
        label_map = np.arange(len(labels))
        label_map[labels[candidates]] = labels[probes[tile_ids[candidates]]]
        labels, probes = label_map[labels], probes + 1

    min_class_ids = min_per_group(labels, class_ids)
    edge_mask = (min_class_ids != class_ids) & (
        class_first_rows == np.arange(len(labels))
    )
    return {"id": class_ids[edge_mask], "leader": min_class_ids[edge_mask]}


class _InvertedIndex:
    """Maps each (tile, key) pair to a sorted posting list of the `posted` rows containing the key."""

    def __init__(self, keys: Ragged, salt: np.ndarray, posted: np.ndarray):
        rows = keys.owners()
        list_bases = first_occurrence_indices(
            mix64(keys.values) ^ mix64(salt)[rows]
        ) * len(keys)
        postings = np.sort((list_bases + rows)[posted[rows]])
        self._keys = keys
        self._holders = postings % len(keys)
        self._next = np.searchsorted(postings, list_bases + rows, "right")
        self._end = np.searchsorted(postings, list_bases + len(keys))

    def collisions(self, probes: np.ndarray) -> np.ndarray:
        """Merge posting lists to count the keys each later row shares with its tile's probe."""
        key_positions = self._keys.positions(probes).values
        matched_rows = self._holders[
            ragged_ranges(self._next[key_positions], self._end[key_positions]).values
        ]
        return np.bincount(matched_rows, minlength=len(self._keys))


class _Bitmaps:
    """Sparse bitmaps, in 64-bit words, of the shingles each row shares with others in its tile.

    Shingles are numbered by first occurrence, so those from a shared passage fill whole words.
    """

    def __init__(self, shingle_sets: Ragged, salt: np.ndarray):
        first_indices = first_occurrence_indices(
            shingle_sets.values ^ shingle_sets.spread(salt)
        )
        is_shared = np.bincount(first_indices, minlength=len(first_indices)) > 1
        shared_ids = shingle_sets.with_values(
            np.cumsum(is_shared)[first_indices]
        ).where(is_shared[first_indices])
        bit_keys = np.sort(shared_ids.owners() << 32 | shared_ids.values)
        word_starts = np.flatnonzero(run_start_mask(bit_keys >> 6))
        offsets = np.searchsorted(
            bit_keys[word_starts] >> 32, np.arange(len(shingle_sets) + 1)
        )
        self._words = Ragged((bit_keys[word_starts] & 0xFFFFFFFF) >> 6, offsets)
        self._masks = np.bitwise_or.reduceat(
            np.uint64(1) << (bit_keys & 63).view(np.uint64), word_starts
        )
        self._probed = np.zeros(len(first_indices) // 64 + 1, np.uint64)

    def common(self, probes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Count the shingles that each of `rows` shares with its tile's probe."""
        probe_positions = self._words.positions(probes).values
        row_positions = self._words.positions(rows)
        # Adjacent tiles may use different bits of the same word.
        np.bitwise_or.at(
            self._probed,
            self._words.values[probe_positions],
            self._masks[probe_positions],
        )
        intersection = (
            self._probed[self._words.values[row_positions.values]]
            & self._masks[row_positions.values]
        )
        self._probed[self._words.values[probe_positions]] = 0
        return row_positions.sums(np.bitwise_count(intersection).astype(np.int64))
