"""MinHash signatures of shingle sets, and parameter tuning based on collision probabilities."""

from math import ceil, comb, log

import numpy as np

from tallystar.llm.arrays import Ragged
from tallystar.llm.hashing import mix64, random_odd_multipliers


def compute_signatures(sets: Ragged, size: int) -> np.ndarray:
    """Return one row per set with its minimum under each of `size` permutations, or 0 if empty."""
    is_nonempty = sets.lengths() > 0
    starts = sets.offsets[:-1][is_nonempty]
    min_hashes = np.empty((size, len(starts)), np.uint64)
    permuted = np.empty_like(sets.values)
    for coordinate, multiplier in enumerate(random_odd_multipliers(size, seed=1)):
        np.multiply(sets.values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=min_hashes[coordinate])
    signatures = np.zeros((len(sets), size), np.uint64)
    signatures[is_nonempty] = min_hashes.T
    return signatures


def compute_fingerprints(sets: Ragged) -> np.ndarray:
    """Return an order-independent hash of each set."""
    return sets.sums(mix64(sets.values))


def compute_required_matches(size: int, similarity: float, miss_rate: float) -> int:
    """Return the highest threshold on matching coordinates that keeps the false negative rate
    within `miss_rate` for a pair with the given similarity."""
    miss_probability = 0.0
    for matches in range(size):
        miss_probability += (
            comb(size, matches)
            * similarity**matches
            * (1 - similarity) ** (size - matches)
        )
        if miss_probability > miss_rate:
            if not matches:
                raise ValueError(
                    f"{size} coordinates are too few for a miss rate of {miss_rate}"
                )
            return matches
    return size


def tune_bands(max_hashes: int, similarity: float, recall: float) -> tuple[int, int]:
    """Return the LSH (bands, rows per band) at which a pair with the given similarity collides with
    probability at least `recall`. Uses the most rows that fit, to minimize false positives.
    """
    for rows in range(max_hashes, 0, -1):
        band_miss_rate = 1 - similarity**rows
        if band_miss_rate ** (max_hashes // rows) <= 1 - recall:
            return (
                ceil(log(1 - recall) / log(band_miss_rate)) if band_miss_rate else 1
            ), rows
    raise ValueError(f"{max_hashes} hashes are too few for a recall of {recall}")
