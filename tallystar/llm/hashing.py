"""Vectorised, platform-independent 64-bit hash functions and a fixed-size Bloom filter."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import ragged_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _STEP
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def random_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Return pseudorandom odd integers. Multiplying by any of them permutes the 64-bit hashes."""
    return mix64(np.arange(count, dtype=np.uint64) + mix64(np.array([seed]))) | 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` of a byte array, eight bytes at a time."""
    windows = read_uint64_windows(data)

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - start
        return mix64(
            windows[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            ^ remaining.astype(np.uint64) * _STEP
        )

    hashes = hash_block(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    tail_blocks = ragged_ranges(
        np.ones_like(long_spans), (ends[long_spans] - starts[long_spans] + 7) // 8
    )
    tail_hashes = hash_block(
        tail_blocks.spread(starts[long_spans]) + 8 * tail_blocks.values,
        tail_blocks.spread(ends[long_spans]),
    )
    hashes[long_spans] += tail_blocks.sums(tail_hashes)
    return hashes


def hash_patterns(hashes: np.ndarray, pattern: Sequence[int]) -> np.ndarray:
    """At each position, combine the hashes at the ascending offsets in `pattern`.

    Different patterns give uncorrelated results. Positions past the end are treated as 0.
    """
    padded = np.concatenate([hashes, np.zeros(pattern[-1], np.uint64)])
    multipliers = random_odd_multipliers(pattern[-1] + 1)
    combined = np.zeros_like(hashes)
    for offset in pattern:
        combined += padded[offset : offset + len(hashes)] * multipliers[offset]
    return combined


def hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes that start at each position of a byte array."""
    block_hashes = mix64(
        read_uint64_windows(data)[:-1] & _LOW_BYTE_MASKS[min(length, 8)]
    )
    return hash_patterns(block_hashes, [*range(0, length - 8, 8), max(length - 8, 0)])


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


@dataclass(frozen=True)
class HashFilter:
    """A single-hash Bloom filter indexed by the top `bits` bits of each hash. It can give false
    positives but no false negatives, and its size does not depend on the number of members.
    """

    bitmap: np.ndarray
    bits: int

    @staticmethod
    def of(df: DataFrame, column: str, bits: int) -> "HashFilter":
        """Build a filter from a column of hashes. At most `2 ** bits / 64` rows are collected."""
        slots = df.select(F.shiftrightunsigned(column, 64 - bits).alias("slot"))
        words = (
            slots.groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("mask"))
            .toArrow()
        )
        bitmap = np.zeros(1 << (bits - 6), "<i8")
        bitmap[words["word"].to_numpy()] = words["mask"].to_numpy()
        return HashFilter(bitmap.view(np.uint8), bits)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> (64 - self.bits)).view(np.int64)
        return (self.bitmap[slots >> 3] >> (slots.astype(np.uint8) & 7) & 1).view(bool)
