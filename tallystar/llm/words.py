"""Split batches of text into words, lines and shingles, as byte offsets and 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.arrays import Ragged, first_occurrence_indices
from tallystar.llm.hashing import hash_spans, mix64, random_odd_multipliers

_NON_ASCII_PUNCTUATION_PATTERN = (
    r"[\x{80}-\x{A9}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
)


@dataclass(frozen=True)
class Words:
    """Word hashes for each text, with each word's start and end byte offsets in the batch."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters only, preserving byte offsets."""
    is_upper = texts.values - ord("A") < 26
    return texts.with_values(texts.values | is_upper.view(np.uint8) << 5)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def split_words(texts: Ragged) -> Words:
    """Split texts on whitespace without normalizing them."""
    return _words(texts, ~is_space(texts.values))


def normalize_text(column: pa.Array) -> Ragged:
    """Lowercase valid UTF-8 texts, replace non-ASCII punctuation with spaces and return bytes."""
    lowercased = pc.utf8_lower(column)
    return Ragged.from_bytes(
        pc.replace_substring_regex(lowercased, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    )


def split_normalized_words(texts: Ragged) -> Words:
    """Split the output of `normalize_text` into runs of letters and digits."""
    data = texts.values
    return _words(texts, (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127))


def split_lines(texts: Ragged, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of lines that contain at least one word."""
    starts, ends = texts.runs(texts.values != ord("\n"))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    return starts[has_word], ends[has_word]


def first_occurrence_in_row(hashes: Ragged) -> np.ndarray:
    """For each hash, return the flat index of its first occurrence in the same row."""
    return first_occurrence_indices(
        hashes.values + hashes.spread(mix64(np.arange(len(hashes))))
    )


def hash_shingles(word_hashes: Ragged, size: int) -> Ragged:
    """Hash every shingle of `size` consecutive words in each row.

    A row with fewer than `size` words yields a single shingle, or none if it is empty.
    """
    remaining_words = word_hashes.room()
    padded = np.concatenate([word_hashes.values, np.zeros(size, np.uint64)])
    combined = np.zeros_like(word_hashes.values)
    for offset, multiplier in enumerate(random_odd_multipliers(size)):
        combined += (
            padded[offset : offset + len(remaining_words)]
            * multiplier
            * (remaining_words > offset)
        )
    is_shingle_start = remaining_words >= word_hashes.spread(
        np.minimum(word_hashes.lengths(), size)
    )
    return word_hashes.with_values(mix64(combined)).where(is_shingle_start)


def _words(texts: Ragged, word_mask: np.ndarray) -> Words:
    starts, ends = texts.runs(word_mask)
    hashes = Ragged(
        hash_spans(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )
    return Words(hashes, starts, ends)
