"""Text statistics and the derived features used by the quality models."""

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import Ragged, span_coverage_mask
from tallystar.llm.batches import compute_chunk_slices
from tallystar.llm.hashing import hash_patterns, hash_spans
from tallystar.llm.words import first_occurrence_in_row, split_lines, split_words

# Byte classes to count. A UTF-8 continuation byte is any byte of a character after the first.
_BYTE_CLASSES = {
    "n_spaces": b" \t\n\v\f\r",
    "n_continuations": bytes(range(0x80, 0xC0)),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_stops": b".,;:",
    "n_shouts": b"!?",
}
_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES = 3

# The (numerator, denominator) counts for every feature except `log_words`.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURE_NAMES = (*_RATIOS, "log_words")


def compute_text_counts(text: pa.Array) -> dict[str, np.ndarray]:
    """Compute counts over each full text, treating null as empty. Words are whitespace-delimited.

    - `word_chars`: total characters in words.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `n_stutters`: words identical to the next word.
    """
    data = Ragged.from_bytes(text)
    tokens = split_words(data)
    words = tokens.hashes
    words_remaining = tokens.hashes.room()
    counts = _count_byte_classes(data)

    line_starts, line_ends = split_lines(data, tokens)
    line_hashes = hash_spans(data.values, line_starts, line_ends)
    lines = Ragged(line_hashes, np.searchsorted(line_starts, data.offsets))

    is_ngram_start = words_remaining >= _REPEAT_WINDOW
    ngrams = words.with_values(
        hash_patterns(words.values, range(_REPEAT_WINDOW))
    ).where(is_ngram_start)
    first_indices = first_occurrence_in_row(ngrams)
    repeat_starts = np.flatnonzero(is_ngram_start)[
        np.bincount(first_indices)[first_indices] > 1
    ]
    return counts | {
        "n_words": words.lengths(),
        "word_chars": data.lengths() - counts["n_spaces"] - counts["n_continuations"],
        "n_lines": lines.lengths(),
        "n_dup_lines": lines.lengths() - _count_distinct_per_row(lines),
        "n_repeat_words": words.sums(
            span_coverage_mask(
                len(words_remaining), repeat_starts, repeat_starts + _REPEAT_WINDOW
            )
        ),
        "n_distinct_words": _count_distinct_per_row(words),
        "n_short_words": words.sums(tokens.ends - tokens.starts <= _SHORT_WORD_BYTES),
        "n_stutters": words.sums(
            (words.values == np.roll(words.values, -1)) & (words_remaining > 1)
        ),
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Convert `compute_text_counts` output to a matrix with one row per text and `FEATURE_NAMES` columns."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in _RATIOS.values()
    ]
    return np.column_stack([*ratios, np.log1p(counts["n_words"])])


def extract_features(texts: pa.Array) -> np.ndarray:
    """Build the feature matrix for any number of texts, processing them in chunks."""
    matrices = [
        build_feature_matrix(compute_text_counts(texts[chunk]))
        for chunk in compute_chunk_slices(texts)
    ]
    return np.concatenate([np.empty((0, len(FEATURE_NAMES))), *matrices])


def _count_byte_classes(data: Ragged) -> dict[str, np.ndarray]:
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = (
        data.spread(np.arange(len(data)) * n_classes) + byte_to_class[data.values]
    )
    histogram = np.bincount(bin_indices, minlength=len(data) * n_classes).reshape(
        -1, n_classes
    )
    return {name: histogram[:, class_id] for class_id, name in enumerate(_BYTE_CLASSES)}


def _count_distinct_per_row(hashes: Ragged) -> np.ndarray:
    return hashes.sums(first_occurrence_in_row(hashes) == np.arange(len(hashes.values)))
