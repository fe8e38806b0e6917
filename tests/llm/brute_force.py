"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - size, 0) + 1) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def find_connected_components(sets: Sequence[set], threshold_pct: int) -> list[int]:
    """Label each set with the smallest index in its component of the Jaccard similarity graph."""
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        min_size, max_size = sorted((len(sets[i]), len(sets[j])))
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(sets[i] & sets[j])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def remove_repeated_substrings(
    texts: Sequence[str | None], length: int
) -> list[tuple[int, bytes]]:
    """Remove substrings seen in earlier texts and return (span count, remaining bytes) per text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                mask[start : start + length] = b"\1" * length
        seen.update(windows)
        remainder = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        results.append((len(re.findall(b"\1+", mask)), remainder))
    return results


def base_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def find_overlap_span(
    text: str, item: str, window_size: int, max_substitutions: int
) -> tuple[int, int] | None:
    """Return the word span covering all text windows that fuzzy-match an item window, or None."""
    text_words = text.split()
    item_words = item.split()
    starts = [
        i
        for i in range(len(text_words) - window_size + 1)
        for j in range(len(item_words) - window_size + 1)
        if sum(text_words[i + k] != item_words[j + k] for k in range(window_size))
        <= max_substitutions
    ]
    return (starts[0], starts[-1] + window_size) if starts else None
