"""Detection of benchmark passages in training texts, tolerating word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions.
Benchmark and corpus seeds are joined, and each hit is verified by comparing the surrounding words.
The masks are chosen so that at least one avoids the substituted words, wherever they occur.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import Ragged
from tallystar.llm.batches import Columns, map_chunks, map_partitions, settle, settled
from tallystar.llm.corpus import select_texts_with_id, deduplicate_by_doc_id
from tallystar.llm.hashing import HashFilter, hash_patterns
from tallystar.llm.words import normalize_text, split_normalized_words
from tallystar.operators.joins import attach

_SEED_SCHEMA = "id long, n_words int, position int, seed long, context binary"


@dataclass(frozen=True)
class SpacedSeeds:
    """A text overlaps an item if `window` words match with at most `substitutions` mismatches.

    Case and punctuation are ignored. An item shorter than the window must match in full. An item
    shorter than every mask never matches, as it cannot be distinguished from a chance match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "111010011")

    def __post_init__(self):
        placements = [
            {start + offset for offset in pattern}
            for pattern in self.patterns()
            for start in range(self.window - pattern[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"No mask fits a window whose words {replaced} are replaced"
                )

    def patterns(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


@settled
def benchmark_overlaps(
    texts: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    filter_bits: int = 26,
) -> DataFrame:
    """Return each overlapping `doc_id` and `item_id` pair, with its `first_word` and `end_word`.

    `texts` must have distinct, non-null ids. Items with identical context around a hit are reported
    under their lowest id. Only seeds that pass a Bloom filter of `2 ** filter_bits` bits are
    shuffled. This never drops a match; a larger filter only saves work on a large benchmark.
    """

    def build_seeds(
        df: DataFrame, id_col: str, admitted: HashFilter | None
    ) -> DataFrame:
        sanitized = df.select(
            F.col(id_col).alias("id"), F.make_valid_utf8("text").alias("text")
        )
        return map_chunks(
            sanitized,
            partial(_extract_seeds, seeds=seeds, admitted=admitted),
            _SEED_SCHEMA,
        )

    benchmark_seeds = settle(
        build_seeds(benchmark, "item_id", None)
        .groupBy("seed", F.col("context").alias("item_context"))
        .agg(F.min("id").alias("item_id"), F.min("n_words").alias("item_words"))
    )
    # Materialize, or each task would seed and verify in two Python workers, doubling its memory.
    corpus_seeds = settle(
        build_seeds(
            texts, "doc_id", HashFilter.of(benchmark_seeds, "seed", filter_bits)
        )
    )
    verified_hits = map_partitions(
        attach(corpus_seeds.drop("n_words"), benchmark_seeds, ["seed"]).drop("seed"),
        lambda batches: (_verify_hits(hits, seeds) for hits in batches),
        "doc_id long, item_id long, first_word int, end_word int",
    )
    return verified_hits.groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag, `n_items` matched and the lowest `item_id`.

    Null and empty texts never match, and an empty benchmark flags nothing. Items with a null id
    still count. Rows that share a `doc_id` are deduplicated (see `deduplicate_by_doc_id`), and rows
    with a null `doc_id` are not compared. Only `doc_id` and `text` are read from `docs`.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    matches = (
        benchmark_overlaps(select_texts_with_id(docs), benchmark, seeds)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.min("item_id").alias("item_id"))
    )
    return docs.join(matches, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    contaminated_ids = benchmark_overlaps(
        select_texts_with_id(docs), benchmark, seeds
    ).select("doc_id")
    return docs.join(settle(contaminated_ids), "doc_id", "left_anti")


def _extract_seeds(
    chunk: pa.RecordBatch, seeds: SpacedSeeds, admitted: HashFilter | None
) -> Columns:
    """Return each seed with its context: 32-bit hashes of the surrounding words, zero-padded."""
    words = split_normalized_words(normalize_text(chunk["text"])).hashes
    remaining_words = words.room()
    seed_positions = []
    seed_hashes = []
    for pattern in seeds.patterns():
        pattern_hashes = hash_patterns(words.values, pattern)
        selected = np.flatnonzero(
            (remaining_words > pattern[-1])
            & (not admitted or admitted.admits(pattern_hashes))
        )
        seed_positions.append(selected)
        seed_hashes.append(pattern_hashes[selected])
    positions = np.concatenate(seed_positions)
    rows = words.rows_at(positions)
    radius = seeds.window - 1
    short_hashes = (words.values >> 32).astype(np.uint32) | 1
    padded = np.append(
        np.insert(short_hashes, np.repeat(words.offsets, radius), 0), np.uint32(0)
    )
    context = sliding_window_view(padded, 2 * radius + 1)[
        positions + rows * radius
    ].view(np.uint8)
    return {
        "id": chunk["id"].take(rows),
        "n_words": words.lengths()[rows],
        "position": positions - words.offsets[rows],
        "seed": np.concatenate(seed_hashes),
        "context": Ragged(
            context.ravel(), np.arange(len(positions) + 1) * context.shape[1]
        ).to_bytes(),
    }


def _verify_hits(hits: pa.RecordBatch, seeds: SpacedSeeds) -> Columns:
    """Keep the hits that lie in a window with enough matching words or fully match a short item."""
    text_context, item_context = (
        Ragged.from_bytes(hits[name])
        .values.view(np.uint32)
        .reshape(-1, 2 * seeds.window - 1)
        for name in ("context", "item_context")
    )
    in_both = (text_context != 0) & (item_context != 0)
    is_equal = in_both & (text_context == item_context)
    aligned_counts, match_counts = (
        sliding_window_view(mask, seeds.window, axis=1).sum(axis=2)
        for mask in (in_both, is_equal)
    )
    overlaps = (aligned_counts == seeds.window) & (
        match_counts >= seeds.window - seeds.substitutions
    )
    item_words = hits["item_words"].to_numpy()
    is_full_match = (item_words < seeds.window) & (is_equal.sum(axis=1) == item_words)
    start = np.where(is_full_match, is_equal.argmax(axis=1), overlaps.argmax(axis=1))
    end = np.where(
        is_full_match,
        start + item_words,
        text_context.shape[1] - overlaps[:, ::-1].argmax(axis=1),
    )
    context_start = hits["position"].to_numpy() - (seeds.window - 1)
    is_verified = is_full_match | overlaps.any(axis=1)
    return {
        "doc_id": hits["id"].filter(is_verified),
        "item_id": hits["item_id"].filter(is_verified),
        "first_word": (context_start + start)[is_verified],
        "end_word": (context_start + end)[is_verified],
    }
