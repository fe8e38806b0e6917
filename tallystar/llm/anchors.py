"""Content-defined segmentation of texts, so that identical substrings land in the same shard.

A window is a substring of `length` bytes. Its anchor (minimizer) is the minimum hash over its
substrings of half that length. Identical windows have the same anchor regardless of position, and
adjacent windows usually share one. A segment is a run of windows with the same anchor. A segment
whose anchor occurs in no other document cannot contain a duplicate, so its bytes are not shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    Ragged,
    span_coverage_mask,
    first_occurrence_indices,
    ragged_ranges,
    run_start_mask,
    ragged_slices,
)
from tallystar.llm.batches import CHUNK_BYTES, Columns, map_chunks, settle
from tallystar.llm.hashing import HashFilter, hash_windows, mix64
from tallystar.operators.frames import collect_aggregates
from tallystar.operators.joins import attach
from tallystar.session import get_shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 12 << 20
_MAX_WINDOWS_PER_SEGMENT = 128
# Expected sample count for an anchor at the hot threshold, and the cap on counts per document.
_SAMPLES_PER_HOT_ANCHOR = 64
_MAX_COUNTED_REPEATS = 4
_SEGMENT_SCHEMA = "doc_id long, start int, text binary"


@dataclass(frozen=True)
class _Segments:
    """The segments of a chunk. Each one's windows begin at byte offsets in `[start, stop)`."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def build_keyed_segments(
    texts: DataFrame, length: int, crowd: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the segments to search, and the spans of segments already known to be duplicates.

    A segment has `route`, `doc_id`, byte `start` and `text`; a span has `doc_id`, `start` and
    `end`. Identical windows share a `route`, the shuffle key, which is normally their anchor.
    A hot anchor, one that occurs more than about `crowd` times (by default an eighth of a bucket),
    would skew the search. Its segments are deduplicated first, which removes most boilerplate. If
    the key is still hot, its segments are split into windows, which are deduplicated in turn.
    """
    total_bytes = collect_aggregates(
        texts, size=F.zeroifnull(F.sum(F.octet_length("text")))
    ).size
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_buckets = num_partitions * (
        total_bytes // num_partitions // _TEXT_BYTES_PER_BUCKET + 1
    )
    crowd = crowd or total_bytes // num_buckets // (2 * length) + 1
    hot_anchors = _detect_hot_anchors(texts, length, crowd)
    texts_with_starts = texts.join(
        settle(_find_shared_segment_starts(texts, length, hot_anchors, num_buckets)),
        "doc_id",
        "left",
    )
    extract_excerpts = partial(_extract_excerpts, length=length, crowded=hot_anchors)
    # Materialize before splitting into overlapping segments, to free the corpus shuffle first.
    excerpts = settle(
        map_chunks(
            texts_with_starts, extract_excerpts, f"in_crowd boolean, {_SEGMENT_SCHEMA}"
        )
    )
    regular_segments = _excerpts_to_segments(excerpts.where("NOT in_crowd"), length)
    hot_segments, duplicate_segments = _deduplicate_segments(
        _excerpts_to_segments(excerpts.where("in_crowd"), length)
    )
    hot_segments, duplicate_windows = _deduplicate_segments(
        _split_hot_keys(hot_segments, length, crowd)
    )
    return regular_segments.unionByName(hot_segments), duplicate_segments.unionByName(
        duplicate_windows
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep identical segments only in their lowest `doc_id`, and return the spans of the rest."""
    text = F.col("text")
    end = F.col("start") + F.length("text")
    first_docs = segments.groupBy("text").agg(F.min("doc_id").alias("first"))
    text_if_first = F.when(F.col("doc_id") == F.col("first"), text)
    flagged = settle(
        attach(segments, first_docs, ["text"]).withColumns(
            {"end": end, "text": text_if_first}
        )
    )
    duplicate_spans = flagged.where(text.isNull()).select("doc_id", "start", "end")
    return flagged.where(text.isNotNull()).select(*segments.columns), duplicate_spans


def _split_hot_keys(segments: DataFrame, length: int, crowd: int) -> DataFrame:
    """Split routes with more than `crowd` segments into single windows, keyed by window hash."""
    split_flags = segments.groupBy("route").agg(
        (F.count("*") > crowd).alias("is_split")
    )
    is_split, shift, text = map(F.col, ("is_split", "shift", "text"))
    max_shift = F.when(is_split, F.length(text) - length).otherwise(0)
    window = F.substring(text, shift + 1, length)
    return (
        attach(segments, split_flags, ["route"])
        .withColumn("shift", F.explode(F.sequence(F.lit(0), max_shift)))
        .select(
            F.when(is_split, F.xxhash64(window))
            .otherwise(F.col("route"))
            .alias("route"),
            "doc_id",
            (F.col("start") + shift).alias("start"),
            F.when(is_split, window).otherwise(text).alias("text"),
        )
    )


def _split_at_anchors(texts: Ragged, length: int) -> _Segments:
    """Compute each window's anchor with a sliding minimum, and split wherever it changes."""
    half_length = (length + 1) // 2
    min_hashes = hash_windows(texts.values, half_length)
    covered = 1
    num_candidates = length - half_length + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    last_stop = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[: len(min_hashes)] = run_start_mask(min_hashes)
    is_boundary[texts.offsets] = is_boundary[last_stop] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = texts.rows_at(boundaries[:-1])
    valid = np.flatnonzero(boundaries[:-1] < last_stop[rows])
    return _Segments(
        rows[valid],
        boundaries[valid],
        boundaries[valid + 1],
        mix64(min_hashes[boundaries[valid]]),
    )


def _detect_hot_anchors(texts: DataFrame, length: int, crowd: int) -> HashFilter:
    """Detect hot anchors by sampling, like a range shuffle. This affects skew, never the results.

    Counts are capped, since repetition within a few sampled documents says nothing about the rest.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / crowd)
    capped_count = F.least(
        F.count("*"), _MAX_COUNTED_REPEATS * F.count_distinct("doc_id")
    )
    sample = _excerpts_to_segments(
        texts.sample(fraction, 0).withColumn("start", F.lit(0)), length
    )
    counts = sample.groupBy("route").agg(capped_count.alias("count"))
    return HashFilter.of(
        counts.where(F.col("count") > crowd * fraction), "route", bits=24
    )


def _find_shared_segment_starts(
    texts: DataFrame, length: int, crowded: HashFilter, num_buckets: int
) -> DataFrame:
    """Return, per document, the `starts` of segments whose anchor also occurs in another document.

    Anchors are packed into one row per chunk and bucket for the shuffle. The bucket count scales
    with corpus size, which bounds the anchors per bucket, and each task gets equally many buckets.
    """

    def pack_anchors(chunk: pa.RecordBatch) -> Columns:
        text_bytes = Ragged.from_bytes(chunk["text"])
        segments = _split_at_anchors(text_bytes, length)
        selected = np.flatnonzero(~crowded.admits(segments.anchors))
        bucket_ids = (segments.anchors % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        selected = selected[np.argsort(bucket_ids[selected], kind="stable")]
        bucket_offsets = np.append(
            np.flatnonzero(run_start_mask(bucket_ids[selected])), len(selected)
        )
        rows = segments.rows[selected]
        return {
            "bucket": bucket_ids[selected[bucket_offsets[:-1]]],
            "anchor": Ragged(segments.anchors[selected], bucket_offsets).to_lists(),
            "doc_id": Ragged(
                chunk["doc_id"].to_numpy()[rows], bucket_offsets
            ).to_lists(),
            "start": Ragged(
                segments.starts[selected] - text_bytes.offsets[rows], bucket_offsets
            ).to_lists(),
        }

    schema = "bucket int, anchor array<long>, doc_id array<long>, start array<int>"
    return (
        map_chunks(texts, pack_anchors, schema)
        .repartitionById(get_shuffle_partitions(texts.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_anchors_in_bucket, "doc_id long, start int")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )


def _find_shared_anchors_in_bucket(packets: pa.Table) -> pa.Table:
    list_columns = packets.select(["anchor", "doc_id", "start"]).columns
    anchors, doc_ids, starts = (
        column.combine_chunks().flatten().to_numpy() for column in list_columns
    )
    first_indices = first_occurrence_indices(anchors)
    is_shared = np.zeros(len(anchors), bool)
    is_shared[first_indices[doc_ids != doc_ids[first_indices]]] = True
    return pa.table({"doc_id": doc_ids, "start": starts}).filter(
        is_shared[first_indices]
    )


def _extract_excerpts(
    chunk: pa.RecordBatch, length: int, crowded: HashFilter
) -> Columns:
    """Extract from each text the contiguous runs of segments with a shared or hot anchor."""
    text_bytes = Ragged.from_bytes(chunk["text"])
    shared_starts = Ragged.from_lists(chunk["starts"])
    segments = _split_at_anchors(text_bytes, length)
    is_shared = np.zeros(len(text_bytes.values), bool)
    is_shared[shared_starts.values + shared_starts.spread(text_bytes.offsets[:-1])] = (
        True
    )
    is_hot = crowded.admits(segments.anchors)
    spans = [
        text_bytes.runs(
            span_coverage_mask(
                len(is_shared), segments.starts[mask], segments.stops[mask]
            )
        )
        for mask in (is_shared[segments.starts], is_hot)
    ]
    _, starts, stops = _split_spans(*np.hstack(spans), CHUNK_BYTES)
    rows = text_bytes.rows_at(starts)
    return {
        "in_crowd": is_hot[np.searchsorted(segments.starts, starts, "right") - 1],
        "doc_id": chunk["doc_id"].take(rows),
        "start": starts - text_bytes.offsets[rows],
        "text": ragged_slices(text_bytes.values, starts, stops + length - 1).to_bytes(),
    }


def _excerpts_to_segments(excerpts: DataFrame, length: int) -> DataFrame:
    return map_chunks(
        excerpts,
        partial(_segment_excerpt_chunk, length=length),
        f"route long, {_SEGMENT_SCHEMA}",
    )


def _segment_excerpt_chunk(excerpts: pa.RecordBatch, length: int) -> Columns:
    """Split excerpts into segments. Long runs of one anchor are split further to fit a shard."""
    text_bytes = Ragged.from_bytes(excerpts["text"])
    segments = _split_at_anchors(text_bytes, length)
    segment_indices, starts, stops = _split_spans(
        segments.starts, segments.stops, _MAX_WINDOWS_PER_SEGMENT
    )
    rows = segments.rows[segment_indices]
    return {
        "route": segments.anchors[segment_indices],
        "doc_id": excerpts["doc_id"].take(rows),
        "start": excerpts["start"].to_numpy()[rows] + starts - text_bytes.offsets[rows],
        "text": ragged_slices(text_bytes.values, starts, stops + length - 1).to_bytes(),
    }


def _split_spans(
    starts: np.ndarray, stops: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split spans into parts of at most `max_length`; return each's span index, start and stop."""
    parts = ragged_ranges(np.zeros_like(starts), -((starts - stops) // max_length))
    span_indices = parts.owners()
    part_starts = starts[span_indices] + parts.values * max_length
    return (
        span_indices,
        part_starts,
        np.minimum(part_starts + max_length, stops[span_indices]),
    )
