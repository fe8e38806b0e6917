"""Exact substring deduplication across documents using suffix arrays.

Data is sharded by content rather than by document (see `anchors`). Each shard only needs to be
merged with adjacent shards instead of all others, so the work scales linearly with corpus size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.anchors import build_keyed_segments
from tallystar.llm.arrays import Ragged, span_coverage_mask, distinct, min_per_group
from tallystar.llm.batches import (
    Columns,
    rechunk_batches,
    map_partitions,
    settled,
    with_computed_columns,
)
from tallystar.llm.corpus import select_texts_with_id, deduplicate_by_doc_id
from tallystar.llm.suffix_array import ShardWindows, SortedStrings
from tallystar.operators.frames import spread_out

SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_strings(
    docs: DataFrame, length: int = 50, crowd: int | None = None
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a lower `doc_id`.

    Adds `spans`, the maximal UTF-8 byte ranges removed, and `remainder`, the remaining bytes,
    replacing same-named columns. A span may split a character, so `remainder` is binary. Repeats
    within a single document are preserved, and matches never cross document boundaries.

    Null text is treated as empty. Rows with the same ID are treated as one document (see
    `deduplicate_by_doc_id`), and rows with a null ID are excluded from matching. `crowd` only
    affects load balancing; see `build_keyed_segments`.
    """
    docs = deduplicate_by_doc_id(docs)
    spans = repeated_spans(select_texts_with_id(docs), length, crowd)
    docs_with_spans = docs.drop("spans").join(spans, "doc_id", "left")
    return with_computed_columns(
        docs_with_spans,
        _remove_spans,
        f"spans {SPANS_TYPE}, remainder binary",
        "text",
        "spans",
    )


@settled
def repeated_spans(
    texts: DataFrame, length: int, crowd: int | None = None
) -> DataFrame:
    """Return `spans` covering exactly the duplicated bytes of `text`, for each affected `doc_id`.

    IDs must be unique and non-null. The text may be binary, and the spans may overlap.
    """
    if length < 1:
        raise ValueError("The length must be at least 1")
    segments, known_spans = build_keyed_segments(texts, length, crowd)
    detected_spans = map_partitions(
        spread_out(segments, "route").sortWithinPartitions("route", "doc_id"),
        lambda batches: find_repeats_in_shards(rechunk_batches(batches), length),
        "doc_id long, start int, end int",
    )
    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    return detected_spans.unionByName(known_spans).groupBy("doc_id").agg(spans)


def find_repeats_in_shards(
    shards: Iterable[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Yield duplicate spans from consecutive shards of segments sorted by `route` and `doc_id`.

    A partition key (`route`) may span any number of shards. The substrings seen so far for that
    key are carried over and merged with each subsequent shard.
    """
    carry_key, carry_strings = None, None
    for batch in shards:
        keys, doc_ids, starts = (
            batch[name].to_numpy() for name in ("route", "doc_id", "start")
        )
        encoded_texts = batch["text"].dictionary_encode()
        text_indices = encoded_texts.indices.to_numpy()
        shard = ShardWindows.of(Ragged.from_bytes(encoded_texts.dictionary), length)
        windows = shard.ranks.positions(text_indices)
        ranks = shard.ranks.values[windows.values]
        window_doc_ids = windows.spread(doc_ids)
        min_doc_ids = np.empty(ranks.max() + 1, np.int64)
        min_doc_ids[ranks] = min_per_group(ranks, window_doc_ids)

        if keys[0] == carry_key:
            first_key_ranks, strings = shard.strings_of(
                distinct(text_indices[keys == keys[0]])
            )
            carry_strings = carry_strings.merged(
                SortedStrings(strings, min_doc_ids[first_key_ranks])
            )
            min_doc_ids[first_key_ranks] = carry_strings.holders_of(strings)
        if keys[-1] != carry_key:
            last_key_ranks, strings = shard.strings_of(
                distinct(text_indices[keys == keys[-1]])
            )
            carry_key = keys[-1]
            carry_strings = SortedStrings(strings, min_doc_ids[last_key_ranks])

        run_starts, run_ends = windows.runs(min_doc_ids[ranks] < window_doc_ids)
        segment_indices = windows.rows_at(run_starts)
        shift = starts[segment_indices] - windows.offsets[segment_indices]
        yield {
            "doc_id": doc_ids[segment_indices],
            "start": run_starts + shift,
            "end": run_ends + shift + length - 1,
        }


def spans_to_mask(rows: Ragged, spans: pa.Array) -> np.ndarray:
    """Convert per-row span lists to a boolean mask over `rows.values`."""
    row_offsets = np.repeat(
        rows.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + row_offsets for field in spans.flatten().flatten()
    )
    return span_coverage_mask(len(rows.values), starts, ends)


def mask_to_spans(rows: Ragged, mask: np.ndarray) -> pa.Array:
    """Convert a boolean mask over `rows.values` to per-row lists of maximal spans."""
    starts, ends = rows.runs(mask)
    row_offsets = rows.offsets[rows.rows_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, ends - row_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, rows.offsets).astype(np.int32), spans
    )


def _remove_spans(text: pa.Array, spans: pa.Array) -> Columns:
    data = Ragged.from_bytes(text)
    remove_mask = spans_to_mask(data, spans)
    return {
        "spans": mask_to_spans(data, remove_mask),
        "remainder": data.where(~remove_mask).to_bytes(),
    }
