"""Remove passages that are exact or near duplicates of text in an earlier document.

Each line of a text is a paragraph. Candidate pairs are found by MinHash LSH banding, verified by
exact Jaccard similarity, and clustered into connected components. A cluster's paragraphs are kept
in its first document and marked as duplicates in all later ones.

A passage embedded in the middle of a paragraph does not make that paragraph similar to any other,
regardless of the band settings. A second, word-level exact-match pass finds such passages.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import Ragged, span_coverage_mask, ragged_slices
from tallystar.llm.batches import (
    Columns,
    map_chunks,
    settle,
    settled,
    get_unused_column_name,
    with_computed_columns,
)
from tallystar.llm.corpus import select_texts_with_id, deduplicate_by_doc_id
from tallystar.llm.hashing import HashFilter, hash_spans, mix64
from tallystar.llm.linking import BlockSize, around_pivots, linked_classes
from tallystar.llm.minhash import compute_signatures, tune_bands
from tallystar.llm.suffix_dedup import (
    SPANS_TYPE,
    spans_to_mask,
    repeated_spans,
    mask_to_spans,
)
from tallystar.llm.tiles import Similarity
from tallystar.llm.words import lower_ascii, hash_shingles, split_lines, split_words
from tallystar.operators.joins import attach

_CODE_BYTES = 3
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed_words long, n_paragraph_words long,"
    f" removed_spans {SPANS_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    min_words: int = 50,
    embedded: bool = True,
) -> DataFrame:
    """Remove every run of at least `min_words` duplicate words from `text`.

    A word is a duplicate if `paragraph_clusters` flags its paragraph with `is_repeat`. With
    `embedded`, it is also a duplicate if it is part of `min_words` consecutive words that occur in
    a document with a smaller `doc_id`. Shorter duplicates, such as stock phrases or footers, and
    duplicates within a single document are preserved.

    Adds `n_words` (the input word count), `n_removed_words`, `n_paragraph_words` (removed words in
    duplicate paragraphs) and the byte ranges `removed_spans`, replacing any columns with those
    names. Every document is kept, even if its text becomes empty, and null texts stay null. Rows
    are deduplicated by id first (see `deduplicate_by_doc_id`); rows with a null id never match.
    """
    docs = deduplicate_by_doc_id(docs)
    texts = select_texts_with_id(docs)
    duplicates = paragraph_clusters(texts, similarity).where("is_repeat")
    spans = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("similar")
    )
    if embedded:
        spans = spans.join(_find_verbatim_spans(texts, min_words), "doc_id", "full")
    else:
        spans = spans.withColumn("verbatim", F.lit(None).cast(SPANS_TYPE))
    spans_col = get_unused_column_name(docs)
    spans = settle(
        spans.select("doc_id", F.struct("similar", "verbatim").alias(spans_col))
    )
    inputs = F.make_valid_utf8("text"), f"{spans_col}.similar", f"{spans_col}.verbatim"
    remove_fn = partial(_remove_duplicate_spans, min_words=min_words)
    return with_computed_columns(
        docs.join(spans, "doc_id", "left"), remove_fn, _RESULT_SCHEMA, *inputs
    ).drop(spans_col)


@settled
def paragraph_clusters(
    texts: DataFrame,
    similarity: Similarity = Similarity(),
    recall: float = 0.999,
    most_hashes: int = 64,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each paragraph's `doc_id`, word offsets `start` and `end`, `cluster` and `is_repeat`.

    `texts` must have unique, non-null ids. The LSH bands are tuned so that a pair exactly at the
    threshold collides with probability `recall`. More similar pairs are more likely to collide, and
    identical pairs always do.
    """
    bands, rows = tune_bands(most_hashes, similarity.threshold, recall)
    sketch_fn = partial(
        _sketch_paragraphs,
        shingle_words=similarity.shingle_words,
        bands=bands,
        rows=rows,
    )
    schema = "id long, doc_id long, start int, end int, keys array<long>"
    sketches = settle(map_chunks(texts, sketch_fn, schema))
    candidate_groups = around_pivots(
        sketches.select("id", F.explode("keys").alias("key"))
    )
    extract_fn = partial(
        _extract_paragraph_texts, wanted=HashFilter.of(candidate_groups, "id", bits=24)
    )
    paragraph_texts = map_chunks(
        texts, extract_fn, "id long, text binary"
    ).dropDuplicates(["id"])
    leaders = linked_classes(candidate_groups, paragraph_texts, similarity.judge, block)
    cluster = F.coalesce("leader", "id").alias("cluster")
    clustered = settle(
        sketches.join(leaders, "id", "left").select("doc_id", "start", "end", cluster)
    )
    first_docs = clustered.groupBy("cluster").agg(F.min("doc_id").alias("origin"))
    is_repeat = F.col("doc_id") > F.col("origin")
    return (
        attach(clustered, first_docs, ["cluster"])
        .withColumn("is_repeat", is_repeat)
        .drop("origin")
    )


class _Paragraphs:
    """The paragraphs in a chunk. Ids are content hashes, so exact duplicates share an id."""

    def __init__(self, chunk: pa.RecordBatch):
        self.data = lower_ascii(Ragged.from_bytes(chunk["text"]))
        words = split_words(self.data)
        self.byte_starts, self.byte_ends = split_lines(self.data, words)
        word_offsets = np.searchsorted(words.starts, self.byte_starts)
        rows = self.data.rows_at(self.byte_starts)
        self.words = Ragged(
            words.hashes.values, np.append(word_offsets, len(words.starts))
        )
        self.doc_ids = chunk["doc_id"].to_numpy()[rows]
        self.word_starts = word_offsets - words.hashes.offsets[rows]
        self.ids = hash_spans(self.data.values, self.byte_starts, self.byte_ends)


def _sketch_paragraphs(
    chunk: pa.RecordBatch, shingle_words: int, bands: int, rows: int
) -> Columns:
    paragraphs = _Paragraphs(chunk)
    shingle_sets = hash_shingles(paragraphs.words, shingle_words)
    band_keys = (
        mix64(compute_signatures(shingle_sets, bands * rows))
        .reshape(-1, rows)
        .sum(axis=1)
    )
    return {
        "id": paragraphs.ids,
        "doc_id": paragraphs.doc_ids,
        "start": paragraphs.word_starts,
        "end": paragraphs.word_starts + paragraphs.words.lengths(),
        "keys": Ragged(band_keys, np.arange(len(shingle_sets) + 1) * bands).to_lists(),
    }


def _extract_paragraph_texts(chunk: pa.RecordBatch, wanted: HashFilter) -> Columns:
    paragraphs = _Paragraphs(chunk)
    mask = wanted.admits(paragraphs.ids)
    text = ragged_slices(
        paragraphs.data.values, paragraphs.byte_starts[mask], paragraphs.byte_ends[mask]
    )
    return {"id": paragraphs.ids[mask], "text": text.to_bytes()}


@settled
def _find_verbatim_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Find exact duplicate word spans by searching texts encoded as one short hash per word.

    Due to hash collisions, about one match in two million extends over a non-matching adjacent word.
    """

    def to_word_span(span: Column) -> Column:
        start = F.ceil(span.start / _CODE_BYTES)
        end = F.floor(span.end / _CODE_BYTES)
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    encoded = settle(map_chunks(texts, _encode_words, "doc_id long, text binary"))
    byte_spans = repeated_spans(encoded, _CODE_BYTES * min_words)
    return byte_spans.select(
        "doc_id", F.transform("spans", to_word_span).alias("verbatim")
    )


def _encode_words(chunk: pa.RecordBatch) -> Columns:
    word_hashes = split_words(lower_ascii(Ragged.from_bytes(chunk["text"]))).hashes
    codes = word_hashes.values.view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES] & 0x7F
    # Set the high bit only on the first byte of each code so that matches stay word-aligned.
    codes[:, 0] |= 0x80
    encoded = Ragged(codes.ravel(), _CODE_BYTES * word_hashes.offsets)
    return {"doc_id": chunk["doc_id"], "text": encoded.to_bytes()}


def _remove_duplicate_spans(
    text: pa.Array, similar: pa.Array, verbatim: pa.Array, min_words: int
) -> Columns:
    data = Ragged.from_bytes(text)
    words = split_words(data)
    doc_words = words.hashes
    in_duplicate_paragraph = spans_to_mask(doc_words, similar)
    run_starts, run_ends = doc_words.runs(
        in_duplicate_paragraph | spans_to_mask(doc_words, verbatim)
    )
    meets_min_words = run_ends - run_starts >= min_words
    run_starts = run_starts[meets_min_words]
    run_ends = run_ends[meets_min_words]
    is_removed_word = span_coverage_mask(len(words.starts), run_starts, run_ends)

    # Also remove the whitespace on one side of each passage, preserving a line break between the
    # remaining parts.
    rows = doc_words.rows_at(run_starts)
    starts_doc = run_starts == doc_words.offsets[rows]
    ends_doc = run_ends == doc_words.offsets[rows + 1]
    gap_start = np.where(starts_doc, data.offsets[rows], words.ends[run_starts - 1])
    gap_end = np.where(
        ends_doc, data.offsets[rows + 1], words.starts.take(run_ends, mode="clip")
    )
    newlines = np.flatnonzero(data.values == ord("\n"))
    ends_line = np.searchsorted(newlines, words.ends[run_ends - 1]) < np.searchsorted(
        newlines, gap_end
    )
    byte_starts = np.where(
        starts_doc | ends_doc | ends_line, gap_start, words.starts[run_starts]
    )
    byte_ends = np.where(
        starts_doc | ends_doc | ~ends_line, gap_end, words.ends[run_ends - 1]
    )
    is_removed_byte = span_coverage_mask(len(data.values), byte_starts, byte_ends)
    rows_with_text = pa.array(np.arange(len(text)), mask=text.is_null().to_numpy(False))
    return {
        "text": data.where(~is_removed_byte).to_bytes().take(rows_with_text),
        "n_words": doc_words.lengths(),
        "n_removed_words": doc_words.sums(is_removed_word),
        "n_paragraph_words": doc_words.sums(is_removed_word & in_duplicate_paragraph),
        "removed_spans": mask_to_spans(data, is_removed_byte),
    }
