"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature. Two
signatures that match in `required` coordinates must share one of their `size - required + 1`
rarest postings (prefix filtering). Only these short posting lists are merged; the long ones are
skipped and checked only for candidate pairs. This join shuffles no document text. The remaining
candidates are then verified against their full shingle sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import Ragged
from tallystar.llm.batches import Columns, map_chunks, settle, settled
from tallystar.llm.corpus import deduplicate_by_doc_id
from tallystar.llm.hashing import mix64
from tallystar.llm.linking import (
    BlockSize,
    around_pivots,
    compose_links,
    linked_classes,
)
from tallystar.llm.minhash import (
    compute_fingerprints,
    compute_required_matches,
    compute_signatures,
)
from tallystar.llm.tiles import PairPredicate, Similarity
from tallystar.operators.joins import attach

# A posting key stores the coordinate in these low bits and a hash of the value in the rest.
_COORDINATE_BITS = 9
_SKIP_STEP = 32


@settled
def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    signature_size: int = 128,
    miss_rate: float = 1e-6,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the minimum id in a connected component of similar documents, and only that
    document is kept. There are no false positive links. A pair exactly at the threshold is missed
    with probability `miss_rate`, and more similar pairs far less often. `block` only limits task
    size.

    Texts that are null or have no words never match. Rows are deduplicated by id first (see
    `deduplicate_by_doc_id`). Rows with a null id are kept and have a null component. Other columns
    are not read, and empty input gives an empty result.
    """
    if signature_size > 1 << _COORDINATE_BITS:
        raise ValueError(f"A signature has at most {1 << _COORDINATE_BITS} coordinates")
    required = compute_required_matches(signature_size, similarity.threshold, miss_rate)
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text")).withColumnRenamed(
        "doc_id", "id"
    )
    sketch_fn = partial(sketch, similarity=similarity, size=signature_size)
    schema = (
        "id long, n_shingles long, fingerprint long, keys array<long>, signature binary"
    )
    sketches = settle(map_chunks(texts, sketch_fn, schema))

    valid_sketches = sketches.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    exact_duplicates = _link_exact_duplicates(valid_sketches)
    prefixes = _apply_prefix_filter(
        valid_sketches.join(exact_duplicates, "id", "left_anti"), required
    )
    signatures = valid_sketches.select("id", F.col("signature").alias("text"))
    predicate_factory = partial(match_counter, required=required)
    candidate_links = linked_classes(
        around_pivots(prefixes), signatures, predicate_factory, block
    )
    candidate_groups = around_pivots(
        _scope_postings_to_classes(candidate_links, prefixes)
    )
    verified_links = linked_classes(candidate_groups, texts, similarity.judge, block)
    return sketches.join(
        compose_links(exact_duplicates, verified_links), "id", "left"
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("leader", "id").alias("component_id"),
        F.col("leader").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one document per `near_duplicate_classes` component, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        near_duplicate_classes(docs, similarity).where(~F.col("kept")).select("doc_id")
    )
    return docs.join(settle(duplicate_ids), "doc_id", "left_anti")


def sketch(chunk: pa.RecordBatch, similarity: Similarity, size: int) -> Columns:
    """Compute each text's MinHash sketch: one posting key and `signature` byte per coordinate."""
    shingle_sets = similarity.sets(chunk["text"])
    keys = mix64(
        compute_signatures(shingle_sets, size)
    ) << _COORDINATE_BITS | np.arange(size, dtype=np.uint64)
    postings = Ragged(keys.ravel(), np.arange(len(shingle_sets) + 1) * size)
    return {
        "id": chunk["id"],
        "n_shingles": shingle_sets.lengths(),
        "fingerprint": compute_fingerprints(shingle_sets),
        "keys": postings.to_lists(),
        "signature": postings.with_values(
            (postings.values >> 56).astype(np.uint8)
        ).to_bytes(),
    }


def match_counter(rows: pa.RecordBatch, required: int) -> PairPredicate:
    """Build a predicate that checks whether a pair has at least `required` matching coordinates.

    It starts from the partial counts from merging the posting lists for `keys`. Skipped coordinates
    are compared in batches using the signatures, passed as `text`, until a pair reaches `required`
    matches or can no longer do so. Byte collisions can only cause false positives.
    """
    signatures = Ragged.from_bytes(rows["text"]).values.reshape(len(rows), -1)
    keys = Ragged.from_lists(rows["keys"])
    size = signatures.shape[1]
    is_merged = np.zeros(signatures.shape, bool)
    is_merged[keys.owners(), keys.values % (1 << _COORDINATE_BITS)] = True

    def has_required_matches(
        left: np.ndarray, right: np.ndarray, collisions: np.ndarray
    ) -> np.ndarray:
        matches = collisions.copy()
        for start in range(0, size, _SKIP_STEP):
            pending = np.flatnonzero(
                (matches < required) & (matches + size - start >= required)
            )
            if not len(pending):
                break
            left_idx, right_idx = (
                (side[pending], slice(start, start + _SKIP_STEP))
                for side in (left, right)
            )
            is_new_match = (signatures[left_idx] == signatures[right_idx]) & ~(
                is_merged[left_idx] & is_merged[right_idx]
            )
            matches[pending] += is_new_match.sum(axis=1)
        return matches >= required

    return has_required_matches


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each non-leader `id` to its `leader`, the minimum id with the same `fingerprint`."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("id").alias("leader"), F.count("*").alias("n")
    )
    duplicates = attach(sketches, groups.where(F.col("n") > 1), ["fingerprint"])
    return settle(
        duplicates.where(F.col("id") != F.col("leader")).select("id", "leader")
    )


@settled
def _apply_prefix_filter(sketches: DataFrame, required: int) -> DataFrame:
    """Drop each signature's `required - 1` most frequent postings and any that are unique to it."""
    postings = sketches.select("id", F.explode("keys").alias("key"))
    shared_keys = settle(postings.groupBy("key").count().where(F.col("count") > 1))
    keys_by_frequency = F.sort_array(F.collect_list(F.struct("count", "key")))
    prefix = F.slice(F.col("shared.key"), 1, F.size("shared") - required + 1)
    return (
        postings.join(shared_keys, "key")
        .groupBy("id")
        .agg(keys_by_frequency.alias("shared"))
        .where(F.size("shared") >= required)
        .select("id", F.explode(prefix).alias("key"))
    )


def _scope_postings_to_classes(components: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the postings of component members, rekeyed so that no two components share a key."""
    members = components.union(components.select("leader", "leader").distinct())
    return postings.join(members, "id").select(
        "id", F.xxhash64("key", "leader").alias("key")
    )
