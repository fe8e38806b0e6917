"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import attach
from tallystar.scratch import materialize


@dataclass(frozen=True)
class SampleBounds:
    """Upper limits on the document count and total text bytes of a training sample."""

    documents: int = 10_000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class Sample:
    """Full texts and their labels. `weights` have mean 1 and restore the true class distribution."""

    ids: np.ndarray
    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, bounds: SampleBounds
) -> Sample:
    """Sample documents evenly across classes so that rare classes are well represented.

    `labels` must contain `doc_id` and `label_col`. Null IDs and labels are ignored, and duplicate
    IDs are deduplicated by taking the maximum label and text. The texts are scanned once, and the
    amount of text collected to the driver is limited by `bounds`.
    """
    sampled_ids = F.broadcast(
        _sample_doc_ids(docs, labels, label_col, bounds.documents)
    )
    sampled_docs = materialize(
        docs.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .groupBy(*sampled_ids.columns)
        .agg(F.make_valid_utf8(F.max("text")).alias("text"))
    )
    text_bytes = F.zeroifnull(F.octet_length("text")).alias("bytes")
    sizes = (
        sampled_docs.select("doc_id", "turn", text_bytes)
        .toArrow()
        .sort_by("doc_id")
        .sort_by("turn")
    )
    within_budget = sizes.filter(
        _fits_budget_mask(sizes["bytes"].to_numpy(), bounds.text_bytes)
    )
    selected_ids = F.broadcast(docs.sparkSession.createDataFrame(within_budget))
    rows = (
        sampled_docs.join(selected_ids, "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    sample_labels = rows["label"].to_numpy()
    _, class_indices, class_counts = np.unique(
        sample_labels, return_inverse=True, return_counts=True
    )
    weights = rows["class_size"].to_numpy() / class_counts[class_indices]
    weights *= len(weights) / max(weights.sum(), 1)
    return Sample(
        rows["doc_id"].to_numpy(), rows["text"].combine_chunks(), sample_labels, weights
    )


def _sample_doc_ids(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return the first `max_docs` documents by `turn`, a pseudorandom position within each class."""
    doc_labels = labels.groupBy("doc_id").agg(F.max(label_col).alias("label")).dropna()
    labelled_docs = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    class_sizes = labelled_docs.groupBy("label").agg(F.count("*").alias("class_size"))
    return (
        attach(labelled_docs, class_sizes, ["label"])
        .withColumn(
            "turn", (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("class_size")
        )
        .orderBy("turn", "doc_id")
        .limit(max_docs)
    )


def _fits_budget_mask(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Return a mask that greedily selects items in order, skipping any over the remaining budget."""
    fits = np.zeros(len(sizes), bool)
    for index, size in enumerate(sizes.tolist()):
        if size <= budget:
            fits[index] = True
            budget -= size
    return fits
