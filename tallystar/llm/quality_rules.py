"""Quality filtering with two heuristic rules and gradient-boosted trees over text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import sigmoid
from tallystar.llm.batches import Columns, with_computed_columns
from tallystar.llm.boosted_trees import GradientBooster, TreeEnsemble
from tallystar.llm.sampling import SampleBounds, draw_stratified_sample
from tallystar.llm.text_statistics import (
    FEATURE_NAMES,
    build_feature_matrix,
    extract_features,
    compute_text_counts,
)

# Increasing these features must never raise the quality score, regardless of the training labels.
MONOTONIC_CONSTRAINTS = {
    "symbols_per_word": -1,
    "shouts_per_word": -1,
    "capital_share": -1,
    "stutter_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
}

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, score double"
)


def train_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    monotonic_constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    booster: GradientBooster = GradientBooster(),
) -> TreeEnsemble:
    """Train on a sample, limited by `bounds`, of the documents whose `labels.quality` is 0 or 1.

    `monotonic_constraints` maps names in `FEATURE_NAMES` to 1 (increasing) or -1 (decreasing).
    Without labels every text scores 0.5, so only the heuristic rules affect filtering.
    """
    if unknown_features := monotonic_constraints.keys() - FEATURE_NAMES:
        raise ValueError(f"No such features: {sorted(unknown_features)}")
    sample = draw_stratified_sample(
        docs, labels.where(F.col("quality").isin(0, 1)), "quality", bounds
    )
    constraint_signs = np.array(
        [monotonic_constraints.get(name, 0) for name in FEATURE_NAMES]
    )
    return booster.fit(
        extract_features(sample.texts), sample.labels, sample.weights, constraint_signs
    )


def apply_quality_rules(
    docs: DataFrame,
    model: TreeEnsemble,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add five counts from `compute_text_counts` and the filter results, replacing same-named columns.

    `base_failed` flags texts with too few words or too much repetition. `kept` is true if a text
    passes those rules and its model `score` is at least `min_score`. Each row is evaluated
    independently on its full `text`; a null text has no words and therefore fails.
    """

    def evaluate_batch(text: pa.Array) -> Columns:
        counts = compute_text_counts(text)
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        base_failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        score = sigmoid(model.margins(build_feature_matrix(counts)))
        keep_mask = ~base_failed & (score >= min_score)
        return counts | {"base_failed": base_failed, "kept": keep_mask, "score": score}

    return with_computed_columns(docs, evaluate_batch, _RESULT_SCHEMA, "text")
