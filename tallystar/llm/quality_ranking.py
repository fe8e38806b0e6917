"""Document quality scoring from pairwise preferences, using the Bradley-Terry model.

Each text has a strength, a weighted sum of its features. One text is preferred to another with
probability sigmoid(difference in strength), so the weights are fitted by logistic regression on
feature differences. Strengths only define a ranking; a final step calibrates them to probabilities.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import sigmoid
from tallystar.llm.batches import Columns, with_computed_columns
from tallystar.llm.sampling import SampleBounds, draw_stratified_sample
from tallystar.llm.text_statistics import FEATURE_NAMES, extract_features
from tallystar.operators.frames import collect_aggregates
from tallystar.operators.windows import compute_value_distribution

# Expand each feature piecewise-linearly with knots at these quantiles to allow nonlinear effects.
_KNOT_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
_PAIRS_PER_DOCUMENT = 4


@dataclass(frozen=True)
class QualityRanker:
    """Weights for a piecewise-linear basis, and a linear calibration from strength to log-odds."""

    knots: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (_piecewise_linear_basis(features, self.knots) * self.weights).sum(
            axis=1
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.slope * self.strengths(extract_features(texts)) + self.intercept
        )


def train_on_preferences(pairs: DataFrame, max_pairs: int = 40_000) -> QualityRanker:
    """Train a ranker on at most `max_pairs` rows, each with a `better` and a `worse` text.

    The resulting score is the probability of being preferred to the average training text. Pairs
    are sampled by hash, and only their features are collected to the driver.
    """

    def extract_pair_features(better: pa.Array, worse: pa.Array) -> Columns:
        stacked = np.hstack([extract_features(better), extract_features(worse)])
        return {
            "features": pa.FixedSizeListArray.from_arrays(
                stacked.ravel(), stacked.shape[1]
            )
        }

    featurized = with_computed_columns(
        pairs, extract_pair_features, "features array<double>", "better", "worse"
    )
    hashed = featurized.select("features", F.xxhash64("better", "worse").alias("draw"))
    rows = (
        hashed.orderBy("draw").limit(max_pairs).toArrow()["features"].combine_chunks()
    )
    features = rows.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
    winners = np.arange(0, len(features), 2)
    return fit_bradley_terry(features, winners, winners + 1)


def train_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    seed: int = 0,
) -> QualityRanker:
    """Train a ranker to prefer documents with `labels.quality` 1 over those with 0.

    Pairs are drawn from a sample limited by `bounds`. The resulting score is the probability of
    label 1. With only one class, all texts get the same score; with no labels, they score 0.5.
    """
    sample = draw_stratified_sample(
        docs, labels.where(F.col("quality").isin(0, 1)), "quality", bounds
    )
    features = extract_features(sample.texts)
    rng = np.random.default_rng(seed)
    positives = np.flatnonzero(sample.labels == 1)
    negatives = np.flatnonzero(sample.labels == 0)
    n_pairs = min(_PAIRS_PER_DOCUMENT * len(features), len(positives) * len(negatives))
    ranker = fit_bradley_terry(
        features, rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs)
    )
    centered_strengths = ranker.strengths(features) + ranker.intercept
    design_matrix = np.column_stack([centered_strengths, np.ones(len(features))]) * (
        2 * sample.labels[:, None] - 1
    )
    slope, bias = _fit_logistic_weights(design_matrix, sample.weights, l2=0.1)
    return replace(ranker, slope=slope, intercept=slope * ranker.intercept + bias)


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2: float = 0.1
) -> QualityRanker:
    """Fit a Bradley-Terry model. `winners` and `losers` are paired row indices into `features`."""
    knots = np.quantile(
        features if len(features) else np.zeros((1, len(FEATURE_NAMES))),
        _KNOT_QUANTILES,
        axis=0,
    )
    basis = _piecewise_linear_basis(features, knots)
    weights = _fit_logistic_weights(
        basis[winners] - basis[losers], np.ones(len(winners)), l2
    )
    return QualityRanker(
        knots, weights, intercept=-(basis @ weights).sum() / max(len(basis), 1)
    )


def score_quality(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Add a `score` between 0 and 1, replacing any column with that name.

    Each row is scored independently from its full `text`. Null is treated as an empty string.
    """
    return with_computed_columns(
        docs, lambda text: {"score": ranker.scores(text)}, "score double", "text"
    )


def flag_by_score_quantile(scored: DataFrame, quantile: float) -> DataFrame:
    """Add `kept`, which is false for the lowest-scoring rows, up to a fraction `quantile` of them.

    The quantile is exact and computed over all rows. Rows tied at the threshold are all kept, and
    null scores never are. `scored` is scanned more than once, so it should be materialized.
    """
    non_null_scores = scored.select("score").dropna()
    distribution = compute_value_distribution(non_null_scores, [], "score")
    candidates = distribution.where(
        F.col("rows_below") <= quantile * non_null_scores.count()
    )
    threshold = collect_aggregates(candidates, cut=F.max("score")).cut
    return scored.withColumn(
        "kept", F.coalesce(F.col("score") >= F.lit(threshold), F.lit(False))
    )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Split each feature at its knots into segments that sum to the feature scaled to [0, 1]."""
    feature_range = np.where(knots[-1] > knots[0], knots[-1] - knots[0], 1)
    segments = (
        features[:, None].clip(knots[:-1], knots[1:]) - knots[:-1]
    ) / feature_range
    return segments.reshape(len(features), knots[1:].size)


def _fit_logistic_weights(
    rows: np.ndarray, counts: np.ndarray, l2: float
) -> np.ndarray:
    """Minimize the logistic loss by damped Newton steps, treating each row as a positive example."""

    def loss(weights: np.ndarray) -> float:
        return counts @ np.logaddexp(0, -rows @ weights) + l2 * weights @ weights / 2

    weights = np.zeros(rows.shape[1])
    for _ in range(100):
        error_prob = sigmoid(-rows @ weights)
        gradient = l2 * weights - rows.T @ (counts * error_prob)
        hessian = rows.T * (
            counts * error_prob * (1 - error_prob)
        ) @ rows + l2 * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
