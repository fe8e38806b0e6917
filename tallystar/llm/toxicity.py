"""Toxicity scoring with sparse logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013). Per-feature
learning rates let rare words converge quickly, and L1 regularization keeps uninformative features
at exactly 0. Only the few nonzero weights are sent to the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import Ragged, distinct, run_start_mask, sigmoid
from tallystar.llm.batches import Columns, compute_chunk_slices, with_computed_columns
from tallystar.llm.hashing import hash_patterns, hash_spans
from tallystar.llm.sampling import Sample, SampleBounds, draw_stratified_sample
from tallystar.llm.words import normalize_text, split_normalized_words

_LOW_BITS_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class NgramFeatures:
    """Binary n-gram features defined by the word offsets in `patterns`; (0, 2) skips one word.

    The first `stem_bytes` of each word also count as a unigram, so inflected forms share a weight.
    Features are 32-bit hashes: with fewer bits, long texts would collide with weighted features.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    stem_bytes: int = 4

    def of(self, texts: pa.Array, wanted: np.ndarray | None = None) -> Ragged:
        """Return each text's distinct features. The `wanted` mask prefilters them by their low bits."""
        data = normalize_text(texts)
        tokens = split_normalized_words(data)
        words = tokens.hashes
        stem_ends = np.minimum(tokens.ends, tokens.starts + self.stem_bytes)
        words_remaining = words.room()
        rows = words.owners()

        def encode_features(hashes: np.ndarray, pattern: Sequence[int]) -> np.ndarray:
            feature_hashes = (hash_patterns(hashes, pattern) >> 32).view(np.int64)
            keep_mask = words_remaining > pattern[-1]
            if wanted is not None:
                keep_mask &= wanted[feature_hashes & _LOW_BITS_MASK]
            return rows[keep_mask] << 32 | feature_hashes[keep_mask]

        stems = encode_features(hash_spans(data.values, tokens.starts, stem_ends), [0])
        ngrams = (encode_features(words.values, pattern) for pattern in self.patterns)
        row_feature_pairs = distinct(np.concatenate([stems, *ngrams]))
        offsets = np.searchsorted(row_feature_pairs >> 32, np.arange(len(words) + 1))
        return Ragged(row_feature_pairs.astype(np.uint32), offsets)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. The `l1` penalty accumulates once per training epoch.

    The L1 threshold also includes `noise_l1` times the root of a feature's summed squared gradients,
    which estimates random drift. This keeps common, benign words at 0 for any sample size.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.35
    noise_l1: float = 0.75
    l2: float = 0.0
    passes: int = 4

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Train on examples given as arrays of distinct feature indices less than `size`.

        Returns the indices of the features with nonzero weights, their weights and the intercept.
        """
        z = np.zeros(size, np.float32)
        n = np.zeros(size, np.float32)
        intercept = intercept_n = 0.0
        rng = np.random.default_rng(0)
        for epoch in range(1, self.passes + 1):
            for row in rng.permutation(len(examples)):
                features = examples[row].astype(np.intp)
                prev_z, prev_n = z[features], n[features]
                weights = self._weights(prev_z, prev_n, epoch)
                gradient = float(sigmoid(intercept + weights.sum()) - labels[row])
                n[features] = new_n = prev_n + gradient**2
                sigma = (np.sqrt(new_n) - np.sqrt(prev_n)) / self.alpha
                z[features] = prev_z + gradient - sigma * weights
                intercept_n += gradient**2
                intercept -= self.alpha * gradient / (self.beta + intercept_n**0.5)
        candidates = np.flatnonzero(np.abs(z) > self.l1 * self.passes)
        weights = self._weights(z[candidates], n[candidates], self.passes)
        return candidates[weights != 0], weights[weights != 0], intercept

    def _weights(self, z: np.ndarray, n: np.ndarray, epochs: int) -> np.ndarray:
        sqrt_n = np.sqrt(n)
        l1 = self.l1 * epochs + self.noise_l1 * epochs**0.5 * sqrt_n
        return (z.clip(-l1, l1) - z) / ((self.beta + sqrt_n) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes (`slots`) and their nonzero weights."""

    features: NgramFeatures
    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        prefilter_mask = np.zeros(_LOW_BITS_MASK + 1, bool)
        prefilter_mask[self.slots & _LOW_BITS_MASK] = True
        feature_indices = self.features.of(texts, prefilter_mask).places_in(self.slots)
        return sigmoid(
            self.intercept
            + feature_indices.sums(self.weights[feature_indices.values].astype(float))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    features: NgramFeatures = NgramFeatures(),
    optimiser: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on a sample, limited by `bounds`, of the documents whose `labels.toxic` is 0 or 1.

    If there are no toxic examples, the model classifies every text as non-toxic.
    """
    valid_labels = labels.where(F.col("toxic").isin(0, 1))
    return fit_toxicity_model(
        draw_stratified_sample(docs, valid_labels, "toxic", bounds), features, optimiser
    )


def fit_toxicity_model(
    sample: Sample, features: NgramFeatures, optimiser: FtrlConfig
) -> ToxicityModel:
    """Fit the weights and correct the intercept to match the class prior of the full label set.

    Features that occur in only one example are dropped to avoid overfitting.
    """
    chunks = [
        features.of(sample.texts[chunk_slice])
        for chunk_slice in compute_chunk_slices(sample.texts)
    ]
    vocabulary = np.concatenate(
        [_find_repeated_features(chunks, bucket) for bucket in range(8)]
    )
    indexed_chunks = (chunk.places_in(vocabulary) for chunk in chunks)
    examples = [
        row
        for chunk in indexed_chunks
        for row in np.split(chunk.values, chunk.offsets[1:-1])
    ]
    nonzero_indices, weights, intercept = optimiser.fit(
        examples, sample.labels, len(vocabulary)
    )
    toxic_weights, clean_weights = (
        sample.weights[sample.labels == label] for label in (1, 0)
    )
    if not len(toxic_weights):
        intercept = -np.inf
    elif len(clean_weights):
        intercept += np.log(toxic_weights[0] / clean_weights[0])
    return ToxicityModel(features, vocabulary[nonzero_indices], weights, intercept)


def _find_repeated_features(chunks: Sequence[Ragged], bucket: int) -> np.ndarray:
    """Return features found in multiple examples, for one of eight hash buckets to limit memory use."""
    bucket_hashes = (chunk.values[chunk.values >> 29 == bucket] for chunk in chunks)
    sorted_hashes = np.sort(np.concatenate([np.empty(0, np.uint32), *bucket_hashes]))
    return distinct(sorted_hashes[~run_start_mask(sorted_hashes)])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the toxicity probability, and `predicted`, which is 1 if `score >= threshold`.

    Same-named columns are replaced. Each row is scored independently on its full `text`; a null or
    empty text has no features, so its score depends only on the intercept.
    """

    def score_batch(text: pa.Array) -> Columns:
        scores = model.scores(text)
        return {"score": scores, "predicted": scores >= threshold}

    return with_computed_columns(
        docs, score_batch, "score double, predicted int", F.make_valid_utf8("text")
    )
