"""Tests for the toxicity model. The word "grump" is a placeholder for an insult."""

from math import copysign, exp, sqrt

import numpy as np
import pytest

from tallystar.llm.corpus import read_table
from tallystar.llm.queries import toxicity_scores
from tallystar.llm.sampling import Sample
from tallystar.llm.toxicity import (
    FtrlConfig,
    NgramFeatures,
    ToxicityModel,
    fit_toxicity_model,
)
from tests.llm.invented import generate_text, strings, words
from tests.support.comparison import collect_rows


def train_model(phrase_labels: dict[str, int], toxic_weight: float = 1.0):
    texts = [
        f"{generate_text(n, 20)} {phrase.format(generate_text(-n, 1))}"
        for n in range(60)
        for phrase in phrase_labels
    ]
    labels = np.tile(list(phrase_labels.values()), 60)
    weights = np.where(labels, toxic_weight, 1)
    sample = Sample(np.arange(len(labels)), strings(texts), labels, weights)
    return fit_toxicity_model(sample, NgramFeatures(), FtrlConfig())


def test_single_pass_matches_published_ftrl_update():
    rng = np.random.default_rng(1)
    examples = [np.flatnonzero(rng.random(6) < 0.5) for _ in range(200)]
    labels = np.array([0 in features for features in examples], int)
    z = [0.0] * 6
    n = [0.0] * 6
    bias = 0.0
    bias_n = 0.0

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 3
            else -(z[i] - copysign(3, z[i])) / ((1 + sqrt(n[i])) / 0.5 + 2)
        )

    for row in np.random.default_rng(0).permutation(200):
        weights = {i: compute_weight(i) for i in examples[row]}
        gradient = 1 / (1 + exp(-bias - sum(weights.values()))) - labels[row]
        for i, weight in weights.items():
            z[i] += gradient - (sqrt(n[i] + gradient**2) - sqrt(n[i])) / 0.5 * weight
            n[i] += gradient**2
        bias_n += gradient**2
        bias -= 0.5 * gradient / (1 + sqrt(bias_n))

    optimizer = FtrlConfig(alpha=0.5, beta=1, l1=3, noise_l1=0, l2=2, passes=1)
    feature_indices, fitted_weights, _ = optimizer.fit(examples, labels, 6)
    expected = {i: compute_weight(i) for i in range(6) if compute_weight(i)}
    assert 0 < len(expected) < 6
    assert dict(
        zip(feature_indices.tolist(), fitted_weights, strict=True)
    ) == pytest.approx(expected, abs=1e-4)


def test_only_predictive_features_get_nonzero_weights():
    model = train_model({"you grump": 1, "you": 0})
    long_text = generate_text("long", 50_000)
    scores = model.scores(strings([f"{long_text} You, GRUMP!", long_text, "", None]))
    assert len(model.slots) < 10
    assert scores[0] > 0.9 and scores[1:].max() < 0.1 and scores[2] == scores[3]


def test_long_text_has_no_hash_collisions_with_weighted_features():
    feature_indices = np.sort(
        NgramFeatures().of(strings([generate_text("weighted", 100)])).values
    )
    model = ToxicityModel(
        NgramFeatures(), feature_indices, np.ones(len(feature_indices)), intercept=0.0
    )
    assert model.scores(
        strings([" ".join(words("long", 50_000, "qrstuvwxyz"))])
    ).tolist() == [0.5]


def test_generalizes_to_unseen_forms_of_toxic_words():
    model = train_model(
        {"you grump": 1, "so grumpy": 1, "all grumps": 1, "you": 0, "so": 0, "all": 0}
    )
    unseen_form_score, unrelated_score = model.scores(
        strings(["the grumpiest", "the greatest"])
    )
    assert unseen_form_score > 0.5 and unrelated_score < 0.1


def test_features_capture_word_order_and_skip_grams():
    model = train_model({"get {} lost": 1, "lost {} get": 0})
    toxic_score, clean_score = model.scores(
        strings(["get really lost", "lost really get"])
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_intercept_is_calibrated_to_population_class_prior():
    balanced_intercept, imbalanced_intercept = (
        train_model({"grump": 1, "": 0}, weight).intercept for weight in (1.0, 0.1)
    )
    assert imbalanced_intercept - balanced_intercept == pytest.approx(np.log(0.1))


def test_scores_are_zero_without_toxic_examples():
    assert train_model({"hello": 0}).scores(strings(["grump", None])).tolist() == [0, 0]


def test_held_out_accuracy(spark, large):
    scored_df = toxicity_scores(spark, large).where("held_out")
    rows = collect_rows(
        scored_df.join(read_table(spark, large, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    toxic, predicted = np.array(rows).T
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01
