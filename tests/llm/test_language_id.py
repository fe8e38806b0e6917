"""Tests for the byte-level language classifier: gradients, inference and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pytest

from tallystar.llm.corpus import read_table
from tallystar.llm.language_id import ByteNetwork, NetworkShape, fit_network
from tallystar.llm.queries import document_languages
from tests.llm.invented import strings, words
from tests.support.comparison import collect_rows

# Alphabets for two synthetic languages.
ALPHABETS = {"north": "aeklmnst", "south": "aeioprzñ"}


def generate_language_text(language: str, seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count, ALPHABETS[language]))


@pytest.fixture(scope="module")
def network():
    labels = np.array([*ALPHABETS] * 20, object)
    texts = strings(
        [
            generate_language_text(language, seed, 40)
            for seed, language in enumerate(labels)
        ]
    )
    return fit_network(texts, labels, NetworkShape(), steps=100, seed=0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(
        np.array([*"abc"]), NetworkShape(window=12, filters=2), 0
    )
    network = replace(
        network, weights={k: v.astype(float) for k, v in network.weights.items()}
    )
    data = rng.integers(256, size=60).astype(np.uint8)
    windows = network.windows(data, np.array([0, 20]), np.array([20, 25]))
    targets = np.array([2, 0])
    for name, gradient in network.gradients(windows, targets).items():
        trainable_mask = network.taps if name == "kernels" else 1
        step = 1e-6 * rng.normal(size=gradient.shape) * trainable_mask
        losses = []
        for perturbed in (network.weights[name] + step, network.weights[name] - step):
            probs = replace(
                network, weights=network.weights | {name: perturbed}
            ).probabilities(windows)
            losses.append(-np.log(probs[[0, 1], targets]).mean())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_training_preserves_kernel_widths(network):
    widths = (
        np.count_nonzero(network.weights["kernels"], axis=0) // network.shape.embedding
    )
    assert sorted(set(widths)) == [2, 3, 4]


def test_prediction_uses_full_text(network):
    result = network.predict(
        strings(
            [
                generate_language_text("north", 1, 3_000)
                + generate_language_text("south", 2, 9_000)
            ]
        )
    )
    assert result["lang_pred"].to_pylist() == ["south"]
    assert result["score"][0] == pytest.approx(0.77, abs=0.03)


def test_texts_without_letters_are_undetermined(network):
    result = network.predict(strings([None, "", " 12 -- ½ 😀\n", "ñ", "語"]))
    languages = result["lang_pred"].to_pylist()
    assert languages[:3] == ["und"] * 3 and set(languages[3:]) <= set(ALPHABETS)
    assert (
        result["score"][:3].tolist() == [0, 0, 0] and result["score"][3:].min() >= 0.5
    )


def test_held_out_accuracy(spark, medium):
    predictions_df = document_languages(spark, medium).where("held_out")
    ground_truth_df = read_table(spark, medium, "documents")
    pairs = collect_rows(
        predictions_df.join(ground_truth_df, "doc_id"), "lang", "lang_pred"
    )
    assert np.mean([label == predicted for label, predicted in pairs]) > 0.98
