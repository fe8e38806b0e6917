"""Tests for text statistics, boosted trees and pairwise ranking. The junk texts are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.arrays import sigmoid
from tallystar.llm.boosted_trees import GradientBooster
from tallystar.llm.corpus import read_table
from tallystar.llm.quality_ranking import (
    fit_bradley_terry,
    flag_by_score_quantile,
    train_on_preferences,
)
from tallystar.llm.quality_rules import apply_quality_rules, train_quality_trees
from tallystar.llm.queries import quality_scores, quality_verdicts
from tallystar.llm.text_statistics import compute_text_counts
from tests.llm.brute_force import base_counts
from tests.llm.invented import (
    collect_by_doc_id,
    documents,
    make_df,
    generate_text,
    strings,
)
from tests.support.comparison import collect_rows

TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "A ", "b ", "é😀", "#<", "\n", "\r\n", " ", "\xa0", "a b a\n"]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_counts_match_brute_force(texts):
    counts = compute_text_counts(strings(texts))
    for row, expected in enumerate(map(base_counts, texts)):
        assert {name: counts[name][row] for name in expected} == expected


@pytest.fixture(scope="module")
def wavy():
    features = np.random.default_rng(0).random((2_000, 3))
    margin = (
        np.sin(12 * features[:, 0])
        + 2 * features[:, 0]
        + np.cos(9 * features[:, 1])
        - 1
    )
    return features, (margin > 0).astype(int), np.ones(len(features))


def test_vectorized_margins_match_recursive_tree_traversal(wavy):
    features, labels, _ = wavy
    forest = GradientBooster().fit(*wavy, np.zeros(3, int))

    def traverse(node, row):
        if forest.left[node] == node:
            return forest.value[node]
        return traverse(
            forest.left[node] + (row[forest.feature[node]] > forest.threshold[node]),
            row,
        )

    expected = [
        sum(traverse(root, row) for root in forest.roots) for row in features[:50]
    ]
    assert forest.margins(features[:50]) == pytest.approx(expected)
    assert ((forest.margins(features) > 0) == labels).mean() > 0.97


@pytest.mark.parametrize(
    ("directions", "is_monotonic"), [((1, -1, 0), True), ((0, 0, 0), False)]
)
def test_monotonic_constraints_hold_on_non_monotonic_data(
    wavy, directions, is_monotonic
):
    forest = GradientBooster().fit(*wavy, np.array(directions))
    grid = np.stack(
        np.meshgrid(*[np.linspace(-0.1, 1.1, 25)] * 3, indexing="ij"), axis=-1
    )
    margins = forest.margins(grid.reshape(-1, 3)).reshape(25, 25, 25)
    assert (np.diff(margins, axis=0).min() > -1e-9) == is_monotonic
    assert (np.diff(margins, axis=1).max() < 1e-9) == is_monotonic
    assert np.ptp(margins) > 1


def test_base_rules_at_threshold_boundaries(spark):
    def make_repetitive_text(word_count):
        return f"{generate_text(1, 13)} {generate_text(2, word_count - 26)} {generate_text(1, 13)}"

    docs = documents(
        spark,
        [
            generate_text(0, 49),
            generate_text(0, 50),
            make_repetitive_text(51),
            make_repetitive_text(52),
            None,
        ],
    )
    forest = train_quality_trees(docs, make_df(spark, [], "labels"))
    actual = collect_by_doc_id(apply_quality_rules(docs, forest), "base_failed", "kept")
    assert actual == [
        (failed, not failed) for failed in (True, False, True, False, True)
    ]


def test_bradley_terry_recovers_strengths_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.random((300, 3))
    true_strengths = 4 * features[:, 0] - 8 * np.abs(
        features[:, 1] - np.median(features[:, 1])
    )
    left, right = rng.integers(300, size=(2, 20_000))
    left_wins = rng.random(20_000) < sigmoid(
        true_strengths[left] - true_strengths[right]
    )
    ranker = fit_bradley_terry(
        features, np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert np.std(ranker.strengths(features) - true_strengths) < 0.15


def test_preference_ranker_generalizes_to_unseen_texts(spark):
    rows = [
        (generate_text(n, 60), generate_text(-n, 60).replace(" ", "$$$ "))
        for n in range(30)
    ] + [(None, None)]
    ranker = train_on_preferences(
        make_df(spark, rows, "better string, worse string"), max_pairs=20
    )
    clean_score, junk_score = ranker.scores(
        strings(
            [generate_text("new", 60), generate_text("new", 60).replace(" ", "### ")]
        )
    )
    assert clean_score > 0.8 and junk_score < 0.2


@pytest.mark.parametrize(
    ("quantile", "kept"), [(0, 10), (0.2, 8), (0.4, 8), (0.5, 5), (1, 1)]
)
def test_quantile_threshold_does_not_split_ties(spark, quantile, kept):
    scores = [0.1, 0.2, 0.3, 0.3, 0.3, 0.6, 0.7, 0.8, 0.9, 1.0]
    result_df = flag_by_score_quantile(
        make_df(spark, zip([None, *scores]), "score double"), quantile
    )
    assert sorted(collect_rows(result_df.where("kept"), "score")) == list(
        zip(scores[-kept:])
    )


def test_quality_ranking_held_out_accuracy(spark, medium):
    scored_df = quality_scores(spark, medium).where("held_out")
    labelled_df = scored_df.join(read_table(spark, medium, "labels"), "doc_id")
    rows = collect_rows(labelled_df, "quality", "predicted")
    assert np.mean([label == predicted for label, predicted in rows]) > 0.96


def test_quality_rules_counts_and_held_out_accuracy(spark, medium):
    result_df = quality_verdicts(spark, medium)
    expected = list(
        map(
            base_counts,
            collect_by_doc_id(read_table(spark, medium, "documents"), "text"),
        )
    )
    assert collect_by_doc_id(result_df, *expected[0]) == [
        tuple(counts.values()) for counts in expected
    ]
    held_out_df = result_df.where("crc32(string(doc_id)) % 4 = 2 AND NOT base_failed")
    rows = collect_rows(
        held_out_df.join(read_table(spark, medium, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert np.mean([label == kept for label, kept in rows]) > 0.97
