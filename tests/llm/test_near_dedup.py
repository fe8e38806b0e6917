"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallystar.llm.corpus import read_table
from tallystar.llm.linking import BlockSize
from tallystar.llm.minhash import compute_required_matches, compute_signatures
from tallystar.llm.near_dedup import match_counter, near_duplicate_classes, sketch
from tallystar.llm.queries import near_duplicate_components
from tallystar.llm.tiles import Similarity
from tests.llm.brute_force import find_connected_components, build_shingles
from tests.llm.invented import (
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    strings,
    words,
)

STRICT_SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def expected_rows(texts):
    shingles = [build_shingles(text, 3) for text in texts]
    return [
        (len(shingles[n]), root, root == n)
        for n, root in enumerate(find_connected_components(shingles, 85))
    ]


def collect_components(spark, texts, **options):
    result_df = near_duplicate_classes(
        documents(spark, texts), STRICT_SIMILARITY, **options
    )
    return collect_by_doc_id(result_df, "n_shingles", "component_id", "kept")


def test_minhash_match_counts_have_binomial_mean_and_variance():
    paired_texts = [
        " ".join(words(seed, count)) for seed in range(2_000) for count in (102, 87)
    ]
    signatures = compute_signatures(STRICT_SIMILARITY.sets(strings(paired_texts)), 128)
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.85, rel=0.005)
    assert matches.var() == pytest.approx(128 * 0.85 * 0.15, rel=0.1)
    assert matches.min() >= compute_required_matches(128, 0.85, 1e-6) == 87


def test_match_counter_with_skipped_posting_lists_agrees_with_full_count():
    base_text = generate_text("base", 100)
    texts = strings(
        [replace_words(base_text, range(0, 9 * n, 9), n) for n in range(10)]
    )
    sketches = sketch(
        pa.record_batch({"id": range(10), "text": texts}), STRICT_SIMILARITY, 128
    )
    keys = sketches["keys"].flatten().to_numpy().reshape(10, 128)
    left, right = np.array(list(combinations(range(10), 2))).T
    key_matches = keys[left] == keys[right]
    batch = pa.record_batch(
        {"keys": keys[:, ::4].tolist(), "text": sketches["signature"]}
    )
    has_enough_matches = match_counter(batch, 88)
    is_candidate = has_enough_matches(left, right, key_matches[:, ::4].sum(axis=1))
    assert is_candidate.tolist() == (key_matches.sum(axis=1) >= 88).tolist()
    assert is_candidate.any() and not is_candidate.all()


def test_similarity_edge_cases(spark):
    at_threshold, below_threshold = (
        [generate_text(s, 102), generate_text(s, n)]
        for s, n in (("one", 87), ("two", 86))
    )
    short_texts = [
        "Two words",
        "two\t\nWORDS ",
        "words two",
        "École",
        "école",
        None,
        "",
        " \n",
    ]
    actual = collect_components(spark, [*at_threshold, *below_threshold, *short_texts])
    assert [component for _, component, _ in actual] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
    ]
    assert [size for size, _, _ in actual] == [100, 85, 100, 84, 1, 1, 1, 1, 1, 0, 0, 0]


def test_transitive_matches_form_one_component(spark):
    tokens = words("chain", 400)
    texts = [" ".join(tokens[start : start + 100]) for start in range(0, 300, 6)]
    random.Random(0).shuffle(texts)
    assert {component for _, component, _ in collect_components(spark, texts)} == {0}


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(texts=6), BlockSize(text_bytes=9_000)]
)
def test_dense_clusters_near_threshold_match_brute_force(spark, spread, block):
    rng, texts = random.Random(1), []
    for i in range(120):
        text = replace_words(
            generate_text(i % 2, 120), rng.sample(range(120), rng.randint(0, 5)), i
        )
        texts += [text, replace_words(text, rng.sample(range(120), 3), -i)][
            : rng.randint(1, 2)
        ]
    rng.shuffle(texts)
    expected = expected_rows(texts)
    assert 20 < sum(kept for _, _, kept in expected) < 100
    assert collect_components(spark, texts, block=block) == expected


def test_sample_corpus_matches_brute_force(spark, medium):
    expected = expected_rows(
        collect_by_doc_id(read_table(spark, medium, "documents"), "text")
    )
    result_df = near_duplicate_components(spark, medium)
    assert (
        collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == expected
    )
