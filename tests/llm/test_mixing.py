"""Tests for token budget allocation against hand-computed values, and for document sampling."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallystar.llm.mixing import MixtureLevel, compute_leaf_budgets, mix_sources
from tallystar.llm.queries import source_mixture
from tallystar.llm.recipe import MIXTURE
from tests.llm.invented import make_df, generate_text
from tests.support.comparison import collect_rows

MIXTURE_LEVELS = [
    MixtureLevel("domain", {"web": 3}),
    MixtureLevel("lang", {"en": 2, "news/en": 1, "xx": 0}),
]
AVAILABLE_TOKENS = {
    ("web", "en"): 1_000,
    ("web", "de"): 50,
    ("web", "xx"): 9_999,
    ("news", "en"): 600,
    ("news", None): 400,
}


@pytest.mark.parametrize(
    ("total", "epochs", "expected"),
    [
        pytest.param(120, 1, (60, 30, 15, 15), id="weights multiply down the tree"),
        pytest.param(800, 1, (550, 50, 100, 100), id="a sibling makes up a shortage"),
        pytest.param(
            1_650, 1, (1_000, 50, 300, 300), id="then the parent's siblings do"
        ),
        pytest.param(1_950, 1, (1_000, 50, 500, 400), id="shortages on both levels"),
        pytest.param(1_600, 2, (1_100, 100, 200, 200), id="epochs multiply the supply"),
        pytest.param(99_999, 1, (1_000, 50, 600, 400), id="more than there is"),
        pytest.param(7, 1, (3, 2, 1, 1), id="rounding loses nothing"),
        pytest.param(0, 1, (0, 0, 0, 0), id="nothing"),
    ],
)
def test_compute_leaf_budgets(spark, total, epochs, expected):
    rows = [(*path, n_tokens) for path, n_tokens in AVAILABLE_TOKENS.items()]
    leaves_df = make_df(spark, rows, "level_0 string, level_1 string, supply long")
    actual = collect_rows(
        compute_leaf_budgets(leaves_df, MIXTURE_LEVELS, total, epochs),
        "level_0",
        "level_1",
        "budget",
    )
    weighted_paths = [path for path in AVAILABLE_TOKENS if path[1] != "xx"]
    assert {row[:2]: row[2] for row in actual} == dict(
        zip(weighted_paths, expected, strict=True)
    )


def test_each_leaf_samples_full_epochs_then_a_partial_epoch(spark, spread):
    rng = random.Random(0)
    sizes = [rng.randint(1, 30) for _ in range(400)]
    rows = [
        (n, generate_text(n, size), "rare" if n < 40 else "common")
        for n, size in enumerate(sizes)
    ]
    docs = make_df(spark, rows, "doc_id long, text string, source string")
    expected = []
    for source, ids in (("rare", range(40)), ("common", range(40, 400))):
        full_epochs, remainder = divmod(1_500, sum(sizes[n] for n in ids))
        shuffled_df = docs.where(docs.source == source).orderBy(
            F.expr(f"xxhash64(5, {full_epochs}, doc_id)")
        )
        shuffled_ids = [n for (n,) in collect_rows(shuffled_df, "doc_id")]
        prefix_sums = list(accumulate((sizes[n] for n in shuffled_ids), initial=0))
        cutoff = min(
            reversed(range(len(prefix_sums))),
            key=lambda count: abs(prefix_sums[count] - remainder),
        )
        expected += [(n, epoch) for n in ids for epoch in range(full_epochs)]
        expected += [(n, full_epochs) for n in shuffled_ids[:cutoff]]

    def collect_mixture(docs, seed):
        mixture_df = mix_sources(docs, [MixtureLevel("source")], 3_000, 3, seed)
        return sorted(collect_rows(mixture_df, "doc_id", "epoch"))

    assert max(epoch for _, epoch in expected) == 2
    assert (
        collect_mixture(docs, 5)
        == collect_mixture(docs.repartition(7), 5)
        == sorted(expected)
        != collect_mixture(docs, 6)
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="lang"):
        MixtureLevel("lang", {"en": -1})


def test_sample_corpus_matches_target_weights_without_python_udfs(spark, large):
    mixture_df = source_mixture(spark, large)
    token_counts = Counter()
    for domain, lang, count in collect_rows(mixture_df, "domain", "lang", "n_tokens"):
        token_counts[domain, lang] += count
    for (domain, lang), count in token_counts.items():
        expected_share = MIXTURE[0].weights[domain] * MIXTURE[1].weights[lang]
        assert count / token_counts.total() == pytest.approx(expected_share, rel=0.03)
    plan = mixture_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
