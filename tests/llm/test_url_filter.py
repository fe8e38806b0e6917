"""Tests for word segmentation, naive Bayes scoring and URL rules. All URLs are synthetic."""

from itertools import combinations, zip_longest
from math import prod

import pytest

from tallystar.llm.queries import url_verdicts
from tallystar.llm.recipe import URL_RULES
from tallystar.llm.segmentation import best_split, build_lexicon, segment, word_cost
from tallystar.llm.url_filter import (
    filter_urls,
    label_by_host_words,
    tokenize_urls,
    train_url_classifier,
)
from tests.llm.invented import documents, make_df
from tests.support.comparison import collect_rows

WORD_COUNTS = {
    "free": 50,
    "bets": 9,
    "bet": 20,
    "son": 9,
    "on": 90,
    "line": 20,
    "online": 40,
    "ads": 9,
}
WORD_COUNTS |= {
    "roads": 9,
    "garden": 9,
    "tips": 9,
    "casino": 5,
    "lucky": 5,
    "city": 20,
    "test": 90,
}
TOTAL = sum(WORD_COUNTS.values())
DOMAIN_NAMES = ["freebetsonline", "betson", "cityroads", "xqfreezz", "a", "étécity" * 9]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        documents(spark, [f"{word} " * count for word, count in WORD_COUNTS.items()])
    )


@pytest.fixture
def pages(spark, lexicon):
    def make_tokenized_df(urls, labels=()):
        urls_df = make_df(
            spark, zip_longest(urls, labels), "url string, blocked boolean"
        )
        return tokenize_urls(urls_df, lexicon)

    return make_tokenized_df


def collect_by_url(df, *columns):
    return {url: tuple(values) for url, *values in collect_rows(df, "url", *columns)}


@pytest.mark.parametrize("name", DOMAIN_NAMES[:-1])
def test_viterbi_finds_minimum_cost_split(name):
    splits = [
        [
            name[start:end]
            for start, end in zip(
                (0, *boundaries), (*boundaries, len(name)), strict=True
            )
        ]
        for count in range(len(name))
        for boundaries in combinations(range(1, len(name)), count)
    ]
    expected = min(
        splits, key=lambda words: sum(word_cost(w, WORD_COUNTS, TOTAL) for w in words)
    )
    assert best_split(name, WORD_COUNTS, TOTAL) == expected


def test_distributed_segmentation_matches_full_lexicon_split(spark, spread, lexicon):
    segmented_df = segment(make_df(spark, zip(DOMAIN_NAMES), "name string"), lexicon)
    assert dict(collect_rows(segmented_df)) == {
        name: best_split(name, WORD_COUNTS, TOTAL) for name in DOMAIN_NAMES
    }


def test_lexicon_counts_every_word(spark):
    docs_df = documents(spark, ["Garden tips, garden TIPS", "Été, été; rare", None])
    actual = build_lexicon(docs_df, ["bets", "tips"])
    assert dict(collect_rows(actual.counts)) == {
        "garden": 2,
        "tips": 3,
        "été": 2,
        "rare": 1,
        "bets": 1,
    }
    assert actual.total == 9


def test_path_tokens_are_distinct_from_host_tokens(pages):
    ((tokens,),) = collect_rows(
        pages(["x://FreeBets24.test/free%20tips/7?city"]), "tokens"
    )
    assert tokens == ["/free", "/tips", "bets", "free", "test"]


def test_parses_urls_and_applies_rules(pages):
    cases = {
        "HTTP://Shop.Example.NET/en/A?q=/x#y": (
            "shop.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "http://net/": ("net", "/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://planet/": ("planet", "/", None),
        "x://example.com/de/://b.org/fr/": (
            "example.com",
            "/de/://b.org/fr/",
            "example.com/de/",
        ),
        "://É.org/fr/\nz": ("É.org", "/fr/\nz", "org/fr/"),
        "example.net/": ("", "", None),
        None: ("", "", None),
    }
    classified_df = filter_urls(
        pages(cases), train_url_classifier(pages([])), URL_RULES
    )
    assert collect_by_url(classified_df, "host", "path", "rule") == cases
    for rule, verdict in collect_rows(classified_df, "rule", "verdict"):
        assert verdict == ("block" if rule in ("net/", "example.com/de/") else "allow")


def test_scores_match_naive_bayes_formula(pages):
    urls = ["x://freebets", "x://freetips/bets", "x://city", "x://a"]
    train_df = pages(urls, [True, False, False, None])
    likelihood_ratios = [
        (blocked / 3 + 1 / 8) / (allowed / 5 + 1 / 8)
        for blocked, allowed in [(1, 1), (1, 0)]
    ]
    odds = 2 / 3 * prod(likelihood_ratios)
    classified_df = filter_urls(
        pages(["x://betsfree.unseen"]), train_url_classifier(train_df)
    )
    assert classified_df.first().score == pytest.approx(odds / (1 + odds))


def test_blocks_unseen_hosts_with_tokens_that_cooccur_with_blocklisted_words(pages):
    hosts = [
        "luckycasino",
        "luckybets",
        "cityroads",
        "gardentips",
        "citygarden",
        "roadsonline",
    ]
    train_df = pages(f"http://{host}.test/" for host in hosts * 5)
    unseen_df = pages(
        f"http://{host}.test/" for host in ("lucky7", "freecasino", "gardenroads")
    )
    classified_df = filter_urls(
        unseen_df, train_url_classifier(label_by_host_words(train_df))
    )
    expected = {
        "lucky7.test": "block",
        "freecasino.test": "block",
        "gardenroads.test": "allow",
    }
    assert dict(collect_rows(classified_df, "host", "verdict")) == expected


def test_classifies_sample_pages_without_a_matching_rule(spark, large):
    unmatched_df = url_verdicts(spark, large).where("rule IS NULL")
    verdicts = set(collect_rows(unmatched_df, "host", "verdict"))
    blocked_topics = ("casino", "bets", "pills", "spam", "ads", "adult")
    assert {verdict for _, verdict in verdicts} == {"allow", "block"}
    for host, verdict in verdicts:
        assert (verdict == "block") == any(topic in host for topic in blocked_topics)
