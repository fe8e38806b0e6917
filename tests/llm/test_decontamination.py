"""Tests for benchmark overlap detection against a brute-force comparison of all window pairs."""

import random
from itertools import combinations

import pytest

from tallystar.llm.corpus import read_table
from tallystar.llm.decontamination import (
    SpacedSeeds,
    benchmark_overlaps,
    flag_contaminated,
)
from tallystar.llm.queries import benchmark_contamination
from tests.llm.brute_force import find_overlap_span
from tests.llm.invented import (
    collect_by_doc_id,
    documents,
    replace_words,
    make_df,
    generate_text,
)
from tests.support.comparison import collect_rows


def collect_contamination_flags(spark, texts, items, *columns):
    benchmark_df = make_df(spark, items, "benchmark")
    return collect_by_doc_id(
        flag_contaminated(documents(spark, texts), benchmark_df), *columns
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits"):
        SpacedSeeds(masks=("111111",))


def test_matches_with_at_most_two_substitutions(spark):
    item = generate_text("item", 13)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [f"before {replace_words(item, positions)} after" for positions in edits]
    assert collect_contamination_flags(spark, texts, [(0, item)], "contaminated") == [
        len(e) < 3 for e in edits
    ]


def test_contamination_edge_cases(spark):
    long, short, too_short, null_id_text = (
        generate_text(count, count) for count in (40, 7, 6, 20)
    )
    items = [
        (1, long),
        (1, long),
        (5, long),
        (2, short),
        (3, too_short),
        (None, null_id_text),
        (4, None),
    ]
    cases = {
        f"“{long.upper().replace(' ', ', ')}”": (1, 1),
        " ".join(long.split()[10:23]): (1, 1),
        " ".join(long.split()[:10]): (0, None),
        " ".join(long.split()[10:20]): (0, None),
        f"{short} and {long}": (2, 1),
        replace_words(short, [2]): (0, None),
        too_short: (0, None),
        null_id_text: (1, None),
        "": (0, None),
        None: (0, None),
    }
    assert collect_contamination_flags(
        spark, cases, items, "n_items", "item_id"
    ) == list(cases.values())
    assert not any(collect_contamination_flags(spark, cases, [], "contaminated"))


@pytest.mark.parametrize("filter_bits", [6, 26])
def test_overlaps_match_brute_force_on_small_vocabulary(spark, spread, filter_bits):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(13, 70))) for _ in range(80)]
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in enumerate(texts[15:])
        for item_id, item in enumerate(texts[:15])
        if (span := find_overlap_span(text, item, 13, 2))
    ]
    benchmark_df = make_df(spark, enumerate(texts[:15]), "benchmark")
    overlaps_df = benchmark_overlaps(
        documents(spark, texts[15:]), benchmark_df, filter_bits=filter_bits
    )
    assert sorted(collect_rows(overlaps_df)) == expected != []


def test_flags_verbatim_matches_in_sample_corpus(spark, medium):
    items = [
        text for (text,) in collect_rows(read_table(spark, medium, "benchmark"), "text")
    ]
    texts = collect_by_doc_id(read_table(spark, medium, "documents"), "text")
    verbatim_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if any(item in text for item in items)
    }
    flagged_ids = collect_by_doc_id(
        benchmark_contamination(spark, medium).where("contaminated"), "doc_id"
    )
    assert (
        verbatim_ids
        and verbatim_ids <= set(flagged_ids)
        and len(flagged_ids) < 0.05 * len(texts)
    )
