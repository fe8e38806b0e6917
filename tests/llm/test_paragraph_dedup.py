"""Tests for paragraph clustering against brute force, and for duplicate passage removal."""

import pytest

from tallystar.llm.corpus import read_table
from tallystar.llm.minhash import tune_bands
from tallystar.llm.paragraph_dedup import paragraph_clusters, remove_repeated_passages
from tallystar.llm.queries import repeated_passage_removal
from tests.llm.brute_force import find_connected_components, build_shingles, words_of
from tests.llm.invented import (
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
)
from tests.support.comparison import collect_rows

PARAGRAPH = generate_text("paragraph", 95)
PASSAGE = generate_text("passage", 50)
MULTILINE_TEXT = "\n".join(generate_text(("verse", i), 13) for i in range(4))
FOOTER = generate_text("footer", 49)

# (input text, expected output) pairs. An expected output of None means the text is unchanged.
CASES = [
    (f"{PARAGRAPH}\none {PASSAGE} two\n{MULTILINE_TEXT}\nthree\n{FOOTER}", None),
    (f"above\n{replace_words(PARAGRAPH, [31, 63]).upper()}\nbelow", "above\nbelow"),
    (f"over\n{replace_words(PARAGRAPH, [20, 40, 60, 80], 1)}\nunder", None),
    (f"déjà {PASSAGE} {generate_text('vu', 30)}", f"déjà {generate_text('vu', 30)}"),
    (
        f"{generate_text('line', 30)} {PASSAGE}\nbreak",
        f"{generate_text('line', 30)}\nbreak",
    ),
    (f"{MULTILINE_TEXT}\nend", "end"),
    (f"start\n{MULTILINE_TEXT}\n", "start"),
    (f"short\n{FOOTER}", None),
    (f"{generate_text('own', 60)}\n{generate_text('own', 60)}", None),
    (PARAGRAPH, ""),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95, 1.0])
def test_lsh_bands_meet_target_recall_within_hash_budget(similarity):
    bands, rows = tune_bands(64, similarity, 0.999)
    assert bands * rows <= 64 and 1 - (1 - similarity**rows) ** bands >= 0.999
    assert 1 - (1 - similarity ** (rows + 1)) ** (64 // (rows + 1)) < 0.999


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    result_df = remove_repeated_passages(documents(spark, [text for text, _ in CASES]))
    texts, n_removed_words, n_paragraph_words, spans = zip(
        *collect_by_doc_id(
            result_df, "text", "n_removed_words", "n_paragraph_words", "removed_spans"
        ),
        strict=True,
    )
    assert list(texts) == [
        text if expected is None else expected for text, expected in CASES
    ]
    assert n_removed_words == (0, 95, 0, 50, 50, 52, 52, 0, 0, 95, 0, 0)
    assert n_paragraph_words[1] == 95 and spans[3] == [
        {"start": 7, "end": 8 + len(PASSAGE)}
    ]


@pytest.mark.parametrize(("embedded", "removed"), [(True, 50), (False, 0)])
def test_embedded_passages_are_removed_only_when_enabled(spark, embedded, removed):
    texts = [
        f"{generate_text(seed, 30)} {PASSAGE} {generate_text(-seed, 30)}"
        for seed in (1, 2)
    ]
    result_df = remove_repeated_passages(documents(spark, texts), embedded=embedded)
    assert collect_by_doc_id(result_df, "n_removed_words") == [0, removed]


def test_sample_corpus_clusters_match_brute_force(spark, spread, small):
    docs = read_table(spark, small, "documents").select("doc_id", "text")
    lines = [
        (n, line)
        for n, text in collect_by_doc_id(docs, "doc_id", "text")
        for line in text.split("\n")
    ]
    lines = [(doc_id, line) for doc_id, line in lines if words_of(line)]
    expected_roots = find_connected_components(
        [build_shingles(line, 5) for _, line in lines], 80
    )
    actual = collect_rows(
        paragraph_clusters(docs).orderBy("doc_id", "start"), "cluster", "is_repeat"
    )
    clusters = [cluster for cluster, _ in actual]
    assert [clusters.index(cluster) for cluster in clusters] == expected_roots
    expected_repeats = [
        lines[root][0] < lines[i][0] for i, root in enumerate(expected_roots)
    ]
    assert [is_repeat for _, is_repeat in actual] == expected_repeats


def test_no_long_cross_document_duplicates_remain_in_sample_corpus(spark, medium):
    originals = collect_by_doc_id(read_table(spark, medium, "documents"), "text")
    cleaned = collect_by_doc_id(
        repeated_passage_removal(spark, medium), "text", "n_removed_words"
    )
    seen_hashes = set()
    for original, (text, n_removed) in zip(originals, cleaned, strict=True):
        assert len(words_of(text)) == len(words_of(original)) - n_removed
        assert n_removed >= 50 or text == original
        assert seen_hashes.isdisjoint(map(hash, build_shingles(text, 50)))
        seen_hashes.update(
            hash(passage)
            for passage in build_shingles(original, 50)
            if len(passage) == 50
        )
    assert sum(n_removed == 0 for _, n_removed in cleaned) > 0.8 * len(cleaned)
