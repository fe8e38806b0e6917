"""Tests for every operator and stage on edge-case rows, colliding column names and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tallystar.llm.corpus import DOCUMENT_COLUMNS
from tallystar.llm.decontamination import drop_contaminated
from tallystar.llm.language_id import identify_languages, train_language_network
from tallystar.llm.mixing import MixtureLevel, mix_sources
from tallystar.llm.near_dedup import drop_near_duplicates
from tallystar.llm.paragraph_dedup import remove_repeated_passages
from tallystar.llm.quality_ranking import (
    flag_by_score_quantile,
    score_quality,
    train_on_labels,
)
from tallystar.llm.quality_rules import apply_quality_rules, train_quality_trees
from tallystar.llm.recipe import URL_RULES
from tallystar.llm.segmentation import build_lexicon
from tallystar.llm.suffix_dedup import remove_repeated_strings
from tallystar.llm.toxicity import score_toxicity, train_toxicity_model
from tallystar.llm.url_filter import (
    filter_urls,
    label_by_host_words,
    tokenize_urls,
    train_url_classifier,
)
from tests.llm.invented import make_df, generate_text, words

DUPLICATE_TEXT = generate_text("copied", 60)
EDGE_CASE_ROWS = [
    (-(2**63), DUPLICATE_TEXT, "en", "a", None),
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t", "de", None, 3),
    (4, generate_text("twice", 60), "de", "b", 0),
    (4, generate_text("twice", 60), "de", "b", 0),
    (5, "a lesser text", "en", "a", 0),
    (5, "the greater text", None, "b", 0),
    (
        6,
        " ".join([*words("long", 200_000, letters="jkqvxz"), "x" * 100_000]),
        "en",
        "a",
        0,
    ),
    (2**63 - 1, DUPLICATE_TEXT, "en", "a", 0),
    (None, DUPLICATE_TEXT, "en", "a", 0),
    (None, None, None, None, None),
]
ALL_DOC_IDS = [row[0] for row in EDGE_CASE_ROWS]
FIRST, *MIDDLE, LAST = sorted(set(ALL_DOC_IDS) - {None})
NULL_DOC_IDS = [None, None]

INTERNAL_COLUMN_NAMES = (
    "id row rank count label bytes budget level_0 name word key _ a.b`c".split()
)
OUTPUT_COLUMN_NAMES = (
    "score KEPT spans n_words epoch n_tokens domain host tokens blocked".split()
)


def make_labels(docs):
    label = (F.col("doc_id") % 2).cast("int")
    return docs.select("doc_id", label.alias("quality"), label.alias("toxic"))


def with_url_verdicts(docs):
    pages_df = docs.withColumn("url", F.concat(F.lit("http://made.up/"), "text"))
    tokenized_df = tokenize_urls(pages_df, build_lexicon(docs))
    return filter_urls(
        tokenized_df, train_url_classifier(label_by_host_words(tokenized_df)), URL_RULES
    )


# Maps each case name to (operator, expected output doc IDs).
OPERATORS = {
    "language": (
        lambda df: identify_languages(df, train_language_network(df, steps=5)),
        ALL_DOC_IDS,
    ),
    "abuse": (
        lambda df: score_toxicity(df, train_toxicity_model(df, make_labels(df))),
        ALL_DOC_IDS,
    ),
    "ranking": (
        lambda df: flag_by_score_quantile(
            score_quality(df, train_on_labels(df, make_labels(df))), 0.5
        ),
        ALL_DOC_IDS,
    ),
    "rules": (
        lambda df: apply_quality_rules(df, train_quality_trees(df, make_labels(df))),
        ALL_DOC_IDS,
    ),
    "urls": (with_url_verdicts, ALL_DOC_IDS),
    "strings": (remove_repeated_strings, [FIRST, *MIDDLE, LAST, *NULL_DOC_IDS]),
    "passages": (remove_repeated_passages, [FIRST, *MIDDLE, LAST, *NULL_DOC_IDS]),
    "near copies": (drop_near_duplicates, [FIRST, *MIDDLE, *NULL_DOC_IDS]),
    "leaks": (
        lambda df: drop_contaminated(
            df, make_df(df.sparkSession, [(0, DUPLICATE_TEXT)], "benchmark")
        ),
        [*MIDDLE, *NULL_DOC_IDS],
    ),
    "mixture": (
        lambda df: mix_sources(df, [MixtureLevel("lang"), MixtureLevel("source")]),
        [FIRST, 4, 5, 6, LAST],
    ),
}
KEPT_BY_STAGE = {
    "toxicity": ALL_DOC_IDS,
    "near_dedup": [FIRST, *MIDDLE, *NULL_DOC_IDS],
    "substring_dedup": [FIRST, *MIDDLE, *NULL_DOC_IDS],
    "decontamination": [FIRST, *MIDDLE, LAST, *NULL_DOC_IDS],
    # Low-resource languages are upsampled to two epochs, so English gets one fewer short document.
    "mixing": [4, 4, 5, 5, 6, LAST],
}


@pytest.fixture(scope="module")
def results(spark, medium):
    """Run all cases concurrently, since a single case leaves most cores idle."""
    extra_columns = dict.fromkeys(
        INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES, F.lit("mine")
    )
    rows = {"odd": EDGE_CASE_ROWS, "empty": []}
    input_dfs = {
        kind: make_df(spark, rows[kind], "documents").withColumns(extra_columns)
        for kind in rows
    }
    jobs = {name: operator for name, (operator, _) in OPERATORS.items()}
    jobs |= {
        name: lambda docs, stage=stage: stage(spark, docs, medium)
        for name, stage in STAGES
    }

    def run_job(name, kind):
        return jobs[name](input_dfs[kind]).toArrow().sort_by("doc_id")

    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, kind): pool.submit(run_job, name, kind)
            for name in jobs
            for kind in input_dfs
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(results, name):
    table = results[name, "odd"].result()
    assert table["doc_id"].to_pylist() == OPERATORS[name][1]
    assert len({column.lower() for column in table.column_names}) == table.num_columns
    assert all(
        set(table[column].to_pylist()) == {"mine"} for column in INTERNAL_COLUMN_NAMES
    )
    assert "the greater text" in table["text"].to_pylist()
    if table["score"].type == "double":
        assert all(0 <= score <= 1 for score in table["score"].to_pylist())


@pytest.mark.parametrize("name", KEPT_BY_STAGE)
def test_stage_handles_edge_case_rows(results, name):
    table = results[name, "odd"].result()
    assert table["doc_id"].to_pylist() == KEPT_BY_STAGE[name]
    if name != "mixing":
        assert table.column_names == [
            *DOCUMENT_COLUMNS,
            *INTERNAL_COLUMN_NAMES,
            *OUTPUT_COLUMN_NAMES,
        ]
        assert all(
            set(table[column].to_pylist()) == {"mine"} for column in OUTPUT_COLUMN_NAMES
        )


@pytest.mark.parametrize("name", [*OPERATORS, *KEPT_BY_STAGE])
def test_empty_input_returns_empty_output_with_same_schema(results, name):
    empty_table, edge_case_table = (
        results[name, kind].result() for kind in ("empty", "odd")
    )
    assert (
        empty_table.num_rows == 0
        and empty_table.schema.types == edge_case_table.schema.types
    )


def test_rows_with_null_id_are_not_deduplicated(results):
    assert (
        results["passages", "odd"].result()["text"].to_pylist().count(DUPLICATE_TEXT)
        == 2
    )
    assert (
        results["strings", "odd"]
        .result()["remainder"]
        .to_pylist()
        .count(DUPLICATE_TEXT.encode())
        == 2
    )
