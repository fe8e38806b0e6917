"""Tests for the queries against their reference SQL, and for the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallystar.llm import queries
from tallystar.llm.__main__ import main
from tests.llm.invented import replace_words, words
from tests.support.comparison import assert_matches_definition, collect_rows


def ruled_urls(spark, folder):
    verdicts_df = queries.url_verdicts(spark, folder).drop("score", "tokens")
    return verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )


def fixed_quality_rules(spark, folder):
    return queries.quality_verdicts(spark, folder).drop("kept", "score")


QUERIES_WITH_SQL = (
    queries.repeated_string_removal,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    ruled_urls,
    fixed_quality_rules,
)


@pytest.fixture(scope="module")
def untidy(tmp_path_factory):
    """Write synthetic tables with mismatched types and missing columns, as another tool might."""
    long_text = " ".join(words("long", 80, letters="aébç😀"))
    repeated_lines = "x <y> z\nx <y> z\n\xa0\n\xa0"
    texts = [
        None,
        "",
        " \r\n\v",
        "A  b",
        "a\tB",
        repeated_lines,
        long_text,
        replace_words(long_text, [9]),
    ]
    urls = [
        None,
        "",
        "a.net/",
        "x://A.NET/é%zz",
        "x://example.net/en/%41",
        "x://a.org/fr?/",
    ]
    tables = {
        "documents": {"doc_id": range(8), "text": texts, "lang": [None] * 8},
        "labels": {"doc_id": range(8), "quality": [0, 1] * 4, "toxic": [None] * 8},
        "benchmark": {
            "item_id": [1, 2],
            "text": [" ".join(long_text.split()[5:14]), None],
        },
        "pages": {"page_id": range(6), "url": urls, "html": [None] * 6},
    }
    folder = tmp_path_factory.mktemp("untidy")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["small", "untidy"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_definition(query(spark, folder), query.__name__, folder)


def test_cli_writes_query_result(spark, untidy, tmp_path):
    main(["document_languages", untidy, f"{tmp_path}/languages"])
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/languages"), "lang_pred")
        == [("und",)] * 8
    )
