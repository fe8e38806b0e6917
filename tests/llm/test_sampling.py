"""Tests that training samples respect size limits and held-out labels never leak into training."""

import pytest
from pyspark.sql import functions as F

from tallystar.llm import queries
from tallystar.llm.corpus import is_held_out, read_table
from tallystar.llm.sampling import SampleBounds, draw_stratified_sample
from tests.llm.invented import collect_by_doc_id, documents, make_df


@pytest.fixture(scope="module")
def corpus(spark):
    labels = [(n, 1, int(n < 100)) for n in range(1_200)] + [
        (None, 1, 1),
        (5, 1, None),
        (5, 1, 0),
    ]
    return documents(spark, [f"{n:010}" for n in range(1_000)]), make_df(
        spark, labels, "labels"
    )


def test_stratified_sample_balances_and_reweights_classes(corpus):
    docs, labels = corpus
    sample = draw_stratified_sample(
        docs.union(docs), labels, "toxic", SampleBounds(documents=160)
    )
    assert sample.texts.to_pylist() == [f"{n:010}" for n in sample.ids]
    assert len(set(sample.ids)) == 160 and 60 < sample.labels.sum() < 100
    assert sample.labels.tolist() == (sample.ids < 100).tolist()
    assert sample.weights @ sample.labels / 160 == pytest.approx(0.1)
    repartitioned_sample = draw_stratified_sample(
        docs.repartition(5), labels, "toxic", SampleBounds(documents=160)
    )
    assert repartitioned_sample.ids.tolist() == sample.ids.tolist()


@pytest.mark.parametrize(
    ("bounds", "drawn"), [(SampleBounds(text_bytes=255), 25), (SampleBounds(), 1_000)]
)
def test_sample_size_is_maximal_within_bounds(corpus, bounds, drawn):
    assert len(draw_stratified_sample(*corpus, "toxic", bounds).texts) == drawn


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.toxicity_scores, queries.quality_scores],
)
def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path, query):
    corrupted_labels = {
        "documents": {"lang": F.lit("xx"), "source": F.lit("other")},
        "labels": {"toxic": 1 - F.col("toxic"), "quality": 1 - F.col("quality")},
    }
    for table, overrides in corrupted_labels.items():
        df = read_table(spark, small, table)
        for column, value in overrides.items():
            df = df.withColumn(
                column, F.when(is_held_out(), value).otherwise(df[column])
            )
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    expected = collect_by_doc_id(query(spark, small), "score")
    assert collect_by_doc_id(query(spark, tmp_path), "score") == pytest.approx(expected)
