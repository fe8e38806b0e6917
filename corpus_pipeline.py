"""Build a training data mixture from raw documents in five stages.

    python corpus_pipeline.py FOLDER OUTPUT

Each stage takes the Spark session, the output of the previous stage, and the corpus folder, which
contains the labels and the benchmark. All stages except the last preserve their input columns,
regardless of column names. Null or empty text passes every filter but contributes no tokens to the
mixture. From the second stage on, rows that share a `doc_id` are treated as one document, and
deduplication keeps the document with the lowest id. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.batches import settled
from tallystar.llm.corpus import DOCUMENT_COLUMNS, read_table
from tallystar.llm.decontamination import drop_contaminated
from tallystar.llm.near_dedup import drop_near_duplicates
from tallystar.llm.paragraph_dedup import remove_repeated_passages
from tallystar.llm.queries import train_toxicity_model_from_folder
from tallystar.llm.recipe import apply_standard_mixture
from tallystar.llm.toxicity import score_toxicity
from tallystar.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _preserve_columns(stage: Stage) -> Stage:
    """Alias extra columns during a stage to avoid name collisions, and drop any columns it adds."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        columns = docs.columns
        aliases = [
            name if name in DOCUMENT_COLUMNS else f"extra_{i}"
            for i, name in enumerate(columns)
        ]
        return stage(spark, docs.toDF(*aliases), sf_dir).select(*aliases).toDF(*columns)

    return wrapper


@_preserve_columns
def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return score_toxicity(docs, train_toxicity_model_from_folder(spark, sf_dir)).where(
        F.col("predicted") == 0
    )


@_preserve_columns
def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with a 5-word shingle similarity of at least 80%."""
    return drop_near_duplicates(docs)


@_preserve_columns
def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, dropping any document that loses all its words."""
    has_removed_words = F.col("n_removed_words") > 0
    return (
        remove_repeated_passages(docs)
        .where(~has_removed_words | (F.col("n_removed_words") < F.col("n_words")))
        .withColumn(
            "n_chars",
            F.when(has_removed_words, F.length("text")).otherwise(F.col("n_chars")),
        )
    )


@_preserve_columns
def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap any item in the corpus benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to match the target weights for domains, languages and sources."""
    return apply_standard_mixture(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written to the shared folder as Parquet and deleted once the next stage's
    output has been written.
    """
    return _run_stages(spark, STAGES, sf_dir)


@settled
def _run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    *upstream, (_, stage) = stages
    docs = (
        _run_stages(spark, upstream, sf_dir)
        if upstream
        else read_table(spark, sf_dir, "documents")
    )
    return stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder with the corpus tables")
    parser.add_argument("output", help="a new folder for the mixture")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
