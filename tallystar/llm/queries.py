"""Queries that run each operator with its default settings on the tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.corpus import is_held_out, read_table
from tallystar.llm.decontamination import flag_contaminated
from tallystar.llm.language_id import identify_languages, train_language_network
from tallystar.llm.near_dedup import near_duplicate_classes
from tallystar.llm.paragraph_dedup import remove_repeated_passages
from tallystar.llm.quality_ranking import (
    flag_by_score_quantile,
    score_quality,
    train_on_labels,
)
from tallystar.llm.quality_rules import apply_quality_rules, train_quality_trees
from tallystar.llm.recipe import QUALITY_QUANTILE, URL_RULES, apply_standard_mixture
from tallystar.llm.segmentation import build_lexicon
from tallystar.llm.suffix_dedup import remove_repeated_strings
from tallystar.llm.tiles import Similarity
from tallystar.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallystar.llm.url_filter import (
    UNWANTED_WORDS,
    filter_urls,
    label_by_host_words,
    tokenize_urls,
    train_url_classifier,
    strip_html_tags,
)
from tallystar.scratch import materialize
from tallystar.sources.tables import FolderPath


def document_languages(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Predict each document's language with a model trained on the training split."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, train_language_network(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_string_removal(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize each result."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return remove_repeated_strings(_read_texts(spark, folder), length=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("remainder")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def train_toxicity_model_from_folder(
    spark: SparkSession, folder: FolderPath
) -> ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the held-out split."""
    return train_toxicity_model(
        _read_texts(spark, folder), _read_training_labels(spark, folder)
    )


def toxicity_scores(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Score each document's toxicity, classifying scores of at least 0.3 as toxic."""
    scored = score_toxicity(
        _read_texts(spark, folder), train_toxicity_model_from_folder(spark, folder)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Allow or block each page using the default rules, falling back to a URL token classifier."""
    pages = read_table(spark, folder, "pages")
    lexicon = build_lexicon(
        pages.select(strip_html_tags("html").alias("text")), UNWANTED_WORDS
    )
    urls = tokenize_urls(pages.select("page_id", "url"), lexicon)
    classified = filter_urls(
        urls, train_url_classifier(label_by_host_words(urls)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "tokens"
    )


def source_mixture(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Mix the documents using the default domain, language and source weights."""
    return apply_standard_mixture(read_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Remove passages of 50 or more words with an exact or near duplicate in an earlier document."""
    return remove_repeated_passages(_read_texts(spark, folder))


def quality_scores(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Score document quality. Scores >= 0.7 are classed as good; the bottom decile is not `kept`."""
    docs = _read_texts(spark, folder)
    scored = score_quality(
        docs, train_on_labels(docs, _read_training_labels(spark, folder))
    )
    ranked = flag_by_score_quantile(
        materialize(scored.select("doc_id", "score")), QUALITY_QUANTILE
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return ranked.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "kept"
    )


def benchmark_contamination(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two word substitutions."""
    return flag_contaminated(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )


def near_duplicate_components(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.85."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return near_duplicate_classes(_read_texts(spark, folder), similarity)


def quality_verdicts(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Flag each document as kept or rejected based on length, repetition and model score."""
    docs = _read_texts(spark, folder)
    model = train_quality_trees(docs, _read_training_labels(spark, folder))
    return apply_quality_rules(docs, model).drop("text")


QUERIES = {
    query.__name__: query
    for query in (
        document_languages,
        toxicity_scores,
        quality_scores,
        quality_verdicts,
        url_verdicts,
        near_duplicate_components,
        repeated_passage_removal,
        repeated_string_removal,
        benchmark_contamination,
        source_mixture,
    )
}


def _read_texts(spark: SparkSession, folder: FolderPath) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _read_training_labels(spark: SparkSession, folder: FolderPath) -> DataFrame:
    return read_table(spark, folder, "labels").where(~is_held_out())
