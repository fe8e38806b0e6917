"""Corpus table schemas, and helpers for reading, splitting and deduplicating documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.operators.joins import attach
from tallystar.session import enable_skew_join_optimization, tune_shuffle_partitions
from tallystar.sources.tables import FolderPath, ParquetFolder

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
DOCUMENT_COLUMNS = tuple(
    column.split()[0] for column in CORPUS_SCHEMAS["documents"].split(",")
)


def read_table(spark: SparkSession, folder: FolderPath, name: str) -> DataFrame:
    """Read a `CORPUS_SCHEMAS` table from `<folder>/<name>.parquet`. Missing columns are null."""
    tune_shuffle_partitions(spark, ParquetFolder(spark, folder).size(name))
    return spark.read.parquet(f"{folder}/{name}.parquet").to(
        StructType.fromDDL(CORPUS_SCHEMAS[name])
    )


def is_held_out() -> Column:
    """Flag the 25% of documents that are held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, as expected by the operators that compare documents.

    Among rows that share a `doc_id`, the one whose text sorts last is kept, with ties broken
    deterministically. Rows with a null id are all kept.
    """
    enable_skew_join_optimization(docs.sparkSession)
    counts = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = counts.where(F.col("count") > 1).select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    sort_key = F.struct("text", F.to_json(F.struct("*")))
    duplicate_rows = attach(docs, duplicate_ids, ["doc_id"], "left_semi")
    deduplicated = (
        duplicate_rows.select(
            "doc_id", F.struct("*").alias("row"), sort_key.alias("rank")
        )
        .groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
    )
    return attach(docs, duplicate_ids, ["doc_id"], "left_anti").union(
        deduplicated.select("row.*")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from the rows with a non-null id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
