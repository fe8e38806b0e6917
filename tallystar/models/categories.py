"""Predict a product's category from the words in its name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.text import fold_case
from tallystar.operators.joins import attach
from tallystar.operators.numbering import top_n_rows
from tallystar.scratch import materialize
from tallystar.sources import Source, open_source

# Pseudo-count added for each word, split across categories in proportion to their size.
_SMOOTHING = 10.0


def missing_category_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each product's category with naive Bayes, to impute missing labels and audit others.

    Scoring is leave-one-out: a product's own label is excluded from all counts, so accuracy on
    labeled products estimates accuracy on unlabeled ones. Products with no informative words fall
    back to the majority category.
    """
    tables = open_source(spark, source)
    named_categories_df = tables.categories.where(F.isnotnull("CategoryName"))
    labels_df = named_categories_df.select(
        "CategoryID", F.col("CategoryID").alias("known_category")
    )
    words = F.regexp_extract_all(
        fold_case(F.col("ProductName")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    products_df = materialize(
        tables.products.join(labels_df, "CategoryID", "left").select(
            "ProductID", "known_category", F.array_distinct(words).alias("words")
        )
    )
    product_words_df = products_df.select(
        "ProductID", "known_category", F.explode("words").alias("word")
    )
    category = F.col("known_category").alias("category")
    category_sizes_df = (
        products_df.groupBy(category).agg(F.count("*").alias("size")).dropna()
    )
    word_counts_df = product_words_df.groupBy("word", category).agg(
        F.count("*").alias("with_word")
    )

    self_count = F.col("known_category").eqNullSafe(F.col("category")).cast("int")
    is_labeled = F.isnotnull("known_category")
    other_labeled_count = products_df.where(is_labeled).count() - is_labeled.cast("int")
    prior = F.col("prior")
    evidence = F.log1p((F.col("with_word") - self_count) / (_SMOOTHING * prior))
    scores_df = (
        attach(
            product_words_df,
            attach(word_counts_df, category_sizes_df, ["category"]),
            ["word"],
        )
        .where(F.col("with_word") > self_count)
        .withColumn("prior", (F.col("size") - self_count) / other_labeled_count)
        .groupBy("ProductID", "category")
        .agg(F.round(F.log(F.max(prior)) + F.sum(evidence), 9).alias("score"))
    )
    top_category_df = top_n_rows(
        scores_df, 1, [F.desc("score"), "category"], per=["ProductID"]
    )
    prediction = F.coalesce(
        "category", _leave_one_out_majority(category_sizes_df)
    ).alias("predicted_category")
    return products_df.join(top_category_df, "ProductID", "left").select(
        "ProductID", "known_category", prediction
    )


def _leave_one_out_majority(category_sizes_df: DataFrame) -> Column:
    """Return the majority category after excluding the product's own label.

    Only the two largest categories can qualify, so only those are collected.
    """
    candidates = [
        F.struct(
            (F.col("known_category").eqNullSafe(category).cast("int") - size).alias(
                "deficit"
            ),
            F.lit(category).cast("long").alias("category"),
        )
        for category, size in category_sizes_df.orderBy(
            F.desc("size"), "category"
        ).take(2)
    ]
    return F.array_min(F.array(*candidates))["category"] if candidates else F.lit(None)
