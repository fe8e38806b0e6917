"""The sales summary, from which all report metrics are derived.

Rows are grouped by name rather than ID, so the report merges customers or products that share a name.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    date_key,
    month_key,
    month_name,
    date_key_to_month_key,
    timestamp_ntz_literal,
)
from tallystar.operators.frames import in_shares, estimate_num_partitions
from tallystar.operators.joins import attach
from tallystar.operators.numbering import number_rows, top_n_rows
from tallystar.scratch import materialize
from tallystar.sources import SourceTables
from tallystar.warehouse.sales import build_line_sales, sum_revenue

# "load" dates a sale by load time, so a whole load falls in one month; "order" uses the order date.
TimeAxis = Literal["load", "order"]

PERIOD_COLUMNS = ("Annee", "Mois")
NAME_COLUMNS = ("Client", "Pays", "Produit", "Categorie")
MEASURE_COLUMNS = ("ChiffreAffaires", "QuantiteVendue", "NombreCommandes")

_STAR_COLUMNS = (
    "OrderID",
    "ProductID",
    "CustomerID",
    "TempsID",
    *NAME_COLUMNS,
    "Quantite",
)


def join_stored_star(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join the stored fact table to the customer and product dimensions, dropping orphaned sales."""
    customer_dim = customers.selectExpr(
        "CustomerID", "CompanyName AS Client", "Country AS Pays"
    )
    product_dim = products.selectExpr(
        "ProductID", "ProductName AS Produit", "CategoryName AS Categorie"
    )
    joined_df = fact.join(customer_dim, "CustomerID").join(product_dim, "ProductID")
    return joined_df.select(
        *_STAR_COLUMNS, F.col("MontantVente").alias("ChiffreAffaires"), "DateChargement"
    )


def join_source_star(tables: SourceTables, load_time: datetime) -> DataFrame:
    """Build the same columns as `join_stored_star` directly from the source tables."""
    sales = build_line_sales(tables, customers=True, categories=True).withColumns(
        {"TempsID": date_key("OrderDate"), "Quantite": F.col("Quantity")}
    )
    return sales.select(
        *_STAR_COLUMNS,
        "ChiffreAffaires",
        timestamp_ntz_literal(load_time).alias("DateChargement"),
    )


def summarize(
    star_df: DataFrame, keys: Sequence[str] = NAME_COLUMNS, tasks: int | None = None
) -> DataFrame:
    """Aggregate revenue, quantity and distinct order count by `keys`, over all time by default.

    There are nearly as many groups as sales, so `tasks` can split them into partitions of bounded
    size. Without it, orders are counted within the existing partitions, which saves a shuffle after
    a join on the order key.
    """
    measures = (
        sum_revenue(),
        F.sum("Quantite").alias("QuantiteVendue"),
        F.count_distinct("OrderID").alias("NombreCommandes"),
    )
    if tasks is None:
        return star_df.groupBy(*keys).agg(*measures)
    return (
        in_shares(star_df, *keys, "OrderID", tasks=tasks)
        .groupBy(*keys, "_share")
        .agg(*measures)
        .transform(in_shares, *keys, tasks=tasks)
        .groupBy(*keys, "_share")
        .agg(
            sum_revenue(),
            *(F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS[1:]),
        )
        .drop("_share")
    )


def summarize_by_month(
    star_df: DataFrame, time_axis: TimeAxis = "load", tasks: int | None = None
) -> DataFrame:
    """Aggregate sales by month, customer, country, product and category."""
    month_by_axis = {
        "load": month_key("DateChargement"),
        "order": date_key_to_month_key(F.col("TempsID")),
    }
    if time_axis not in month_by_axis:
        raise ValueError(f"The time axis is 'load' or 'order', not {time_axis!r}")
    year_month = month_by_axis[time_axis]
    with_period = star_df.withColumns(
        {"Annee": F.floor(year_month / 100).cast("int"), "Mois": year_month % 100}
    )
    return summarize(with_period, [*PERIOD_COLUMNS, *NAME_COLUMNS], tasks).select(
        *PERIOD_COLUMNS,
        month_name(F.col("Mois")).alias("NomMois"),
        *NAME_COLUMNS,
        *MEASURE_COLUMNS,
    )


def summarize_warehouse(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    time_axis: TimeAxis = "load",
) -> DataFrame:
    """Build the monthly summary from a stored warehouse.

    Names are several times larger than the rest of a sales row, so they are dictionary-encoded
    until after the aggregation. Customers use a shuffle hash join to avoid sorting skewed keys.
    """
    customers, customer_lookup = _dictionary_encode_names(
        customers, "CustomerID", "CompanyName", "Country"
    )
    products, product_lookup = _dictionary_encode_names(
        products, "ProductID", "ProductName", "CategoryName"
    )
    star_df = join_stored_star(fact, customers.hint("shuffle_hash"), products)
    encoded_summary = summarize_by_month(
        star_df, time_axis, estimate_num_partitions(fact)
    )
    return (
        encoded_summary.selectExpr(
            *PERIOD_COLUMNS, "Client AS buyer", "Produit AS good", *MEASURE_COLUMNS
        )
        .join(
            customer_lookup.toDF("Client", "Pays", "buyer").hint("shuffle_hash"),
            "buyer",
        )
        .join(product_lookup.toDF("Produit", "Categorie", "good"), "good")
        .withColumn("NomMois", month_name(F.col("Mois")))
        .select(*encoded_summary.columns)
    )


def _dictionary_encode_names(
    dim_df: DataFrame, key_col: str, name_col: str, group_col: str
) -> tuple[DataFrame, ...]:
    """Encode each (`name_col`, `group_col`) pair as an integer; return the dimension and lookup table."""
    lookup_df = materialize(
        number_rows(dim_df.select(name_col, group_col).distinct(), "number")
    )
    encoded_df = attach(dim_df, lookup_df, [name_col, group_col]).select(
        key_col, F.col("number").alias(name_col)
    )
    return materialize(encoded_df).withColumn(group_col, F.lit(0)), lookup_df


def get_latest_rows(summary: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` summary rows with `sort_position`, ordered by name within a month."""
    return top_n_rows(
        summary,
        count,
        [*map(F.desc, PERIOD_COLUMNS), *map(F.asc_nulls_last, NAME_COLUMNS)],
    )


def preview(summary: DataFrame, rows: int = 10, columns: int = 6) -> DataFrame:
    """Return the latest `rows` rows and first `columns` columns of a monthly summary."""
    return get_latest_rows(summary, rows).select(*summary.columns[:columns])


def profile(summary: DataFrame, *more: Column, rows: Column | int = 1) -> DataFrame:
    """Return a summary's year range, its customer, product and row counts, and any `more` aggregates.

    The year range is null if the input has no year column. Pre-aggregated input is supported if
    `rows` gives the number of summary rows each input row represents. A row that spans several
    years must have the first in `Annee` and the last in `last_year`.
    """
    first_year = (
        F.col("Annee") if "Annee" in summary.columns else F.lit(None).cast("int")
    )
    last_year = F.col("last_year") if "last_year" in summary.columns else first_year
    return summary.agg(
        F.min(first_year).alias("first_year"),
        F.max(last_year).alias("last_year"),
        F.count_distinct("Client").alias("customer_names"),
        F.count_distinct("Produit").alias("product_names"),
        F.zeroifnull(F.sum(F.lit(rows))).alias("summary_rows"),
        *more,
    )
