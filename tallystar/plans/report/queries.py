"""Standalone queries that compute each part of the report directly from the source tables.

Each query aggregates at the coarsest grain it can, so only the summary queries incur a shuffle at
the full summary grain.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME
from tallystar.functions.dates import absolute_month_index
from tallystar.functions.money import MONEY_TYPE
from tallystar.operators.frames import collect_distinct_values
from tallystar.operators.numbering import number_rows
from tallystar.plans.report import charts, summary
from tallystar.plans.report.headline import (
    compute_headline_kpis,
    format_headline_labels,
)
from tallystar.plans.report.summary import MEASURE_COLUMNS, NAME_COLUMNS, PERIOD_COLUMNS
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import (
    build_line_sales,
    build_order_sales,
    sum_revenue,
    aggregate_by_customer,
)


def sales_star_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sales line with its customer, country, product and category names."""
    amount = F.col("ChiffreAffaires").try_cast(MONEY_TYPE)
    lines = _load_star(spark, source).withColumn("MontantVente", amount)
    return lines.drop("ChiffreAffaires", "DateChargement")


def monthly_summary(
    spark: SparkSession, source: Source, load_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate revenue, quantity and order count by customer, product and load month."""
    return summary.summarize_by_month(_load_star(spark, source, load_time), "load")


def monthly_summary_by_order_date(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue, quantity and order count by customer, product and order month."""
    return summary.summarize_by_month(_load_star(spark, source), "order")


def alltime_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customer-product pairs by all-time revenue."""
    pair_totals = summary.summarize(_load_star(spark, source))
    return number_rows(
        pair_totals, "sort_position", charts.revenue_ranking_order(*NAME_COLUMNS)
    )


def latest_summary_rows(
    spark: SparkSession,
    source: Source,
    load_time: datetime = EXTRACT_TIME,
    count: int = 1000,
) -> DataFrame:
    """Return the latest `count` summary rows for each time axis, in deterministic order."""
    by_order = monthly_summary_by_order_date(spark, source)
    # Each order falls in one month, so the monthly rows roll up to load totals without a second join.
    by_load = (
        by_order.groupBy(*NAME_COLUMNS)
        .agg(
            sum_revenue(),
            *(F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS[1:])
        )
        .withColumns({"Annee": F.lit(load_time.year), "Mois": F.lit(load_time.month)})
    )

    def select_latest(time_axis: str, df: DataFrame) -> DataFrame:
        return summary.get_latest_rows(df, count).select(
            F.lit(time_axis).alias("time_axis"),
            "sort_position",
            *PERIOD_COLUMNS,
            *NAME_COLUMNS,
            *MEASURE_COLUMNS
        )

    return select_latest("load", by_load).unionByName(select_latest("order", by_order))


def summary_preview(
    spark: SparkSession, source: Source, load_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the first ten rows and six columns of the summary, as shown in the report's data table."""
    return summary.preview(monthly_summary(spark, source, load_time))


def summary_profile(
    spark: SparkSession, source: Source, load_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the summary's year range and customer, product and row counts for each time axis.

    Sales are grouped once, by the name columns. Each group's months are stored as bitmaps of 64
    months each, so Spark can use hash aggregation where `collect_set` would require a sort.
    """
    tables = open_source(spark, source)
    month_index = absolute_month_index("OrderDate")
    bucket = F.shiftright(month_index, 6)
    month_bit = F.call_function("shiftleft", F.lit(1).cast("long"), month_index)
    bucket_ids = collect_distinct_values(tables.order_headers, bucket)
    bitmaps = (
        F.bit_or(F.when(bucket == bucket_id, month_bit).otherwise(0))
        for bucket_id in bucket_ids
    )
    month_count = sum(map(F.bit_count, bitmaps), F.lit(0))
    year = F.year("OrderDate")
    name_groups = (
        build_line_sales(tables, customers=True, categories=True)
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.min(year).alias("Annee"),
            F.max(year).alias("last_year"),
            month_count.alias("months"),
        )
    )
    by_order = summary.profile(
        name_groups, F.count("*").alias("name_groups"), rows=F.col("months")
    )
    load_year = F.when(F.col("summary_rows") > 0, load_time.year)
    expanded_df = _expand_time_axes(
        by_order,
        first_year=load_year,
        last_year=load_year,
        summary_rows=F.col("name_groups"),
    )
    return expanded_df.drop("name_groups")


def sales_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, reported and distinct-order counts and baskets, and the top customer and country."""
    return _load_headline_figures(spark, source).select(
        "ChiffreAffaires",
        "NombreCommandes",
        "PanierMoyen",
        "distinct_orders",
        "true_basket",
        "best_customer",
        "best_country",
    )


def report_labels(
    spark: SparkSession, source: Source, report_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Format the headline KPIs and the report timestamp as display strings."""
    return _load_headline_figures(spark, source).select(
        *format_headline_labels(report_time)
    )


def revenue_by_year(
    spark: SparkSession, source: Source, load_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate revenue by year for each time axis."""
    by_order = charts.yearly_revenue(_load_customer_totals(spark, source, "Annee"))
    expanded_df = _expand_time_axes(by_order, Annee=F.lit(load_time.year))
    return expanded_df.groupBy("time_axis", "Annee").agg(sum_revenue())


def top_customer_share(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top customers, grouped by name, with each one's share of their combined revenue."""
    return charts.top_customers(_load_customer_totals(spark, source), count)


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Rank product categories by revenue."""
    return charts.category_ranking(_load_star(spark, source))


def revenue_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue by country and by customer within it, with colour values for a treemap."""
    return charts.country_tree(_load_customer_totals(spark, source))


def _load_star(
    spark: SparkSession, source: Source, load_time: datetime = EXTRACT_TIME
) -> DataFrame:
    return summary.join_source_star(open_source(spark, source), load_time)


def _load_customer_totals(
    spark: SparkSession, source: Source, *group_cols: str
) -> DataFrame:
    tables = open_source(spark, source)
    return aggregate_by_customer(
        build_order_sales(tables, products=True), tables, per=group_cols
    )


def _load_headline_figures(spark: SparkSession, source: Source) -> DataFrame:
    tables = open_source(spark, source)
    # An order has one customer, so the summary counts it once per product name and category.
    times_counted = F.count_distinct(F.struct("Produit", "Categorie")).alias(
        "times_counted"
    )
    orders = build_order_sales(tables, times_counted, categories=True)
    order_counts = F.sum("times_counted").alias("NombreCommandes"), F.count("*").alias(
        "distinct_orders"
    )
    return compute_headline_kpis(aggregate_by_customer(orders, tables, *order_counts))


def _expand_time_axes(by_order: DataFrame, **load_overrides: Column) -> DataFrame:
    """Duplicate the order-axis rows for the load axis, overriding the given columns in the copies."""
    is_load = F.col("time_axis") == "load"
    expanded_df = by_order.select(
        F.explode(F.lit(["load", "order"])).alias("time_axis"), "*"
    )
    for name, value in load_overrides.items():
        expanded_df = expanded_df.withColumn(
            name, F.when(is_load, value).otherwise(F.col(name))
        )
    return expanded_df
