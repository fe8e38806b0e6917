"""Customer revenue rankings and recency, frequency and monetary (RFM) scores."""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME
from tallystar.functions.dates import date_literal
from tallystar.functions.money import safe_ratio
from tallystar.operators.frames import collect_aggregates
from tallystar.operators.joins import attach
from tallystar.operators.windows import compute_value_distribution, rank_distinct_values
from tallystar.scratch import materialize
from tallystar.sources import Source, SourceTables, open_source
from tallystar.warehouse.sales import (
    build_order_sales,
    sum_revenue,
    aggregate_by_customer,
)

SCORE_LEVELS = 5


def revenue_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue, rank and share of total revenue for each customer name."""
    tables = open_source(spark, source)
    account_totals = aggregate_by_customer(
        build_order_sales(tables, products=True), tables
    )
    revenue = F.col("ChiffreAffaires")
    customers = materialize(account_totals.groupBy("Client").agg(sum_revenue()))
    total_revenue = collect_aggregates(customers, total=F.sum(revenue)).total
    ranks = rank_distinct_values(customers, "revenue_rank", "ChiffreAffaires")
    ranked = attach(customers, ranks, ["ChiffreAffaires"])
    return ranked.withColumn("share", safe_ratio(revenue, F.lit(total_revenue)))


def compute_rfm(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Return days since the last order, order count and revenue per known customer with sales."""
    orders_by_customer = build_order_sales(tables).groupBy("CustomerID")
    return orders_by_customer.agg(
        F.datediff(date_literal(as_of), F.max("OrderDate")).alias("recency_days"),
        F.count("*").alias("NombreCommandes"),
        sum_revenue(),
    ).join(tables.customers, "CustomerID", "semi")


def customer_rfm_scores(
    spark: SparkSession, source: Source, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score customers with sales from 1 to 5 on recency, frequency and revenue.

    Scores are quintiles of the exact share of customers who rank lower. Equal values get equal
    scores, so each score is defined by its minimum value. These 15 thresholds are computed in one
    sort and then applied without a join.
    """
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("NombreCommandes"),
        "m_score": F.col("ChiffreAffaires"),
    }
    customers = materialize(compute_rfm(open_source(spark, source), as_of))
    unpivoted = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    bucket = F.expr(f"rows_below * {SCORE_LEVELS} div {max(customers.count(), 1)}")
    thresholds = (
        compute_value_distribution(unpivoted, ["measure"], "value")
        .groupBy("measure", (bucket + 1).alias("score"))
        .agg(F.min("value"))
    )
    score_exprs: dict[str, list[Column]] = defaultdict(list)
    for name, score, threshold in thresholds.collect():
        score_exprs[name].append(F.when(measures[name] >= threshold, score))
    return customers.withColumns(
        {name: F.array_max(F.array(F.lit(1), *score_exprs[name])) for name in measures}
    )
