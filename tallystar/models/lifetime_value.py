"""Estimate customer lifetime value (CLV).

The model is of the "buy till you die" family (Schmittlein, Morrison and Colombo, 1987). Each active
customer has their own weekly order probability and may churn permanently, unobserved, in any week.
Inactivity that is long relative to their order rate indicates churn. Counting weeks instead of
orders prevents a weekend gap from being mistaken for churn in high-frequency customers.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import EXTRACT_TIME
from tallystar.functions.dates import timestamp_ntz_literal, whole_days_between
from tallystar.operators.frames import array_literal, collect_aggregates
from tallystar.operators.numbering import number_rows
from tallystar.scratch import checkpoint_frame
from tallystar.sources import Source, SourceTables, open_source
from tallystar.warehouse.sales import build_order_sales, sum_revenue

_WEEKS_PER_YEAR = 365.25 / 7

# Prior weight, in order weeks, for shrinking each customer's order rate and spend toward the mean.
_PRIOR_ORDER_WEEKS = 1

# Candidate weekly churn probabilities, covering mean lifetimes from a month to about 40 years.
_CHURN_PROBABILITY_GRID = [2 ** (-step / 4) / 4 for step in range(37)]


def customer_lifetime_value(
    spark: SparkSession,
    source: Source,
    as_of: datetime = EXTRACT_TIME,
    horizon_weeks: int = 52,
    yearly_discount: float = 0.10,
) -> DataFrame:
    """Rank the customers with sales before `as_of` by their expected future revenue.

    Each row has the customer's historical metrics, `active_probability`, `yearly_revenue` while
    active, `horizon_revenue` for the next `horizon_weeks`, the discounted `lifetime_value` and its
    rank as `sort_position`.
    """
    customers_df = _with_order_rate_and_spend(
        checkpoint_frame(_summarize_customer_history(open_source(spark, source), as_of))
    )
    churn_prob = _fit_churn_probability(customers_df)
    retention_prob = 1 - churn_prob
    active_likelihood, churned_likelihood = _inactivity_likelihoods(F.lit(churn_prob))
    active_prob = active_likelihood / (active_likelihood + churned_likelihood)
    weekly_revenue = F.col("pace") * F.col("spending")
    weeks_in_horizon = retention_prob * (1 - retention_prob**horizon_weeks) / churn_prob
    discounted_weeks = retention_prob / (
        (1 + yearly_discount) ** (1 / _WEEKS_PER_YEAR) - retention_prob
    )
    clv_df = customers_df.select(
        "CustomerID",
        "NombreCommandes",
        "ChiffreAffaires",
        "idle_weeks",
        active_prob.alias("active_probability"),
        (weekly_revenue * _WEEKS_PER_YEAR).alias("yearly_revenue"),
        (active_prob * weekly_revenue * weeks_in_horizon).alias("horizon_revenue"),
        (active_prob * weekly_revenue * discounted_weeks).alias("lifetime_value"),
    )
    return number_rows(
        clv_df, "sort_position", [F.desc("lifetime_value"), "CustomerID"]
    )


def _summarize_customer_history(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Aggregate each known customer's sales before `as_of`, counting weeks back from that time."""
    as_of_ts = timestamp_ntz_literal(as_of)
    return (
        build_order_sales(tables)
        .where(F.col("OrderDate") < as_of_ts)
        .withColumn(
            "week", F.floor(whole_days_between(F.col("OrderDate"), as_of_ts) / 7)
        )
        .groupBy("CustomerID")
        .agg(
            F.count("*").alias("NombreCommandes"),
            sum_revenue(),
            F.count_distinct("week").alias("order_weeks"),
            (F.max("week") - F.min("week")).alias("active_weeks"),
            F.min("week").alias("idle_weeks"),
        )
        .join(tables.customers, "CustomerID", "semi")
    )


def _with_order_rate_and_spend(history_df: DataFrame) -> DataFrame:
    """Add `pace` (weekly order probability while active) and `spending` (spend per order week)."""
    order_weeks = F.col("order_weeks")
    active_weeks = F.col("active_weeks")
    total_spend = F.greatest(F.col("ChiffreAffaires").cast("double"), F.lit(0.0))
    global_means = collect_aggregates(
        history_df,
        pace=(F.zeroifnull(F.sum(order_weeks - 1)) + 1)
        / (F.zeroifnull(F.sum(active_weeks)) + 2),
        spending=F.zeroifnull(F.avg(total_spend / order_weeks)),
    )
    prior_weight = _PRIOR_ORDER_WEEKS
    return history_df.withColumns(
        {
            "pace": (order_weeks - 1 + prior_weight)
            / (active_weeks + prior_weight / global_means.pace),
            "spending": (total_spend + prior_weight * global_means.spending)
            / (order_weeks + prior_weight),
        }
    )


def _inactivity_likelihoods(churn_prob: Column) -> tuple[Column, Column]:
    """Return the probabilities of no orders in `idle_weeks` and being (still active, churned)."""
    idle_week_prob = (1 - churn_prob) * (1 - F.col("pace"))
    active_likelihood = idle_week_prob ** F.col("idle_weeks")
    return active_likelihood, churn_prob * (1 - active_likelihood) / (
        1 - idle_week_prob
    )


def _fit_churn_probability(customers_df: DataFrame) -> float:
    """Find the maximum-likelihood weekly churn probability with a single-pass grid search."""
    churn_prob = F.col("leaving")
    active_likelihood, churned_likelihood = _inactivity_likelihoods(churn_prob)
    log_likelihood = F.col("active_weeks") * F.log1p(-churn_prob) + F.log(
        active_likelihood + churned_likelihood
    )
    grid_df = customers_df.withColumn(
        "leaving", F.explode(array_literal(_CHURN_PROBABILITY_GRID, "double"))
    )
    log_likelihoods = dict(
        grid_df.groupBy(churn_prob).agg(F.sum(log_likelihood)).collect()
    )
    return max(
        log_likelihoods, key=log_likelihoods.get, default=_CHURN_PROBABILITY_GRID[0]
    )
