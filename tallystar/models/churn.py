"""Predict customer churn from order history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.clock import TRAINING_CUTOFF
from tallystar.functions.dates import timestamp_ntz_literal
from tallystar.models.linear import FeatureSpec, fit_logistic_regression
from tallystar.sources import Source, SourceTables, open_source


def customer_churn_prediction(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = TRAINING_CUTOFF,
    quiet_days: int = 180,
) -> DataFrame:
    """Predict the probability that each customer places no order in the `quiet_days` from `cutoff`.

    The model is trained on a snapshot taken `quiet_days` earlier, whose labels are known by the
    cutoff. Later orders are only used to populate `churned` for evaluation.
    """
    tables = open_source(spark, source)
    horizon = timedelta(days=quiet_days)
    idle_days = F.col("idle_days")
    age_days = F.col("age_days")
    order_count = F.col("past_orders")
    # Orders per day while the customer was active, smoothed for short histories.
    order_rate = order_count / (age_days - idle_days + quiet_days / 2)
    features = FeatureSpec(
        {
            "idle": F.log1p(idle_days),
            "age": F.log1p(age_days),
            "orders": F.log(order_count),
            "recent_orders": F.log1p("recent_orders"),
            "orders_missed": F.log1p(idle_days * order_rate),
            "chance_of_a_pause": F.exp(-order_rate * quiet_days),
        }
    )
    training_df, scoring_df = (
        _build_churn_snapshot(tables, as_of, horizon)
        for as_of in (cutoff - horizon, cutoff)
    )
    churn_probability = fit_logistic_regression(training_df, F.col("churned"), features)
    return scoring_df.select(
        "CustomerID",
        "past_orders",
        "churned",
        churn_probability.alias("churn_probability"),
    )


def _build_churn_snapshot(
    tables: SourceTables, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Aggregate each known customer's orders before `as_of` and label churn over `horizon`."""
    order_date = F.col("OrderDate")
    as_of_ts = timestamp_ntz_literal(as_of)
    past_order_date = F.when(order_date < as_of_ts, order_date)
    return (
        tables.order_headers.where(order_date < timestamp_ntz_literal(as_of + horizon))
        .groupBy("CustomerID")
        .agg(
            F.count(past_order_date).alias("past_orders"),
            F.count_if(past_order_date >= timestamp_ntz_literal(as_of - horizon)).alias(
                "recent_orders"
            ),
            F.datediff(as_of_ts, F.max(past_order_date)).alias("idle_days"),
            F.datediff(as_of_ts, F.min(past_order_date)).alias("age_days"),
            (F.max(order_date) < as_of_ts).alias("churned"),
        )
        .where(F.col("past_orders") > 0)
        .join(tables.customers, "CustomerID", "semi")
    )
