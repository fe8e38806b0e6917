"""Revenue trends. Window functions run over monthly or daily aggregates, never individual sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.money import money_or_zero, safe_ratio
from tallystar.operators.frames import in_shares, spread_out, estimate_num_partitions
from tallystar.operators.series import (
    get_date_range,
    fill_missing_days,
    trailing_days_window,
)
from tallystar.scratch import checkpoint_frame
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_line_sales, build_order_sales, sum_revenue


def monthly_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly product revenue with 1- and 12-month lags, yearly growth and year-to-date totals.

    Most products sell only a few times a month, so there are nearly as many groups as sales, and
    the partition count scales with the input.
    """
    tables = open_source(spark, source)
    group_cols = ["ProductID", "Annee", "Mois"]
    num_partitions = estimate_num_partitions(tables.order_details)
    monthly_df = (
        in_shares(
            build_line_sales(tables), "OrderID", "ProductID", tasks=num_partitions
        )
        .groupBy(*group_cols, "_share")
        .agg(sum_revenue())
        .transform(spread_out, "ProductID", tasks=num_partitions)
        .groupBy(*group_cols)
        .agg(sum_revenue())
    )
    revenue = F.col("ChiffreAffaires")
    month_window = Window.partitionBy("ProductID").orderBy(
        F.col("Annee") * 12 + F.col("Mois")
    )
    ytd_window = Window.partitionBy("ProductID", "Annee").orderBy("Mois")

    def lag_revenue(months: int) -> Column:
        return money_or_zero(
            F.max(revenue).over(month_window.rangeBetween(-months, -months))
        )

    with_lags = monthly_df.withColumns(
        {"previous_month": lag_revenue(1), "previous_year": lag_revenue(12)}
    )
    previous_year = F.col("previous_year")
    return with_lags.withColumns(
        {
            "yearly_growth": F.when(
                previous_year > 0, safe_ratio(revenue - previous_year, previous_year)
            ),
            "year_to_date": money_or_zero(F.sum(revenue).over(ytd_window)),
        }
    )


def rolling_daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue by country for every day of the sales period, with 7- and 28-day rolling sums."""
    tables = open_source(spark, source)
    orders = build_order_sales(tables, customers=True)
    daily_df = checkpoint_frame(
        orders.groupBy("Pays", F.to_date("OrderDate").alias("order_day")).agg(
            sum_revenue()
        )
    )

    def rolling_sum(days: int) -> Column:
        total = F.sum("ChiffreAffaires").over(
            trailing_days_window(["Pays"], "order_day", days)
        )
        return money_or_zero(total).alias(f"revenue_{days}d")

    return fill_missing_days(
        daily_df, ["Pays"], "order_day", get_date_range(daily_df, "order_day")
    ).select(
        "Pays",
        "order_day",
        money_or_zero("ChiffreAffaires").alias("ChiffreAffaires"),
        rolling_sum(7),
        rolling_sum(28),
    )
