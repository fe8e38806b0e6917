"""Forecast monthly revenue per category from trend and seasonality.

Each month has two measures, both log-scaled daily averages: revenue, and volume, the sum of the
signed square roots of the sale amounts. An outlier such as a bulk order or mistyped quantity can
multiply a month's revenue but barely affects its volume. Effects are estimated on volume and
clamped to the range seen in revenue, so revenue determines the result when it is consistent across
years.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.clock import TRAINING_CUTOFF
from tallystar.functions.dates import absolute_month_index
from tallystar.functions.money import log_scale, money_or_zero
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_line_sales, sum_revenue

_CENTS = 100


def category_revenue_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = TRAINING_CUTOFF,
    months: int = 7,
) -> DataFrame:
    """Forecast up to twelve `months`, starting with the month of `cutoff`, alongside actuals.

    The forecast is the category's level over the last year, extrapolated at its growth rate and
    multiplied by a monthly seasonal factor. Training uses all sales before the cutoff month and
    none from then on.
    """
    if not 1 <= months <= 12:
        raise ValueError("A forecast covers one to twelve months")
    revenue = F.col("ChiffreAffaires")
    monthly_df = (
        build_line_sales(open_source(spark, source), categories=True)
        .groupBy("Categorie", absolute_month_index("OrderDate").alias("month"))
        .agg(
            sum_revenue(),
            F.sum(F.signum(revenue) * F.sqrt(F.abs(revenue))).alias("roots"),
        )
    )
    history_df = _build_monthly_history(
        monthly_df, cutoff.year * 12 + cutoff.month - 1, months
    )
    return (
        _with_forecast(history_df)
        .where(F.col("elapsed") >= 0)
        .select(
            "Categorie",
            "Mois",
            money_or_zero(revenue).alias("ChiffreAffaires"),
            "forecast",
        )
    )


def _build_monthly_history(
    monthly_df: DataFrame, cutoff_month: int, months: int
) -> DataFrame:
    """Build a gap-filled monthly series per category, from its first sale to the forecast horizon.

    `revenue` and `volume` are null from `cutoff_month` on, and years are numbered relative to it.
    A year's `weight` is its number of months with sales, so the empty decades created by a mistyped
    date do not affect seasonality.
    """
    month = F.col("month")
    elapsed = F.col("month") - cutoff_month
    month_of_year = F.pmod(month, 12) + 1
    days_in_month = F.dayofmonth(
        F.last_day(F.make_date(F.floor(month / 12), month_of_year, F.lit(1)))
    )
    month_sales = F.col("sales")[month]

    def to_training_measure(total: Column) -> Column:
        return F.when(
            elapsed < 0,
            log_scale(F.zeroifnull(total.cast("double")) * _CENTS / days_in_month),
        )

    sales_entries = F.collect_list(
        F.struct(month, F.struct("ChiffreAffaires", "roots"))
    )
    year_window = Window.partitionBy("Categorie", "year")
    return (
        monthly_df.groupBy("Categorie")
        .agg(
            F.min(month).alias("start"),
            F.map_from_entries(sales_entries).alias("sales"),
        )
        .where(F.col("start") < cutoff_month)
        .withColumn(
            "month", F.explode(F.sequence("start", F.lit(cutoff_month + months - 1)))
        )
        .select(
            "Categorie",
            month_of_year.alias("Mois"),
            elapsed.alias("elapsed"),
            F.floor(elapsed / 12).alias("year"),
            days_in_month.alias("days"),
            month_sales["ChiffreAffaires"].alias("ChiffreAffaires"),
            to_training_measure(month_sales["ChiffreAffaires"]).alias("revenue"),
            to_training_measure(month_sales["roots"]).alias("volume"),
        )
        .withColumn("weight", F.count("ChiffreAffaires").over(year_window))
    )


def _with_forecast(history_df: DataFrame) -> DataFrame:
    category_window = Window.partitionBy("Categorie")
    year_window = Window.partitionBy("Categorie", "year")
    season_window = Window.partitionBy("Categorie", "Mois")
    trend = F.col("growth") * F.col("elapsed")

    def compute_growth(measure: Column) -> Column:
        """Compute monthly growth from year-over-year differences, which cancel out seasonality."""
        positive_measure = F.when(measure > 0, measure)
        return (
            positive_measure
            - F.lag(positive_measure).over(season_window.orderBy("elapsed"))
        ) / 12

    def compute_seasonality(measure: Column) -> Column:
        return measure - trend - F.median(measure - trend).over(year_window)

    last_year_level = F.when(
        F.col("year") == -1, F.col("revenue") - trend - F.col("season")
    )
    daily_forecast = (
        F.sinh(
            F.median(last_year_level).over(category_window) + trend + F.col("season")
        )
        / _CENTS
    )
    with_growth_df = _with_effect_estimate(
        history_df, "growth", compute_growth, category_window
    )
    return _with_effect_estimate(
        with_growth_df, "season", compute_seasonality, season_window
    ).withColumn("forecast", daily_forecast * F.col("days"))


def _with_effect_estimate(
    history_df: DataFrame,
    output_col: str,
    effect_fn: Callable[[Column], Column],
    window: WindowSpec,
) -> DataFrame:
    """Estimate an effect as its weighted median on volume, clamped to its quartiles on revenue.

    If two equally weighted years make the median ambiguous, the value closest to 0 is used.
    """
    estimate = F.lit(0.0)
    for measure, half_width in (("volume", 0.05), ("revenue", 0.25)):
        history_df = history_df.withColumn(f"on_{measure}", effect_fn(F.col(measure)))
        bounds = F.percentile(
            f"on_{measure}", [0.5 - half_width, 0.5 + half_width], F.col("weight")
        )
        estimate = F.least(
            F.greatest(estimate, bounds.over(window)[0]), bounds.over(window)[1]
        )
    return history_df.withColumn(output_col, estimate)
