"""Detect daily revenue anomalies per country and category, and identify their top contributors."""

from math import asinh

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.money import log_scale, money_or_zero
from tallystar.operators.frames import spread_out
from tallystar.operators.joins import attach
from tallystar.operators.series import get_date_range, fill_missing_days
from tallystar.operators.windows import OrderedGroups
from tallystar.scratch import materialize
from tallystar.sources import Source, open_source
from tallystar.warehouse.sales import build_line_sales, sum_revenue

_SERIES_KEYS = ("Pays", "Categorie")
_DAY_KEYS = (*_SERIES_KEYS, "order_day")
_CONTRIBUTOR_COLUMNS = ("CustomerID", "ProductID")
# Customers and products are ranked separately within each series and quarter.
_RANKING_KEYS = (*_SERIES_KEYS, "quarter", "is_product")

_HALF_WINDOW_WEEKS = 13
# 75% of normally distributed values lie within this many standard deviations of the mean.
_UPPER_QUARTILE = 1.15
# Weight, in days, of the pooled category variance in the variance estimate of a series.
_PRIOR_WEIGHT_DAYS = 10
# Lower bound on the standard deviation of a series, as a fraction of its typical daily revenue.
_MIN_SPREAD = 0.02


def revenue_anomaly_detection(
    spark: SparkSession, source: Source, threshold: float = 4.0
) -> DataFrame:
    """Return the days whose revenue is more than `threshold` standard deviations from the baseline.

    Every day of every series is scored, including days without sales. Each row has the day's
    revenue, `expected_revenue`, a signed `score` and a `direction` (`spike` or `drop`).
    `CustomerID` and `ProductID` identify the contributors that deviated most in that direction from
    their mean over the quarter's non-anomalous days; `customer_excess` and `product_excess` hold
    those deviations.
    """
    sales_df = build_line_sales(
        open_source(spark, source), customers=True, categories=True
    )
    sales_df = sales_df.withColumn("order_day", F.to_date("OrderDate"))
    sales_df = materialize(
        sales_df.select(*_DAY_KEYS, *_CONTRIBUTOR_COLUMNS, "ChiffreAffaires")
    )
    daily_df = materialize(sales_df.groupBy(*_DAY_KEYS).agg(sum_revenue()))
    filled_df = fill_missing_days(
        daily_df, _SERIES_KEYS, "order_day", get_date_range(daily_df, "order_day")
    )
    scored_df = _with_anomaly_scores(
        materialize(_with_baseline(spread_out(filled_df, *_SERIES_KEYS)))
    )
    anomalies_df = materialize(
        _select_anomalous_days(scored_df, F.abs("score") > threshold)
    )
    return attach(
        anomalies_df, _find_top_contributors(anomalies_df, sales_df), _DAY_KEYS, "left"
    ).drop("quarter", "usual_days")


def _with_baseline(daily_df: DataFrame) -> DataFrame:
    """Add scaled revenue (`size`) and its baseline (`normal`), on a log scale to damp large orders.

    The baseline is the median for the same weekday over a centered six-month window, so it is
    robust to a slump of several weeks. Two typical days are added as pseudo-observations to
    stabilize sparse series.

    A day without sales can only be anomalous if that weekday had sales in most of the previous six
    months. It is then scored using the weekday's `idle_odds`, in which every other gap counts once,
    regardless of its length.
    """
    weekday_window = Window.partitionBy(*_SERIES_KEYS, F.weekday("order_day"))
    ordered_window = weekday_window.orderBy("order_day")
    revenue, scaled_revenue, neighbors = map(
        F.col, ("ChiffreAffaires", "size", "peers")
    )
    typical_revenue = F.median(F.abs(revenue)).over(Window.partitionBy(*_SERIES_KEYS))
    half_windows = (
        ordered_window.rowsBetween(-_HALF_WINDOW_WEEKS, -1),
        ordered_window.rowsBetween(1, _HALF_WINDOW_WEEKS),
    )
    neighbor_lists = (
        F.collect_list(scaled_revenue).over(window) for window in half_windows
    )
    middle_values = (
        neighbors[F.shiftright(F.size(neighbors) - offset, 1)] for offset in (0, 1)
    )
    activity_rate = F.avg(scaled_revenue.isNotNull().cast("int")).over(
        ordered_window.rowsBetween(-2 * _HALF_WINDOW_WEEKS, -1)
    )
    idle_odds = F.try_divide(
        F.count_if("opens_gap").over(weekday_window) - 0.5,
        F.count(scaled_revenue).over(weekday_window),
    )
    return (
        daily_df.withColumn("typical", F.greatest(typical_revenue, F.lit(1.0)))
        .withColumn("size", log_scale(revenue / F.col("typical")))
        .withColumns(
            {
                "peers": F.sort_array(F.concat(*neighbor_lists, F.lit([asinh(1)] * 2))),
                "opens_gap": scaled_revenue.isNull()
                & F.lag(scaled_revenue).over(ordered_window).isNotNull(),
                "is_due": scaled_revenue.isNotNull() | (activity_rate > 0.5),
            }
        )
        .select(
            *_DAY_KEYS,
            revenue,
            "typical",
            scaled_revenue,
            F.when(F.col("is_due"), sum(middle_values) / 2)
            .otherwise(0.0)
            .alias("normal"),
            F.when(scaled_revenue.isNull(), idle_odds).alias("idle_odds"),
        )
    )


def _with_anomaly_scores(daily_df: DataFrame) -> DataFrame:
    """Add a robust z-score for each day's deviation from the baseline.

    Each series' variance is shrunk toward its category's pooled variance, which dominates for
    short series.
    """
    scaled_revenue = F.col("size")
    baseline = F.col("normal")
    series_variance = (
        F.percentile(F.abs(scaled_revenue - baseline), 0.75) / _UPPER_QUARTILE
    ) ** 2
    series_stats_df = (
        daily_df.where(scaled_revenue.isNotNull())
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.count("*").alias("days"),
            (F.count("*") * series_variance).alias("squares"),
        )
    )
    category_stats_df = series_stats_df.groupBy("Categorie").agg(
        (F.sum("squares") / F.sum("days")).alias("pooled")
    )
    smoothed_squares = F.col("squares") + _PRIOR_WEIGHT_DAYS * F.col("pooled")
    variance = F.greatest(
        smoothed_squares / (F.col("days") + _PRIOR_WEIGHT_DAYS), F.lit(_MIN_SPREAD**2)
    )
    variances_df = attach(series_stats_df, category_stats_df, ["Categorie"]).select(
        *_SERIES_KEYS, variance.alias("variance")
    )
    gap_variance = baseline**2 * F.greatest("idle_odds", F.lit(0.0))
    return attach(daily_df, variances_df, _SERIES_KEYS).withColumn(
        "score",
        (F.zeroifnull(scaled_revenue) - baseline)
        / F.sqrt(F.col("variance") + gap_variance),
    )


def _select_anomalous_days(scored_df: DataFrame, is_anomaly: Column) -> DataFrame:
    """Filter to anomalous days and add a reference `quarter` to compare each with.

    The reference is the quarter of the latest preceding non-anomalous sales day, falling back to
    the first one in the series. `usual_days` counts the non-anomalous sales days in that quarter.
    """
    quarter = F.trunc("order_day", "quarter")
    series_window = Window.partitionBy(*_SERIES_KEYS)
    usual_days = F.count_if(~is_anomaly).over(
        Window.partitionBy(*_SERIES_KEYS, quarter)
    )
    quarter_stats = F.when(
        ~is_anomaly, F.struct(quarter.alias("quarter"), usual_days.alias("usual_days"))
    )
    reference_stats = F.coalesce(
        F.max("own").over(series_window.orderBy("order_day")),
        F.min("own").over(series_window),
    )
    return (
        scored_df.where(is_anomaly | F.isnotnull("size"))
        .withColumn("own", quarter_stats)
        .withColumn("nearest", reference_stats)
        .where(is_anomaly)
        .select(
            *_DAY_KEYS,
            money_or_zero("ChiffreAffaires").alias("ChiffreAffaires"),
            (F.sinh("normal") * F.col("typical")).alias("expected_revenue"),
            "score",
            F.when(F.col("score") > 0, "spike").otherwise("drop").alias("direction"),
            "nearest.*",
        )
    )


def _find_top_contributors(anomalies_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return the customer and the product that contribute most to each anomaly.

    Among contributors with no sales that day, only the largest can be the top one. When ranked by
    baseline revenue, it is either first or directly after a contributor with sales that day.
    Checking only those ranks avoids joining every day to the full ranking.
    """
    totals_df = materialize(_aggregate_contributor_totals(anomalies_df, sales_df))
    revenue = F.col("ChiffreAffaires")
    rank = F.col("place")
    baseline_revenue = F.zeroifnull(F.sum(F.when(F.isnull("order_day"), revenue)))
    contributors_df = totals_df.groupBy(*_RANKING_KEYS, *_CONTRIBUTOR_COLUMNS).agg(
        (-baseline_revenue).alias("owed")
    )
    by_revenue_desc = OrderedGroups(_RANKING_KEYS, ["owed", *_CONTRIBUTOR_COLUMNS])
    ranking_df = materialize(
        by_revenue_desc.totals_before(
            by_revenue_desc.split(contributors_df), place=F.lit(1)
        )
    )

    active_df = attach(
        totals_df.where(F.isnotnull("order_day")),
        ranking_df,
        [*_RANKING_KEYS, *_CONTRIBUTOR_COLUMNS],
    )
    candidate_keys = [*_RANKING_KEYS, "order_day", "place"]
    top_rank_df = anomalies_df.withColumns(
        {"is_product": F.explode(F.lit([False, True])), "place": F.lit(0)}
    )
    inactive_candidates_df = top_rank_df.select(*candidate_keys).union(
        active_df.withColumn("place", rank + 1).select(*candidate_keys)
    )
    candidates_df = (
        active_df.select(*candidate_keys, revenue)
        .unionByName(inactive_candidates_df, allowMissingColumns=True)
        .groupBy(*candidate_keys)
        .agg(sum_revenue())
        .transform(attach, ranking_df, [*_RANKING_KEYS, "place"])
        .transform(
            attach, anomalies_df.select(*_DAY_KEYS, "score", "usual_days"), _DAY_KEYS
        )
    )
    excess = revenue + F.zeroifnull(
        F.try_divide(F.col("owed").cast("double"), "usual_days")
    )
    agg_exprs = []
    for id_col, excess_col in zip(
        _CONTRIBUTOR_COLUMNS, ("customer_excess", "product_excess"), strict=True
    ):
        contribution = F.struct(
            excess * F.signum("score"), id_col, excess.alias(excess_col)
        )
        top_contributor = F.max(F.when(F.isnotnull(id_col), contribution))
        agg_exprs += [
            top_contributor[id_col].alias(id_col),
            top_contributor[excess_col].alias(excess_col),
        ]
    return candidates_df.groupBy(*_DAY_KEYS).agg(*agg_exprs)


def _aggregate_contributor_totals(
    anomalies_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Sum revenue per customer and per product for each anomalous day.

    Rows with a null `order_day` hold the totals over each reference quarter's non-anomalous days.
    """
    anomaly_days_df = anomalies_df.select(
        *_DAY_KEYS, "quarter", F.col("order_day").alias("marked")
    )
    order_quarter = F.when(F.isnull("marked"), F.trunc("order_day", "quarter"))
    quarter_keys = [*_SERIES_KEYS, "quarter"]
    return (
        attach(sales_df, anomaly_days_df, _DAY_KEYS, "left")
        .withColumns(
            {
                "quarter": F.coalesce("quarter", order_quarter),
                "order_day": F.col("marked"),
            }
        )
        .transform(
            attach, anomalies_df.select(*quarter_keys).distinct(), quarter_keys, "semi"
        )
        .groupingSets(
            [[*_DAY_KEYS, "quarter", id_col] for id_col in _CONTRIBUTOR_COLUMNS],
            *_DAY_KEYS,
            "quarter",
            *_CONTRIBUTOR_COLUMNS,
        )
        .agg(sum_revenue())
        .withColumn("is_product", F.isnotnull("ProductID"))
    )
