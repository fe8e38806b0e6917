"""Daily time series. Each has at most one row per calendar day, which bounds its window sizes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.functions.dates import date_literal

DateRange = tuple[date, date]


def get_date_range(frame: DataFrame, date_column: str) -> DateRange | None:
    """Return the minimum and maximum of a date column, or None if it has no non-null values."""
    start, end = frame.agg(F.min(date_column), F.max(date_column)).first()
    return None if start is None else (start, end)


def fill_missing_days(
    daily: DataFrame,
    keys: Sequence[str],
    date_column: str,
    date_range: DateRange | None,
) -> DataFrame:
    """Reindex every series to exactly the days in `date_range`, with null measures on added days.

    `daily` must have at most one row per combination of `keys` and `date_column`.
    """
    if date_range is None:
        return daily.limit(0)
    start, end = (date_literal(bound) for bound in date_range)
    measures = [
        column for column in daily.columns if column not in (*keys, date_column)
    ]
    series_keys = (
        daily.select(*keys).distinct() if keys else daily.sparkSession.range(1)
    )
    date_spine = series_keys.select(
        *keys, F.explode(F.sequence(start, end)).alias(date_column)
    )
    return (
        daily.where(F.col(date_column).between(start, end))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*keys, date_column)
        .agg(
            *(F.first(measure, ignorenulls=True).alias(measure) for measure in measures)
        )
    )


def trailing_days_window(
    keys: Sequence[str], date_column: str, length: int
) -> WindowSpec:
    """Return a rolling window of `length` calendar days that ends on the current row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_column))
        .rangeBetween(1 - length, 0)
    )
