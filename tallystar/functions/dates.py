"""Date expressions for timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# French month names, as displayed in the reports.
MONTH_NAMES = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return `moment` as a `timestamp_ntz` literal, ignoring any time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Return a date literal from a date or datetime."""
    return F.make_date(F.lit(value.year), F.lit(value.month), F.lit(value.day))


def date_key(moment: Column | str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return month_key(moment) * 100 + F.dayofmonth(moment)


def month_key(moment: Column | str) -> Column:
    """Return the month as a yyyymm integer key."""
    return F.year(moment) * 100 + F.month(moment)


def date_key_to_month_key(key: Column) -> Column:
    """Convert a yyyymmdd date key to a yyyymm month key."""
    return F.floor(key / 100).cast("int")


def absolute_month_index(moment: Column | str) -> Column:
    """Return the months since January of year 0, for computing differences in calendar months."""
    return F.year(moment) * 12 + F.month(moment) - 1


def month_name(month: Column) -> Column:
    """Return the French name for a month number (1 to 12)."""
    return F.element_at(F.lit(list(MONTH_NAMES)), month)


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the elapsed 24-hour days, floored: an `end` 12 hours before `start` gives -1."""
    elapsed = end - start
    days = F.extract(F.lit("DAY"), elapsed)
    return days - (elapsed < F.make_dt_interval(days)).cast("int")


def days_late() -> Column:
    """Return the whole days from an order's due date to its ship date, or null if either is null."""
    return whole_days_between(F.col("RequiredDate"), F.col("ShippedDate"))
