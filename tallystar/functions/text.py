"""String length checks, case folding and display formatting."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display formats for the report headline.
CURRENCY_SUFFIX = " €"
NAME_LABEL_LENGTH = 15
NAME_LABEL_SUFFIX = "..."
TIME_LABEL_FORMAT = "%d/%m/%Y %H:%M"


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, the unit used for `NVARCHAR` widths."""
    return F.length(text) + F.regexp_count(text, F.lit(r"[\x{10000}-\x{10FFFF}]"))


def wider_than(text: Column, width: int) -> Column:
    """Return true if the text exceeds `width` UTF-16 code units, and false for null.

    A string never has more UTF-16 code units than UTF-8 bytes, so the byte length check
    short-circuits for most rows.
    """
    return (
        text.isNotNull() & (F.octet_length(text) > width) & (utf16_length(text) > width)
    )


def fold_case(text: Column) -> Column:
    """Lowercase the text using Unicode rules, regardless of the system locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def money_label(amount: Column) -> Column:
    """Format an amount like `1,234.50 €`, rounding first because `format_number` rounds half to even."""
    return F.concat(F.format_number(F.round(amount, 2), 2), F.lit(CURRENCY_SUFFIX))


def count_label(count: Column) -> Column:
    """Format a count like `1,234`."""
    return F.format_number(count, 0)


def name_label(name: Column) -> Column:
    """Truncate a name and append an ellipsis, even if it already fits. Null stays null."""
    return F.concat(F.substring(name, 1, NAME_LABEL_LENGTH), F.lit(NAME_LABEL_SUFFIX))


def format_time_label(timestamp: datetime) -> Column:
    """Format a timestamp like `15/08/2024 12:00`."""
    return F.lit(timestamp.strftime(TIME_LABEL_FORMAT))
