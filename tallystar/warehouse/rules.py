"""Validation rules that a row must pass to be loaded."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.money import is_finite
from tallystar.functions.text import wider_than


@dataclass(frozen=True)
class ValidationRule:
    """A check on a single column. `test` returns true for an invalid value and is never null."""

    column: str
    reason: str
    test: Callable[[Column], Column]
    width: int | None = None

    def is_broken(self) -> Column:
        return self.test(F.col(self.column))

    def fault(self) -> Column:
        """Return a (`column_name`, `reason`) struct if the rule is violated, otherwise null."""
        column = F.lit(self.column).alias("column_name")
        reason = F.lit(self.reason).alias("reason")
        return F.when(self.is_broken(), F.struct(column, reason))


def require_not_null(*columns: str) -> list[ValidationRule]:
    """Build a not-null rule for each column."""
    return [ValidationRule(column, "missing", F.isnull) for column in columns]


def require_finite(column: str) -> ValidationRule:
    """Build a rule that requires a finite number. NaN and infinity are reported as missing."""
    return ValidationRule(column, "missing", lambda value: ~is_finite(value))


def widths(**max_widths: int) -> list[ValidationRule]:
    """Build a maximum-length rule per column, in UTF-16 code units. Text is never truncated."""
    return [
        ValidationRule(column, "too_wide", partial(wider_than, width=width), width)
        for column, width in max_widths.items()
    ]
