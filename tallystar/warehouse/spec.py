"""Declarative specification of a warehouse table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.functions.dates import date_literal, timestamp_ntz_literal
from tallystar.operators.frames import conform_to_schema
from tallystar.sources import SourceTables
from tallystar.sources.schemas import MAX_WIDTH, PRIMARY_KEY, TEXT
from tallystar.warehouse.rules import ValidationRule

# Prefix of the ETL metadata tables, which are not part of the star schema.
METADATA_TABLE_PREFIX = "etl_"


def dimension_stamps(load_time: datetime) -> dict[str, Column]:
    """Return the audit columns for a dimension row that is effective from its load date."""
    return {"DateDebut": date_literal(load_time), "Actif": F.lit(True)}


@dataclass(frozen=True)
class TableSpec:
    """Specification of how a warehouse table is built from the source tables.

    Attributes:
        schema: The target schema. The first column is the surrogate key.
        natural_key: The columns that identify a row in the source.
        extract: Returns the candidate rows, before validation.
        rules: Validation rules. A candidate that violates any of them is rejected.
        source_system: The value stored in `SourceSystem`.
        defaults: Replacement values for nulls, by column.
        derive: Returns the target columns that the candidates lack, given a load time.
        sorted_keys: Whether surrogate keys are assigned in natural key order, which costs a sort.
        keeps_null: String columns that `with_null_text` does not fill.
    """

    name: str
    schema: StructType
    natural_key: Sequence[str]
    extract: Callable[[SourceTables], DataFrame]
    rules: Sequence[ValidationRule]
    source_system: str
    defaults: Mapping[str, object] = field(default_factory=dict)
    derive: Callable[[datetime], dict[str, Column]] = dimension_stamps
    sorted_keys: bool = True
    keeps_null: Sequence[str] = ()

    @property
    def surrogate_key(self) -> str:
        return self.schema.names[0]

    @property
    def quarantine_name(self) -> str:
        return f"{METADATA_TABLE_PREFIX}quarantine_{self.name}"

    def with_null_text(self, fill_value: str) -> Self:
        """Return a copy that fills null strings with `fill_value`, for consumers that reject nulls."""
        text_columns = [
            column.name for column in self.schema if column.dataType == TEXT
        ]
        text_defaults = {
            column: fill_value
            for column in text_columns
            if column not in self.keeps_null
        }
        return replace(self, defaults={**text_defaults, **self.defaults})

    def without_rules(self) -> Self:
        """Return a copy with no validation rules."""
        return replace(self, rules=())

    def is_rejected(self) -> Column:
        """Return a predicate that is true when a candidate violates any rule."""
        return reduce(or_, (rule.is_broken() for rule in self.rules), F.lit(False))

    def faults(self) -> Column:
        """Return an array of (`column_name`, `reason`) structs, one per violated rule."""
        violations = F.array_compact(F.array(*(rule.fault() for rule in self.rules)))
        return violations.cast("array<struct<column_name: string, reason: string>>")

    def to_stored(
        self, valid_df: DataFrame, load_time: datetime, keyed: bool = True
    ) -> DataFrame:
        """Convert valid rows to the target schema. If `keyed`, they must have their surrogate key."""
        derived_columns = {
            **self.derive(load_time),
            "SourceSystem": F.lit(self.source_system),
        }
        filled_columns = {
            name: F.coalesce(name, F.lit(value))
            for name, value in self.defaults.items()
        }
        schema = self.schema if keyed else self.schema[1:]
        output_df = conform_to_schema(
            valid_df.withColumns(derived_columns).withColumns(filled_columns), schema
        )
        column_metadata = {
            rule.column: {MAX_WIDTH: rule.width} for rule in self.rules if rule.width
        }
        column_metadata[self.surrogate_key] = {PRIMARY_KEY: True}
        return output_df.select(
            *(
                F.col(name).alias(name, metadata=column_metadata.get(name))
                for name in output_df.columns
            )
        )

    def to_quarantined(self, rejected_df: DataFrame, load_time: datetime) -> DataFrame:
        """Add `load_time` and `reasons`, such as `City:too_wide`, to the raw rejected rows."""
        reasons = [
            F.when(rule.is_broken(), f"{rule.column}:{rule.reason}")
            for rule in self.rules
        ]
        return rejected_df.withColumns(
            {
                "reasons": F.concat_ws(",", *reasons),
                "load_time": timestamp_ntz_literal(load_time),
            }
        )
