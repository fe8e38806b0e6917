"""Comparing a DataFrame with the result of SQL that DuckDB runs on the same Parquet tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tallystar.sql_definitions import load_sql_definitions


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run a statement with the tables of `folder` as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, folder: Path | str) -> list[tuple]:
    """The rows of one of the library's SQL definitions."""
    return _to_rows(run_sql(load_sql_definitions()[name], folder))


def assert_matches_definition(frame: DataFrame, name: str, folder: Path | str) -> None:
    """Compare a query's result with its SQL definition."""
    assert_matches_sql(frame, load_sql_definitions()[name], folder)


def assert_matches_sql(frame: DataFrame, sql: str, folder: Path | str) -> None:
    """Compare names, types and rows. A `VenteID` that the SQL leaves open only has to be unique."""
    expected = run_sql(sql, folder)
    actual = frame.toArrow()
    if "VenteID" in actual.column_names and "VenteID" not in expected.column_names:
        assert len(actual["VenteID"].drop_null().unique()) == actual.num_rows
        actual = actual.drop_columns("VenteID")
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_rows(actual), _to_rows(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Compare rows in any order: floats within a tolerance, everything else exactly."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected, strict=True):
        assert len(found) == len(wanted)
        assert all(map(_values_match, found, wanted)), f"{found} != {wanted}"


def collect_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The frame's rows as tuples, in the frame's order."""
    return _to_rows((frame.select(*columns) if columns else frame).toArrow())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    types = (
        from_arrow_type(kind, prefer_timestamp_ntz=True) for kind in table.schema.types
    )
    return list(zip(table.column_names, map(str, types), strict=True))


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value + 0.0:.9g}" for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
