"""Helpers for writing small Parquet source tables from Python rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallystar.functions.money import MONEY_TYPE
from tallystar.sources.schemas import SOURCE_SCHEMAS, TIMESTAMP

Rows = Sequence[Mapping[str, object]]

_PARSERS = {TIMESTAMP: datetime.fromisoformat, MONEY_TYPE: Decimal}


def write_source(folder: Path, **tables: Rows) -> str:
    """Write all source tables and return the folder path. Omitted tables are written empty."""
    for table_name in SOURCE_SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_rows(folder: Path | str, table_name: str, rows: Rows) -> None:
    """Append a Parquet file to a table. Missing columns are null; timestamps and money may be strings."""
    schema = SOURCE_SCHEMAS[table_name]

    def parse_value(column: str, value: object) -> object:
        parser = _PARSERS.get(schema[column].dataType)
        return parser(value) if parser and isinstance(value, str | int) else value

    records = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    table_path = Path(folder, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    file_path = table_path / f"part-{len(list(table_path.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), file_path)


def table(columns: str, *rows: Sequence) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_header(order_id: int, **overrides: object) -> dict:
    """Build a valid order header from defaults and overrides."""
    defaults = {"EmployeeID": 1, "OrderDate": "2024-01-15", "ShipVia": 1, "Freight": 10}
    return {"OrderID": order_id, "CustomerID": "C1", **defaults, **overrides}


def make_line(order_id: int, product_id: int, **overrides: object) -> dict:
    """Build a valid order line with a default amount of 10."""
    defaults = {"UnitPrice": 10, "Quantity": 1, "Discount": 0.0}
    return {"OrderID": order_id, "ProductID": product_id, **defaults, **overrides}


def make_change(
    change_id: int,
    changed_at: str | datetime,
    operation: str,
    row: Mapping[str, object],
) -> dict:
    """Build a change log record."""
    return {
        "ChangeID": change_id,
        "ChangedAt": changed_at,
        "Operation": operation,
        **row,
    }


def count_rows_on_disk(folder: Path) -> int:
    """Count the rows in all Parquet files under a folder, including files no longer in use."""
    return sum(
        pq.read_metadata(file_path).num_rows for file_path in folder.rglob("*.parquet")
    )
