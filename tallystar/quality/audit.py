"""Audit of table availability and row counts in a stored warehouse."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallystar.concurrency import run_together
from tallystar.operators.frames import create_local_dataframe, build_schema
from tallystar.sources.schemas import BIGINT, BOOLEAN, INT, TEXT
from tallystar.sources.targets import WarehouseView
from tallystar.warehouse.spec import METADATA_TABLE_PREFIX
from tallystar.warehouse.star import REPORT_TABLES, STAR_SCHEMA

_AUDIT_SCHEMA = build_schema(
    table_name=TEXT,
    required=BOOLEAN,
    available=BOOLEAN,
    row_count=BIGINT,
    sort_position=INT,
)

# Spark's error conditions for missing or corrupt data, and the SQLSTATE class for a database table
# that is missing or denies access.
_UNREADABLE_ERROR_CLASSES = (
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "FAILED_READ_FILE",
)
_ACCESS_ERROR_SQLSTATE_CLASS = "42"

_log = logging.getLogger(__name__)


def audit_tables(stored: WarehouseView) -> DataFrame:
    """List a warehouse's tables by name with row counts, including any missing required tables.

    A missing or unreadable table is marked unavailable and does not fail the audit.
    Any other error, such as a cluster failure, is not specific to a table and is re-raised.
    """
    required = {spec.name for spec in REPORT_TABLES}
    # Databases and catalogs may change the case of a table's name.
    canonical_names = {spec.name.casefold(): spec.name for spec in STAR_SCHEMA}
    existing = [
        canonical_names.get(name.casefold(), name)
        for name in stored.table_names()
        if not name.casefold().startswith(METADATA_TABLE_PREFIX)
    ]
    row_counts = run_together(
        stored.spark, [partial(_try_row_count, stored, name) for name in existing]
    )
    count_by_table = dict(zip(existing, row_counts, strict=True))
    audit_rows = [
        (
            name,
            name in required,
            count_by_table.get(name) is not None,
            count_by_table.get(name),
            position,
        )
        for position, name in enumerate(sorted({*existing, *required}), start=1)
    ]
    return create_local_dataframe(stored.spark, audit_rows, _AUDIT_SCHEMA)


def _try_row_count(stored: WarehouseView, name: str) -> int | None:
    try:
        return stored.row_count(name)
    except (PySparkException, Py4JJavaError) as error:
        if not _is_unreadable_table_error(error):
            raise
        _log.warning("Table %s is listed but cannot be read", name, exc_info=True)
        return None


def _is_unreadable_table_error(error: PySparkException | Py4JJavaError) -> bool:
    if any(
        f"[{error_class}" in str(error) for error_class in _UNREADABLE_ERROR_CLASSES
    ):
        return True
    cause = getattr(error, "java_exception", None)
    return "getSQLState" in dir(cause) and (cause.getSQLState() or "").startswith(
        _ACCESS_ERROR_SQLSTATE_CLASS
    )
