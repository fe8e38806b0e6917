"""Per-table state that incremental jobs persist between runs.

The state lives in the same store and is published with the table. A full reload resets it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.changes import get_latest_changes, filter_newer_changes
from tallystar.scratch import materialize
from tallystar.sources.store import Snapshot, Update
from tallystar.warehouse.spec import METADATA_TABLE_PREFIX, TableSpec


def consume_new_changes(
    update: Update, table: str, change_log: DataFrame, key: str
) -> DataFrame | None:
    """Return each key's latest change if newer than what `table` has applied, or None if none is.

    The changes are recorded as applied once the update is published. This makes merges idempotent:
    it is safe to replay a log, or to receive a stale change in a later log.
    """
    changes = get_latest_changes(change_log, key)
    applied = read_applied_changes(update, table)
    if applied is not None:
        changes = filter_newer_changes(changes, applied, key)
    changes = materialize(changes)
    if changes.isEmpty():
        return None
    if applied is None:
        update.write(_get_applied_changes_table_name(table), changes)
    else:
        update.upsert(_get_applied_changes_table_name(table), changes, [key])
    update.note(table, has_changes=True)
    return changes


def read_applied_changes(snapshot: Snapshot, table: str) -> DataFrame | None:
    """Return the latest change per key merged since the table's last full load, if any."""
    return (
        snapshot.read(_get_applied_changes_table_name(table))
        if snapshot.notes(table).get("has_changes")
        else None
    )


def _get_applied_changes_table_name(table: str) -> str:
    return f"{METADATA_TABLE_PREFIX}changes_{table}"


def get_max_surrogate_key(snapshot: Snapshot, spec: TableSpec) -> int:
    """Return the table's surrogate key high-water mark, so that deleted keys are not reused."""
    if spec.name not in snapshot:
        return 0
    high_water_mark = snapshot.notes(spec.name).get("highest_key")
    return (
        high_water_mark
        or snapshot.read(spec.name).agg(F.max(spec.surrogate_key)).first()[0]
        or 0
    )
