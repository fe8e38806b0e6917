"""Reference SQL for the queries, used as documentation and for independent validation.

Each statement is stored next to its query's code as `<name>.sql`. Estimates and models have no SQL
equivalent, but some statements compute the exact baselines they are evaluated against. All target
DuckDB, read the source tables by name and may use the views in `warehouse/shared_views.sql`.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE / "warehouse" / "shared_views.sql"


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to make a statement self-contained."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
    )


def load_sql_definitions() -> dict[str, str]:
    """Load all SQL statements, keyed by name and with the shared views included."""
    return {
        path.stem: with_shared_views(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE.rglob("*.sql"))
        if path != _SHARED_VIEWS_PATH
    }
