"""Exceptions that abort a job."""


class JobError(Exception):
    """Base class for expected job failures, whose message fully explains the cause."""


class LoadRejectedError(JobError):
    """A strict refresh found bad rows and wrote nothing. `bad_rows` holds the count per table."""

    def __init__(self, bad_rows: dict[str, int]):
        failed_tables = ", ".join(
            f"{name} ({count})" for name, count in bad_rows.items() if count
        )
        super().__init__(f"Load refused because of bad rows in {failed_tables}")
        self.bad_rows = bad_rows


class MissingTableError(JobError):
    """A required input table has not been loaded."""


class ConcurrentUpdateError(JobError):
    """Another job committed to the store while this one was writing."""


class IncompleteWriteError(JobError):
    """A database table's row count does not match the number of rows written."""


class ReferencedTableError(JobError):
    """A database table cannot be replaced because a foreign key references it."""


class UnrepresentableTimestampError(JobError):
    """A timestamp falls in a gap in the JVM time zone (such as DST) and would shift on a database write."""


class CheckpointMismatchError(JobError):
    """A stream's checkpoint does not match its table, so rows would be lost or duplicated."""
