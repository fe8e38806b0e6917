"""Helpers for running NumPy code on a DataFrame in chunks of about a megabyte of text.

Chunking makes a task's memory usage depend on the longest text rather than on partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.llm.arrays import lengths_to_offsets, run_start_mask, as_int64
from tallystar.scratch import materialize_and_clean_up, materialize
from tallystar.session import set_default_conf

Columns = Mapping[str, np.ndarray | pa.Array]

CHUNK_BYTES = 1 << 20
_ROW_BYTES = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_partitions(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return the columns it yields."""
    arrow_schema = _prepare_arrow_schema(frame, schema)
    return frame.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_chunks(
    frame: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    whole: str | None = None,
) -> DataFrame:
    """Apply `func` to each chunk of a DataFrame, which must have a `text` column.

    Consecutive rows with the same value in the column named by `whole` stay in one chunk.
    """
    return map_partitions(
        frame, lambda batches: map(func, rechunk_batches(batches, whole)), schema
    )


def with_computed_columns(
    frame: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in `schema`, replacing any existing columns with the same names.

    `func` receives a chunk of each input, the first being text, and returns one row per input row.
    """
    arrow_schema = _prepare_arrow_schema(frame, schema)

    def compute(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk_slice] for column in columns))
            for chunk_slice in compute_chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic, or Spark inlines it into later filters and evaluates it twice.
    compute_udf = F.arrow_udf(compute, StructType.fromDDL(schema)).asNondeterministic()
    struct_col = get_unused_column_name(frame)
    computed = frame.withColumn(struct_col, compute_udf(*inputs))
    return computed.withColumns(
        {name: F.col(struct_col)[name] for name in arrow_schema.names}
    ).drop(struct_col)


def compute_chunk_slices(
    texts: pa.Array, groups: np.ndarray | None = None
) -> list[slice]:
    """Slice rows into chunks by text size, never splitting a run of equal `groups`."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    candidate_starts = (
        np.arange(len(texts))
        if groups is None
        else np.flatnonzero(run_start_mask(groups))
    )
    starts = candidate_starts[
        run_start_mask(lengths_to_offsets(sizes)[candidate_starts] // CHUNK_BYTES)
    ]
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], whole: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of batches into chunks; see `map_chunks`."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        chunks = [
            combined[chunk_slice]
            for chunk_slice in compute_chunk_slices(
                combined["text"], whole and combined[whole].to_numpy()
            )
        ]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def get_unused_column_name(frame: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `frame`."""
    return "_" * (max(map(len, frame.columns)) + 1)


def settle(frame: DataFrame) -> DataFrame:
    """Materialize `frame` to the shared folder and let Spark clean up its shuffle files.

    Otherwise the files remain until the next garbage collection and accumulate across job steps.
    """
    conf = frame.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(frame)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(frame)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `step` to materialize its result via `settle` and delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        return materialize_and_clean_up(partial(step, *args, **kwargs), settle)

    return wrapper


def _prepare_arrow_schema(frame: DataFrame, schema: str) -> pa.Schema:
    set_default_conf(
        frame.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
    )
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    ordered_columns = (columns[name] for name in arrow_schema.names)
    arrays = [
        pa.array(as_int64(column)) if isinstance(column, np.ndarray) else column
        for column in ordered_columns
    ]
    return pa.record_batch(arrays, names=arrow_schema.names).cast(arrow_schema)
