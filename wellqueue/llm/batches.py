"""Apply NumPy and Arrow functions to a DataFrame in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellqueue.session import temporary_setting

SLICE_BYTES = 2**21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about ``SLICE_BYTES`` for jobs run in this context.

    Executors hold several off-heap copies of each batch and retain much of that memory for later jobs.
    """
    return temporary_setting(spark, BATCH_BYTES_SETTING, str(SLICE_BYTES))


def balanced_ranges(values: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings or lists into contiguous slices of similar byte or item count, at most ``budget`` plus one value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy() + 1)
    if len(end_offsets):
        split_points = np.linspace(
            0, end_offsets[-1], -(-end_offsets[-1] // budget) + 1
        )
        for start, stop in pairwise(
            np.unique(np.searchsorted(end_offsets, split_points, "right")).tolist()
        ):
            yield slice(start, stop)


def with_arrow_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence[Any]],
    result_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns declared in ``result_ddl``, replacing existing columns with the same names.

    ``compute`` receives one Arrow array per input column, sliced by the byte size of the first, and returns one
    sequence per result column. Results are streamed per slice, so worker memory does not scale with Spark's batch size.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_names = {name.lower() for name in result_schema.names}
    passthrough_indices = [
        index
        for index, name in enumerate(rows.columns)
        if name.lower() not in result_names
    ]
    fields = [*(rows.schema[index] for index in passthrough_indices), *result_schema]
    positional_schema = StructType()
    for index, field in enumerate(fields):
        positional_schema.add(f"_{index}", field.dataType)
    result_types = to_arrow_schema(result_schema).types
    positional_names = positional_schema.names
    input_indices = [
        [name.lower() for name in rows.columns].index(name.lower())
        for name in rows.select(*input_cols).columns
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in balanced_ranges(batch.column(input_indices[0]), slice_bytes):
                columns = batch[chunk].columns
                results = map(
                    _as_array,
                    compute(*(columns[index] for index in input_indices)),
                    result_types,
                )
                yield pa.record_batch(
                    [*(columns[index] for index in passthrough_indices), *results],
                    positional_names,
                )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    # Use positional column names to avoid name collisions and quoting.
    positional_df = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    return positional_df.mapInArrow(append_columns, positional_schema).toDF(
        *(field.name for field in fields)
    )


def make_temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name longer than any in ``rows``, so it cannot collide even with a suffix."""
    return "work".ljust(max(map(len, rows.columns)) + 1, "_")


def _as_array(values: Any, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


class WorkerCache:
    """Builds an object from broadcast data once per Python worker and reuses it across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[..., Any], *data: Any):
        self._build = build
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's cached instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]
