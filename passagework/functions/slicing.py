"""Bound the memory use of Python workers, regardless of how much text their tasks read.

Spark reuses workers across tasks in rotation, so each one grows to the peak memory of the most
demanding step. Steps therefore process small slices and release freed memory to the OS.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_SIZE = 1 << 19

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session sets its own limit. Results are unaffected.

    Spark's default 64 MB of text grows to several times that in results and in JVM and
    Python worker buffers, which is too much for small executors.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def release_memory() -> None:
    """Release unused memory to the OS, which this worker's Arrow pool would otherwise retain."""
    pa.default_memory_pool().release_unused()


def sliced_udf(
    func: Callable[..., pa.Array],
    return_type: str | pa.DataType,
    budget: int = SLICE_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on size-bounded slices of each batch.

    Slices are sized by the first argument: about ``budget`` bytes of text or other list elements.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        slices = bounded_slices(columns[0], budget)
        results = pa.concat_arrays(
            [func(*(col[row_slice] for col in columns)) for row_slice in slices]
        )
        release_memory()
        return results

    return F.arrow_udf(
        apply,
        return_type if isinstance(return_type, str) else from_arrow_type(return_type),
    )


def bounded_slices(values: pa.Array, budget: int = SLICE_SIZE) -> Iterator[slice]:
    """Slice a string or list array, exceeding ``budget`` bytes or elements by at most one row.

    Lists of strings are measured in bytes.
    """
    slice_ids = _cumulative_sizes(values)[:-1] // budget
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def _cumulative_sizes(values: pa.Array) -> np.ndarray:
    """Return the prefix sums of the row sizes, starting at 0 and ending with the total."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = np.append(0, np.asarray(lengths.fill_null(0)).cumsum(dtype=np.int64))
    if is_list and values.type.value_type in (pa.string(), pa.large_string()):
        return _cumulative_sizes(values.flatten())[offsets]
    return offsets
