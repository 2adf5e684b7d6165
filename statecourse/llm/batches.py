"""Apply vectorised transforms to a text column in size-bounded slices."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchTransform = Callable[[pa.Array], Mapping[str, ArrayLike]]

# Small enough for a transform's intermediate arrays to fit in the CPU cache.
MAX_SLICE_BYTES = 2**19
MAX_SLICE_ROWS = 4096
# Each batch is buffered several times during transfer to Python, all in off-heap memory.
MAX_BATCH_BYTES = 6 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``MAX_BATCH_BYTES``, unless a limit is already configured.

    The operators never call this. Call it before running them on executors with little off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def iter_slices(
    values: pa.Array, max_bytes: int = MAX_SLICE_BYTES, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield slices of a string or binary array within both limits. An oversized value gets its own slice."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        rows_within_limit = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + max_bytes, side="right"
                )
            )
            - 1
            - start
        )
        n_rows = min(max(rows_within_limit, 1), max_rows)
        yield values.slice(start, n_rows)
        start += n_rows


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    transform: BatchTransform,
    schema: str,
    max_bytes: int = MAX_SLICE_BYTES,
    max_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``transform`` to slices of ``input_col``.

    ``input_col`` must not contain nulls. It is the only column sent to Python, and no shuffle is needed.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(transform, iter_slices(batch, max_bytes, max_rows)):
                columns = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        # Python workers are reused and would otherwise retain their peak memory through all later stages.
        pa.default_memory_pool().release_unused()

    # Marking the UDF nondeterministic stops Catalyst from inlining it into a later filter and evaluating it twice.
    transform_udf = arrow_udf(transform_batches, result_type).asNondeterministic()
    struct_col = result_type.names[0]
    return df.withColumn(struct_col, transform_udf(input_col)).withColumns(
        {name: col(struct_col)[name] for name in result_type.names}
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def unpack_binary(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array as a flat ``dtype`` array, along with the row offsets."""
    large_values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack_binary(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``flat_values`` into one binary value. Inverse of ``unpack_binary``."""
    offsets_buffer = pa.array(
        offsets.astype(np.int64) * flat_values.itemsize, pa.int32()
    ).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(flat_values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )
