"""Shared helpers for validating embeddings and applying NumPy functions to a vector column.

A vector is valid if it matches the table's dimensionality and all its elements are non-null and finite. The
dimensionality is the most common length among finite vectors. Vectors of any other length, including empty ones, do
not belong to the same embedding space.
"""

from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    lit,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

VECTOR_COLUMN = "embedding"

# Small enough for the intermediate arrays of one slice to fit in the CPU cache.
MAX_SLICE_ENTRIES = 2**17

_SUM_PRECISION = 38


def is_valid_vector(dimensions: int) -> Column:
    """Return a non-null predicate for whether the row's vector is finite and has the given dimensionality."""
    return _is_finite() & (size(VECTOR_COLUMN) == dimensions)


def _is_finite() -> Column:
    # array_contains returns null if there is a null element and no NaN; array_min/max return null for an empty array.
    min_value = array_min(VECTOR_COLUMN)
    max_value = array_max(VECTOR_COLUMN)
    has_no_nan = ~array_contains(VECTOR_COLUMN, lit(np.nan).cast("float"))
    return (has_no_nan & (min_value > -np.inf) & (max_value < np.inf)).eqNullSafe(True)


def infer_dimensions(embeddings: DataFrame) -> int:
    """Return the most common length among finite vectors, preferring the larger on ties, or 0 if there are none."""
    length_counts = (
        embeddings.where(_is_finite())
        .select(size(VECTOR_COLUMN).alias("length"))
        .groupBy("length")
        .count()
    )
    return length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert valid vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def iter_matrices(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield the vectors in slices of bounded size, each converted with ``to_matrix``."""
    rows_per_slice = max(MAX_SLICE_ENTRIES // len(vectors[0]), 1) if len(vectors) else 1
    return (
        to_matrix(vectors.slice(start, rows_per_slice))
        for start in range(0, len(vectors), rows_per_slice)
    )


def with_vector_columns(
    valid_df: DataFrame,
    func: Callable[[np.ndarray], Mapping[str, ArrayLike]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to each ``iter_matrices`` slice of valid vectors."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(func, iter_matrices(batch)):
                yield pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic so Catalyst cannot inline it into a filter, where it would also see invalid vectors.
    vector_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    struct_col = result_type.names[0]
    return valid_df.withColumn(struct_col, vector_udf(VECTOR_COLUMN)).withColumns(
        {f.name: col(struct_col)[f.name] for f in fields}
    )


def exact_sum(
    df: DataFrame,
    compute_terms: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    shape: tuple,
) -> np.ndarray:
    """Sum the integer arrays that ``compute_terms`` yields for each batch, using Python integers.

    Spark merges the per-task partial sums. Nothing is rounded, so the result is independent of partitioning and row order.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, object)
        for batch in batches:
            for term in compute_terms(batch):
                total += term.astype(object)
        indexes = np.flatnonzero(total)
        values = pa.array(
            list(map(Decimal, total.flat[indexes])), pa.decimal128(_SUM_PRECISION, 0)
        )
        yield pa.record_batch({"entry": indexes, "value": values})

    partial_sums = df.mapInArrow(
        sum_partition, f"entry bigint, value decimal({_SUM_PRECISION}, 0)"
    )
    indexes, values = partial_sums.groupBy("entry").sum("value").toArrow().columns
    total = np.zeros(shape, object)
    total.flat[indexes.to_numpy()] = np.array(
        list(map(int, values.to_pylist())), object
    )
    return total
