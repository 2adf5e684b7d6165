"""Helpers for running NumPy model code inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statecourse.session import get_shuffle_partitions


class ConvergenceError(RuntimeError):
    """Raised when an algorithm reaches its iteration limit without converging."""


def apply_to_groups(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[..., Mapping[str, ArrayLike]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per group, passing each non-key column as a NumPy array keyword argument.

    ``func`` returns the columns of ``schema``, and the key columns are prepended to them. Each group is held
    in memory, so the caller must first reduce it to a size that does not grow with the data.
    """
    keys = list(by)
    value_columns = [column for column in df.columns if column not in keys]
    result_schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(result_schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.table(
            func(**{column: group[column].to_numpy() for column in value_columns})
        )
        repeated_keys = group.select(keys).take(np.zeros(len(result), dtype=np.int64))
        columns = (
            repeated_keys.columns
            + result.select(arrow_schema.names[len(keys) :]).columns
        )
        return pa.table(columns, names=arrow_schema.names).cast(arrow_schema)

    # The groups are small in bytes but compute-heavy, so fix the partition count to stop AQE from coalescing them.
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(process_group, result_schema)


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_rows`` rows, for functions whose working memory is many times their input size."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def sum_over_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    max_rows: int,
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``func`` returns for each batch. Spark merges the per-partition sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            map(func, split_batches(batches, max_rows)), np.zeros(shape)
        ).ravel()
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch({"entry": nonzero_idx, "value": total[nonzero_idx]})

    merged = (
        df.mapInArrow(sum_partition, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[merged[0].to_numpy()] = merged[1].to_numpy()
    return total


def array_literal(values: np.ndarray) -> Column:
    """Convert model parameters to a single array literal of doubles, with the same nesting as ``values``."""

    def to_sql(element: np.ndarray) -> str:
        return (
            f"array({', '.join(map(to_sql, element))})"
            if element.ndim
            else f"{float(element)!r}D"
        )

    return expr(to_sql(np.asarray(values)))
