"""Distributed row numbers and ranks that avoid moving a whole table or group into a single task.

A window function sorts each window partition in one task. These operators sort with Spark's range partitioning, so
tasks get evenly sized ranges, and add the row count of the preceding ranges as an offset. Range boundaries are
resampled every time the exchange is planned, so the sorted result is staged once. This keeps the offsets consistent
with the rows even when tasks are retried.

The input is evaluated twice, to sample the boundaries and to sort, and must be deterministic.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    spark_partition_id,
    zeroifnull,
)

from statecourse.functions.columns import ColumnOrName, as_column, quoted
from statecourse.operators.joins import join_lookup
from statecourse.operators.summaries import count_by, summarise
from statecourse.sources.scratch import staged

RANGE_ID = "_range"

_ROW_IN_RANGE = "_in_range"
# The low bits of monotonically_increasing_id hold the row index within a partition.
_ROW_BITS = 33


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def _sort_into_ranges(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    sorted_df = df.orderBy(*map(as_column, order_by))
    return staged(
        sorted_df.withColumns(
            {RANGE_ID: spark_partition_id(), _ROW_IN_RANGE: _row_index_in_partition()}
        ),
        "sorted",
    )


def with_range_id(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Stage the DataFrame with a ``RANGE_ID`` column that is non-decreasing in key order (nulls first).

    There is at most one range per shuffle partition. Ranges are similar in size, but equal keys always share a range.
    """
    return _sort_into_ranges(df, keys).drop(_ROW_IN_RANGE)


def _range_offset(ranged_df: DataFrame, agg_expr: Column) -> Column:
    """Sum ``agg_expr`` over all preceding ranges. There is only one offset per range, so an array lookup suffices."""
    totals = dict(ranged_df.groupBy(RANGE_ID).agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(range_id, 0) for range_id in range(max(totals, default=0))),
        initial=0,
    )
    return get(from_json(lit(json.dumps(list(offsets))), "array<bigint>"), RANGE_ID)


def _group_range_offset(total_col: str, group_by: Sequence[str]) -> Column:
    """Sum ``total_col`` over the group's preceding ranges. Expects one row per group and range."""
    return F.sum(total_col).over(Window.partitionBy(*group_by).orderBy(RANGE_ID)) - col(
        total_col
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add a 1-based row number, globally or per group, in ascending order with nulls last.

    End ``order_by`` with a unique column: it breaks ties and lets equal values span partitions. The rows are only
    shuffled for the sort, unless there are too many groups to broadcast their offsets.
    """
    ranged_df = _sort_into_ranges(df, [*group_by, *_ascending(order_by)])
    if not group_by:
        offset = _range_offset(ranged_df, count("*"))
    else:
        partition_keys = [RANGE_ID, *group_by]
        partition_stats = summarise(
            ranged_df, partition_keys, _rows=count("*"), _first=F.min(_ROW_IN_RANGE)
        )
        offsets = partition_stats.select(
            *partition_keys,
            (_group_range_offset("_rows", group_by) - col("_first")).alias("_offset")
        )
        ranged_df = join_lookup(ranged_df, offsets, partition_keys)
        offset = col("_offset")
    return ranged_df.withColumn(name, offset + col(_ROW_IN_RANGE) + 1).drop(
        RANGE_ID, _ROW_IN_RANGE, "_offset"
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    amount_col: str,
    name: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of the non-null integer ``amount_col`` over the preceding rows of each group (nulls sort first).

    The rows are shuffled twice, so drop wide columns first and join them back afterwards.
    """
    value = as_column(amount_col)
    partition_keys = [RANGE_ID, *group_by]
    ranged_df = with_range_id(df, [*group_by, *order_by])
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*map(as_column, order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = ranged_df.withColumn(name, F.sum(value).over(window) - value)
    if not group_by:
        offset = _range_offset(ranged_df, F.sum(value))
    else:
        # Only the first group in each range can have a non-zero offset.
        partition_totals = summarise(ranged_df, partition_keys, _total=F.sum(value))
        offsets = partition_totals.select(
            *partition_keys, _group_range_offset("_total", group_by).alias("_offset")
        ).filter("_offset != 0")
        local_sums = join_lookup(local_sums, offsets, partition_keys, "left")
        offset = zeroifnull("_offset")
    return local_sums.withColumn(name, col(name) + offset).drop(RANGE_ID, "_offset")


def with_cumulative_count(
    df: DataFrame, value: str, group_by: Sequence[str], name: str
) -> DataFrame:
    """Add the number of rows in the group whose non-null ``value`` is less than or equal to the current row's.

    Only the distinct values are sorted, so heavily skewed values are safe.
    """
    join_keys = [*group_by, value]
    prefix_sums = with_exclusive_prefix_sum(
        count_by(df, join_keys, "_ties"), [value], "_ties", name, group_by
    )
    return join_lookup(
        df,
        prefix_sums.select(*join_keys, (col(name) + col("_ties")).alias(name)),
        join_keys,
    )


def with_file_order(scan_df: DataFrame, name: str = "row_id") -> DataFrame:
    """Prepend a unique ID column to a file scan, increasing by file path and position within the file.

    A task reads each of its file splits sequentially, so ranking the splits is enough and the rows
    need no sorting. The IDs are not consecutive.
    """
    split_keys = ["_file", "_start"]
    metadata_df = scan_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.file_block_start AS _start"
    )
    split_ranks = with_row_number(
        metadata_df.select(split_keys).distinct(), split_keys, name="_split"
    )
    ranked_df = join_lookup(
        metadata_df.withColumn("_row", _row_index_in_partition()),
        split_ranks,
        split_keys,
    )
    row_id = shiftleft("_split", _ROW_BITS).bitwiseOR(col("_row"))
    return ranked_df.select(row_id.alias(name), *map(quoted, scan_df.columns))


def _ascending(order_by: Sequence[ColumnOrName]) -> list[Column]:
    return [as_column(key).asc_nulls_last() for key in order_by]


def stable_sort(
    df: DataFrame, by: Sequence[str], row_order: str = "row_id"
) -> DataFrame:
    """Sort ascending with nulls last, breaking ties by ``row_order``."""
    return df.orderBy(*_ascending([*by, row_order]))


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """Return the first ``n`` rows, with a leading ``place`` column that numbers them."""
    return _with_global_row_number(df.orderBy(*_ascending(order_by)).limit(n), order_by)


def tail_rows(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """Return the last ``n`` rows, with a leading ``place`` column that numbers them from 1 in ascending order."""
    descending = [as_column(key).desc_nulls_first() for key in order_by]
    return _with_global_row_number(df.orderBy(*descending).limit(n), order_by)


def _with_global_row_number(small_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return small_df.select(
        row_number().over(Window.orderBy(*_ascending(order_by))).alias("place"), "*"
    )
