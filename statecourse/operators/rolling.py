"""A time-based rolling mean that runs in linear time regardless of the number of rows per window.

A sliding window frame would sort a whole group in one task and recompute the sum for every row.
Instead, time is bucketed into blocks one span wide, so every window is a suffix of one block plus a prefix
of the next. Each row is replicated into the following block, where both parts become running sums.
Nothing is subtracted, so a very large value cannot cause precision loss in later windows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from statecourse.functions.times import MICROSECOND, time_bucket
from statecourse.operators.joins import join_lookup, salted_join
from statecourse.operators.ordering import RANGE_ID, with_range_id
from statecourse.operators.rows import where_not_null
from statecourse.operators.skew import hot_key_predicate
from statecourse.operators.summaries import summarise
from statecourse.protocol import DISTANCE, TIME
from statecourse.sources.scratch import materialise


def with_trailing_mean(
    samples: DataFrame,
    by: Sequence[str],
    span: timedelta,
    time: str = TIME,
    value: str = DISTANCE,
) -> DataFrame:
    """Add the count ``n_known`` and mean ``mean_dist`` of the group's non-null values in ``(time - span, time]``.

    Rows with a null group key or timestamp are dropped. If any block is skewed, rows are pre-aggregated
    per timestamp before the running sums are computed.
    """
    rows = where_not_null(samples, *by, time)
    block_keys = ["_block", *by]

    def has_skewed_block(df: DataFrame) -> bool:
        return (
            hot_key_predicate(
                df.withColumn("_block", time_bucket(time, span)), block_keys
            )
            is not None
        )

    if not has_skewed_block(rows):
        row_totals = rows.withColumns(
            {"_count": col(value).isNotNull().cast("int"), "_sum": col(value)}
        )
        window_totals = _sum_within_partitions(
            _replicate_to_next_block(row_totals, span, time), block_keys
        )
    else:
        timestamp_keys = [time, *by]
        totals = materialise(
            summarise(rows, timestamp_keys, _count=count(value), _sum=F.sum(value))
        )
        sum_fn = (
            _sum_skewed_blocks if has_skewed_block(totals) else _sum_within_partitions
        )
        summed = sum_fn(_replicate_to_next_block(totals, span, time), block_keys)
        window_totals = salted_join(
            rows, summed.select(*timestamp_keys, "_count", "_sum"), timestamp_keys
        )
    mean = try_divide("_sum", "_count")
    return window_totals.select(
        *rows.columns, col("_count").alias("n_known"), mean.alias("mean_dist")
    )


def _replicate_to_next_block(rows: DataFrame, span: timedelta, time: str) -> DataFrame:
    """Emit each row in its own ``_block`` and, flagged as ``_carried``, in the next one at the same ``_offset``."""
    span_micros = span // MICROSECOND
    return rows.select(
        "*",
        time_bucket(time, MICROSECOND).alias("_micros"),
        expr("explode(array(0, 1)) AS _carried"),
    ).selectExpr(
        "*",
        f"_micros div {span_micros} + _carried AS _block",
        f"_micros % {span_micros} AS _offset",
    )


def _with_running_sums(
    rows: DataFrame, asc_window: WindowSpec, desc_window: WindowSpec
) -> DataFrame:
    """Return the original rows, each with totals over the preceding originals and the following replicas."""
    is_original = col("_carried") == 0
    sums = {
        column: zeroifnull(F.sum(when(is_original, col(column))).over(asc_window))
        + zeroifnull(F.sum(when(~is_original, col(column))).over(desc_window))
        for column in ("_count", "_sum")
    }
    return rows.withColumns(sums).filter(is_original)


def _sum_within_partitions(placed: DataFrame, part: Sequence[str]) -> DataFrame:
    # Original rows sort before replicas at equal offsets, which excludes values exactly one span earlier.
    asc_window, desc_window = (
        Window.partitionBy(*part).orderBy(direction("_offset"), "_carried")
        for direction in (asc, desc)
    )
    return _with_running_sums(placed, asc_window, desc_window)


def _sum_skewed_blocks(placed: DataFrame, block: Sequence[str]) -> DataFrame:
    """Compute running sums for blocks too large for one task: within equal-sized ranges, then across ranges."""
    ranged = with_range_id(placed, [*block, "_offset"])
    range_keys = [*block, RANGE_ID]
    range_totals = summarise(
        ranged, [*range_keys, "_carried"], _count=F.sum("_count"), _sum=F.sum("_sum")
    )
    preceding_window, following_window = (
        Window.partitionBy(*block)
        .orderBy(direction(RANGE_ID))
        .rangeBetween(Window.unboundedPreceding, -1)
        for direction in (asc, desc)
    )
    cross_range_totals = _with_running_sums(
        range_totals, preceding_window, following_window
    ).filter("_count > 0")
    lookup = cross_range_totals.select(
        *range_keys, struct("_count", "_sum").alias("_outside")
    )
    combined = {
        column: col(column) + zeroifnull(f"_outside.{column}")
        for column in ("_count", "_sum")
    }
    return join_lookup(
        _sum_within_partitions(ranged, range_keys), lookup, range_keys, "left"
    ).withColumns(combined)
