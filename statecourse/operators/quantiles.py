"""Exact quantiles by distributed selection. Spark's built-in ``percentile`` holds a whole group in one task's memory."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from statecourse.operators.joins import join_lookup
from statecourse.operators.ordering import RANGE_ID, with_range_id
from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import count_by, summarise
from statecourse.sources.scratch import materialise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _quantile_position(p: float) -> Column:
    """Return the zero-based position of quantile ``p`` among a group's ``n`` sorted values."""
    return (col("n") - 1) * p


def _covers_position(position: Column) -> Column:
    """Check whether ``position`` falls within the ``_rows`` values that start at offset ``_before``."""
    return (position - col("_before")).between(0, col("_rows") - 1)


def _with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    window = Window.partitionBy(*by)
    rows_before = F.sum("_rows").over(window.orderBy(order_col)) - col("_rows")
    return counts.withColumns(
        {"_before": rows_before, "n": F.sum("_rows").over(window)}
    )


def _interpolate_quantiles(
    value: str, quantiles: Mapping[str, float]
) -> dict[str, Column]:
    def interpolate(p: float) -> Column:
        position = _quantile_position(p)
        low = F.min(when(_covers_position(floor(position)), col(value)))
        high = F.min(when(_covers_position(ceil(position)), col(value)))
        return low + (position - floor(position)) * (high - low)

    return {name: interpolate(p) for name, p in quantiles.items()}


def quantiles_from_counts(
    counts: DataFrame,
    value: str,
    weight: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    **aggregates: Column,
) -> DataFrame:
    """Compute exact quantiles and any extra aggregates from a frequency table with few distinct values per group."""
    cumulative_counts = _with_cumulative_counts(
        counts.withColumn("_rows", col(weight)), by, value
    )
    return summarise(
        cumulative_counts,
        [*by, "n"],
        **_interpolate_quantiles(value, quantiles),
        **aggregates,
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return the count ``n`` of non-null values and the named, linearly interpolated quantiles per group.

    The distinct values are range-partitioned. A histogram identifies the few ranges that contain a group's quantile
    positions, and only those are searched. Pass a ``weight`` column if the input is already a frequency table.
    """
    value_counts = (
        df.select(*by, value, col(weight).alias("_copies"))
        if weight
        else count_by(df, [*by, value], "_copies")
    )
    ranged_df = with_range_id(where_not_null(value_counts, value), [value, *by])
    bin_keys = [*by, RANGE_ID]
    n_rows = F.sum("_copies")
    histogram = _with_cumulative_counts(
        summarise(ranged_df, bin_keys, _rows=n_rows), by, RANGE_ID
    )
    contains_quantile = reduce(
        or_,
        (
            _covers_position(round_fn(_quantile_position(p)))
            for p in quantiles.values()
            for round_fn in (floor, ceil)
        ),
    )
    candidates = join_lookup(
        ranged_df, histogram.filter(contains_quantile).drop("_rows"), bin_keys
    )
    candidate_counts = summarise(
        candidates, [*bin_keys, "n", "_before", value], _rows=n_rows
    )
    offset_in_bin = F.sum("_rows").over(
        Window.partitionBy(*bin_keys).orderBy(value)
    ) - col("_rows")
    cumulative_counts = candidate_counts.withColumn(
        "_before", col("_before") + offset_in_bin
    )
    return summarise(
        cumulative_counts, [*by, "n"], **_interpolate_quantiles(value, quantiles)
    )


def box_stats(
    df: DataFrame, value: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics. Outliers are more than ``iqr_multiplier`` times the IQR outside the quartiles.

    The input is scanned once, to build each group's frequency table.
    """
    counts = materialise(count_by(where_not_null(df, value), [*by, value], "_copies"))
    joined_df = join_lookup(
        counts, exact_quantiles(counts, value, by, QUARTILES, "_copies"), by
    )
    margin = (col("q3") - col("q1")) * iqr_multiplier
    is_inlier = col(value).between(col("q1") - margin, col("q3") + margin)
    return summarise(
        joined_df,
        by,
        **{name: F.min(name) for name in ("n", *QUARTILES)},
        whisker_low=F.min(when(is_inlier, col(value))),
        whisker_high=F.max(when(is_inlier, col(value))),
        n_outliers=F.sum(when(is_inlier, 0).otherwise(col("_copies"))),
    )
