"""Data preparation for time series charts: line series, min/max envelopes, time buckets and error bars."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from statecourse.functions.times import (
    HOUR,
    nearest_time_bucket,
    time_bucket,
    time_bucket_start,
)
from statecourse.operators.bands import Bands, with_band
from statecourse.operators.ordering import with_row_number
from statecourse.operators.rows import where_not_null, with_date_parts
from statecourse.operators.summaries import apply_per_key, mean_distance, summarise
from statecourse.protocol import DISTANCE, NIGHT_BANDS, TIME


def line_series(
    samples: DataFrame,
    series: Sequence[str] = (),
    x: str = TIME,
    y: str = DISTANCE,
    row_order: str = "row_id",
) -> DataFrame:
    """Add a ``point_index`` that orders the points of each series by ``x``. A null ``y`` marks a gap in the line."""
    points = where_not_null(samples, x).select(row_order, *series, x, y)
    return with_row_number(points, [x, row_order], series, "point_index")


def time_envelope(
    samples: DataFrame, width: timedelta = HOUR, time: str = TIME, value: str = DISTANCE
) -> DataFrame:
    """Return the row count and the min and max value per timestamp, rounded to the nearest ``width``."""
    buckets = summarise(
        where_not_null(samples, time),
        [nearest_time_bucket(time, width).alias("_slot")],
        n=count("*"),
        min_dist=F.min(value),
        max_dist=F.max(value),
    )
    return buckets.select(
        time_bucket_start("_slot", width).alias("rounded_time"), "*"
    ).drop("_slot")


def time_buckets(
    samples: DataFrame, width: timedelta, time: str = TIME, value: str = DISTANCE
) -> DataFrame:
    """Return the count and mean per time bucket, from ``bucket_start`` (inclusive) to ``bucket_end`` (exclusive)."""
    bucket_id = time_bucket(time, width).alias("_slot")
    buckets = apply_per_key(
        where_not_null(samples, time), [bucket_id], value, mean_distance
    )
    start = time_bucket_start("_slot", width)
    end = start + lit(width)
    return buckets.select(
        start.alias("bucket_start"), end.alias("bucket_end"), "*"
    ).drop("_slot")


def hourly_activity(
    samples: DataFrame, by: Sequence[str] = (), time: str = TIME, value: str = DISTANCE
) -> DataFrame:
    """Return the count and mean per day of month and hour. Rows with a null timestamp are grouped together."""
    hourly_df = with_date_parts(samples, "day", "hour", time=time)
    return apply_per_key(hourly_df, ["day", "hour", *by], value, mean_distance)


def shaded_hourly_activity(
    samples: DataFrame, bands: Bands = NIGHT_BANDS, cohort: str = "genotype"
) -> DataFrame:
    """Return ``hourly_activity`` per cohort, labelled with the ``band`` in which each hour starts."""
    return with_band(hourly_activity(samples, [cohort]), "hour", bands).drop("band_id")


def with_error_bounds(df: DataFrame, centre_col: str, *error_cols: str) -> DataFrame:
    """Add unclamped ``<error>_low`` and ``<error>_high`` bounds around ``centre_col`` for each error column."""
    bounds = {}
    for error_col in error_cols:
        bounds[f"{error_col}_low"] = col(centre_col) - col(error_col)
        bounds[f"{error_col}_high"] = col(centre_col) + col(error_col)
    return df.withColumns(bounds)


def downsample_m4(
    samples: DataFrame,
    width: timedelta,
    series: Sequence[str] = (),
    time: str = TIME,
    value: str = DISTANCE,
    row_order: str = "row_id",
) -> DataFrame:
    """Downsample each series to the first, last, minimum and maximum point of every time bucket.

    At one bucket per pixel, the result renders identically to the full series (M4 aggregation,
    Jugel et al., VLDB 2014). Ties resolve to the earliest row, and repeated points are deduplicated.
    """
    point = struct(row_order, time, value)
    reversed_row_order = bitwise_not(row_order)
    extremes = [
        min_by(point, struct(sort_col, row_order)) for sort_col in (time, value)
    ]
    extremes += [
        max_by(point, struct(sort_col, reversed_row_order))
        for sort_col in (time, value)
    ]
    buckets = summarise(
        where_not_null(samples, time, value),
        [time_bucket(time, width).alias("_slot"), *series],
        _points=array_distinct(array(extremes)),
    )
    points = buckets.select(
        *series,
        time_bucket_start("_slot", width).alias("bucket_start"),
        inline("_points"),
    )
    return points.select(row_order, *series, "bucket_start", time, value)
