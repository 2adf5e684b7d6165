"""Gap filling for short dropouts in each fish's recording."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, struct, when

from statecourse.functions.times import (
    MICROSECOND,
    MINUTE,
    seconds_between,
    count_whole_intervals,
)
from statecourse.operators.sequences import with_adjacent_values
from statecourse.protocol import DISTANCE, FISH_ID, SAMPLE_PERIOD, TIME


def fill_gaps(samples: DataFrame, max_gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Insert the missing samples in gaps of up to ``max_gap``, and linearly interpolate unknown distances.

    Non-negative distances are kept, with ``origin`` "measured". Others are "interpolated" in time between the fish's
    adjacent measurements if those are at most ``max_gap`` apart, and are otherwise null and "missing".
    Inserted samples have a null ``row_id``. Duplicate samples are deduplicated by keeping the highest ``row_id``.
    """
    measurement = when(
        col(DISTANCE) >= 0,
        struct(col(TIME).alias("time"), col(DISTANCE).alias("distance")),
    )
    adjacent_df = with_adjacent_values(
        samples,
        [DISTANCE],
        {"earlier": measurement},
        {"later": measurement, "next_time": col(TIME)},
    )
    gap = col("next_time") - col(TIME)
    is_original = col("step") == 0
    n_missing = when(
        gap <= lit(max_gap),
        count_whole_intervals(gap - lit(MICROSECOND), SAMPLE_PERIOD),
    ).otherwise(0)
    filled_df = adjacent_df.withColumn(
        "step", explode(sequence(lit(0), n_missing))
    ).select(
        FISH_ID,
        (col(TIME) + lit(SAMPLE_PERIOD) * col("step")).alias(TIME),
        when(is_original, col("row_id")).alias("row_id"),
        when(is_original, measurement.distance).alias("known"),
        coalesce(measurement, "earlier").alias("earlier"),
        "later",
    )
    earlier, later = col("earlier"), col("later")
    can_interpolate = later.time - earlier.time <= lit(max_gap)
    fraction = seconds_between(earlier.time, TIME) / seconds_between(
        earlier.time, later.time
    )
    distance = coalesce(
        "known",
        when(
            can_interpolate,
            earlier.distance + fraction * (later.distance - earlier.distance),
        ),
    )
    origin = (
        when(col("known").isNotNull(), "measured")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    return filled_df.select(
        FISH_ID, TIME, "row_id", distance.alias(DISTANCE), origin.alias("origin")
    )
