"""Activity analyses: circadian rhythm, response to light transitions and synchrony between fish on a rig."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    col,
    collect_list,
    cos,
    count,
    covar_pop,
    explode,
    expr,
    hypot,
    inline,
    lit,
    pmod,
    sin,
    struct,
    when,
)

from statecourse.functions import stats
from statecourse.functions.arithmetic import hours_to_radians
from statecourse.functions.times import (
    HOUR,
    MINUTE,
    ONE_DAY,
    minutes_since_midnight,
    time_bucket,
)
from statecourse.operators.joins import salted_join
from statecourse.operators.rows import where_not_null, with_date_parts
from statecourse.operators.summaries import summarise
from statecourse.protocol import DISTANCE, FISH_ID, LIGHTS_OFF, LIGHTS_ON, TIME
from statecourse.sources.scratch import materialise

LIGHT_TRANSITIONS = {"on": LIGHTS_ON, "off": LIGHTS_OFF}

_MIN_AMPLITUDE = 1e-9


def _filter_measured_samples(samples: DataFrame) -> DataFrame:
    return where_not_null(samples, FISH_ID, TIME, DISTANCE)


def light_change_response(
    samples: DataFrame,
    transitions: Mapping[str, timedelta] = LIGHT_TRANSITIONS,
    window_minutes: int = 30,
    cohort: str = "genotype",
) -> DataFrame:
    """Compute mean activity per minute within ``window_minutes`` of each light transition, averaged across fish."""
    minute_of_day = minutes_since_midnight(TIME)
    offsets = [
        struct(
            lit(name).alias("light_change"),
            (
                pmod(
                    minute_of_day + (window_minutes - time_of_day // MINUTE),
                    lit(ONE_DAY // MINUTE),
                )
                - window_minutes
            ).alias("minute_offset"),
        )
        for name, time_of_day in transitions.items()
    ]
    in_window_df = (
        _filter_measured_samples(samples)
        .select("*", inline(array(offsets)))
        .filter(col("minute_offset") < window_minutes)
    )
    group_keys = ["light_change", "minute_offset", cohort]
    fish_means = summarise(in_window_df, [*group_keys, FISH_ID], _mean=avg(DISTANCE))
    return summarise(
        fish_means,
        group_keys,
        n_fish=count("*"),
        mean_dist=avg("_mean"),
        sem=stats.sem("_mean"),
    )


def autocorrelation(
    samples: DataFrame, max_lag: int = 36, min_pairs: int = 3
) -> DataFrame:
    """Compute the autocorrelation ``r`` of each fish's hourly mean activity at each ``lag_hours``.

    Hours without samples are not imputed. The data is aggregated to one row per fish and hour before it is
    sorted, and each window frame holds at most ``max_lag`` following rows.
    """
    hourly_means = summarise(
        _filter_measured_samples(samples),
        [FISH_ID, time_bucket(TIME, HOUR).alias("_hour")],
        _mean=avg(DISTANCE),
    )
    lookahead_window = (
        Window.partitionBy(FISH_ID).orderBy("_hour").rangeBetween(1, max_lag)
    )
    lookahead_df = hourly_means.withColumn(
        "_ahead", collect_list(struct("_hour", "_mean")).over(lookahead_window)
    )
    lag = (col("_later._hour") - col("_hour")).cast("int").alias("lag_hours")
    correlations = summarise(
        lookahead_df.withColumn("_later", explode("_ahead")),
        [FISH_ID, lag],
        n_pairs=count("*"),
        r=stats.correlation("_mean", "_later._mean"),
    )
    return correlations.filter(col("n_pairs") >= min_pairs)


def fit_daily_rhythm(samples: DataFrame, min_hours: int = 12) -> DataFrame:
    """Fit ``level + amplitude * cos(2 pi (hour - peak_hour) / 24)`` to each fish's hourly mean activity.

    This cosinor model is linear in the cosine and sine of the hour, so least squares has a closed form in their
    covariances. ``peak_hour`` is null if the amplitude is effectively zero.
    """
    hourly_means = summarise(
        with_date_parts(_filter_measured_samples(samples), "hour"),
        [FISH_ID, "hour"],
        y=avg(DISTANCE),
    )
    angle = hours_to_radians("hour")
    moments = summarise(
        hourly_means.withColumns({"c": cos(angle), "s": sin(angle)}),
        [FISH_ID],
        n_hours=count("*").cast("int"),
        **{term: avg(term) for term in "csy"},
        **{pair: covar_pop(*pair) for pair in ("cc", "cs", "ss", "cy", "sy")},
    )
    coefficients = moments.filter(col("n_hours") >= max(min_hours, 3)).selectExpr(
        "*",
        "(ss * cy - cs * sy) / (cc * ss - cs * cs) AS on_cosine",
        "(cc * sy - cs * cy) / (cc * ss - cs * cs) AS on_sine",
    )
    amplitude = hypot("on_cosine", "on_sine")
    # Round so that floating-point error does not turn a midnight peak into 23.999...
    peak_hour = pmod(
        F.round(atan2("on_sine", "on_cosine") * (12 / math.pi), 12), lit(24.0)
    )
    return coefficients.select(
        FISH_ID,
        "n_hours",
        expr("y - on_cosine * c - on_sine * s AS level"),
        amplitude.alias("amplitude"),
        when(amplitude >= _MIN_AMPLITUDE, peak_hour).alias("peak_hour"),
    )


def synchrony_with_rig(
    samples: DataFrame, min_minutes: int = 10, group_col: str = "experiment"
) -> DataFrame:
    """Compute the correlation ``r`` between each fish's per-minute activity and the mean of the rest of its group.

    Independent fish give values near zero. Using the leave-one-out mean instead of pairwise
    comparisons keeps the cost linear in the group size.
    """
    minute = time_bucket(TIME, MINUTE).alias("_minute")
    measured_df = where_not_null(_filter_measured_samples(samples), group_col)
    minute_means = materialise(
        summarise(measured_df, [minute, group_col, FISH_ID], _own=avg(DISTANCE))
    )
    group_totals = summarise(
        minute_means, ["_minute", group_col], _fish=count("*"), _sum=F.sum("_own")
    )
    joined_df = salted_join(
        minute_means, group_totals.filter("_fish > 1"), ["_minute", group_col]
    )
    leave_one_out_mean = (col("_sum") - col("_own")) / (col("_fish") - 1)
    correlations = summarise(
        joined_df.withColumn("_others", leave_one_out_mean),
        [group_col, FISH_ID],
        n_minutes=count("*"),
        mean_companions=avg(col("_fish") - 1),
        r=when(
            stats.has_variance("_others", scale="_sum"),
            stats.correlation("_own", "_others"),
        ),
    )
    return correlations.filter(col("n_minutes") >= min_minutes)
