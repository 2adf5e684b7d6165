"""Per-fish sleep metrics and comparisons between light phases and genotypes.

The fish is the unit of analysis in every comparison, because its samples are strongly correlated.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    forall,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    var_samp,
    when,
)

from statecourse.functions import stats
from statecourse.functions.arithmetic import clamp
from statecourse.functions.columns import ColumnOrName
from statecourse.functions.times import (
    MINUTE,
    ONE_DAY,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from statecourse.operators.rows import where_not_null, with_date_parts
from statecourse.operators.sequences import state_bouts
from statecourse.operators.summaries import summarise
from statecourse.protocol import (
    DAY,
    DISTANCE,
    FISH_ID,
    LIGHTS_OFF,
    LIGHTS_ON,
    NIGHT,
    SAMPLE_SECONDS,
    SLEEP,
    STATES,
    TIME,
    WAKE,
    WILD_TYPE,
)

HOURS = range(24)
MIN_P_VALUE = 1e-9


def is_asleep() -> Column:
    """Return a predicate matching samples scored as sleep."""
    return col("state") == SLEEP


def filter_scored_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a valid sleep or wake label."""
    return samples.filter(col("state").isin(*STATES))


def fish_sleep_shares(samples: DataFrame, by: Sequence[ColumnOrName]) -> DataFrame:
    """Compute each fish's ``share`` of sleep among its scored samples per group; zero if it never slept."""
    return summarise(
        where_not_null(filter_scored_samples(samples), FISH_ID),
        [FISH_ID, *by],
        share=stats.fraction(is_asleep()),
    )


def hourly_sleep_shares(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``fish_sleep_shares`` for each ``hour`` of the day, with days pooled."""
    return fish_sleep_shares(
        with_date_parts(where_not_null(samples, TIME), "hour"), ["hour", *by]
    )


def hourly_share_arrays(samples: DataFrame) -> DataFrame:
    """Build each fish's ``profile``, an array of 24 hourly sleep shares with null for unscored hours."""
    profile_sql = ", ".join(f"max(if(hour = {hour}, share, NULL))" for hour in HOURS)
    return summarise(
        hourly_sleep_shares(samples), [FISH_ID], profile=expr(f"array({profile_sql})")
    )


def sleep_profiles(samples: DataFrame) -> DataFrame:
    """Return ``hourly_share_arrays`` for the fish that were scored in every hour of the day."""
    return hourly_share_arrays(samples).filter(
        forall("profile", lambda share: share.isNotNull())
    )


def daily_summary(samples: DataFrame) -> DataFrame:
    """Aggregate recorded time, sleep time, distance and waking activity per fish, date and logged light phase."""
    return summarise(
        with_date_parts(where_not_null(samples, FISH_ID, TIME), "sample_date"),
        [FISH_ID, "genotype", "sample_date", "daytime"],
        recorded_seconds=count("*") * SAMPLE_SECONDS,
        sleep_seconds=count_if(is_asleep()) * SAMPLE_SECONDS,
        total_dist=F.sum(DISTANCE),
        waking_mean_dist=avg(when(col("state") == WAKE, col(DISTANCE))),
    )


def sleep_by_immobility(
    samples: DataFrame,
    distance_threshold: float = 1.0,
    min_duration: timedelta = MINUTE,
) -> DataFrame:
    """Measure each fish's sleep by the standard criterion, a minute or more of immobility, to validate the labels.

    A sample is immobile if its distance is below ``distance_threshold``. A missing sample, or a null or negative
    distance, ends a bout and does not count as measured time.
    """
    is_immobile = when(col(DISTANCE) >= 0, col(DISTANCE) < distance_threshold)
    bouts = state_bouts(samples.withColumn("still", is_immobile), state="still")
    is_sleep_bout = col("still") & (col("seconds") >= min_duration.total_seconds())
    fish_totals = summarise(
        where_not_null(bouts, "still"),
        [FISH_ID],
        measured_seconds=F.sum("seconds"),
        sleep_seconds=F.sum(when(is_sleep_bout, col("seconds")).otherwise(0)),
        n_sleep_bouts=count_if(is_sleep_bout),
    )
    return fish_totals.withColumn(
        "sleep_share", col("sleep_seconds") / col("measured_seconds")
    )


def day_night_contrast(samples: DataFrame, cohort: str = "genotype") -> DataFrame:
    """Compute night minus day sleep share per cohort, paired within each fish that was scored in both phases."""
    fish_shares = summarise(
        where_not_null(filter_scored_samples(samples), FISH_ID),
        [cohort, FISH_ID],
        day_share=stats.fraction(when(col("daytime") == DAY, is_asleep())),
        night_share=stats.fraction(when(col("daytime") == NIGHT, is_asleep())),
    )
    difference = col("night_share") - col("day_share")
    return summarise(
        where_not_null(fish_shares, "day_share", "night_share"),
        [cohort],
        n_fish=count("*"),
        day_share=avg("day_share"),
        night_share=avg("night_share"),
        mean_diff=avg(difference),
        sem=stats.sem(difference),
    )


def welch_t_test(
    shares: DataFrame,
    by: Sequence[str],
    cohort: str = "genotype",
    control: str = WILD_TYPE,
) -> DataFrame:
    """Run Welch's t-test of each cohort's mean ``share`` against the control's, within each group.

    Both cohorts need at least two fish. The result is null if both have zero variance. P-values are two-sided,
    are not corrected for multiple comparisons, and are floored at ``MIN_P_VALUE``.
    """
    variance = when(F.max("share") > F.min("share"), var_samp("share")).otherwise(0.0)
    cohort_stats = summarise(
        where_not_null(shares, cohort),
        [*by, cohort],
        n_fish=count("*"),
        _mean=avg("share"),
        _error=variance / count("*"),
    ).filter("n_fish >= 2")
    is_control = col(cohort) == control
    control_stats = F.max(when(is_control, struct("n_fish", "_mean", "_error")))
    with_control = cohort_stats.withColumn(
        "_control", control_stats.over(Window.partitionBy(*by))
    )
    pairs = with_control.filter(~is_control & col("_control").isNotNull())

    cohort_sem_sq = col("_error")
    control_sem_sq = col("_control._error")
    n_control = col("_control.n_fish")
    difference = col("_mean") - col("_control._mean")
    dof = try_divide(
        (cohort_sem_sq + control_sem_sq) ** 2,
        cohort_sem_sq**2 / (col("n_fish") - 1) + control_sem_sq**2 / (n_control - 1),
    )
    results = pairs.select(
        *by,
        cohort,
        "n_fish",
        n_control.alias("n_wt"),
        difference.alias("mean_diff"),
        try_divide(difference, sqrt(cohort_sem_sq + control_sem_sq)).alias("t_value"),
        dof.alias("dof"),
    )
    results = results.withColumn("p_value", stats.two_sided_p_value("t_value", "dof"))
    return results.withColumn("p_value", clamp("p_value", MIN_P_VALUE, 1.0))


def sleep_latency(
    samples: DataFrame,
    lights_off: timedelta = LIGHTS_OFF,
    lights_on: timedelta = LIGHTS_ON,
    grace_period: timedelta = MINUTE,
) -> DataFrame:
    """Compute the time from lights-off to each fish's first sleep that night; null if it did not sleep.

    A night is included only if the fish was being recorded within ``grace_period`` of lights-off. Otherwise
    sleep onset may have been missed.
    """
    cycles = summarise(
        where_not_null(samples, FISH_ID, TIME),
        [FISH_ID, time_bucket(TIME, ONE_DAY, lights_off).alias("_cycle")],
        first_seen=F.min(TIME),
        first_sleep=F.min(when(is_asleep(), col(TIME))),
    )
    night_start = time_bucket_start("_cycle", ONE_DAY) + lit(lights_off)
    night_end = night_start + lit((lights_on - lights_off) % ONE_DAY)
    sleep_onset = when(col("first_sleep") < night_end, col("first_sleep"))
    return cycles.filter(col("first_seen") < night_start + lit(grace_period)).select(
        FISH_ID,
        to_date(night_start).alias("night_date"),
        sleep_onset.alias("first_sleep"),
        seconds_between(night_start, sleep_onset).alias("latency_seconds"),
    )
