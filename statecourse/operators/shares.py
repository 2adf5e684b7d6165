"""The share of time spent in each state, and its averages across individuals, minutes and days.

Every analysis is the same computation with different keys: count the samples of each state in a group,
divide by the group total, then average over one key at a time. Only the count reads raw rows, and
each window partition used for a group total holds one row per state. Averages are unweighted, so the
result depends on the order of averaging.

The named analyses expect ``day``, ``hour`` and ``minute`` columns (``rows.with_date_parts``). With a
``weight`` column of sample counts, they accept pre-aggregated rows such as those from ``operators.tallies``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    grouping,
    inline,
    least,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from statecourse.functions import stats
from statecourse.operators.summaries import count_by, summarise

COHORT_HOUR = ("hour", "genotype")


def with_share_of_group(
    counts: DataFrame,
    group_keys: Sequence[str],
    count: str = "n",
    name: str = "proportion",
) -> DataFrame:
    """Add each group's ``total`` and each row's share of it to a table of counts."""
    with_totals = counts.withColumn(
        "total", F.sum(count).over(Window.partitionBy(*group_keys))
    )
    return with_totals.withColumn(name, try_divide(count, "total"))


def state_shares(
    samples: DataFrame,
    group_keys: Sequence[str],
    state: str = "state",
    states: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute the count ``n``, group ``total`` and ``proportion`` of each state in each non-empty group.

    By default a state that is absent from a group gets no row, so downstream means cover only the groups in
    which it occurs and can sum to more than 1. Given ``states``, other labels are ignored and each
    listed state gets a row in every group, zero-filled where it is absent.
    """
    if states is None:
        return with_share_of_group(
            count_by(samples, [*group_keys, state], weight=weight), group_keys
        )
    state_col = col(state)
    weight_col = col(weight) if weight else lit(1)
    sums = {
        label: F.sum(when(state_col == label, weight_col).otherwise(0))
        for label in states
    }
    counts = [
        struct(lit(label).alias(state), n.alias("n")) for label, n in sums.items()
    ]
    grouped = summarise(
        samples.filter(state_col.isin(*states)),
        group_keys,
        _counts=array(counts),
        total=F.sum(weight_col),
    )
    zero_filled = grouped.select(*group_keys, inline("_counts"), "total")
    return zero_filled.withColumn("proportion", col("n") / col("total"))


def average_shares(
    shares: DataFrame, by: Sequence[str], count_as: str, share: str = "proportion"
) -> DataFrame:
    """Compute the count, ``mean_proportion``, ``sd`` and ``sem`` of the shares in each group."""
    return summarise(
        shares,
        by,
        **{count_as: F.count("*")},
        mean_proportion=avg(share),
        sd=stddev_samp(share),
        sem=stats.sem(share),
    )


def across_individuals(
    samples: DataFrame,
    by: Sequence[str] = ("hour",),
    individual: str = "track_id",
    state: str = "state",
    weight: str | None = None,
) -> DataFrame:
    """Compute each individual's shares with days pooled, then average across individuals.

    Here ``sem`` divides by the square root of ``sd_n``, which counts raw samples in the state, not individuals.
    """
    return summarise(
        state_shares(samples, [*by, individual], state, weight=weight),
        [*by, state],
        mean_proportion=avg("proportion"),
        sd=stddev_samp("proportion"),
        sd_n=F.sum("n"),
        sem=stats.sem_by_observations("proportion", "n"),
    )


def shares_across_days_from_counts(
    daily_counts: DataFrame,
    by: Sequence[str] = COHORT_HOUR,
    day: str = "day",
    state: str = "state",
) -> DataFrame:
    """Compute ``across_days`` from pre-aggregated counts ``n`` per day, group and state."""
    # A group has one row per day and state, so a single small shuffle serves both remaining steps.
    shares = with_share_of_group(daily_counts.repartition(*by), [*by, day])
    return average_shares(shares, [*by, state], "n_days")


def across_days(
    samples: DataFrame,
    by: Sequence[str] = COHORT_HOUR,
    day: str = "day",
    state: str = "state",
    weight: str | None = None,
) -> DataFrame:
    """Compute each day's shares with individuals pooled, then average across the ``n_days`` days.

    The default ``day`` is the day of the month; pass a date column if the data spans several months.
    """
    return shares_across_days_from_counts(
        count_by(samples, [*by, day, state], weight=weight), by, day, state
    )


def daily_shares_across_units(
    samples: DataFrame,
    unit: str,
    count_as: str = "n_units",
    by: Sequence[str] = COHORT_HOUR,
    day: str = "day",
    state: str = "state",
    states: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute the shares of each ``unit``, such as an individual or a minute, then average within each day."""
    shares = state_shares(samples, [day, *by, unit], state, states, weight)
    return average_shares(shares, [day, *by, state], count_as)


def shares_across_units_then_days(
    samples: DataFrame,
    unit: str,
    by: Sequence[str] = COHORT_HOUR,
    day: str = "day",
    state: str = "state",
    states: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Average the daily means from ``daily_shares_across_units`` across the ``n_days`` days."""
    daily = daily_shares_across_units(
        samples, unit, by=by, day=day, state=state, states=states, weight=weight
    )
    return average_shares(daily, [*by, state], "n_days", "mean_proportion")


def compare_averaging_methods(
    samples: DataFrame,
    by: Sequence[str] = COHORT_HOUR,
    individual: str = "track_id",
    day: str = "day",
    state: str = "state",
) -> DataFrame:
    """Compute the ``pooled``, ``by_day``, ``by_individual`` and ``by_minute`` shares and their range.

    Grouping sets count per individual and per minute in one scan. The counts are rolled up alongside
    the averages, which yields the other two methods without rescanning the samples.
    """
    daily_keys = [*by, day, state]
    counts = samples.groupingSets(
        [[*daily_keys, individual], [*daily_keys, "minute"]],
        *daily_keys,
        individual,
        "minute",
    ).agg(F.count("*").alias("n"), (grouping(individual) == 1).alias("_per_minute"))
    is_per_minute = col("_per_minute")
    daily = summarise(
        with_share_of_group(counts, [*by, day, "_per_minute", individual, "minute"]),
        daily_keys,
        n=F.sum(when(is_per_minute, col("n"))),
        by_individual=avg(when(~is_per_minute, col("proportion"))),
        by_minute=avg(when(is_per_minute, col("proportion"))),
    )
    averaged_methods = ("by_day", "by_individual", "by_minute")
    overall = summarise(
        with_share_of_group(daily.repartition(*by), [*by, day], name="by_day"),
        [*by, state],
        n=F.sum("n"),
        **{method: avg(method) for method in averaged_methods},
    )
    methods = ("pooled", *averaged_methods)
    return with_share_of_group(overall, by, name="pooled").select(
        *by,
        state,
        *methods,
        least(*methods).alias("lowest"),
        greatest(*methods).alias("highest"),
    )
