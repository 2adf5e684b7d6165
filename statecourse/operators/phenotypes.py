"""Behavioural fingerprints: how each genotype differs from the wild-type controls in the same experiment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    struct,
    when,
)

from statecourse.functions import stats
from statecourse.operators.joins import join_lookup
from statecourse.operators.rows import where_equal, where_not_null
from statecourse.operators.sequences import with_adjacent_values
from statecourse.operators.sleep import is_asleep
from statecourse.operators.summaries import summarise
from statecourse.protocol import (
    DISTANCE,
    FISH_ID,
    PHASES,
    SAMPLE_PERIOD,
    STATES,
    TIME,
    WAKE,
    WILD_TYPE,
)
from statecourse.sources.scratch import materialise

TRAIT_KEY = ("daytime", "measure")
# A control standard deviation below this is too small to standardize by.
MIN_STDDEV = 1e-9


def compute_fish_measures(samples: DataFrame) -> DataFrame:
    """Compute the ``value`` of each ``measure`` per experiment, genotype, fish and light phase.

    ``sleep_share`` is the fraction of samples asleep. ``onset_rate`` is the fraction that are sleep onsets: the fish's
    previous sample is awake and at most one sample period earlier. ``waking_activity`` is the mean non-negative
    distance while awake, and is omitted if there is none. Duplicate samples are deduplicated by keeping the last one
    loaded, which is used only if its experiment, genotype, phase and state are all valid.
    """
    sample_cols = ["experiment", "genotype", "daytime", "state", DISTANCE]
    has_labels = col("experiment").isNotNull() & col("genotype").isNotNull()
    is_valid = has_labels & col("daytime").isin(*PHASES) & col("state").isin(*STATES)
    valid_df = with_adjacent_values(
        samples, sample_cols, {"previous": when(is_valid, struct(TIME, "state"))}, {}
    ).filter(is_valid)

    was_awake = (col("previous.state") == WAKE) & (
        col(TIME) - col(f"previous.{TIME}") <= lit(SAMPLE_PERIOD)
    )
    measures = {
        "sleep_share": stats.fraction(is_asleep()),
        "onset_rate": count_if(is_asleep() & was_awake) / count("*"),
        "waking_activity": avg(
            when(~is_asleep() & (col(DISTANCE) >= 0), col(DISTANCE))
        ),
    }
    group_keys = ["experiment", "genotype", FISH_ID, "daytime"]
    return where_not_null(
        summarise(valid_df, group_keys, **measures).unpivot(
            group_keys, list(measures), "measure", "value"
        ),
        "value",
    )


def with_control_scores(measures: DataFrame, control: str = WILD_TYPE) -> DataFrame:
    """Add ``score``: the value minus its experiment's control mean, divided by the standard deviation of all controls.

    Centring per experiment removes batch effects such as rig or season. The overall standard deviation is more stable
    than that of one experiment's few controls. The score is null where either statistic is undefined.
    """
    measures = materialise(measures)
    controls = where_equal(measures, "genotype", control)
    means = summarise(controls, ["experiment", *TRAIT_KEY], _mean=avg("value"))
    stddevs = summarise(controls, TRAIT_KEY, _sd=stddev_samp("value")).filter(
        col("_sd") >= MIN_STDDEV
    )
    joined_df = join_lookup(
        measures,
        join_lookup(means, stddevs, TRAIT_KEY),
        ["experiment", *TRAIT_KEY],
        "left",
    )
    return joined_df.select(
        *measures.columns, ((col("value") - col("_mean")) / col("_sd")).alias("score")
    )


def fingerprints(scores: DataFrame, control: str = WILD_TYPE) -> DataFrame:
    """Return the count, mean and standard deviation of scores per non-control genotype, light phase and measure."""
    non_control_scores = where_not_null(scores, "score").filter(
        col("genotype") != control
    )
    aggregates = {
        "n_fish": count("*"),
        "mean_score": avg("score"),
        "sd": stddev_samp("score"),
    }
    return summarise(non_control_scores, ["genotype", *TRAIT_KEY], **aggregates)
