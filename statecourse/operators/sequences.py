"""Per-fish time series operations: gaps, bouts and state transitions.

A long recording is never sorted in a single task. It is partitioned into time blocks that are processed
independently, and only the boundary rows, two per block, are then merged per fish.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from statecourse.functions.times import (
    HOUR,
    MICROSECOND,
    seconds_between,
    time_bucket,
    count_whole_intervals,
)
from statecourse.operators.joins import join_lookup
from statecourse.operators.ordering import RANGE_ID, with_range_id
from statecourse.operators.quantiles import quantiles_from_counts
from statecourse.operators.rows import where_not_null
from statecourse.operators.shares import with_share_of_group
from statecourse.operators.skew import hot_key_predicate
from statecourse.operators.summaries import count_by, summarise
from statecourse.protocol import (
    FISH_ID,
    SAMPLE_KEY,
    SAMPLE_PERIOD,
    SAMPLE_SECONDS,
    STATES,
    TIME,
)
from statecourse.sources.scratch import materialise


def _block_window(*tie_breakers: str) -> WindowSpec:
    return Window.partitionBy("_block", FISH_ID).orderBy(TIME, *tie_breakers)


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Return a partition key that co-locates a fish's boundary rows and keeps other rows in their block."""
    return when(~is_boundary, col("_block"))


def _assign_blocks(samples: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the rows with a non-null sample key, with their labels and assigned ``_block``.

    A block is normally a clock hour. If any fish has far more rows in an hour than a rig can log,
    duplicates are removed by a partial aggregate and equal-sized ranges are used as blocks instead.
    """
    rows = where_not_null(samples, *SAMPLE_KEY).select(*SAMPLE_KEY, *labels, "row_id")
    hourly_blocks = rows.withColumn("_block", time_bucket(TIME, HOUR))
    if hot_key_predicate(hourly_blocks, ["_block", FISH_ID]) is None:
        return hourly_blocks
    versions = summarise(rows, [*SAMPLE_KEY, *labels], row_id=F.max("row_id"))
    return with_range_id(versions, [FISH_ID, TIME]).withColumnRenamed(
        RANGE_ID, "_block"
    )


def _keep_latest_versions(df: DataFrame) -> DataFrame:
    """Deduplicate samples, keeping the most recently loaded version of each."""
    is_superseded = lead(TIME).over(_block_window("row_id")).eqNullSafe(col(TIME))
    return (
        df.withColumn("_superseded", is_superseded)
        .filter("NOT _superseded")
        .drop("_superseded")
    )


def with_adjacent_values(
    samples: DataFrame,
    labels: Sequence[str],
    before: Mapping[str, Column],
    after: Mapping[str, Column],
) -> DataFrame:
    """Return each sample with its ``labels`` and named values from its fish's samples ``before`` and ``after`` it.

    Each value comes from the nearest sample where it is not null, at any distance. Boundary values are
    propagated across time blocks. Samples are deduplicated by keeping the highest ``row_id``.
    """
    rows = materialise(_keep_latest_versions(_assign_blocks(samples, labels)))
    specs = [(name, value, asc, max_by) for name, value in before.items()]
    specs += [(name, value, desc, min_by) for name, value in after.items()]

    def previous_non_null(value: Column | str, window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    boundary_aggs = {
        name: agg_fn(value, when(value.isNotNull(), col(TIME)))
        for name, value, _, agg_fn in specs
    }
    propagated = summarise(rows, ["_block", FISH_ID], **boundary_aggs).withColumns(
        {
            name: previous_non_null(
                name, Window.partitionBy(FISH_ID).orderBy(direction("_block"))
            )
            for name, _, direction, _ in specs
        }
    )
    block_window = Window.partitionBy("_block", FISH_ID)
    adjacent_values = {
        name: coalesce(
            previous_non_null(value, block_window.orderBy(direction(TIME))), name
        )
        for name, value, direction, _ in specs
    }
    return (
        join_lookup(rows, propagated, ["_block", FISH_ID])
        .withColumns(adjacent_values)
        .drop("_block")
    )


def find_recording_gaps(
    samples: DataFrame, period: timedelta = SAMPLE_PERIOD
) -> DataFrame:
    """Return each pair of consecutive timestamps of a fish that are more than ``period`` apart.

    ``n_missed`` is the number of samples expected between them.
    """
    lagged = _assign_blocks(samples, []).withColumns(
        {
            "gap_start": lag(TIME).over(_block_window()),
            "_last": lead(TIME).over(_block_window()).isNull(),
        }
    )
    duration = col(TIME) - col("gap_start")
    is_gap = duration > lit(period)
    is_boundary = col("gap_start").isNull() | col("_last")
    boundary_window = Window.partitionBy(
        FISH_ID, _boundary_partition_key(is_boundary)
    ).orderBy(TIME, "gap_start")
    previous_boundary = lag(TIME).over(boundary_window)
    candidates = lagged.filter(is_gap | is_boundary).withColumn(
        "gap_start", coalesce("gap_start", previous_boundary)
    )
    return candidates.filter(is_gap).select(
        FISH_ID,
        "gap_start",
        col(TIME).alias("gap_end"),
        seconds_between("gap_start", TIME).alias("gap_seconds"),
        count_whole_intervals(duration - lit(MICROSECOND), period).alias("n_missed"),
    )


def state_bouts(
    samples: DataFrame,
    labels: Sequence[str] = (),
    state: str = "state",
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Return each bout (a contiguous run of one state in one fish) with the ``labels`` of its first sample.

    A state change, including to null, or a missing sample ends a bout. Samples are deduplicated by keeping
    the highest ``row_id``. A bout of ``n`` samples lasts ``n`` sampling periods. If ``only`` is given,
    samples in other states are treated as missing.
    """
    period = lit(SAMPLE_PERIOD)
    window = _block_window("row_id")
    deduplicated = _keep_latest_versions(_assign_blocks(samples, [state, *labels]))
    if only is not None:
        deduplicated = deduplicated.filter(col(state).isin(*only))

    def in_same_bout(offset: int) -> Column:
        is_adjacent = F.abs(lead(TIME, offset).over(window) - col(TIME)) <= period
        return is_adjacent.eqNullSafe(True) & lead(state, offset).over(
            window
        ).eqNullSafe(col(state))

    flagged = deduplicated.withColumns(
        {
            "_follows": in_same_bout(-1),
            "_closes": ~in_same_bout(1),
            "_place": row_number().over(window),
            "_last": lead(TIME).over(window).isNull(),
        }
    )

    # Once interior samples are filtered out, a fragment ends on either its first row or the next row.
    def value_at_end(column: str) -> Column:
        return when(col("_closes"), col(column)).otherwise(lead(column).over(window))

    fragments = flagged.filter("_closes OR NOT _follows").withColumns(
        {
            "bout_end": value_at_end(TIME),
            "n": value_at_end("_place") - col("_place") + 1,
            "_side": _boundary_partition_key(
                (col("_place") == 1) | value_at_end("_last")
            ),
        }
    )
    return _merge_bout_fragments(fragments.filter("NOT _follows"), labels, state)


def _same_as_previous(column: str, window: WindowSpec) -> Column:
    return lag(column).over(window).eqNullSafe(col(column))


def _merge_bout_fragments(
    fragments: DataFrame, labels: Sequence[str], state: str
) -> DataFrame:
    """Merge the fragments of bouts that cross block boundaries."""
    window = Window.partitionBy("_side", FISH_ID).orderBy(TIME)
    is_adjacent = col(TIME) - lag("bout_end").over(window) <= lit(SAMPLE_PERIOD)
    is_continuation = (
        is_adjacent
        & _same_as_previous(state, window)
        & ~_same_as_previous("_block", window)
    )
    start_fields = when(is_continuation, None).otherwise(
        struct(col(TIME).alias("bout_start"), *labels)
    )
    forward_filled = fragments.withColumn("_opening", start_fields).withColumn(
        "_opening", last("_opening", ignorenulls=True).over(window)
    )
    bouts = summarise(
        forward_filled.select("_side", FISH_ID, "_opening.*", state, "bout_end", "n"),
        ["_side", FISH_ID, "bout_start", state, *labels],
        bout_end=F.max("bout_end"),
        n=F.sum("n"),
    )
    seconds = (col("n") * SAMPLE_SECONDS).alias("seconds")
    return bouts.select(FISH_ID, "bout_start", "bout_end", state, "n", seconds, *labels)


def summarise_bouts(bouts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the bout count and the mean, exact median and maximum duration per group.

    It takes at least k * k / 2 samples to produce k distinct durations, so the histogram is always small.
    """
    bout_stats = quantiles_from_counts(
        count_by(bouts, [*by, "seconds"], "bouts"),
        "seconds",
        "bouts",
        by,
        {"median_seconds": 0.5},
        mean_seconds=F.sum(col("seconds") * col("bouts")) / F.sum("bouts"),
        max_seconds=F.max("seconds"),
    )
    return bout_stats.select(
        *by, col("n").alias("n_bouts"), "mean_seconds", "median_seconds", "max_seconds"
    )


def state_transitions(
    samples: DataFrame,
    by: Sequence[str],
    state: str = "state",
    states: Sequence[str] = STATES,
) -> DataFrame:
    """Compute the ``probability`` of each ``to_state`` one sampling period after each ``from_state``.

    A transition belongs to the group of its earlier sample. Transitions that cross a gap or involve a label
    outside ``states`` are not counted. Samples are deduplicated by keeping the highest ``row_id``.
    """

    def next_state(time: str, window: WindowSpec) -> Column:
        is_adjacent = lead(time).over(window) - col(time) <= lit(SAMPLE_PERIOD)
        return when(is_adjacent, lead(state).over(window))

    block_window = _block_window("row_id")
    is_first = lag(TIME).over(block_window).isNull()
    is_last = lead(TIME).over(block_window).isNull()
    labels = [state, *(column for column in by if column not in SAMPLE_KEY)]
    block_transitions = _keep_latest_versions(
        _assign_blocks(samples, labels)
    ).withColumns(
        {
            "to_state": next_state(TIME, block_window),
            "_last": is_last,
            "_edge_fish": when(is_first | is_last, col(FISH_ID)),
            "_edge_time": when(is_first | is_last, col(TIME)),
        }
    )
    # Pre-aggregate transitions within blocks. A block's last sample must still be paired with the next block's first.
    partial_counts = count_by(
        block_transitions, [*by, state, "to_state", "_last", "_edge_fish", "_edge_time"]
    )
    interior_key = when(col("_edge_time").isNull(), F.hash(*by, state))
    boundary_window = Window.partitionBy("_edge_fish", interior_key).orderBy(
        "_edge_time"
    )
    to_state = when(col("_last"), next_state("_edge_time", boundary_window)).otherwise(
        col("to_state")
    )
    transitions = partial_counts.withColumns(
        {"from_state": col(state), "to_state": to_state}
    )
    is_scored = col("from_state").isin(*states) & col("to_state").isin(*states)
    counts = summarise(
        transitions.filter(is_scored), [*by, "from_state", "to_state"], n=F.sum("n")
    )
    return with_share_of_group(counts, [*by, "from_state"], name="probability").drop(
        "total"
    )
