"""Tests for bouts, gaps, transitions and episodes, using a sequential Python implementation as a reference."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, pairwise

from hypothesis import example, given, settings
from hypothesis import strategies as st

from statecourse.operators import sequences
from statecourse.operators.episodes import build_episode_fragments, merge_episodes
from tests.builders import time_at, sample, table, collect_sorted_tuples

PERIOD = timedelta(seconds=6)

STEPS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([0, 1, 6, 6, 6, 6.000001, 12, 3582, 7200]),
        st.sampled_from(["sleep", "wake", None]),
    ),
    min_size=5,
    max_size=40,
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(steps=STEPS_STRATEGY)
@example(
    steps=[(6, "sleep"), (1, "wake"), (1, "sleep"), (6, "sleep"), (6, None), (6, None)]
)
@example(steps=[(7200, "wake"), (0, "wake"), (0, "sleep"), (7200, "wake"), (6, "wake")])
def test_bouts_gaps_and_transitions_match_reference(spark, steps):
    offsets = accumulate((step for step, _ in steps), initial=-18)
    rows = [
        sample(offset, state=state)
        for offset, (_, state) in zip(offsets, steps, strict=False)
    ]
    samples = table(spark, rows)
    deduplicated = sorted({row["sample_time"]: row["state"] for row in rows}.items())

    bouts = []
    for time, state in deduplicated:
        if bouts and bouts[-1][2] == state and time - bouts[-1][1] <= PERIOD:
            bouts[-1] = (bouts[-1][0], time, state, bouts[-1][3] + 1)
        else:
            bouts.append((time, time, state, 1))
    assert (
        collect_sorted_tuples(
            sequences.state_bouts(samples).select(
                "bout_start", "bout_end", "state", "n"
            )
        )
        == bouts
    )

    gaps = [
        (start, end)
        for (start, _), (end, _) in pairwise(deduplicated)
        if end - start > PERIOD
    ]
    assert (
        collect_sorted_tuples(
            sequences.find_recording_gaps(samples).select("gap_start", "gap_end")
        )
        == gaps
    )

    transitions = Counter(
        (a, b)
        for (start, a), (end, b) in pairwise(deduplicated)
        if a and b and end - start <= PERIOD
    )
    actual = sequences.state_transitions(samples, ["unique_track_id"]).collect()
    assert {(row.from_state, row.to_state): row.n for row in actual} == transitions


def test_bout_spans_multiple_hours_and_keeps_first_labels(spark):
    rows = [
        sample(6 * step, state="sleep", daytime="night" if step else None)
        for step in range(10_000)
    ]
    bouts = sequences.state_bouts(table(spark, rows), ["daytime"])
    assert collect_sorted_tuples(bouts) == [
        ("a", time_at(0), time_at(59_994), "sleep", 10_000, 60_000, None)
    ]


def test_sequence_operators_handle_skew_to_one_fish_and_hour(spark):
    samples = spark.range(100_000).selectExpr(
        "id AS row_id",
        "'a' AS unique_track_id",
        "TIMESTAMP_NTZ '2024-08-11 10:00:00' + INTERVAL '0.001' SECOND * id AS sample_time",
        "if(id BETWEEN 500 AND 60499, 'sleep', 'wake') AS state",
    )
    assert [
        row[4] for row in collect_sorted_tuples(sequences.state_bouts(samples))
    ] == [500, 60_000, 39_500]
    assert [
        row[2]
        for row in collect_sorted_tuples(sequences.state_transitions(samples, []))
    ] == [59_999, 1, 1, 39_998]
    assert sequences.find_recording_gaps(samples).count() == 0


def test_missed_sample_count_rounds_up(spark):
    samples = table(
        spark, [sample(seconds) for seconds in (0, 6.000001, 18.000001, 31)]
    )
    gaps = sequences.find_recording_gaps(samples).select("gap_seconds", "n_missed")
    assert collect_sorted_tuples(gaps) == [(6.000001, 1), (12.0, 1), (12.999999, 2)]


def test_episode_gap_threshold_is_inclusive(spark):
    gap = timedelta(seconds=60)
    events = table(spark, [sample(seconds) for seconds in (0, 0, 60, 120.000001)])
    assert collect_sorted_tuples(
        merge_episodes(build_episode_fragments(events, gap), gap)
    ) == [
        ("a", time_at(0), time_at(60), 3),
        ("a", time_at(120.000001), time_at(120.000001), 1),
    ]
