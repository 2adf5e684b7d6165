"""Boundary-case tests for the named analyses, using small inputs and hand-computed expected results."""

from datetime import date, datetime

import pytest
from pytest import approx

from statecourse.plans.catalogue import all_plans
from statecourse.protocol import NIGHT_BANDS
from tests.builders import time_at, sample, collect_sorted_tuples, write_tables

HOUR, DAY = 3600, 86_400
# Offsets in seconds from the builders' start time (10:00) to the same day's lights-on and lights-off.
DAWN, DUSK = -1.5 * HOUR, 12.5 * HOUR


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, observations=(), *columns, **tables):
        data_dir = write_tables(
            tmp_path,
            {"observations": observations, "night_bands": NIGHT_BANDS, **tables},
        )
        return collect_sorted_tuples(
            all_plans()[name].run(spark, data_dir).select(*columns or "*")
        )

    return run_plan


def make_state_samples(pattern, start=0, **overrides):
    """Build samples six seconds apart from a pattern: s = sleep, w = wake, ? = null state, space = missing sample."""
    states = {"s": "sleep", "w": "wake", "?": None}
    return [
        sample(start + 6 * i, state=states[code], **overrides)
        for i, code in enumerate(pattern)
        if code != " "
    ]


def make_distance_samples(*distances, seconds=0, **overrides):
    return [sample(seconds, dist_6s=distance, **overrides) for distance in distances]


def test_autocorrelation_lags_by_clock_hour_and_requires_three_pairs(run):
    rows = [
        sample(HOUR * hour, dist_6s=value)
        for hour, value in [(0, 0), (0, 2), (1, 3), (2, 1), (3, 3), (5, 3)]
    ]
    assert run("activity_autocorrelation", rows) == [
        ("a", 1, 3, approx(-1)),
        ("a", 2, 3, approx(1)),
    ]


def test_value_on_whisker_is_not_an_outlier(run):
    assert run("activity_box_stats", make_distance_samples(-1.5, 2, 3, 4, 7, None)) == [
        (10, "WT", 5, 2, 3, 4, 2, 7, 1)
    ]


def test_median_bout_length_averages_two_middle_values(run):
    actual = [
        row[2:6]
        for row in run(
            "bout_summary_by_cohort", make_state_samples("s?ss sssw sssssssss")
        )
    ]
    assert actual == [("sleep", 4, 22.5, 15), ("wake", 1, 6, 6)]


def test_day_night_contrast_only_includes_fish_observed_in_both_phases(run):
    rows = (
        make_state_samples("wwws")
        + make_state_samples("s", daytime="night")
        + make_state_samples("sss", unique_track_id="only by day")
    )
    rows += make_state_samples("w", unique_track_id="b") + make_state_samples(
        "swww", daytime="night", unique_track_id="b"
    )
    assert run("day_night_sleep_contrast", rows) == [
        approx(("WT", 2, 0.125, 0.625, 0.5, 0.25))
    ]


def test_speed_is_derived_after_nulling_negative_distances(run):
    assert run(
        "derive_column", make_distance_samples(-1, 0, 3), "dist_6s", "speed"
    ) == [(None, None), (0, 0), (3, 0.5)]


def test_distinct_hours_are_ordered_by_first_occurrence(run):
    rows = [
        sample(genotype="wt"),
        sample(HOUR),
        sample(sample_time=None),
        sample(),
        sample(HOUR),
    ]
    assert run("distinct_values", rows, "place", "hour") == [
        (1, 11),
        (2, None),
        (3, 10),
    ]


def test_daily_summary_counts_all_rows_but_skips_null_distances(run):
    rows = (
        make_distance_samples(2, 4, None)
        + make_distance_samples(-1, state="sleep")
        + make_distance_samples(None, seconds=14 * HOUR, state="Sleep")
    )
    assert [row[2:] for row in run("fish_daily_summary", rows)] == [
        (date(2024, 8, 11), "day", 24, 6, 5, 3),
        (date(2024, 8, 12), "day", 6, 0, None, None),
    ]


def test_immobility_of_at_least_one_minute_counts_as_sleep(run):
    rows = [
        sample(6 * i, dist_6s=value)
        for i, value in enumerate([0.9] * 10 + [1] + [0] * 9 + [-1, 0])
    ]
    assert run("immobility_sleep", rows) == [("a", 126, 60, 1, approx(60 / 126))]


def test_last_second_before_light_transition_falls_in_minute_minus_one(run):
    rows = make_distance_samples(1, 1, 4, seconds=DAWN - 1) + make_distance_samples(
        6, seconds=DAWN - 60, unique_track_id="b"
    )
    rows += [sample(DUSK + seconds) for seconds in (-1801, -1800, 1800)]
    assert run("light_change_response", rows) == [
        ("off", -30, "WT", 1, 1, None),
        ("on", -1, "WT", 2, 4, approx(2)),
    ]


def test_mean_of_means_weights_days_equally_and_propagates_nulls(run):
    rows = make_distance_samples(1, 1, 1) + make_distance_samples(5, seconds=DAY)
    rows += make_distance_samples(2, seconds=HOUR) + make_distance_samples(
        2, None, seconds=DAY + HOUR
    )
    assert run("mean_of_means", rows) == [
        (10, "WT", 2, 2, 3, approx(2)),
        (11, "WT", 2, 1, None, None),
    ]


def test_sleep_latency_requires_sample_in_first_minute_of_night(run):
    rows = [
        sample(DUSK - 1, state="sleep"),
        sample(DUSK + 59),
        sample(DUSK + 2 * HOUR + 0.5, state="sleep"),
    ]
    rows += make_state_samples("s", DUSK + 60, unique_track_id="late")
    rows += make_state_samples("w", DUSK, unique_track_id="awake") + make_state_samples(
        "s", DAY + DAWN, unique_track_id="awake"
    )
    night = date(2024, 8, 11)
    assert run("sleep_latency", rows) == [
        ("a", night, time_at(DUSK + 7200.5), 7200.5),
        ("awake", night, None, None),
    ]


def test_time_bucket_includes_start_and_excludes_end(run):
    rows = make_distance_samples(1, 3, seconds=2 * HOUR - 1e-6) + make_distance_samples(
        5, None, seconds=2 * HOUR
    )
    noon = time_at(2 * HOUR)
    assert run("time_buckets", rows) == [
        (time_at(-4 * HOUR), noon, 2, 2, 2),
        (noon, time_at(8 * HOUR), 2, None, 5),
    ]


def test_half_hour_rounds_up_across_month_boundary(run):
    rows = make_distance_samples(-1, 900, seconds=1799) + make_distance_samples(
        None, sample_time=datetime(2024, 8, 31, 23, 30)
    )
    assert run("time_envelope", rows) == [
        (time_at(0), 2, -1, 900),
        (datetime(2024, 9, 1), 1, None, None),
    ]


def test_downsampling_keeps_first_row_on_ties(run):
    rows = (
        make_distance_samples(5, 5)
        + make_distance_samples(1, 1, 9, 9, seconds=6)
        + make_distance_samples(5, 5, seconds=599)
        + make_distance_samples(5, seconds=600)
    )
    assert run("timecourse_downsample", rows, "row_id") == [
        (1,),
        (3,),
        (5,),
        (7,),
        (9,),
    ]


def test_bout_survival_requires_observed_onset_and_censors_interrupted_bouts(run):
    rows = make_state_samples("swsswss wsss?s", HOUR - 18)
    actual = run(
        "bout_survival", rows, "state", "seconds", "n_at_risk", "n_ended", "survival"
    )
    assert actual == [
        ("sleep", 12, 3, 1, approx(2 / 3)),
        ("sleep", 18, 1, 0, approx(2 / 3)),
        ("wake", 6, 2, 2, 0),
    ]


def test_drift_check_finds_max_cdf_gap_just_below_observed_value(run):
    rows = (
        make_distance_samples(3, 3)
        + make_distance_samples(1, 2, 2, 3, experiment=None)
        + make_distance_samples(1, daytime="night")
    )
    assert run(
        "control_drift_check", rows, archive_samples=make_distance_samples(1, 2, 2, 3)
    ) == [
        (None, "day", 4, 4, 0, 0),
        ("run1", "day", 2, 4, 1, 0.75),
        ("run1", "night", 1, 0, None, None),
    ]


def test_lamp_alignment_prefers_whole_hours_then_smallest_shift(run):
    def make_dawn_samples(experiment, night_offset, day_offset):
        night_samples = make_state_samples(
            "s", DAWN + night_offset, daytime="night", experiment=experiment
        )
        return night_samples + make_state_samples(
            "w", DAWN + day_offset, experiment=experiment
        )

    rows = make_dawn_samples("late", 3000, 4000) + make_dawn_samples("odd", 630, 900)
    rows += make_state_samples("s", daytime=None, experiment="blind")
    bands = [(1, 0.0, 8.51), (2, 22.5, 24.0)]
    columns = ["experiment", "lamp_hour", "shift_minutes", "sleep_share"]
    assert run("lamp_aligned_sleep", rows, *columns, night_bands=bands) == [
        ("blind", 10, 0, 1),
        ("late", 8, 60, 0.5),
        ("odd", 8, 10, 0.5),
    ]
