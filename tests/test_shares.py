"""Tests for state shares against hand-computed values, on data where each averaging method gives a different result."""

from datetime import datetime

import pytest
from hypothesis import strategies as st

from statecourse.operators import charts, shares
from statecourse.operators.rows import with_date_parts
from statecourse.protocol import STATES
from tests.builders import sample, table, collect_sorted_tuples

# Fields: day, hour, minute, track ID, genotype, sleep sample count, wake sample count.
SAMPLE_SEGMENTS = [
    (10, 8, 0, 1, "WT", 3, 1),
    (10, 8, 0, 2, "WT", 1, 1),
    (10, 8, 0, 3, "MUT", 2, 2),
    (10, 8, 30, 1, "WT", 0, 4),
    (10, 8, 30, 2, "WT", 1, 3),
    (11, 8, 0, 1, "WT", 4, 0),
    (11, 8, 0, 2, "WT", 0, 2),
    (11, 8, 30, 1, "WT", 1, 3),
    (11, 22, 30, 3, "MUT", 0, 2),
]


@pytest.fixture(scope="module")
def worked(spark):
    rows = [
        sample(
            sample_time=datetime(2024, 8, day, hour, minute, 6 * step),
            track_id=track_id,
            genotype=genotype,
            state=state,
            dist_6s=0.0 if state == "sleep" else 2.0 * track_id,
        )
        for day, hour, minute, track_id, genotype, n_sleep, n_wake in SAMPLE_SEGMENTS
        for step, state in enumerate(["sleep"] * n_sleep + ["wake"] * n_wake)
    ]
    return table(spark, rows)


def collect_wild_type_values(df, *columns):
    sort_keys = [key for key in ("day", "state") if key in df.columns]
    df = df.filter("genotype = 'WT'") if "genotype" in df.columns else df
    return [
        value
        for row in df.orderBy(sort_keys).select(*columns).collect()
        for value in row
    ]


SUMMARY_COLUMNS = ("mean_proportion", "sd", "sem")


def test_zero_filled_mean_proportions_sum_to_one(worked):
    zero_filled_df = shares.shares_across_units_then_days(
        with_date_parts(worked), "track_id", states=STATES
    )
    assert collect_wild_type_values(
        zero_filled_df, "mean_proportion", "sem"
    ) == pytest.approx([1 / 3, 1 / 48, 2 / 3, 1 / 48])


def test_hourly_means(worked):
    means = [row[-1] for row in collect_sorted_tuples(charts.hourly_activity(worked))]
    assert means == pytest.approx([19 / 9, 1.4, 6.0])


def test_day_column_determines_whether_months_are_pooled(spark):
    rows = [sample(sample_time=datetime(2024, month, 11)) for month in (8, 9)]
    df = with_date_parts(table(spark, rows), "day", "hour", "sample_date")
    assert shares.across_days(df).first().n_days == 1
    assert shares.across_days(df, day="sample_date").first().n_days == 2


def test_across_days_accepts_custom_column_names(spark):
    mice = table(
        spark,
        [("a", 1, "rem"), ("a", 1, "nrem"), ("a", 2, "rem")],
        "cage string, night int, stage string",
    )
    curves = shares.across_days(mice, by=["cage"], day="night", state="stage")
    assert collect_sorted_tuples(
        curves.select("stage", "n_days", "mean_proportion")
    ) == [("nrem", 1, 0.5), ("rem", 2, 0.75)]


SAMPLES_STRATEGY = st.lists(
    st.builds(
        sample,
        seconds=st.sampled_from([0, 6, 60, 3600, 86_400]),
        track_id=st.sampled_from([1, 2, None]),
        genotype=st.sampled_from(["WT", "", None]),
        state=st.sampled_from(["sleep", "wake", "Sleep", None]),
    ),
    min_size=1,
    max_size=40,
)
