"""Tests that streaming results match batch results regardless of micro-batching, arrival order and restarts."""

import os
import shutil
from datetime import datetime

import pytest

from statecourse.plans import streams
from statecourse.sources.tables import stream_table
from statecourse.streaming.agreement import RescoringAgreement, build_paired_stream
from statecourse.streaming.episodes import SleepEpisodes
from statecourse.streaming.samples import CurrentRevisions, DistinctSamples
from statecourse.streaming.summaries import (
    HourlyActivity,
    SlidingSleepShare,
    StateShareCurves,
    TrackStatus,
)
from tests.builders import make_revision, sample, collect_sorted_tuples, write_tables
from tests.compare import assert_same_rows, count_rows_on_disk, run_sql

A_YEAR_AGO = datetime.now().timestamp() - 365 * 86_400

STREAM_SQL_BY_JOB = {
    HourlyActivity: streams.STREAM_HOURLY_ACTIVITY_SQL,
    StateShareCurves: streams.STREAM_STATE_SHARE_ACROSS_DAYS_SQL,
    SlidingSleepShare: streams.STREAM_SLIDING_SLEEP_SHARE_SQL,
    TrackStatus: streams.STREAM_TRACK_STATUS_SQL,
    DistinctSamples: streams.STREAM_DISTINCT_SAMPLES_SQL,
    SleepEpisodes: streams.STREAM_SLEEP_EPISODES_SQL,
    CurrentRevisions: streams.STREAM_REVISION_UPSERT_SQL,
}


@pytest.fixture
def deliver(spark, tmp_path):
    def write_and_process(job, rows, table_name="observations"):
        stream_df = stream_table(
            spark, write_tables(tmp_path, {table_name: rows}), table_name
        )
        return job(spark, str(tmp_path / "job")).catch_up(stream_df)

    return write_and_process


@pytest.mark.parametrize(
    "job",
    [SlidingSleepShare, TrackStatus, DistinctSamples, SleepEpisodes, CurrentRevisions],
)
def test_small_batch_spanning_all_dates_does_not_rewrite_existing_rows(
    deliver, tmp_path, job
):
    table_name = "sample_revisions" if job is CurrentRevisions else "observations"
    deliver(
        job,
        [
            make_revision(step, 900 * step, state="sleep", track_id=step)
            for step in range(960)
        ],
        table_name,
    )
    deliver(
        job,
        [
            make_revision(-day, 86_400 * day + 6, state="sleep", track_id=day)
            for day in range(10)
        ],
        table_name,
    )
    assert count_rows_on_disk(tmp_path / "job") == 960 + 10


@pytest.mark.parametrize("job", STREAM_SQL_BY_JOB)
def test_stream_without_input_files_returns_empty_table(
    spark, empty_dir, tmp_path, job
):
    table_name = "sample_revisions" if job is CurrentRevisions else "observations"
    (tmp_path / f"{table_name}.parquet").mkdir()
    actual = job(spark, str(tmp_path / "job")).catch_up(
        stream_table(spark, str(tmp_path), table_name)
    )
    assert_same_rows(actual, run_sql(STREAM_SQL_BY_JOB[job], empty_dir))


def test_late_sample_merges_episodes_across_midnight(deliver):
    before = datetime(2024, 8, 31, 23, 59)
    between = datetime(2024, 9, 1)
    after = datetime(2024, 9, 1, 0, 1)
    assert (
        deliver(
            SleepEpisodes,
            [sample(sample_time=time, state="sleep") for time in (before, after)],
        ).count()
        == 2
    )
    assert collect_sorted_tuples(
        deliver(SleepEpisodes, [sample(sample_time=between, state="sleep")])
    ) == [("a", before, after, 3)]


def test_retraction_supersedes_older_revisions_but_not_newer_ones(deliver):
    def upsert_revision(row):
        return collect_sorted_tuples(
            deliver(CurrentRevisions, [row], "sample_revisions").select("revision_id")
        )

    assert upsert_revision(make_revision(1, days_later=5, retracted=True)) == []
    assert upsert_revision(make_revision(2, days_later=4)) == []
    assert upsert_revision(make_revision(3, days_later=5)) == [(3,)]


def test_redelivered_samples_are_deduplicated(deliver):
    rows = [
        sample(),
        sample(),
        sample(state="wake "),
        sample(sample_time=None, dist_6s=None),
    ]
    assert [deliver(DistinctSamples, rows).count() for _ in range(2)] == [3, 3]


def test_stream_runs_with_processing_time_trigger(spark, tmp_path):
    job = TrackStatus(spark, str(tmp_path / "job"))
    data_dir = write_tables(
        tmp_path, {"observations": [sample(60, state="sleep", dist_6s=0.0)]}
    )
    query = job.start(
        stream_table(spark, data_dir, "observations"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.read().first().last_state == "sleep"
    finally:
        query.stop()


STREAM_SOURCES = ("observations", "sample_revisions")


@pytest.fixture
def agreement(spark, tmp_path):
    for table_name in STREAM_SOURCES:
        (tmp_path / f"{table_name}.parquet").mkdir()

    def process_available():
        stream_df = build_paired_stream(
            *(
                stream_table(spark, str(tmp_path), table_name, 1)
                for table_name in STREAM_SOURCES
            )
        )
        return RescoringAgreement(spark, str(tmp_path / "job")).catch_up(stream_df)

    return process_available


def test_agreement_updates_from_either_stream_and_ignores_duplicates(
    agreement, tmp_path
):
    def write_and_process(**tables):
        write_tables(tmp_path, tables)
        return collect_sorted_tuples(agreement())

    state_pairs = [
        ("sleep", "sleep"),
        ("sleep", "wake"),
        ("wake", "wake"),
        ("wake", "wake"),
        ("Sleep", "wake"),
    ]
    samples = [
        sample(6 * step, state=original)
        for step, (original, _) in enumerate(state_pairs)
    ]
    revisions = [
        make_revision(step, 6 * step, state=revised)
        for step, (_, revised) in enumerate(state_pairs)
    ]
    assert write_and_process(observations=samples, sample_revisions=revisions) == [
        ("run1", 5, 0, 4, 1, 0, 0.5)
    ]
    revisions_with_retractions = [
        make_revision(9, 6, retracted=True),
        make_revision(10, 0, days_later=0.5, retracted=True),
        *revisions,
    ]
    assert write_and_process(sample_revisions=revisions_with_retractions) == [
        ("run1", 5, 1, 3, 0, 0, 1.0)
    ]
    updated_samples = [
        *samples,
        {**sample(0, state="sleep", experiment=None), "row_id": 99},
    ]
    assert write_and_process(observations=updated_samples) == [
        (None, 1, 0, 1, 0, 0, None),
        ("run1", 4, 1, 2, 0, 0, None),
    ]
