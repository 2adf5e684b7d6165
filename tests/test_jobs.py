"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import datetime
from pathlib import Path

import pytest
from statecourse.jobs.archive import MonthlyArchive
from statecourse.jobs.cohort_report import write_cohort_report
from statecourse.jobs.extract import import_samples
from statecourse.jobs.history import SampleHistory
from statecourse.jobs.refresh import StateCounts
from statecourse.jobs.working_table import WorkingTable
from statecourse.plans import timecourses
from statecourse.session import changed_settings
from tests.builders import time_at, make_revision, sample, table, collect_sorted_tuples
from tests.compare import count_rows_on_disk
from tests.failures import stopped_at_commit


def test_import_resolves_columns_by_name_and_preserves_file_order(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    data_dir = str(tmp_path / "data")
    csv_dir.mkdir()
    for filename, track_ids in {"a.csv": range(30), "b.csv": range(30, 500)}.items():
        records = [
            f'"WT",{track_id},"2024/08/11 01:00:00",NA,x' for track_id in track_ids
        ]
        (csv_dir / filename).write_text(
            "\n".join(['"genotype","TrackID","time","dist_6s",note', *records])
        )
    with changed_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        rows = collect_sorted_tuples(import_samples(spark, str(csv_dir), data_dir))
    assert [row[2] for row in rows] == list(range(500)) and len(
        {row[0] for row in rows}
    ) == 500
    assert rows[0][1:] == (
        datetime(2024, 8, 11, 1),
        0,
        None,
        "WT",
        None,
        None,
        None,
        None,
    )
    assert collect_sorted_tuples(
        timecourses.hourly_activity_by_cohort(spark, data_dir)
    ) == [(11, 1, "WT", 500, None, None, "night")]


def test_cohort_report_has_raw_one_day_and_hourly_outputs(spark, tmp_path):
    rows = [
        sample(86_400),
        sample(6),
        sample(0),
        sample(sample_time=None),
        sample(genotype="wt"),
    ]
    report = write_cohort_report(table(spark, rows), str(tmp_path))
    assert (report.rows_before, report.rows_after) == (5, 4)
    assert collect_sorted_tuples(report.raw.select("point_index", "row_id")) == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted_tuples(report.one_day.select("point_index", "row_id")) == [
        (1, 3),
        (2, 2),
    ]
    assert [row[1] for row in collect_sorted_tuples(report.hourly)] == [2, 1]


def test_overwriting_month_leaves_other_partitions_unchanged(spark, tmp_path):
    july, august = (sample(sample_time=datetime(2024, month, 1)) for month in (7, 8))
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.write_all(table(spark, [july, august, sample(sample_time=None)]))
    july_files = archive.read_month(2024, 7).inputFiles()
    archive.write_month(table(spark, [august, august, july, july]), 2024, 8)
    assert collect_sorted_tuples(archive.inventory().select("year", "month", "n")) == [
        (None, None, 1),
        (2024, 7, 1),
        (2024, 8, 2),
    ]
    assert archive.read_month(2024, 7).inputFiles() == july_files
    assert "/year=2024/month=7/" in july_files[0]


ORIGINAL_SAMPLES = [
    sample(0),
    sample(0),
    sample(6, state="sleep"),
    sample(86_400),
    sample(0, unique_track_id=None),
]
NEWER_REVISIONS = [
    make_revision(1, 0, days_later=9, state="dozing"),
    make_revision(2, 6, days_later=9, retracted=True),
]
OLDER_REVISIONS = [
    make_revision(3, 0, state="sleep"),
    make_revision(4, 6),
    make_revision(5, 12),
    make_revision(6, 0, unique_track_id=None),
]


@pytest.mark.parametrize(
    "batches",
    [
        [NEWER_REVISIONS, OLDER_REVISIONS, NEWER_REVISIONS],
        [OLDER_REVISIONS, NEWER_REVISIONS, OLDER_REVISIONS],
    ],
)
def test_merge_is_atomic_idempotent_and_order_independent(spark, tmp_path, batches):
    working_table = WorkingTable(spark, str(tmp_path / "working"))
    working_table.create(table(spark, ORIGINAL_SAMPLES))
    with stopped_at_commit("revisions"):
        working_table.merge(table(spark, NEWER_REVISIONS, "sample_revisions"))
    assert working_table.read().count() == len(ORIGINAL_SAMPLES)
    for batch in batches:
        working_table.merge(table(spark, batch, "sample_revisions"))
    assert collect_sorted_tuples(
        working_table.read().select("row_id", "revision_id")
    ) == [(None, 1), (None, 5), (4, None), (5, None)]
    assert (
        len(list(Path(working_table.store.path).glob("sample_date=2024-08-12/write=*")))
        == 1
    )


def test_merge_writes_only_batch_rows_and_compaction_preserves_results(spark, tmp_path):
    working_table = WorkingTable(spark, str(tmp_path))
    working_table.create(table(spark, [sample(600 * step) for step in range(1440)]))
    retractions = [
        make_revision(day, 86_400 * day, days_later=20, retracted=True)
        for day in range(10)
    ]
    working_table.merge(table(spark, retractions, "sample_revisions"))
    assert count_rows_on_disk(tmp_path) == 1440 + 10
    working_table.compact()
    working_table.merge(
        table(spark, [make_revision(99, days_later=19)], "sample_revisions")
    )
    assert working_table.read().count() == 1430


def test_history_returns_point_in_time_snapshots(spark, tmp_path):
    history = SampleHistory(spark, str(tmp_path))
    history.build(
        table(spark, ORIGINAL_SAMPLES),
        table(
            spark,
            [
                *NEWER_REVISIONS,
                *OLDER_REVISIONS,
                *NEWER_REVISIONS,
                make_revision(0, 12),
            ],
            "sample_revisions",
        ),
    )

    def get_revision_ids_as_of(seconds):
        return [
            row[1]
            for row in collect_sorted_tuples(
                history.as_of(time_at(seconds)).select("sample_time", "revision_id")
            )
        ]

    assert get_revision_ids_as_of(86_399) == [None, None, None]
    assert get_revision_ids_as_of(86_400) == [3, 4, 5, None]
    assert get_revision_ids_as_of(9 * 86_400) == [1, 5, None]


@pytest.mark.parametrize(
    "batches",
    [
        [NEWER_REVISIONS, OLDER_REVISIONS, NEWER_REVISIONS],
        [OLDER_REVISIONS, NEWER_REVISIONS, OLDER_REVISIONS],
    ],
)
def test_count_updates_are_restartable_idempotent_and_order_independent(
    spark, tmp_path, batches
):
    samples = table(spark, ORIGINAL_SAMPLES)
    counts = StateCounts(spark, str(tmp_path))
    counts.create(samples)
    with stopped_at_commit("counts"):
        counts.apply(samples, table(spark, NEWER_REVISIONS, "sample_revisions"))
    for batch in batches:
        counts.create(samples)
        counts.apply(samples, table(spark, batch, "sample_revisions"))
    assert collect_sorted_tuples(
        counts.read().select("day", "state", "n", "total")
    ) == [
        (11, "dozing", 1, 3),
        (11, "wake", 2, 3),
        (12, "wake", 1, 1),
    ]


def test_backlog_updates_counts_per_week_and_recovers_from_failure_between_weeks(
    spark, tmp_path
):
    samples = table(spark, ORIGINAL_SAMPLES)
    counts = StateCounts(spark, str(tmp_path))
    backlog = table(spark, [*OLDER_REVISIONS, *NEWER_REVISIONS], "sample_revisions")

    def get_first_day_counts():
        return collect_sorted_tuples(
            counts.read().filter("day = 11").select("state", "n")
        )

    counts.create(samples)
    with stopped_at_commit("counts", committed=True):
        counts.apply_by_week(samples, backlog)
    assert get_first_day_counts() == [("sleep", 1), ("wake", 3)]
    # This batch reuses the step under which the ledger still holds the second week's unapplied revisions.
    counts.apply(samples, table(spark, OLDER_REVISIONS, "sample_revisions"))
    assert get_first_day_counts() == [("sleep", 1), ("wake", 3)]
    counts.apply_by_week(samples, backlog)
    assert get_first_day_counts() == [("dozing", 1), ("wake", 2)]
    assert counts.counts.latest().version == 5
