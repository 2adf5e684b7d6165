"""Tests for the jobs that validate and publish a study. Every input row must end up in exactly one output."""

import pytest

from statecourse.cli import main
from statecourse.jobs.quality_gate import QualityGate, QualityThresholds
from statecourse.jobs.release import ReleaseIntegrityError, StudyRelease
from tests.builders import sample, table, collect_sorted_tuples, write_tables
from tests.compare import assert_same_rows
from tests.failures import stopped_at_commit


def test_quality_gate_reports_first_failed_check_and_accepts_or_quarantines_each_row(
    spark, tmp_path
):
    def make_fish_samples(fish_id, distances, **overrides):
        return [
            sample(6 * step, unique_track_id=fish_id, dist_6s=x, **overrides)
            for step, x in enumerate(distances)
        ]

    rows = [
        sample(unique_track_id="fit", genotype="MUT"),
        sample(experiment=None),
        sample(sample_time=None),
    ]
    rows += (
        make_fish_samples("fit", [1] * 8 + [0, None])
        + make_fish_samples("gappy", [0] * 8 + [-1])
        + make_fish_samples("dead", [1] * 7 + [0, None, 0])
    )
    rows += (
        make_fish_samples("mixed", [1])
        + [sample(6, unique_track_id="mixed", genotype="wt")]
        + make_fish_samples("none", [1], genotype=None)
    )
    observations = table(spark, rows)
    gate = QualityGate(spark, str(tmp_path))
    assert collect_sorted_tuples(
        gate.run(observations, QualityThresholds(still_samples=3)).drop("experiment")
    ) == [
        ("dead", 10, 9, 10, 3, "stopped_moving"),
        ("fit", 10, 9, 10, 2, "ok"),
        ("gappy", 9, 8, 10, 9, "incomplete"),
        ("mixed", 2, 2, 10, 0, "unclear_genotype"),
        ("none", 1, 1, 10, 0, "unclear_genotype"),
    ]
    accepted_df = gate.accepted.read()
    quarantine_df = gate.quarantine.read()
    assert_same_rows(accepted_df, observations.filter("row_id BETWEEN 4 AND 13"))
    assert_same_rows(accepted_df.union(quarantine_df.drop("reason")), observations)
    expected_counts = {
        "superseded": 1,
        "missing_key": 2,
        "stopped_moving": 10,
        "incomplete": 9,
        "unclear_genotype": 3,
    }
    assert dict(quarantine_df.groupBy("reason").count().collect()) == expected_counts


def test_release_keeps_surrogate_keys_stable_and_rejects_inconsistent_tables(
    spark, tmp_path, capsys
):
    rows = [
        sample(experiment="z", unique_track_id="y", genotype=genotype)
        for genotype in (None, None, "MUT", "HET")
    ]
    rows += [
        sample(experiment=None, unique_track_id="", genotype=None),
        sample(unique_track_id=None),
    ]
    main(
        [
            "release",
            write_tables(tmp_path / "data", {"observations": rows}),
            str(tmp_path / "release"),
        ]
    )
    assert "experiments" in capsys.readouterr().out
    release = StudyRelease(spark, str(tmp_path / "release"))
    assert collect_sorted_tuples(release.fish.read()) == [
        (1, "y", "MUT"),
        (2, "", None),
    ]
    manifest = {entry.table_name: entry for entry in release.manifest.read().collect()}
    assert {name: entry.n_rows for name, entry in manifest.items()} == {
        "experiments": 2,
        "fish": 2,
        "samples": 6,
    }
    assert manifest["experiments"]["columns"] == [
        ("experiment_no", "bigint"),
        ("experiment", "string"),
    ]

    extended_df = table(spark, [*rows, sample(experiment="a")])
    with stopped_at_commit("samples"):
        release.publish(extended_df)
    with pytest.raises(ReleaseIntegrityError, match="since the manifest"):
        release.rebuild()
    release.publish(extended_df)
    assert collect_sorted_tuples(release.experiments.read()) == [
        (1, "z"),
        (2, "run1"),
        (3, "a"),
    ]
    assert_same_rows(release.rebuild().select(extended_df.columns), extended_df)

    fish_df = release.fish.read()
    for corrupted_df in (
        fish_df.filter("fish_no != 2"),
        fish_df.union(fish_df.filter("fish_no = 2")),
    ):
        release.fish.replace(corrupted_df)
        with pytest.raises(ReleaseIntegrityError, match="fish_no 2"):
            release.check_links()
