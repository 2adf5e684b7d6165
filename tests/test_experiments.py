"""Tests for comparisons between and within experiments, using hand-computed expected results."""

import math

import pytest

from statecourse.jobs.phenotype_screen import PhenotypeScreen
from statecourse.operators.design import count_fish_per_experiment, with_balance_test
from statecourse.operators.phenotypes import compute_fish_measures
from statecourse.operators.replication import effects_against_control, pool_effects
from statecourse.plans import experiments
from tests.builders import sample, table, collect_sorted_tuples
from tests.compare import assert_same_rows, run_sql


def approx_rows(rows):
    return list(map(pytest.approx, rows))


@pytest.mark.parametrize(
    "name", ["design_balance_check", "genotype_effect_replication", "phenotype_screen"]
)
def test_multi_experiment_study_matches_reference_sql(spark, medium_dir, name):
    expected = run_sql(getattr(experiments, f"{name.upper()}_SQL"), medium_dir)
    assert expected.drop_null().num_rows > 1
    assert_same_rows(getattr(experiments, name)(spark, medium_dir), expected)


def test_fish_is_counted_once_under_first_non_null_genotype(spark):
    rows = [
        sample(genotype=None),
        sample(genotype="MUT"),
        sample(),
        sample(),
        sample(experiment="run2"),
    ]
    rows += [
        sample(unique_track_id="b", genotype=None),
        sample(unique_track_id="c", genotype="wt"),
    ]
    assert collect_sorted_tuples(count_fish_per_experiment(table(spark, rows))) == [
        ("run1", 0, 0, 1, 2),
        ("run2", 1, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        (
            [(10, 10, 0), (10, 10, 20), (0, 0, 0)],
            [(None, None), *[(15, math.exp(-7.5))] * 2],
        ),
        ([(900, 0, 0), (0, 900, 900)], [(2700, 1e-9)] * 2),
        ([(1, 2, 0), (2, 1, 0)], [(None, None)] * 2),
        ([(1, 2, 3)], [(None, None)]),
    ],
)
def test_balance_check_compares_each_experiment_with_the_rest(spark, counts, expected):
    result_df = with_balance_test(
        table(spark, counts, "a bigint, b bigint, c bigint"), ["a", "b", "c"]
    )
    assert [row[3:] for row in collect_sorted_tuples(result_df)] == approx_rows(
        expected
    )


def test_effect_requires_two_fish_per_group_and_nonzero_variance(spark):
    values_by_group = {
        (1, "WT"): [0, 2],
        (1, "MUT"): [3, 5, 7],
        (1, "HET"): [9],
        (2, "WT"): [1],
        (2, "MUT"): [1, 2],
    }
    values_by_group |= {(3, "WT"): [1, 1], (3, "MUT"): [2, 2]}
    fish_df = table(
        spark,
        [(*key, x) for key, values in values_by_group.items() for x in values],
        "run int, genotype string, x double",
    )
    assert collect_sorted_tuples(
        effects_against_control(fish_df, "x", ["run"])
    ) == approx_rows([(1, "MUT", 4, 2 / 2 + 4 / 3)])


def test_pools_heterogeneous_homogeneous_and_single_effects(spark):
    effects = [
        ("apart", 0, 1),
        ("apart", 8, 3),
        ("close", 1, 2),
        ("close", 2, 2),
        ("single", 0.3, 0.09),
    ]
    pooled_df = pool_effects(
        table(spark, effects, "k string, effect double, variance double"), ["k"]
    )
    heterogeneous_row = ("apart", 2, 16, 30, 8 * 31 / 64, math.sqrt(31 * 33 / 64))
    assert collect_sorted_tuples(pooled_df) == approx_rows(
        [
            heterogeneous_row,
            ("close", 2, 0.25, 0, 1.5, 1),
            ("single", 1, 0, 0, 0.3, 0.3),
        ]
    )


def test_onset_detection_spans_hours_phases_and_invalid_samples_but_not_gaps(spark):
    rows = [
        sample(3594, daytime="night", dist_6s=-1.0),
        sample(3597, state="Sleep"),
        sample(3600, state="sleep"),
    ]
    rows += [
        sample(3606, dist_6s=4),
        sample(3612, dist_6s=9),
        sample(3612, state=None),
        sample(3618, state="sleep"),
    ]
    actual = collect_sorted_tuples(
        compute_fish_measures(table(spark, rows)).select("daytime", "measure", "value")
    )
    expected_day_rows = [
        ("day", "onset_rate", 1 / 3),
        ("day", "sleep_share", 2 / 3),
        ("day", "waking_activity", 4),
    ]
    assert actual == approx_rows(
        [*expected_day_rows, ("night", "onset_rate", 0), ("night", "sleep_share", 0)]
    )


def test_scores_are_centred_on_experiment_controls_and_scaled_by_all_controls(
    spark, tmp_path
):
    fish = [
        ("1", "WT", 1),
        ("1", "WT", 3),
        ("1", "MUT", 8),
        ("2", "WT", 5),
        ("2", "MUT", 7),
        ("3", "MUT", 9),
    ]
    rows = [
        sample(
            experiment=experiment, genotype=genotype, dist_6s=x, unique_track_id=str(x)
        )
        for experiment, genotype, x in fish
    ]
    screen = PhenotypeScreen(spark, str(tmp_path))
    assert collect_sorted_tuples(screen.run(table(spark, rows))) == approx_rows(
        [("MUT", "day", "waking_activity", 2, 2, 2**0.5)]
    )
    scores = collect_sorted_tuples(
        screen.scores.read()
        .filter("measure = 'waking_activity'")
        .select("value", "score")
    )
    assert (
        scores == [(1, -0.5), (3, 0.5), (5, 0), (7, 1), (8, 3), (9, None)]
        and screen.scores.read().count() == 18
    )
