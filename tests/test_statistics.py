"""Check statistical tests and model fits against simple reference implementations."""

import math
from functools import partial
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from statecourse.models import resampling, series
from statecourse.models.clipping import sigma_clip
from statecourse.models.mixture import fit_log_mixture, fit_gaussian_mixture
from statecourse.models.odds import fit_logistic
from statecourse.models.tasks import ConvergenceError
from statecourse.models.variance import variance_components
from statecourse.operators.rhythm import fit_daily_rhythm, synchrony_with_rig
from statecourse.operators.sleep import welch_t_test
from tests.builders import sample, table, collect_sorted_tuples

FISH_ID = "unique_track_id"
SHARES_SCHEMA = f"k int, genotype string, {FISH_ID} string, share double"


def filter_by_genotype(rows, genotype):
    return rows[rows.genotype.isna() if genotype is None else rows.genotype == genotype]


def make_shares_table(spark, groups):
    rows = [
        (k, genotype, f"f{i}", share)
        for (k, genotype), shares in groups.items()
        for i, share in enumerate(shares)
    ]
    return table(spark, rows, SHARES_SCHEMA)


def student_t_two_sided_p_value(t, dof):
    x = np.linspace(0, abs(t), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    density = scale * (1 + x * x / dof) ** (-(dof + 1) / 2)
    return 1 - (density[1:] + density[:-1]).sum() * (x[1] - x[0])


def test_welch_t_test_edge_cases(spark):
    groups = {
        (1, "WT"): [0.1] * 3,
        (1, "flat"): [0.7] * 3,
        (1, "far"): [0.9, 0.9001] * 9,
        (1, "lone"): [0.5],
    }
    groups |= {(2, "WT"): [0.5], (2, "far"): [0.1, 0.2]}
    result_df = welch_t_test(make_shares_table(spark, groups), ["k"]).select(
        "k", "genotype", "p_value"
    )
    assert collect_sorted_tuples(result_df) == [(1, "far", 1e-9), (1, "flat", None)]


def test_daily_rhythm_handles_constant_activity_and_midnight_peak(spark):
    rows = [
        sample(3600 * hour, unique_track_id="flat", dist_6s=0.1) for hour in range(12)
    ]
    rows += [
        sample(3600 * (hour - 10), dist_6s=2 + math.cos(hour * math.pi / 12))
        for hour in range(24)
    ]
    rows += [sample(3600 * hour, unique_track_id="brief") for hour in range(11)]
    assert collect_sorted_tuples(
        fit_daily_rhythm(table(spark, rows)).select(FISH_ID, "peak_hour")
    ) == [("a", 0.0), ("flat", None)]


def test_synchrony_is_null_when_either_series_is_constant(spark):
    rows = [sample(60 * minute, dist_6s=7.3**minute) for minute in range(10)]
    rows += [
        sample(60 * minute, dist_6s=0.1, unique_track_id="b") for minute in range(10)
    ]
    assert collect_sorted_tuples(synchrony_with_rig(table(spark, rows))) == [
        ("run1", fish, 10, 1.0, None) for fish in "ab"
    ]


def reference_sigma_clip(values):
    n, iterations = len(values), 0
    while (
        values.nunique() > 1
        and (is_outlier := (values - values.mean()).abs() > 5 * values.std()).any()
    ):
        values = values[~is_outlier]
        iterations = iterations + 1
    return (
        n,
        len(values),
        iterations,
        values.mean(),
        values.std() if len(values) > 1 else None,
        values.max(),
    )


@pytest.mark.parametrize("cells_per_unit", [8, 4096])
def test_sigma_clip_is_exact_regardless_of_histogram_resolution(spark, cells_per_unit):
    rng = np.random.default_rng(0)
    tracks = [
        rng.standard_cauchy(20_000),
        [0.1] * 40 + [9.0],
        [3.0],
        rng.lognormal(-20, 1, 3000),
    ]
    df = table(
        spark,
        [(k, x) for k, track in enumerate(tracks) for x in track],
        "k int, x double",
    )
    expected = [
        pytest.approx((k, *reference_sigma_clip(pd.Series(track))), abs=1e-15)
        for k, track in enumerate(tracks)
    ]
    assert (
        collect_sorted_tuples(sigma_clip(df, "x", ["k"], cells_per_unit=cells_per_unit))
        == expected
    )


def reference_gaussian_mixture(x):
    responsibilities = np.stack([x <= x.mean(), x > x.mean()]).astype(float)
    for _ in range(3000):
        counts = responsibilities.sum(axis=1, keepdims=True)
        mean = (responsibilities * x).sum(axis=1, keepdims=True) / counts
        sd = np.maximum(
            np.sqrt(
                (responsibilities * (x - mean) ** 2).sum(axis=1, keepdims=True) / counts
            ),
            0.01,
        )
        responsibilities = counts / sd * np.exp(-(((x - mean) / sd) ** 2) / 2)
        responsibilities /= responsibilities.sum(axis=0)
    return np.hstack([counts / len(x), mean, sd])[np.argsort(mean.ravel())]


def test_log_mixture_enforces_min_distinct_values_and_min_sd(spark):
    values = np.random.default_rng(0).lognormal(3, 0.5, 499)
    rows = [(None, x) for x in [*values, *[0.5] * 400]] + [
        ("few", x) for x in [*values, *values, 0.0, -1.0]
    ]
    actual = collect_sorted_tuples(
        fit_log_mixture(table(spark, rows, "k string, x double"), "x", ["k"])
    )
    assert [row[:3] for row in actual] == [(None, "rest", 899), (None, "swim", 899)]
    assert actual[0][3:] == pytest.approx((400 / 899, math.log(0.5), 0.01))


def test_logistic_fit_handles_perfect_separation_with_large_counts():
    design = np.array([[1.0, -1.0], [1.0, 1.0]])
    trials = np.array([1e12, 1e12])
    intercept, slope = fit_logistic(design, trials, trials * [0, 1])
    assert intercept == pytest.approx(0, abs=1e-4)
    assert 2e12 / (1 + math.exp(slope)) == pytest.approx(slope, rel=1e-4)


def test_fits_raise_convergence_error_at_iteration_limit(spark, monkeypatch):
    # NOTE: The odds patch target must match the renamed constant, odds._MAX_ITERATIONS.
    for limit in ("odds._MAX_STEPS", "mixture._MAX_ITERATIONS", "variance._MAX_PASSES"):
        monkeypatch.setattr(f"statecourse.models.{limit}", 1)
    with pytest.raises(ConvergenceError):
        fit_logistic(np.ones((1, 1)), np.array([10.0]), np.array([9.0]))
    with pytest.raises(ConvergenceError):
        fit_gaussian_mixture(np.arange(9.0), np.ones(9))
    with pytest.raises(ConvergenceError):
        variance_components(
            table(
                spark, generate_nested_shares(0, (0.1, 0.1, 0.1)), NESTED_SHARES_SCHEMA
            )
        )


NESTED_SHARES_SCHEMA = (
    f"experiment string, {FISH_ID} string, genotype string, share double"
)


def generate_nested_shares(seed, sds):
    rng = np.random.default_rng(seed)
    rows = []
    for experiment in range(8):
        experiment_effect = rng.normal(0, sds[0])
        for fish in range(rng.integers(1, 7)):
            fish_effect = rng.normal(0, sds[1])
            for day in range(rng.integers(1, 6)):
                cohort = (fish + (day > 3)) % 3
                share = (
                    0.1 * cohort
                    + experiment_effect
                    + fish_effect
                    + rng.normal(0, sds[2])
                )
                rows.append((f"e{experiment}", f"f{fish}", f"g{cohort}", share))
    return rows


def reference_reml_variances(rows):
    """Estimate REML variance components by fixed-point iteration on the full covariance matrix."""
    experiment, fish, genotype, y = map(np.array, zip(*rows, strict=True))
    same_experiment = experiment[:, None] == experiment
    kernels = np.array(
        [same_experiment, same_experiment & (fish[:, None] == fish), np.eye(len(y))],
        float,
    )
    x = pd.get_dummies(genotype).to_numpy(float)
    variances = np.full(3, y.var())
    for _ in range(1500):
        precision = np.linalg.pinv(np.tensordot(variances, kernels, 1), hermitian=True)
        p = precision - precision @ x @ np.linalg.solve(
            x.T @ precision @ x, x.T @ precision
        )
        variances *= np.sqrt(
            kernels @ (p @ y) @ (p @ y) / (kernels * p).sum(axis=(1, 2))
        )
    return variances


@pytest.mark.parametrize(
    ("seed", "sds"), [(0, (0.1, 0.1, 0.1)), (1, (0, 0, 0.1)), (2, (0.3, 0.01, 0.003))]
)
def test_variance_components(spark, monkeypatch, seed, sds):
    monkeypatch.setattr("statecourse.models.variance._UNITS_AT_ONCE", 5)
    rows = generate_nested_shares(seed, sds)
    expected = reference_reml_variances(rows)
    actual = variance_components(table(spark, rows, NESTED_SHARES_SCHEMA)).collect()
    assert [row[:2] for row in actual] == [
        (source, len(rows)) for source in ("experiment", "fish", "day")
    ]
    assert [row.variance for row in actual] == pytest.approx(
        expected, abs=0.003 * expected.sum()
    )


@pytest.mark.parametrize("n_genotypes", [300, 1000])
def test_variance_components_with_many_genotypes(spark, n_genotypes):
    """One REML Fisher scoring step on the full matrices must leave the estimates unchanged."""
    rng = np.random.default_rng(0)
    fish = np.arange(n_genotypes + 200).repeat(rng.integers(1, 3, n_genotypes + 200))
    experiment, genotype = fish // 12, np.where(fish % 6 == 0, fish % 18, fish)
    genotype = np.unique(genotype, return_inverse=True)[1] % n_genotypes
    y = sum(
        rng.normal(0, 0.1, len(fish))[factor]
        for factor in (experiment, fish, genotype, np.arange(len(fish)))
    )
    rows = list(
        zip(
            *(factor.astype(str) for factor in (experiment, fish, genotype)),
            y,
            strict=True,
        )
    )
    actual = np.array(
        [
            row.variance
            for row in variance_components(
                table(spark, rows, NESTED_SHARES_SCHEMA)
            ).collect()
        ]
    )

    contrasts = np.linalg.qr(np.eye(n_genotypes)[genotype], "complete")[0][
        :, n_genotypes:
    ]
    factors = (experiment, fish, np.arange(len(y)))
    kernels = np.array(
        [contrasts.T @ (factor[:, None] == factor) @ contrasts for factor in factors]
    )
    precision = np.linalg.inv(np.tensordot(actual, kernels, 1))
    scaled_kernels = precision @ kernels
    residual = precision @ contrasts.T @ y
    updated = np.linalg.solve(
        np.einsum("aij,bji->ab", scaled_kernels, scaled_kernels),
        kernels @ residual @ residual,
    )
    assert len(set(genotype)) == n_genotypes and actual == pytest.approx(
        updated, abs=0.003 * actual.sum()
    )


@pytest.mark.parametrize(
    "relabel",
    [
        pytest.param(lambda i, e, f, g: ("e", e + f, g), id="one experiment"),
        pytest.param(lambda i, e, f, g: (e, "f", g), id="one fish in each experiment"),
        pytest.param(lambda i, e, f, g: (e, str(i), g), id="one day for each fish"),
        pytest.param(
            lambda i, e, f, g: (e, f, e), id="one experiment for each genotype"
        ),
    ],
)
def test_variance_components_are_null_when_unidentifiable(spark, relabel):
    rows = [
        (*relabel(i, *row[:3]), row[3])
        for i, row in enumerate(generate_nested_shares(0, (0.1, 0.1, 0.1)))
    ]
    assert [
        row.variance
        for row in variance_components(
            table(spark, rows, NESTED_SHARES_SCHEMA)
        ).collect()
    ] == [None] * 3


def test_variance_components_are_zero_for_constant_shares(spark):
    rows = [(*row[:3], 1.0) for row in generate_nested_shares(0, (0, 0, 0))]
    actual = variance_components(table(spark, rows, NESTED_SHARES_SCHEMA)).collect()
    assert [row.variance for row in actual] == [0.0] * 3


@pytest.mark.parametrize("replace", [True, False])
def test_draw_allocation_is_consistent_across_blocks(replace):
    draw_counts = np.array(
        [
            resampling.allocate_block_draws(5, block, 4, 18, np.full(4000, 9), replace)
            for block in range(5)
        ]
    )
    assert (draw_counts.sum(axis=0) == 9).all()
    assert draw_counts.mean(axis=1) == pytest.approx([2, 2, 2, 2, 1], abs=0.07)


@pytest.mark.parametrize("block_size", [2, 1024])
def test_bootstrap_interval_matches_exhaustive_resampling(spark, block_size):
    values = [0.0, 0.1, 0.15, 0.4, 0.9, 1.0]
    shares_df = make_shares_table(
        spark, {(1, None): values, (2, "WT"): [0.3], (3, "WT"): [0.2, 0.6]}
    )
    actual = collect_sorted_tuples(
        resampling.bootstrap_interval(
            shares_df, ["k", "genotype"], block_size=block_size
        )
    )
    bounds = np.quantile(
        np.mean(list(product(values, repeat=6)), axis=1), [0.005, 0.05, 0.95, 0.995]
    )
    assert (
        bounds[0] <= actual[0][4] <= bounds[1]
        and bounds[2] <= actual[0][5] <= bounds[3]
    )
    assert actual[1:] == [
        (2, "WT", 1, 0.3, None, None),
        pytest.approx((3, "WT", 2, 0.4, 0.2, 0.6)),
    ]
    rerun_df = resampling.bootstrap_interval(
        shares_df.repartition(3), ["k", "genotype"], block_size=block_size
    )
    assert [row[4:] for row in collect_sorted_tuples(rerun_df)] == [
        row[4:] for row in actual
    ]


def reference_permutation_test(cohort, control):
    pooled = np.array([*cohort, *control])
    sums = np.array(
        [
            pooled[list(indices)].sum()
            for indices in combinations(range(len(pooled)), len(cohort))
        ]
    )
    differences = sums / len(cohort) - (pooled.sum() - sums) / len(control)
    p_value = np.mean(np.abs(differences) >= abs(differences[0]) - 1e-12)
    return (
        len(cohort),
        len(control),
        pytest.approx(differences[0]),
        pytest.approx(p_value, abs=0.02),
    )


@pytest.mark.parametrize("block_size", [3, 1024])
def test_permutation_test_matches_exact_test(spark, block_size):
    control = [0.1, 0.2, 0.2, 0.3, 0.5, 0.1, 0.7]
    cohorts = {"a": [0.3, 0.6, 0.7, 0.2], "b": [0.1], "c": [1.0] * 5}
    groups = {(1, "WT"): control, (1, None): [0.5], (2, "a"): [0.5]} | {
        (1, k): v for k, v in cohorts.items()
    }
    result_df = resampling.permutation_test(
        make_shares_table(spark, groups), ["k"], block_size=block_size
    )
    assert collect_sorted_tuples(result_df) == [
        (1, name, *reference_permutation_test(shares, control))
        for name, shares in cohorts.items()
    ]


def test_permutation_test_reuses_control_shuffle_for_rare_genotypes(spark, monkeypatch):
    shuffled_count = spark.sparkContext.accumulator(0)
    original_shuffle = resampling.shuffled_prefix_sums

    def shuffle_spy(values, *args):
        shuffled_count.add(len(values))
        return original_shuffle(values, *args)

    monkeypatch.setattr(resampling, "shuffled_prefix_sums", shuffle_spy)
    control = np.random.default_rng(0).random(300).tolist()
    rare_cohorts = {f"g{n:02d}": [n / 100] for n in range(100)}
    groups = {(1, "WT"): control} | {
        (1, name): shares for name, shares in rare_cohorts.items()
    }
    actual = collect_sorted_tuples(
        resampling.permutation_test(
            make_shares_table(spark, groups), ["k"], block_size=128
        )
    )
    assert actual == [
        (1, name, *reference_permutation_test(shares, control))
        for name, shares in rare_cohorts.items()
    ]
    assert shuffled_count.value == 300 + 100


def reference_effective_sem(values):
    values = np.asarray(values)
    autocorrelation_sum = 0.0
    if len(set(values)) == 1:
        return len(values), None, None
    deviations = values - values.mean()
    for lag in range(1, len(values)):
        autocorrelation = (
            deviations[:-lag] @ deviations[lag:] / (deviations @ deviations)
        )
        if autocorrelation < 1e-9:
            break
        autocorrelation_sum += autocorrelation
    n_effective = len(values) / (1 + 2 * autocorrelation_sum)
    return len(values), n_effective, values.std(ddof=1) / math.sqrt(n_effective)


def test_series_exceeding_max_rows_are_processed_in_blocks(spark):
    noise = np.random.default_rng(0).normal(size=300)
    groups = [noise[:20], [1.5], noise + np.arange(300) / 10, noise[:101], [0.1] * 150]
    reversed_rows = [
        (k, i, x) for k, values in enumerate(groups) for i, x in enumerate(values)
    ][::-1]
    df = table(spark, reversed_rows, "k int, i int, x double")
    args = (
        df,
        ["k"],
        ["i"],
        partial(series.effective_sem, value="x"),
        series.EFFECTIVE_SEM_SCHEMA,
    )
    blockwise_sem = partial(
        series.effective_sem_in_blocks,
        by=["k"],
        order_by=["i"],
        value="x",
        block_rows=64,
    )
    actual = collect_sorted_tuples(
        series.apply_to_sorted_groups(
            *args, for_long_series=blockwise_sem, max_rows=100
        )
    )
    assert actual == [
        pytest.approx((k, *reference_effective_sem(values)))
        for k, values in enumerate(groups)
    ]
    assert collect_sorted_tuples(
        series.apply_to_sorted_groups(*args, max_rows=100)
    ) == list(map(pytest.approx, actual))


@pytest.mark.parametrize("block_rows", [1, 7, 64])
def test_effective_sem_handles_lags_spanning_multiple_blocks(block_rows):
    values = np.random.default_rng(0).normal(size=300) + np.arange(300) / 10
    actual = series.effective_sem(pd.DataFrame({"x": values}), "x", block_rows)
    assert tuple(actual.values()) == pytest.approx(reference_effective_sem(values))
