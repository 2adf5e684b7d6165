"""Tests for neighbour search and fitted models against brute force, synthetic ground truth and held-out data."""

from datetime import date, datetime, timedelta
from itertools import count, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from statecourse.models import hidden_states
from statecourse.models.clusters import run_kmeans, cluster_profiles
from statecourse.models.forecast import forecast_sleep_shares
from statecourse.models.genotype_classifier import extract_fish_features
from statecourse.models.hidden_states import (
    STATE_NAMES,
    HiddenMarkovModel,
    segment_behaviour,
)
from statecourse.models.neighbours import nearest_profiles
from statecourse.models.profile_components import principal_components
from statecourse.models.tasks import ConvergenceError, sum_over_batches
from statecourse.operators import joins, skew
from statecourse.sources.scratch import staged
from tests.builders import START_TIME, time_at, sample, table, collect_sorted_tuples

FISH_ID = "unique_track_id"


def make_profile_table(spark, points):
    rows = [(f"{i:05d}", list(point)) for i, point in enumerate(points)]
    return table(spark, rows, f"{FISH_ID} string, profile array<double>")


def pairwise_distances(points, other_points):
    return np.sqrt(((points[:, None] - other_points) ** 2).sum(axis=2))


def test_neighbour_search_handles_ties_and_fewer_fish_than_neighbours(spark):
    neighbours_df = nearest_profiles(make_profile_table(spark, [[0.0], [0.0], [0.0]]))
    edges = [
        (int(fish_id), rank, int(neighbour_id))
        for fish_id, rank, neighbour_id, _ in collect_sorted_tuples(neighbours_df)
    ]
    assert edges[:4] == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2)]
    assert nearest_profiles(make_profile_table(spark, [[0.5]])).count() == 0


def test_neighbour_search_recall_across_blocks_with_many_duplicate_profiles(spark):
    points = np.random.default_rng(0).random((1200, 24))
    points[::3] = 0.0
    neighbours_pdf = nearest_profiles(
        make_profile_table(spark, points), block_size=128
    ).toPandas()
    fish_ids = neighbours_pdf[FISH_ID].astype(int)
    neighbour_ids = neighbours_pdf.neighbour_id.astype(int)
    distances = pairwise_distances(points, points)
    assert (
        len(set(zip(fish_ids, neighbour_ids, strict=True)))
        == len(neighbours_pdf)
        == 5 * len(points)
        and (fish_ids != neighbour_ids).all()
    )
    np.testing.assert_allclose(
        neighbours_pdf.distance, distances[fish_ids, neighbour_ids]
    )
    is_true_neighbour = (
        neighbours_pdf.distance <= np.sort(distances)[fish_ids, 5] + 1e-12
    )
    assert is_true_neighbour[fish_ids % 3 > 0].mean() >= 0.9


def test_neighbour_search_recall_on_large_input_with_default_settings(spark):
    points = np.random.default_rng(0).random((5200, 24))
    neighbours_pdf = nearest_profiles(make_profile_table(spark, points)).toPandas()
    fifth_nearest_distance = np.concatenate(
        [
            np.partition(pairwise_distances(chunk, points), 5)[:, 5]
            for chunk in np.split(points, 52)
        ]
    )
    assert len(neighbours_pdf) == 5 * len(points)
    assert (
        neighbours_pdf.distance
        <= fifth_nearest_distance[neighbours_pdf[FISH_ID].astype(int)] + 1e-12
    ).mean() >= 0.9


def test_neighbour_search_raises_when_recall_is_too_low(spark, monkeypatch):
    monkeypatch.setattr("statecourse.models.neighbours._MAX_PASSES", 1)
    with pytest.raises(ConvergenceError, match="true neighbours"):
        nearest_profiles(
            make_profile_table(spark, np.random.default_rng(0).random((300, 24))),
            block_size=12,
        )


def check_clusters(members, points, k):
    """Assert that the clusters are a k-means fixed point numbered by centroid mean, and return the inertia."""
    members = members.toPandas().sort_values(FISH_ID)
    labels = members.cluster_no.to_numpy() - 1
    assert set(labels) == set(range(k))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    assert (np.diff(centroids.mean(axis=1)) >= 0).all()
    np.testing.assert_allclose(
        members.distance, pairwise_distances(points, centroids).min(axis=1), atol=1e-12
    )
    np.testing.assert_allclose(members.mean_share, points.mean(axis=1))
    return (members.distance**2).sum()


def test_kmeans_recovers_ground_truth_clusters(spark):
    rng = np.random.default_rng(1)
    true_centroids = np.sort(rng.random((4, 24)), axis=0)
    points = true_centroids[rng.integers(4, size=1500)] + rng.normal(0, 0.2, (1500, 24))
    clustering = cluster_profiles(make_profile_table(spark, points))
    check_clusters(clustering.members, points, 4)
    np.testing.assert_allclose(
        [row[-1] for row in collect_sorted_tuples(clustering.centres)],
        true_centroids.ravel(),
        atol=0.05,
    )


@pytest.mark.parametrize("seed", range(10))
def test_kmeans_assigns_rare_outliers_to_separate_cluster(spark, seed):
    rng = np.random.default_rng(seed)
    levels = rng.permutation([*rng.choice([0.2, 0.21, 0.3, 0.4], 10_000), 0.97, 0.97])
    points = levels[:, None] + rng.normal(0, 0.002, (len(levels), 24))
    groups = (points[levels.round(1) == level] for level in np.unique(levels.round(1)))
    true_inertia = sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)
    members = cluster_profiles(make_profile_table(spark, points).coalesce(2)).members
    assert (
        members.selectExpr("sum(distance * distance)").first()[0] <= 1.1 * true_inertia
    )


def test_kmeans_reseeds_empty_cluster(spark):
    profiles = make_profile_table(spark, [[0.0], [0.1], [0.8], [0.9]])
    _, centroids = run_kmeans(profiles, np.array([[[0.4], [5.0]]]), count())
    assert sorted(centroids.ravel()) == pytest.approx([0.05, 0.85])


def test_cluster_count_is_capped_at_number_of_distinct_profiles(spark):
    points = np.array([[0.1, 0.9], [0.1, 0.9], [0.0, 0.2]])
    assert check_clusters(
        cluster_profiles(make_profile_table(spark, points)).members, points, 2
    ) == pytest.approx(0)


def test_fish_features_use_first_non_null_genotype_and_min_track_id(spark):
    rows = [
        sample(genotype=None, track_id=None),
        sample(genotype="MUT", track_id=9),
        sample(track_id=5),
    ]
    assert collect_sorted_tuples(
        extract_fish_features(table(spark, rows)).select(
            FISH_ID, "genotype", "track_id"
        )
    ) == [("a", "MUT", 5)]


def test_forecast_without_training_data_blends_previous_share_and_running_mean(spark):
    samples = table(
        spark,
        [
            sample(0, state="sleep"),
            sample(6),
            sample(3600),
            sample(7200),
            sample(4 * 3600),
        ],
    )
    actual = collect_sorted_tuples(forecast_sleep_shares(samples, date(2024, 1, 1)))
    assert actual == [
        ("a", time_at(3600), 0.5, 0.0, 0.5),
        ("a", time_at(7200), 0.0, 0.0, 0.1875),
    ]


def test_forecast_without_training_data_beats_persistence_baseline(medium):
    holdout_df = medium.where("sample_time >= TIMESTAMP_NTZ '2024-08-22 00:00:00'")
    forecast_pdf = forecast_sleep_shares(holdout_df, date(2024, 8, 22)).toPandas()
    errors = [
        np.linalg.norm(prediction - forecast_pdf.actual_share)
        for prediction in (forecast_pdf.predicted_share, forecast_pdf.previous_share)
    ]
    assert len(forecast_pdf) >= 500 and errors[0] < 0.95 * errors[1]


GROUND_TRUTH_MODEL = HiddenMarkovModel(
    initial=np.array([0.5, 0.3, 0.2]),
    transition=np.array([[0.95, 0.04, 0.01], [0.05, 0.85, 0.1], [0.02, 0.08, 0.9]]),
    still=np.array([0.6, 0.1, 0.01]),
    log_mean=np.array([-1.5, 0.5, 2.5]),
    log_sd=np.array([0.7, 0.6, 0.6]),
)


@pytest.mark.parametrize("segment_steps", [1, 3, 600])
def test_hmm_smoothing_matches_brute_force_path_enumeration(segment_steps):
    distance = np.array([0.0, 1.2, np.nan, 9.0, 0.3, -1.0])
    is_start = np.array([1, 0, 0, 0, 1, 0], bool)
    paths = np.array(list(product(range(3), repeat=6)))
    step_probs = np.where(
        is_start,
        GROUND_TRUTH_MODEL.initial[paths],
        GROUND_TRUTH_MODEL.transition[np.roll(paths, 1, axis=1), paths],
    )
    joint_probs = (
        step_probs * np.exp(GROUND_TRUTH_MODEL.log_evidence(distance))[range(6), paths]
    ).prod(axis=1)
    posteriors, transitions, log_likelihood = GROUND_TRUTH_MODEL.smooth(
        distance, is_start, segment_steps
    )
    np.testing.assert_allclose(
        posteriors, np.tensordot(joint_probs / joint_probs.sum(), np.eye(3)[paths], 1)
    )
    np.testing.assert_allclose(transitions.sum(axis=1), posteriors * ~is_start[:, None])
    assert log_likelihood.sum() == pytest.approx(np.log(joint_probs.sum()))


def test_hmm_recovers_ground_truth_states(spark):
    rng = np.random.default_rng(0)
    rows, state = [], 0
    for step in range(6000):
        state = rng.choice(3, p=GROUND_TRUTH_MODEL.transition[state])
        distance_if_moving = rng.lognormal(
            GROUND_TRUTH_MODEL.log_mean[state], GROUND_TRUTH_MODEL.log_sd[state]
        )
        distance = distance_if_moving * (rng.random() > GROUND_TRUTH_MODEL.still[state])
        rows.append(sample(6 * step, dist_6s=distance, state=STATE_NAMES[state]))
    result = segment_behaviour(table(spark, rows))
    assert result.samples.where("hidden_state = state").count() > 0.96 * len(rows)
    np.testing.assert_allclose(
        result.model.transition, GROUND_TRUTH_MODEL.transition, atol=0.03
    )
    np.testing.assert_allclose(
        result.model.log_mean, GROUND_TRUTH_MODEL.log_mean, atol=0.1
    )


@pytest.mark.parametrize("start", [START_TIME, datetime(1969, 12, 31, 22)])
def test_hmm_labels_for_three_hour_recording_match_unsegmented_smoothing(spark, start):
    rng = np.random.default_rng(0)
    distance = rng.lognormal(
        rng.choice(GROUND_TRUTH_MODEL.log_mean, 18).repeat(100), 0.5
    )
    # Invalidate the observations around each hour boundary so the labels there depend on steps far beyond it.
    distance[540:660] = distance[1140:1260] = -1
    times = [start + timedelta(seconds=6 * step) for step in range(1800)]
    samples = table(
        spark,
        [
            sample(sample_time=time, dist_6s=value)
            for time, value in zip(times, distance)
        ],
    )
    result = segment_behaviour(samples)
    posteriors = result.model.smooth(
        distance, np.arange(1800) == 0, segment_steps=1800
    )[0]
    _, labels, probabilities = zip(
        *collect_sorted_tuples(
            result.samples.select("row_id", "hidden_state", "probability")
        ),
        strict=True,
    )
    assert list(labels) == [result.names[state] for state in posteriors.argmax(axis=1)]
    np.testing.assert_allclose(probabilities, posteriors.max(axis=1), rtol=1e-9)
    with pytest.raises(ConvergenceError):
        segment_behaviour(samples, max_iterations=1)


def test_hmm_fit_and_labels_match_unsegmented_smoothing_with_missing_samples(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    staged_dfs = []
    sum_calls = []
    monkeypatch.setattr(
        hidden_states,
        "staged",
        lambda *args: staged_dfs.append(staged(*args)) or staged_dfs[-1],
    )
    monkeypatch.setattr(
        hidden_states,
        "sum_over_batches",
        lambda *args: sum_calls.append(args) or sum_over_batches(*args),
    )
    steps = np.delete(
        np.arange(4300), [0, 599, 1200, 1795, 1803, 2402, 2404, *range(3000, 3600)]
    )
    distance = rng.lognormal(
        rng.choice(GROUND_TRUTH_MODEL.log_mean, 43).repeat(100), 0.5
    )[steps]
    distance[(steps + 20) % 600 < 40] = -1
    rows = [
        sample(6 * int(step), dist_6s=value)
        for step, value in zip(steps, distance, strict=True)
    ]
    result = segment_behaviour(table(spark, rows))
    is_start = np.diff(steps, prepend=-1) != 1

    posteriors = result.model.smooth(distance, is_start, segment_steps=5000)[0]
    probabilities = [
        row[1]
        for row in collect_sorted_tuples(result.samples.select("row_id", "probability"))
    ]
    np.testing.assert_allclose(probabilities, posteriors.max(axis=1), rtol=1e-9)
    # Use the second-to-last iteration because it follows the final refresh of the forward-backward messages.
    last_counts = sum_over_batches(*sum_calls[-2])
    posteriors, transitions, log_likelihood = (
        sum_calls[-2][1]
        .keywords["model"]
        .smooth(distance, is_start, segment_steps=5000)
    )
    np.testing.assert_allclose(
        last_counts[:, [0, 6, 7, 8]],
        np.column_stack([is_start @ posteriors, transitions.sum(axis=0)]),
    )
    assert last_counts[:, 5].sum() == pytest.approx(log_likelihood.sum())
    assert (
        staged_dfs[0].agg(F.max(size("ticks"))).first()[0]
        == hidden_states.SEGMENT_STEPS
    )


@pytest.mark.parametrize("max_broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_segmentation_preserves_input_columns_and_assigns_one_label_per_step(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rows = [sample(6 * step, dist_6s=float(step % 7)) for step in range(40)]
    rows += [
        sample(13, dist_6s=None, genotype=None),
        sample(sample_time=None),
        sample(unique_track_id=None),
    ]
    extra_columns = {
        "shared": col("row_id") * 2,
        **dict.fromkeys(["labels", "sequence", "tick", "first"], lit("mine")),
    }
    samples = table(spark, rows).withColumns(extra_columns)
    labelled_df = segment_behaviour(samples).samples
    assert labelled_df.columns == [*samples.columns, "hidden_state", "probability"]
    labelled_rows = collect_sorted_tuples(labelled_df)
    assert [row[:-2] for row in labelled_rows] == collect_sorted_tuples(samples)
    assert labelled_rows[2][-2:] == labelled_rows[40][-2:]


def test_pca_yields_one_component_for_two_fish_and_none_for_one(spark):
    points = np.full((2, 24), 0.5)
    points[1, :2] += [0.3, -0.4]
    result = principal_components(make_profile_table(spark, points), n_components=2)
    expected = [
        ("00000", 1, 0.25, 1),
        ("00000", 2, None, None),
        ("00001", 1, -0.25, 1),
        ("00001", 2, None, None),
    ]
    assert collect_sorted_tuples(result.scores) == list(map(pytest.approx, expected))
    curves = collect_sorted_tuples(result.curves)
    assert curves[:3] == list(
        map(pytest.approx, [(1, 0, -0.6, 0.65), (1, 1, 0.8, 0.3), (1, 2, 0, 0.5)])
    )
    assert len(curves) == 48 and curves[-1] == (2, 23, None, 0.5)
    single_fish_scores = principal_components(
        make_profile_table(spark, points[:1])
    ).scores
    assert collect_sorted_tuples(single_fish_scores) == [
        ("00000", component, None, None) for component in (1, 2, 3)
    ]
