"""Sleep pattern clustering: k-means on the 24-hour sleep profiles of the fish.

A single k-means run often converges to a poor local optimum, and sequential restarts would take hundreds of
passes. All restarts therefore run together and share each pass over the data, first for k-means++
initialisation and then for Lloyd iterations. Restarts with higher costs are pruned along the way.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, max_by, posexplode, xxhash64

from statecourse.functions.vectors import euclidean_distance, vector_mean
from statecourse.models.tasks import array_literal, split_batches, sum_over_batches
from statecourse.operators.summaries import count_by, summarise
from statecourse.protocol import FISH_ID
from statecourse.sources.scratch import materialise

NUM_STARTS = 64

# After the first few iterations, only this fraction of the restarts is kept at each iteration.
_STEPS_BEFORE_PRUNING = 4
_SURVIVAL_FRACTION = 0.6
# Iteration stops once no centre moves by more than this fraction of the RMS distance to the nearest centre.
_CONVERGENCE_TOLERANCE = 5e-4
_FISH_PER_CHUNK = 256


@dataclass(frozen=True)
class ClusteringResult:
    """Each fish's ``cluster_no`` and ``distance`` to its centre, and the centres as hourly curves."""

    members: DataFrame
    centres: DataFrame


def _profiles_to_matrix(profiles: pa.Array) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(len(profiles), -1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, indexed by fish, restart and cluster."""
    return ((points[:, None, None] - centres) ** 2).sum(axis=3)


def _sample_initial_centres(
    profiles: DataFrame, centres: np.ndarray, seed: int
) -> np.ndarray | None:
    """Sample one profile per restart, weighted by its squared distance to that restart's nearest centre.

    Each fish's score is its weight divided by an exponential variate derived from a hash of its ID, and the
    highest score is selected. Returns None if every profile already coincides with a centre.
    """
    hash_multipliers = (
        np.random.default_rng(0).integers(2**64, size=len(centres), dtype=np.uint64) | 1
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_scores = np.zeros(len(centres))
        best_profiles = {}
        for batch in split_batches(batches, _FISH_PER_CHUNK):
            points = _profiles_to_matrix(batch["profile"])
            hashes = batch["lot"].to_numpy().view(np.uint64)
            weights = (
                _squared_distances(points, centres).min(axis=2) if centres.size else 1
            )
            scores = weights / -np.log(
                ((hashes[:, None] * hash_multipliers >> 12) + 0.5) / 2**52
            )
            for start in np.flatnonzero(scores.max(axis=0) > best_scores).tolist():
                best_scores[start], best_profiles[start] = (
                    scores[:, start].max(),
                    points[scores[:, start].argmax()].tolist(),
                )
        if best_profiles:
            starts = list(best_profiles)
            yield pa.record_batch(
                {
                    "start": starts,
                    "bid": best_scores[starts],
                    "profile": list(best_profiles.values()),
                }
            )

    hashed_df = profiles.select("profile", xxhash64(FISH_ID, lit(seed)).alias("lot"))
    candidates_df = hashed_df.mapInArrow(
        sample_partition, "start bigint, bid double, profile array<double>"
    )
    sampled_rows = sorted(
        summarise(candidates_df, ["start"], profile=max_by("profile", "bid")).collect()
    )
    return (
        np.array([row.profile for row in sampled_rows])
        if len(sampled_rows) == len(centres)
        else None
    )


def _cluster_sums(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    """Return the profile sum, member count and sum of squared distances for each restart and cluster."""
    points = _profiles_to_matrix(batch["profile"])
    distances = _squared_distances(points, centres)
    membership = np.eye(centres.shape[1])[distances.argmin(axis=2)]
    return np.dstack(
        [
            np.tensordot(membership, points, (0, 0)),
            membership.sum(axis=0),
            (membership * distances).sum(axis=0),
        ]
    )


def run_kmeans(
    profiles: DataFrame, centres: np.ndarray, seeds: Iterator[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm for all restarts and return the lowest-cost one's assignment centres and cluster means.

    Each iteration lowers a restart's cost unless it has converged, so no iteration limit is needed.
    """
    for iteration in count(1):
        shape = (*centres.shape[:2], centres.shape[2] + 2)
        compute_sums = partial(_cluster_sums, centres=centres)
        sums = sum_over_batches(
            profiles.select("profile"), compute_sums, shape, _FISH_PER_CHUNK
        )
        sizes = sums[:, :, -2]
        costs = sums[:, :, -1].sum(axis=1)
        means = sums[:, :, :-2] / sizes.clip(1)[:, :, None]
        if not sizes.all():
            largest_cluster_means = means[np.arange(len(means)), sizes.argmax(axis=1)]
            centres = np.where(
                sizes[:, :, None] > 0, means, largest_cluster_means[:, None]
            )
            to_reseed = np.flatnonzero(~sizes.all(axis=1))
            centres[to_reseed, sizes[to_reseed].argmin(axis=1)] = (
                _sample_initial_centres(profiles, centres[to_reseed], next(seeds))
            )
            continue
        ranking = np.argsort(costs, kind="stable")
        max_shift = np.linalg.norm(means - centres, axis=2).max(axis=1)
        if (
            max_shift
            <= _CONVERGENCE_TOLERANCE * np.sqrt(costs / sizes.sum(axis=1)) + 1e-12
        ).all():
            return centres[ranking[0]], means[ranking[0]]
        centres = (
            means
            if iteration < _STEPS_BEFORE_PRUNING
            else means[ranking[: max(int(len(means) * _SURVIVAL_FRACTION), 1)]]
        )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, n_starts: int = NUM_STARTS
) -> ClusteringResult:
    """Group the fish into ``k`` non-empty clusters, numbered in ascending order of mean sleep share.

    If there are fewer than ``k`` distinct profiles, each one forms its own cluster.
    """
    profiles, seeds = materialise(profiles), count()
    initial_centres = []
    while len(initial_centres) < k:
        sampled = _sample_initial_centres(
            profiles,
            (
                np.stack(initial_centres, axis=1)
                if initial_centres
                else np.zeros((n_starts, 0))
            ),
            next(seeds),
        )
        if sampled is None:
            break
        initial_centres.append(sampled)
    assignment_centres, centres = (
        run_kmeans(profiles, np.stack(initial_centres, axis=1), seeds)
        if initial_centres
        else np.zeros((2, 1, 1))
    )

    @arrow_udf("int")
    def assign_cluster(profile_batch: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distances(_profiles_to_matrix(profile_batch), assignment_centres)[
                :, 0
            ].argmin(axis=1),
            pa.int32(),
        )

    cluster_numbers = lit((np.argsort(np.argsort(centres.mean(axis=1))) + 1).tolist())
    assigned_df = profiles.withColumn("place", assign_cluster("profile")).withColumns(
        {
            "cluster_no": cluster_numbers[col("place")],
            "centre": array_literal(centres)[col("place")],
        }
    )
    members_df = assigned_df.select(
        FISH_ID,
        vector_mean("profile").alias("mean_share"),
        "cluster_no",
        euclidean_distance("profile", "centre").alias("distance"),
    )
    centres_df = count_by(assigned_df, ["cluster_no", "centre"], "n_fish").select(
        "cluster_no", "n_fish", posexplode("centre").alias("hour", "sleep_share")
    )
    return ClusteringResult(members_df, centres_df)
