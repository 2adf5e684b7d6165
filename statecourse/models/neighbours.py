"""Approximate k-nearest-neighbour search over sleep profiles, without an all-pairs comparison.

Random-hyperplane locality-sensitive hashing (LSH) gives each profile a binary code, and sorting by the code
places similar profiles together (Charikar, 2002). The sorted fish are split into equal-sized blocks, however
many share a code, and each block emits only its members' nearest neighbours. More orderings are added until
the search reaches the target recall on a sample of fish, whose exact neighbours cost one linear scan.
"""

import logging
import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    pandas_udf,
    posexplode,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from statecourse.functions import stats
from statecourse.models.tasks import ConvergenceError, apply_to_groups
from statecourse.operators.ordering import with_row_number
from statecourse.operators.summaries import summarise
from statecourse.protocol import FISH_ID
from statecourse.sources.scratch import materialise
from statecourse.sources.tables import empty_table

log = logging.getLogger(__name__)

BLOCK_SIZE = 2048

_MIN_BLOCKS = 4
_NUM_PROBES = 512
_CODE_BITS = 48
_ORDERINGS_PER_PASS = 6
_MAX_PASSES = 40
_LINKS_SCHEMA = f"{FISH_ID} string, neighbour_id string, distance double"


def find_nearest_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> dict[str, np.ndarray]:
    """Link each query point to its ``k`` nearest candidates, excluding self-matches."""
    ranking_distances = (candidates**2).sum(axis=1) - 2 * queries @ candidates.T
    closest = np.argpartition(ranking_distances, min(k, len(candidates) - 1), axis=1)[
        :, : k + 1
    ]
    query_idx = np.repeat(np.arange(len(queries)), closest.shape[1])
    candidate_idx = closest.ravel()
    not_self = query_ids[query_idx] != candidate_ids[candidate_idx]
    query_idx = query_idx[not_self]
    candidate_idx = candidate_idx[not_self]
    # Round so that distances differing only by floating-point summation order compare as equal.
    distance = np.sqrt(
        ((queries[query_idx] - candidates[candidate_idx]) ** 2).sum(axis=1)
    ).round(12)
    return {
        FISH_ID: query_ids[query_idx],
        "neighbour_id": candidate_ids[candidate_idx],
        "distance": distance,
    }


def _search_block(
    fish: np.ndarray, profile: np.ndarray, k: int
) -> dict[str, np.ndarray]:
    order = np.argsort(fish)
    ids = fish[order]
    points = np.stack(profile[order])
    return find_nearest_neighbours(ids, points, ids, points, k)


def _search_blocks(blocked: DataFrame, k: int) -> DataFrame:
    block_keys = ["ordering", "block"]
    members = blocked.select(*block_keys, col(FISH_ID).alias("fish"), "profile")
    return apply_to_groups(
        members, block_keys, partial(_search_block, k=k), _LINKS_SCHEMA
    ).drop(*block_keys)


def _top_k_neighbours(links: DataFrame, k: int) -> DataFrame:
    deduplicated = summarise(
        links, [FISH_ID, "neighbour_id"], distance=F.min("distance")
    )
    rank = row_number().over(
        Window.partitionBy(FISH_ID).orderBy("distance", "neighbour_id")
    )
    return deduplicated.select(
        FISH_ID, rank.alias("place"), "neighbour_id", "distance"
    ).where(col("place") <= k)


def _compute_lsh_codes(sample: np.ndarray, seed: int) -> Column:
    """Compute one LSH code per ordering. Each bit indicates which of two sampled profiles is nearer."""
    first, second = np.random.default_rng(seed).choice(
        sample, (2, _ORDERINGS_PER_PASS * _CODE_BITS)
    )
    normals = first - second
    offsets = (first**2 - second**2).sum(axis=1) / 2

    @pandas_udf("array<bigint>")
    def encode(profiles: pd.Series) -> pd.Series:
        bits = np.stack(profiles) @ normals.T > offsets
        return pd.Series(
            list(
                bits.reshape(len(profiles), -1, _CODE_BITS)
                @ (1 << np.arange(_CODE_BITS))
            )
        )

    return encode("profile")


def _assign_sorted_blocks(
    profiles: DataFrame, codes: Column, n_fish: int, n_blocks: int
) -> DataFrame:
    encoded = materialise(profiles.withColumn("codes", codes))
    exploded = encoded.select(
        FISH_ID, "profile", posexplode("codes").alias("ordering", "code")
    )
    block = expr(f"(place - 1) * {n_blocks} div {n_fish}")
    return with_row_number(exploded, ["code", FISH_ID], ["ordering"]).withColumn(
        "block", block
    )


def _exact_neighbours(
    profiles: DataFrame, ids: np.ndarray, points: np.ndarray, k: int
) -> DataFrame:
    """Find the exact nearest neighbours of a small sample of fish in one scan of all profiles."""

    def scan(batches):
        for batch in filter(len, batches):
            yield pd.DataFrame(
                find_nearest_neighbours(
                    ids, points, batch[FISH_ID].to_numpy(), np.stack(batch.profile), k
                )
            )

    return _top_k_neighbours(profiles.mapInPandas(scan, _LINKS_SCHEMA), k)


def nearest_profiles(
    profiles: DataFrame, k: int = 5, recall: float = 0.96, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per fish, ranked by ``place``, with the exact ``distance`` to each.

    The search continues until it reaches the target ``recall`` on a sample of fish, and raises
    ``ConvergenceError`` if it cannot. The sampled fish get their exact neighbours in the result.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(
            f"blocks of {block_size} fish are too small for {k} neighbours"
        )
    profiles = materialise(profiles.select(FISH_ID, "profile"))
    n_fish = profiles.count()
    top_k = _top_k_neighbours(empty_table(profiles.sparkSession, _LINKS_SCHEMA), k)
    if n_fish < 2:
        return top_k
    n_blocks = max(
        math.ceil(n_fish / block_size), min(_MIN_BLOCKS, n_fish // (4 * (k + 1)))
    )

    uniform_hash = shiftrightunsigned(xxhash64(FISH_ID), 11) / 2.0**53
    probes = (
        profiles.where(uniform_hash < 2 * _NUM_PROBES / n_fish)
        .orderBy(uniform_hash)
        .take(_NUM_PROBES)
    )
    ids = np.array([row[FISH_ID] for row in probes], object)
    points = np.array([row.profile for row in probes])
    exact = materialise(_exact_neighbours(profiles, ids, points, k))
    kth_distances = broadcast(summarise(exact, [FISH_ID], reach=F.max("distance")))
    for attempt in range(_MAX_PASSES):
        links = _search_blocks(
            _assign_sorted_blocks(
                profiles, _compute_lsh_codes(points, attempt), n_fish, n_blocks
            ),
            k,
        )
        top_k = materialise(
            _top_k_neighbours(links.unionByName(top_k.drop("place")), k)
        )
        sample_recall = (
            top_k.join(kth_distances, FISH_ID)
            .agg(stats.fraction(col("distance") <= col("reach")))
            .first()[0]
        )
        log.info(
            "%d blocks in each ordering have found %.3f of the true neighbours",
            n_blocks,
            sample_recall,
        )
        if sample_recall >= recall:
            return _top_k_neighbours(top_k.unionByName(exact), k)
    raise ConvergenceError(
        f"only {sample_recall:.3f} of the true neighbours were found; use larger blocks"
    )
