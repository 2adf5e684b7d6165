"""Test the epsilon grid order join against all-pairs cosine similarity."""

import numpy as np
import pytest

from statecourse.llm import near_vectors as operator
from statecourse.llm import queries
from statecourse.llm.grid_order import EpsilonGrid, SequenceJoin, normalize_vectors
from statecourse.llm.near_vectors import (
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
)
from tests.builders import table, collect_sorted_tuples
from tests.compare import assert_same_rows, run_sql
from tests.llm.builders import (
    EMBEDDING_SCHEMA,
    make_embeddings,
    make_invalid_vectors,
    with_conflicting_columns,
    write_embeddings,
)
from tests.llm.test_near_duplicates import reference_connected_components


def brute_force_components(vectors, threshold=0.9):
    """Return each vector's neighbour count and the smallest index in its connected component."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return adjacency.sum(axis=1).tolist(), [
        components[row] for row in range(len(unit_vectors))
    ]


def make_mixed_vectors(seed=0, dimensions=12):
    """Generate scattered vectors, exact and near duplicates, a loose cluster and a chain, with varying norms."""
    rng = np.random.default_rng(seed)

    def make_cluster(n, spread):
        return rng.normal(size=dimensions) + spread * rng.normal(size=(n, dimensions))

    angles = 0.4 * np.arange(12)
    chain = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, dimensions - 2)]
    )
    vectors = np.vstack(
        [
            make_cluster(200, 50),
            make_cluster(130, 0),
            make_cluster(170, 0.03),
            make_cluster(90, 0.35),
            make_cluster(2, 0),
            chain,
        ]
    )
    return rng.permutation(vectors * rng.uniform(0.1, 10, (len(vectors), 1)))


def run_similarity_join(vectors, grid, leaf_rows):
    sorted_vectors = vectors[
        sorted(
            range(len(vectors)),
            key=[cell.tobytes() for cell in grid.cells(vectors)].__getitem__,
        )
    ]
    sequence_join = SequenceJoin(sorted_vectors, grid, leaf_rows)
    full_interval = sequence_join.interval(0, len(vectors))
    sequence_join.join(full_interval, full_interval)
    return sorted_vectors, sequence_join


@pytest.mark.parametrize("threshold", [0.999, 0.9, 0.3, -0.5])
@pytest.mark.parametrize("leaf_rows", [4, 1000])
def test_recursive_join_matches_brute_force(threshold, leaf_rows):
    vectors, result = run_similarity_join(
        make_mixed_vectors(), EpsilonGrid(threshold, np.eye(12)[:, :5]), leaf_rows
    )
    assert (result.n_links.tolist(), result.roots.tolist()) == brute_force_components(
        vectors, threshold
    )


def test_prunes_most_pairs_when_variance_is_concentrated_in_few_axes():
    vectors = np.random.default_rng(0).normal(size=(8000, 20)) * [
        1,
        1,
        1,
        *[0.002] * 17,
    ]
    assert (
        run_similarity_join(vectors, EpsilonGrid(0.999, np.eye(20)[:, :4]), 32)[
            1
        ].n_compared
        < 0.1 * 8000**2 / 2
    )


@pytest.mark.parametrize("threshold", [0.999, 0.9, -0.5])
@pytest.mark.parametrize("screened", [0, 1, 5, 12])
def test_prefilter_has_no_false_negatives(threshold, screened):
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(12, 12)))[0]
    vectors, result = run_similarity_join(
        make_mixed_vectors(),
        EpsilonGrid(threshold, axes[:, :5], axes[:, :screened]),
        16,
    )
    assert (result.n_links.tolist(), result.roots.tolist()) == brute_force_components(
        vectors, threshold
    )


@pytest.mark.parametrize(
    ("variances", "share"), [(np.ones(64), 1 / 2), (1 / np.arange(1, 385), 1 / 10)]
)
def test_prefilter_prunes_most_dissimilar_pairs_using_subset_of_dimensions(
    variances, share
):
    rng = np.random.default_rng(0)
    random_vectors = normalize_vectors(
        rng.normal(size=(3000, len(variances))) * np.sqrt(variances)
    )
    # These neighbours lie on either side of the similarity threshold.
    borderline_vectors = random_vectors[:100] + 0.48 * normalize_vectors(
        rng.normal(size=(100, len(variances)))
    )
    grid = EpsilonGrid.along(
        np.eye(len(variances)), variances / variances.sum(), 0.9, 16
    )
    vectors, result = run_similarity_join(
        np.vstack([random_vectors, borderline_vectors]), grid, 64
    )
    assert (result.n_links.tolist(), result.roots.tolist()) == brute_force_components(
        vectors
    )
    assert 50 < result.n_links.sum() < 150
    assert (
        grid.screen.shape[1] <= share * len(variances)
        and result.n_in_full < 0.005 * result.n_compared
    )


def test_large_near_duplicate_groups_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_join_blocks = operator._join_blocks
    block_pair_counts = []
    monkeypatch.setattr(
        operator,
        "_join_blocks",
        lambda *args: block_pair_counts.append(args[1].count())
        or original_join_blocks(*args),
    )
    noisy_embedding_expr = "transform(sequence(0, 7), i -> int(i = id % 3 DIV 2) + sin(id * (i + 1)) / 50) AS embedding"
    result_df = find_near_duplicate_vectors(
        spark.range(30_000).selectExpr("id AS vec_id", noisy_embedding_expr),
        block_entries=8 * 301,
    )
    assert collect_sorted_tuples(
        result_df.groupBy("component_id", "n_links").count()
    ) == [(0, 19_999, 20_000), (2, 9999, 10_000)]
    # Of the 100 blocks, only the one containing vectors from both groups is joined with the others.
    assert block_pair_counts == [100]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [3, 1, 0]),
        (2, [3, 0, 1]),
        (3, [-1e300, 0, 0]),
        (4, [-1e-300, 0, 0]),
        (5, [0, 0, 0]),
        (6, [0, 0, 0]),
    ]
    rows += [
        (None, [3, 1, 0]),
        (7, [0, -1, 0]),
        (7, [0, -1, 0]),
        *enumerate(make_invalid_vectors(3), 10),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows, EMBEDDING_SCHEMA),
        "n_links",
        "kept",
        "place",
        "cell",
        "number",
    )
    matched_rows = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    unmatched_rows = [(n, 0, n, True) for n in (None, 5, 6, *range(10, 18))]
    assert collect_sorted_tuples(find_near_duplicate_vectors(vectors_df)) == [
        unmatched_rows[0],
        *matched_rows,
        *unmatched_rows[1:3],
        *[(7, 1, 7, True)] * 2,
        *unmatched_rows[3:],
    ]
    deduplicated_df = drop_near_duplicate_vectors(vectors_df)
    assert deduplicated_df.columns == vectors_df.columns
    ids = collect_sorted_tuples(
        deduplicated_df.filter("kept = 'mine'").select("vec_id")
    )
    assert ids == [(n,) for n in (None, 1, 3, 5, 6, 7, 7, *range(10, 18))]


def test_handles_no_valid_vectors_and_rejects_invalid_threshold(spark):
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(make_embeddings(spark, [None, []]))
    ) == [(0, 0, 0, True), (1, 0, 1, True)]
    assert find_near_duplicate_vectors(make_embeddings(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_vectors(make_embeddings(spark, []), threshold=1.5)


def test_query_matches_reference_sql(spark, tmp_path):
    vectors = [
        *make_mixed_vectors(1, 64).tolist(),
        [0.0] * 64,
        None,
        *make_invalid_vectors(64)[4:],
    ]
    data_dir = write_embeddings(
        tmp_path,
        [(7 * n - 50, vector, n % 3 or None) for n, vector in enumerate(vectors)],
    )
    assert_same_rows(
        queries.near_vector_groups(spark, data_dir),
        run_sql(queries.NEAR_VECTOR_GROUPS_SQL, data_dir),
    )
