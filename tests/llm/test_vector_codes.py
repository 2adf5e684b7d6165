"""Test limb-based matrix multiplication and product quantisation against exact Python integer arithmetic."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from statecourse.llm import queries
from statecourse.llm.limbs import exact_matmul, limb_bits, split_limbs
from statecourse.llm.vector_codes import fit_codebooks, with_codes, with_reconstructed
from tests.builders import table, collect_sorted_tuples
from tests.llm.builders import (
    EMBEDDING_SCHEMA,
    make_embeddings,
    make_invalid_vectors,
    with_conflicting_columns,
    write_embeddings,
)


def reference_quantise(vectors, n_subspaces=8, n_centroids=16, n_iterations=6):
    """Return the codebooks and each vector's code and squared error. The vectors must be sorted by ID."""
    subspace_dim = len(vectors[0]) // n_subspaces
    points = [[math.floor(4096 * value) for value in vector] for vector in vectors]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    codebooks, subspace_matches = [], []
    for start in range(0, n_subspaces * subspace_dim, subspace_dim):
        subvectors = [point[start : start + subspace_dim] for point in points]
        codebook = subvectors[:n_centroids]
        for _ in range(n_iterations):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            clusters = [
                [
                    subvector
                    for subvector, cluster_id in zip(subvectors, assignments)
                    if cluster_id == index
                ]
                for index in range(len(codebook))
            ]
            codebook = [
                [sum(column) // len(cluster) for column in zip(*cluster)]
                or old_centroid
                for cluster, old_centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        subspace_matches.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(index for _, index in matches), sum(error for error, _ in matches))
        for matches in zip(*subspace_matches)
    ]


@pytest.mark.parametrize(
    ("left_bits", "right_bits", "terms"),
    [(12, 12, 8), (29, 30, 8), (58, 1, 9), (25, 25, 5000)],
)
def test_matmul_is_exact(left_bits, right_bits, terms):
    rng = np.random.default_rng(0)
    left = rng.integers(-(2**left_bits), 2**left_bits, (2, 6, terms))
    right = rng.integers(-(2**right_bits), 2**right_bits, (2, terms, 5))
    left[0, 0], right[0, :, 0] = 2**left_bits - 1, 1 - 2**right_bits
    assert (
        exact_matmul(left, right).tolist()
        == (left.astype(object) @ right.astype(object)).tolist()
    )
    max_limbs = [
        max(np.abs(limb).max() for limb in split_limbs(operand, limb_bits(terms)))
        for operand in (left, right)
    ]
    assert terms * math.prod(map(int, max_limbs)) <= 2**53


def test_query_matches_reference_quantisation(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 16)).astype(np.float32).tolist()
    # A duplicate among the initial centroids leaves a cluster empty, and a coarse lattice produces many distance ties.
    vectors = [
        vectors[0],
        *vectors[:8],
        *(rng.integers(-2, 3, (100, 16)) / 4096).tolist(),
        *vectors[8:],
    ]
    labels = [n % 4 or None for n in range(len(vectors))]
    rows = list(zip(range(len(vectors)), vectors, labels))
    rows += [
        (n, invalid_vector, 1)
        for n, invalid_vector in enumerate(make_invalid_vectors(16), -20)
    ]
    codebooks, codes = reference_quantise(vectors)
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = sum(
        (Counter({label: error}) for label, (_, error) in zip(labels, codes)), Counter()
    )
    expected = [
        (n, code.hex(), error, error_by_label[labels[n]], digest)
        for n, (code, error) in enumerate(codes)
    ]
    assert (
        collect_sorted_tuples(
            queries.compressed_vectors(spark, write_embeddings(tmp_path, rows[::-1]))
        )
        == expected
    )


def test_encodes_and_reconstructs_edge_case_rows(spark):
    rows = [(None, [9.0, 9.0]), (1, [0.5, -2.0]), (1, [0.5, -2.0]), (0, [0.0, 1.0])]
    rows += enumerate(make_invalid_vectors(2), -20)
    vectors_df = with_conflicting_columns(
        table(spark, rows, EMBEDDING_SCHEMA), "code", "error", "point", "restored"
    )
    codebooks = fit_codebooks(vectors_df, parts=2)
    result_df = with_reconstructed(with_codes(vectors_df, codebooks), codebooks).filter(
        "point = 'mine'"
    )
    assert result_df.columns == vectors_df.columns
    ids, codes, errors, original, reconstructed = zip(
        *collect_sorted_tuples(
            result_df.select("vec_id", "code", "error", "embedding", "restored")
        )
    )
    assert (ids, codes, errors) == (
        (None, 0, 1, 1),
        (b"\3\3", b"\0\0", b"\1\1", b"\1\1"),
        (0,) * 4,
    )
    np.testing.assert_allclose(reconstructed, original, atol=1 / 4096)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.compressed_vectors(spark, write_embeddings(tmp_path, [])).collect()
        == []
    )


def test_rejects_invalid_subspace_count_and_scale(spark):
    with pytest.raises(ValueError, match="parts must divide"):
        fit_codebooks(make_embeddings(spark, [[1.0] * 12]))
    with pytest.raises(Exception, match="smaller scale"):
        fit_codebooks(make_embeddings(spark, [[1e9] * 8]))
