"""Test whitening against a covariance matrix computed with exact Python integer arithmetic."""

import math

import numpy as np
import pytest

from statecourse.llm import queries
from statecourse.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    with_whitened,
)
from tests.builders import table, collect_sorted_tuples
from tests.llm.builders import (
    EMBEDDING_SCHEMA,
    make_embeddings,
    make_invalid_vectors,
    with_conflicting_columns,
    write_embeddings,
)


def make_correlated_vectors(n, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    vectors = (
        rng.normal(size=(n, dimensions)) @ rng.normal(size=(dimensions, dimensions)) - 3
    )
    return vectors.astype(np.float32).tolist()


def reference_centre_vectors(vectors):
    """Return the quantised, mean-centred vectors scaled by the row count, and the covariance matrix."""
    points = np.array(
        [
            [math.floor(64 * value) + 1_000_000 for value in vector]
            for vector in vectors
        ],
        object,
    )
    centred = len(points) * points - points.sum(axis=0)
    return centred, (centred.T @ centred / len(points) ** 3).astype(float)


def test_query_matches_reference_whitening(spark, tmp_path):
    vectors = make_correlated_vectors(150, 40) * 2
    rows = [
        (n, vector, None)
        for n, vector in enumerate([*vectors, *make_invalid_vectors(40)])
    ]
    result_df = queries.whitened_components(spark, write_embeddings(tmp_path, rows))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    result_df = result_df.toPandas().sort_values(["vec_id", "component"])
    assert list(zip(result_df.vec_id, result_df.component)) == [
        (n, k) for n in range(300) for k in range(1, 33)
    ]

    centred, covariance = reference_centre_vectors(vectors)
    eigenvalues, eigenvectors = (
        array[..., :-33:-1] for array in np.linalg.eigh(covariance)
    )
    expected = (centred / 300).astype(float) @ eigenvectors / np.sqrt(eigenvalues)
    whitened = result_df.whitened.to_numpy().reshape(300, 32)
    np.testing.assert_allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-9
    )
    assert result_df.deviation.tolist() == (centred**2).sum(axis=1).repeat(
        32
    ).tolist() and set(result_df.n) == {300}
    np.testing.assert_allclose(
        result_df.explained,
        np.tile(eigenvalues / np.trace(covariance), 300),
        rtol=1e-12,
    )
    assert (
        result_df.identity_error.nunique() == 1
        and result_df.identity_error.max() < 1e-11
    )


def test_deviation_is_null_on_int64_overflow(spark):
    max_safe_value = math.isqrt(2**63)
    vectors_df = make_embeddings(
        spark, [[0.0], [float(max_safe_value)], [-max_safe_value - 1.0], [2.0**32 + 1]]
    )
    model = fit_whitening(vectors_df.where("vec_id = 0"), grid=QuantizationGrid(1, 0))
    assert [
        row[-1] for row in collect_sorted_tuples(with_whitened(vectors_df, model))
    ] == [0, max_safe_value**2, None, None]


def test_handles_edge_case_rows_and_zero_variance_components(spark):
    rows = [(None, [1.0, 1.0, 5.0]), (2, [-1.0, -1.0, 5.0])] * 2 + list(
        enumerate(make_invalid_vectors(3), 10)
    )
    vectors_df = with_conflicting_columns(
        table(spark, rows, EMBEDDING_SCHEMA), "whitened", "deviation", "length", "entry"
    )
    model = fit_whitening(vectors_df)
    result_df = with_whitened(vectors_df, model).where("length = 'mine'")
    assert result_df.columns == vectors_df.columns and model.explained == pytest.approx(
        [1, 0, 0]
    )
    expected = [
        (vec_id, pytest.approx([sign, 0, 0]), 2 * 256**2)
        for vec_id, sign in [(None, 1)] * 2 + [(2, -1)] * 2
    ]
    assert (
        collect_sorted_tuples(result_df.select("vec_id", "whitened", "deviation"))
        == expected
    )
    assert identity_error(vectors_df, model) < 1e-12


def test_whitens_tied_variances_and_detects_drift(spark):
    corners = np.array([[1.0, 1], [1, -1], [-1, 1], [-1, -1]])
    model = fit_whitening(make_embeddings(spark, corners))
    errors = [
        identity_error(make_embeddings(spark, scale * corners + 7), model)
        for scale in (1, 2)
    ]
    assert errors == pytest.approx([0, 3])


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [0.5, 2.0], 1)]])
def test_handles_zero_or_one_valid_vector(spark, tmp_path, rows):
    actual = collect_sorted_tuples(
        queries.whitened_components(spark, write_embeddings(tmp_path, rows))
    )
    assert actual == [
        (1, component, 1, 0, 0.0, 0.0, 0.0)
        for _, vector, _ in rows
        if vector
        for component in (1, 2)
    ]
