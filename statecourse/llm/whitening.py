"""PCA whitening of embeddings, using a covariance matrix that is exact up to the final division.

Vectors are quantised to an integer grid and centred. Only sums of squares are aggregated: one per dimension and one
per pairwise sum of dimensions. The polarisation identity, cov(a, b) = (var(a + b) - var(a) - var(b)) / 2, recovers the
covariances. The subtraction would suffer catastrophic cancellation in floating point, but is exact in integers.

The mean is generally not an integer, so values are centred on its floor and the sums are corrected for the remainder
afterwards. This gives exact sums of squares about the true mean, from terms that do not grow with the row count.
Vectors are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statecourse.llm.vectors import (
    VECTOR_COLUMN,
    to_list_array,
    infer_dimensions,
    exact_sum,
    is_valid_vector,
    iter_matrices,
    with_vector_columns,
)
from statecourse.models.tasks import sum_over_batches

NUM_COMPONENTS = 32
# Keeps sums of squares over trillions of rows within Spark's 38-digit decimal precision.
MAX_GRID_VALUE = 2**40

_ROWS_PER_CHUNK = 4096


@dataclass(frozen=True)
class QuantizationGrid:
    """Maps each vector element c to the integer floor(scale * c) + offset."""

    scale: float = 64
    offset: int = 1_000_000

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Quantise vectors to integer grid points."""
        points = np.floor(self.scale * vectors) + self.offset
        if np.abs(points).max() > MAX_GRID_VALUE:
            raise ValueError(
                f"an entry lies beyond {MAX_GRID_VALUE} on the grid; choose a smaller scale"
            )
        return points.astype(np.int64)


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``n`` vectors, whose mean in grid units is ``centre + remainder / n``.

    ``components`` has one unit eigenvector column for each of the top ``variances``, with its sign chosen so that the
    largest-magnitude loading is positive. Variances indistinguishable from rounding error are set to 0.
    """

    grid: QuantizationGrid
    n: int
    centre: np.ndarray
    remainder: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component; 0 if all vectors are identical."""
        return self.variances / (self.total_variance or 1)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the components and scale to unit variance. Zero-variance components map to 0."""
        scales = np.divide(
            1,
            np.sqrt(self.variances),
            out=np.zeros(len(self.variances)),
            where=self.variances > 0,
        )
        return (self.grid.points(vectors) - self.centre - self.remainder / self.n) @ (
            self.components * scales
        )

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return squared distances from the mean, scaled by n squared to keep them integral; null on int64 overflow."""
        centred = self.grid.points(vectors) - self.centre
        int_distances = np.square(self.n * centred - self.remainder).sum(axis=1)
        float_distances = np.square(float(self.n) * centred - self.remainder).sum(
            axis=1
        )
        return pa.array(
            int_distances, mask=(int_distances < 0) | (float_distances > 1.5 * 2**63)
        )


def fit_whitening(
    embeddings: DataFrame,
    num_components: int = NUM_COMPONENTS,
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit a whitening model to all valid vectors, including duplicates. With none, the model has zero dimensions."""
    dimensions = infer_dimensions(embeddings)
    if not dimensions:
        return WhiteningModel(
            grid, 0, *np.zeros((2, 0), np.int64), 0.0, np.zeros(0), np.zeros((0, 0))
        )
    valid_df = embeddings.filter(is_valid_vector(dimensions)).select(VECTOR_COLUMN)

    def compute_counts_and_sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            np.append(len(chunk), grid.points(chunk).sum(axis=0))
            for chunk in iter_matrices(batch[VECTOR_COLUMN])
        )

    n, *sums = exact_sum(valid_df, compute_counts_and_sums, (dimensions + 1,))
    centre, remainder = np.array([divmod(total, n) for total in sums], np.int64).T

    def compute_squared_sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            _squared_sums(grid.points(chunk) - centre)
            for chunk in iter_matrices(batch[VECTOR_COLUMN])
        )

    covariance = _covariance_from_squared_sums(
        exact_sum(
            valid_df, compute_squared_sums, (dimensions * (dimensions + 1) // 2,)
        ),
        remainder,
        n,
    )
    variances, eigenvectors = (
        array[..., ::-1][..., :num_components] for array in np.linalg.eigh(covariance)
    )
    variances = np.where(
        variances > dimensions * np.finfo(float).eps * variances[0], variances, 0
    )
    signs = np.sign(
        eigenvectors[
            np.abs(eigenvectors).argmax(axis=0), np.arange(eigenvectors.shape[1])
        ]
    )
    return WhiteningModel(
        grid,
        n,
        centre,
        remainder,
        np.trace(covariance),
        variances,
        eigenvectors * signs,
    )


def _squared_sums(centred: np.ndarray) -> np.ndarray:
    """Return the sums of squares of column i + column j as a row-major upper triangle; the diagonal uses column i alone."""
    fits_int64 = len(centred) * (2 * int(np.abs(centred).max())) ** 2 < 2**63
    columns = np.array(centred.T, np.int64 if fits_int64 else object, order="C")
    sums = []
    for i, column in enumerate(columns):
        pair_sums = columns[i:] + column
        pair_sums[0] = column
        sums.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(sums)


def _covariance_from_squared_sums(
    squared_sums: np.ndarray, remainder: np.ndarray, n: int
) -> np.ndarray:
    """Compute the covariance matrix from the ``_squared_sums`` of n rows that sum to ``remainder``."""
    scaled_variances = np.zeros((len(remainder), len(remainder)), object)
    scaled_variances[np.triu_indices(len(remainder))] = (
        n * squared_sums - _squared_sums(remainder[None]).astype(object)
    )
    diagonal = scaled_variances.diagonal()
    scaled_covariance = (
        scaled_variances + scaled_variances.T - diagonal - diagonal[:, None]
    )
    np.fill_diagonal(scaled_covariance, 2 * diagonal)
    return (scaled_covariance / (2 * n * n)).astype(float)


def with_whitened(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or replace each valid vector's ``whitened`` coordinates and its ``deviation`` from the mean.

    Rows are dropped if the vector is null, empty, of the wrong length, or contains a null or non-finite element.
    Other columns may be null and pass through unchanged. Duplicate rows are preserved, and empty input produces empty
    output. Components with equal variance use an arbitrary orthonormal basis, which is the same for all rows.
    """

    def compute_columns(vectors: np.ndarray) -> dict:
        return {
            "whitened": to_list_array(model.whiten(vectors)),
            "deviation": model.deviations(vectors),
        }

    valid_df = embeddings.filter(is_valid_vector(len(model.centre)))
    return with_vector_columns(
        valid_df, compute_columns, "whitened array<double>, deviation bigint"
    )


def identity_error(embeddings: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    The covariance is computed from ``embeddings``, so on newer data this measures drift from the fitted model.
    Zero-variance components are excluded. Returns 0 if there are no components or no vectors.
    """
    rank = np.count_nonzero(model.variances)

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.vstack(
            [
                np.insert(model.whiten(chunk)[:, :rank], 0, 1, axis=1)
                for chunk in iter_matrices(batch[VECTOR_COLUMN])
            ]
        )
        return augmented.T @ augmented

    valid_df = embeddings.filter(is_valid_vector(len(model.centre))).select(
        VECTOR_COLUMN
    )
    sums = sum_over_batches(
        valid_df, compute_moments, (rank + 1, rank + 1), _ROWS_PER_CHUNK
    )
    if not sums[0, 0]:
        return 0.0
    means = sums / sums[0, 0]
    return float(
        np.abs(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(rank)).max(
            initial=0
        )
    )
