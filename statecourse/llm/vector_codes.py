"""Product quantisation of embeddings to one byte per subvector, in exact integer arithmetic.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the nearest centroid
in its codebook. Codebooks are trained with k-means over all vectors. Dot products use ``exact_matmul`` and sums use
``exact_sum``, so the codes are deterministic across machines and partitionings.

Each iteration is a single pass in which tasks emit only per-centroid partial sums. Vectors are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from statecourse.llm.batches import (
    pack_binary,
    iter_slices,
    unpack_binary,
    with_arrow_columns,
)
from statecourse.llm.limbs import exact_matmul
from statecourse.llm.vectors import (
    VECTOR_COLUMN,
    to_list_array,
    infer_dimensions,
    exact_sum,
    is_valid_vector,
    with_vector_columns,
)
from statecourse.sources.scratch import staged

SCALE = 4096
NUM_SUBVECTORS = 8
CODEBOOK_SIZE = 16
NUM_ITERATIONS = 6


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks for vectors converted to integers as floor(scale * x).

    ``entries`` holds the integer centroids, with shape (subvector, centroid, dimension).
    """

    scale: float
    entries: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.entries.shape[0] * self.entries.shape[2]

    def cut(self, points: np.ndarray) -> np.ndarray:
        """Split integer vectors into subvectors, with shape (subvector, row, dimension)."""
        return np.ascontiguousarray(
            points.reshape(len(points), len(self.entries), -1).swapaxes(0, 1), np.int64
        )

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's index and squared distance per (subvector, row). Ties use the lowest index."""
        partial_distances = np.square(self.entries).sum(axis=2)[
            :, None
        ] - 2 * exact_matmul(parts, self.entries.swapaxes(1, 2))
        indexes = partial_distances.argmin(axis=2)
        min_partial_distances = np.take_along_axis(
            partial_distances, indexes[..., None], axis=2
        )[..., 0]
        return indexes, min_partial_distances + np.einsum("prk,prk->pr", parts, parts)


def _quantize_vectors(vectors: np.ndarray, scale: float, parts: int) -> np.ndarray:
    points = np.floor(scale * vectors)
    # A centroid's norm is at most roughly the largest subvector norm, which bounds every distance and their sum.
    if np.square(points).sum(axis=1).max() * (parts + 1) > 2**61:
        raise ValueError(
            "a vector is too long for its squared distances to fit 64 bits; choose a smaller scale"
        )
    return points.astype(np.int32)


def fit_codebooks(
    embeddings: DataFrame,
    parts: int = NUM_SUBVECTORS,
    entries: int = CODEBOOK_SIZE,
    num_iterations: int = NUM_ITERATIONS,
    scale: float = SCALE,
) -> Codebooks:
    """Train ``parts`` codebooks of ``entries`` centroids each by running k-means over all valid vectors.

    Centroids are seeded from the valid vectors with the smallest ``vec_id``; null ids sort last and ties are broken
    by vector. Each iteration sets a centroid to the floor of the mean of its assigned subvectors, and leaves it
    unchanged if its cluster is empty. Duplicate rows are all counted. With fewer vectors than ``entries``, including
    none, each codebook has one centroid per vector.
    """
    dimensions = infer_dimensions(embeddings)
    if dimensions % parts or not 1 <= entries <= 256:
        raise ValueError(
            f"parts must divide the {dimensions} dimensions, and entries must be from 1 to 256"
        )
    if not dimensions:
        return Codebooks(scale, np.zeros((parts, 0, 0), np.int64))

    def quantize_and_pack(vectors: np.ndarray) -> dict:
        return {
            "point": pack_binary(
                _quantize_vectors(vectors, scale, parts).ravel(),
                np.arange(len(vectors) + 1) * dimensions,
            )
        }

    # Transferring a vector to Python is several times faster as a single binary value than as an array.
    valid_df = embeddings.filter(is_valid_vector(dimensions)).select(
        "vec_id", VECTOR_COLUMN
    )
    points_df = staged(
        with_vector_columns(valid_df, quantize_and_pack, "point binary").drop(
            VECTOR_COLUMN
        ),
        "points",
    )
    seed_rows = points_df.orderBy(asc_nulls_last("vec_id"), "point").take(entries)
    seeds = np.array(
        [np.frombuffer(row.point, np.int32) for row in seed_rows], np.int64
    )
    codebooks = Codebooks(scale, seeds.reshape(len(seeds), parts, -1).swapaxes(0, 1))
    for _ in range(num_iterations):
        shape = (parts, len(seeds), dimensions // parts + 1)
        totals = exact_sum(
            points_df.select("point"),
            partial(_counts_and_sums, codebooks=codebooks),
            shape,
        )
        counts, sums = totals[..., :1], totals[..., 1:]
        means = (sums // np.maximum(counts, 1)).astype(np.int64)
        codebooks = replace(
            codebooks, entries=np.where(counts > 0, means, codebooks.entries)
        )
    return codebooks


def _counts_and_sums(
    batch: pa.RecordBatch, codebooks: Codebooks
) -> Iterator[np.ndarray]:
    for chunk in iter_slices(batch["point"]):
        parts = codebooks.cut(unpack_binary(chunk, "i4")[0].reshape(len(chunk), -1))
        cluster_mask = (
            codebooks.nearest(parts)[0][:, None]
            == np.arange(codebooks.entries.shape[1])[:, None]
        )
        yield exact_matmul(
            cluster_mask.astype(np.int64), np.insert(parts, 0, 1, axis=2)
        )


def with_codes(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode valid vectors, adding or replacing ``code`` (one byte per subvector) and ``error`` (squared, in grid units).

    Rows are dropped if the vector is null, empty, of the wrong length, or contains a null or non-finite element.
    Other columns may be null and pass through unchanged. Ties use the lowest centroid index. Duplicate rows are
    preserved, and empty input produces empty output.
    """
    parts = len(codebooks.entries)

    def encode(vectors: np.ndarray) -> dict:
        indexes, distances = codebooks.nearest(
            codebooks.cut(_quantize_vectors(vectors, codebooks.scale, parts))
        )
        codes = pack_binary(
            indexes.T.astype(np.uint8).ravel(), np.arange(len(vectors) + 1) * parts
        )
        return {"code": codes, "error": distances.sum(axis=0)}

    return with_vector_columns(
        embeddings.filter(is_valid_vector(codebooks.dimensions)),
        encode,
        "code binary, error bigint",
    )


def with_reconstructed(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace ``restored``: the vector decoded from ``code``, taken at the midpoint of its grid cell."""

    def decode(codes: pa.Array) -> dict:
        indexes = unpack_binary(codes)[0].reshape(len(codes), -1)
        points = codebooks.entries[np.arange(len(codebooks.entries)), indexes].reshape(
            len(codes), -1
        )
        return {"restored": to_list_array((points + 0.5) / codebooks.scale)}

    return with_arrow_columns(encoded_df, col("code"), decode, "restored array<double>")
