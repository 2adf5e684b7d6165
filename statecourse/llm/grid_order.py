"""Geometry for the epsilon grid order join (Böhm et al., SIGMOD 2001) on unit vectors.

Two unit vectors meet a cosine similarity threshold if they are within a distance epsilon. When vectors are sorted by
their cells in a grid of that width, an interval of the sequence is narrow in its leading dimensions, so whole pairs
of intervals can be pruned. Most of the remaining vector pairs are pruned using only their leading coordinates.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from statecourse.llm.components import local_components

# Tolerance well above the rounding error of a distance. Bounds are not used to decide pairs this close to epsilon.
MARGIN = 1e-6

_LEAF_ROWS = 512
_FINE_CELLS = 8
# Target fraction of unrelated pairs that pass the prefilter and are compared in all dimensions.
_PASS_FRACTION = 1e-5


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    rescaled = _rescale_vectors(vectors)
    return rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class EpsilonGrid:
    """A grid defined by a cosine similarity ``threshold`` and orthonormal ``axes`` (columns).

    Pairs are prefiltered along the orthonormal columns of ``screen``, or in all dimensions if it is None.
    """

    threshold: float
    axes: np.ndarray
    screen: np.ndarray | None = None

    @classmethod
    def along(
        cls, axes: np.ndarray, variances: np.ndarray, threshold: float, n_grid_axes: int
    ) -> "EpsilonGrid":
        """Build a grid from the full set of principal axes.

        The prefilter uses the fewest axes along which unrelated vectors are unlikely to be within epsilon. That
        probability is a Chernoff bound assuming normal coordinates. Non-normal data is slower but loses no matches.
        """
        tilts = np.geomspace(1, 1000, 32)[:, None]
        scaled_variances = 4 * variances.clip(0) / (2 - 2 * threshold)
        log_pass_probs = (
            tilts - np.log1p(tilts * scaled_variances).cumsum(axis=1) / 2
        ).min(axis=0)
        n_filter_axes = np.count_nonzero(log_pass_probs > np.log(_PASS_FRACTION)) + 1
        return cls(
            threshold,
            axes[:, :n_grid_axes],
            axes[:, :n_filter_axes] if n_filter_axes + 1 < len(axes) else None,
        )

    @property
    def epsilon(self) -> float:
        """The Euclidean distance between unit vectors whose cosine similarity equals the threshold."""
        return (2 - 2 * self.threshold) ** 0.5

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return cell keys that sort bytewise in grid order. A finer grid breaks ties to keep duplicates adjacent."""
        coordinates = normalize_vectors(vectors) @ self.axes / (self.epsilon + MARGIN)
        cells = np.rint(np.hstack([coordinates, coordinates * _FINE_CELLS]))
        return (cells + 2**15).clip(0, 2**16 - 1).astype(">u2")

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return sketches (prefilter coordinates and residual norm) whose dot products upper-bound the cosines."""
        if self.screen is None:
            return unit_vectors.astype(np.float32)
        coordinates = unit_vectors @ self.screen
        residual_norms = np.sqrt(
            (1 - np.square(coordinates).sum(axis=1, keepdims=True)).clip(0)
        )
        return np.hstack([coordinates, residual_norms], dtype=np.float32)


@dataclass(frozen=True)
class Bounds:
    """A bounding box along the grid axes and a bounding ball in all dimensions for a set of ``n`` unit vectors.

    With an extra leading axis on every field, it describes a batch of such sets.
    """

    n: np.ndarray
    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, axes: np.ndarray) -> "Bounds":
        """Compute the bounds of a set of unit vectors."""
        coords = unit_vectors @ axes
        return cls(
            np.ones(len(unit_vectors), np.int64),
            coords,
            coords,
            unit_vectors,
            np.zeros(len(unit_vectors)),
        ).merged()

    def merged(self) -> "Bounds":
        """Merge a batch of bounds into one that encloses them all."""
        centre = self.n @ self.centre / self.n.sum()
        radius = (np.linalg.norm(self.centre - centre, axis=1) + self.radius).max()
        return Bounds(
            self.n.sum(), self.low.min(axis=0), self.high.max(axis=0), centre, radius
        )

    def distances_to(self, other: "Bounds") -> tuple[float, float]:
        """Return lower and upper bounds on the distance between a vector in this set and one in ``other``."""
        gaps = np.maximum(np.maximum(self.low - other.high, other.low - self.high), 0)
        centre_diff = self.centre - other.centre
        radius_sum = self.radius + other.radius
        centre_distance = (centre_diff @ centre_diff) ** 0.5
        return (
            max((gaps @ gaps) ** 0.5, centre_distance - radius_sum),
            centre_distance + radius_sum,
        )


class Interval:
    """A contiguous range of ``rows`` in a sorted sequence, with its bounds."""

    def __init__(
        self, unit_vectors: np.ndarray, axes: np.ndarray, start: int, stop: int
    ):
        self._sequence = (unit_vectors, axes)
        self.rows = slice(start, stop)
        self.size = stop - start
        self.bounds = Bounds.of(unit_vectors[self.rows], axes)

    @cached_property
    def halves(self) -> list["Interval"]:
        """The two subintervals on either side of the midpoint."""
        middle = self.rows.start + self.size // 2
        return [
            Interval(*self._sequence, self.rows.start, middle),
            Interval(*self._sequence, middle, self.rows.stop),
        ]


class SequenceJoin:
    """In-memory similarity join over intervals of vectors that never materialises the full list of matching pairs.

    For each row, ``n_links`` holds its match count and ``roots`` the first row of its connected component. ``n_compared``
    counts the pairs that the bounds did not decide, and ``n_in_full`` those that were then compared in all dimensions.
    """

    def __init__(
        self, vectors: np.ndarray, grid: EpsilonGrid, leaf_rows: int = _LEAF_ROWS
    ):
        self._grid, self._leaf_rows = grid, leaf_rows
        self._vectors = _rescale_vectors(vectors)
        self._units = normalize_vectors(vectors)
        self._squares, self._sketches = np.square(self._vectors).sum(
            axis=1
        ), grid.sketches(self._units)
        self.n_links = np.zeros(len(vectors), np.int64)
        self.roots = np.arange(len(vectors))
        self.n_compared = self.n_in_full = 0

    def interval(self, start: int, stop: int) -> Interval:
        """Return the interval covering rows ``[start, stop)``, for use with ``join``."""
        return Interval(self._units, self._grid.axes, start, stop)

    def join(self, left: Interval, right: Interval) -> None:
        """Join two disjoint intervals, or self-join an interval if it is passed as both arguments."""
        min_distance, max_distance = left.bounds.distances_to(right.bounds)
        if min_distance > self._grid.epsilon + MARGIN:
            return
        if max_distance < self._grid.epsilon - MARGIN:
            self._link_all(left, right)
        elif max(left.size, right.size) <= self._leaf_rows:
            self._compare(left, right)
        elif left is right:
            first_half, second_half = left.halves
            for pair in (
                (first_half, first_half),
                (second_half, second_half),
                (first_half, second_half),
            ):
                self.join(*pair)
        else:
            longer, shorter = (
                (left, right) if left.size >= right.size else (right, left)
            )
            for half in longer.halves:
                self.join(half, shorter)

    def _link_all(self, left: Interval, right: Interval) -> None:
        self.n_links[left.rows] += right.size
        self.n_links[right.rows] += -1 if left is right else left.size
        roots = np.union1d(self.roots[left.rows], self.roots[right.rows])
        self._connect(roots[1:], roots[:1].repeat(len(roots) - 1))

    def _compare(self, left: Interval, right: Interval) -> None:
        """Find candidate rows using the sketches, then verify them with double-precision cosine similarity."""
        self.n_compared += left.size * right.size
        upper_bounds = self._sketches[right.rows] @ self._sketches[left.rows].T
        if left is right:
            np.fill_diagonal(upper_bounds, -np.inf)
        tolerance = (self._sketches.shape[1] + 2) * np.finfo(np.float32).eps + MARGIN
        left_rows = left.rows.start + np.flatnonzero(
            upper_bounds.max(axis=0) >= self._grid.threshold - tolerance
        )
        if not len(left_rows):
            return
        self.n_in_full += len(left_rows) * right.size
        right_rows = np.arange(right.rows.start, right.rows.stop)
        norm_products = np.sqrt(
            np.outer(self._squares[left_rows], self._squares[right_rows])
        )
        is_match = (
            self._vectors[left_rows] @ self._vectors[right_rows].T / norm_products
            >= self._grid.threshold
        )
        if left is right:
            is_match &= left_rows[:, None] < right_rows
        self.n_links[left_rows] += is_match.sum(axis=1)
        self.n_links[right_rows] += is_match.sum(axis=0)
        left_idx, right_idx = np.nonzero(
            is_match & (self.roots[left_rows, None] != self.roots[right_rows])
        )
        self._connect(
            self.roots[left_rows[left_idx]], self.roots[right_rows[right_idx]]
        )

    def _connect(self, left_roots: np.ndarray, right_roots: np.ndarray) -> None:
        if len(left_roots):
            root_mapping = np.arange(len(self.roots))
            old_roots, new_roots = local_components(
                np.column_stack([left_roots, right_roots])
            )
            root_mapping[old_roots] = new_roots
            self.roots = root_mapping[self.roots]
