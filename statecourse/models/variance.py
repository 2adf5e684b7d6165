"""Variance components for experiments, fish and days, estimated by restricted maximum likelihood (REML).

The model is a fixed mean per genotype plus nested random effects. Inverting its covariance by the
Sherman-Morrison formula leaves one rank-one correction per fish and one per experiment, so the
likelihood is a sum that Spark can compute in parallel. Each pass evaluates a whole grid of variance
ratios, and the grid is then refined around its best point. The sums are sparse: they have an entry only for
genotypes that co-occur in an experiment. The remaining system, one equation per genotype, is solved per grid point.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, posexplode, struct

from statecourse.models.tasks import ConvergenceError, split_batches
from statecourse.operators.joins import join_lookup
from statecourse.operators.summaries import summarise
from statecourse.protocol import FISH_ID
from statecourse.sources.scratch import materialise

VARIANCE_SOURCES = ("experiment", "fish", "day")

_LOG_RATIO_RANGE = (-12.0, 16.0)
_MIN_STEP_SIZE = 0.003
_MAX_PASSES = 200
# Approximate cap on the sums computed per pass, so designs with many genotypes get a coarser grid and more passes.
_SUMS_PER_PASS = 2**23
_UNITS_AT_ONCE = 64


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the rows for each key."""
    order = np.argsort(keys, kind="stable")
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    return distinct_keys, np.add.reduceat(values[order], starts)


def _cross_product_corrections(
    batch: pa.RecordBatch, ratios: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the terms these units subtract from the cross-products, with a column per (experiment, fish) ratio pair.

    The keys are flat indices into the lower triangle of a matrix indexed by the genotypes and then the share. One extra
    key past the end of the matrix holds the units' contribution to the log-determinant of the covariance.
    """
    unit = pc.list_parent_indices(batch["parts"]).to_numpy()
    is_fish = batch["is_fish"].to_numpy(zero_copy_only=False)
    fish_size, level, count, shares = (
        field.to_numpy() for field in batch["parts"].flatten().flatten()
    )
    weight = 1 / (1 + np.outer(fish_size * ~is_fish[unit], ratios[:, 1]))
    counts = weight * count[:, None]
    totals = weight * shares[:, None]
    ratio = ratios.T[is_fish.astype(int)]
    denominator = 1 + ratio * _sum_by_key(unit, counts)[1]

    flat_idx, sums = _sum_by_key(
        np.concatenate([unit * size + level, unit * size + size - 1]),
        np.vstack([counts, totals]),
    )
    unit, level = np.divmod(flat_idx, size)
    pair_counts = np.arange(len(unit)) - np.searchsorted(unit, unit) + 1
    row = np.repeat(np.arange(len(unit)), pair_counts)
    column = row - (np.arange(len(row)) - np.searchsorted(row, row))
    products = (sums * (ratio / denominator)[unit])[row] * sums[column]
    return np.append(level[row] * size + level[column], size**2), np.vstack(
        [products, np.log(denominator).sum(axis=0)]
    )


@dataclass(frozen=True)
class _RestrictedLikelihood:
    """The restricted likelihood, with the between-day variance profiled out."""

    units: DataFrame
    plain: np.ndarray
    n_shares: int

    @property
    def n_genotypes(self) -> int:
        return len(self.plain) - 1

    def products(self, ratios: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield the inverse-covariance-weighted cross-products (lower triangle) and covariance log-determinant per ratio pair."""
        size, batch_size = len(self.plain), _UNITS_AT_ONCE

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys = np.zeros(0, int)
            sums = np.zeros((0, len(ratios)))
            for batch in split_batches(batches, batch_size):
                new_keys, new_sums = _cross_product_corrections(batch, ratios, size)
                keys, sums = _sum_by_key(
                    np.append(keys, new_keys), np.vstack([sums, new_sums])
                )
            yield pa.record_batch(
                {"key": keys, "sums": pa.array(list(sums), pa.list_(pa.float64()))}
            )

        partial_sums = self.units.mapInArrow(
            sum_partition, "key bigint, sums array<double>"
        ).select("key", posexplode("sums"))
        merged = partial_sums.groupBy("pos", "key").sum("col").toArrow().sort_by("pos")
        by_grid_point = (
            column.to_numpy().reshape(len(ratios), -1) for column in merged.columns[1:]
        )
        for keys, sums in zip(*by_grid_point, strict=True):
            corrections = np.bincount(keys, sums)
            yield self.plain - corrections[:-1].reshape(size, size), corrections[-1]

    def deviances(self, ratios: np.ndarray) -> Iterator[tuple[float, float]]:
        """Yield the deviance (up to a constant) and the optimal between-day variance for each ratio pair."""
        dof = self.n_shares - self.n_genotypes
        for products, log_determinant in self.products(ratios):
            try:
                *fixed_pivots, residual_ss = np.diag(np.linalg.cholesky(products)) ** 2
            except np.linalg.LinAlgError:
                # At extreme ratios, rounding can leave a matrix that is not positive definite.
                yield np.inf, np.nan
            else:
                yield dof * np.log(residual_ss) + log_determinant + np.log(
                    fixed_pivots
                ).sum(), residual_ss / dof

    def separates_sources(self) -> bool:
        """Check identifiability: each source needs a degree of freedom left after the genotypes and the coarser sources."""
        n_fish, n_units = self.units.agg(count_if("is_fish"), F.count("*")).first()
        # A very large ratio leaves only the genotype contrasts within the units at that level.
        contrast_ranks = [
            np.linalg.matrix_rank(
                within[:-1, :-1], tol=1e-6 + 1e-11 * self.n_shares, hermitian=True
            )
            for within, _ in self.products(1e12 * np.eye(2))
        ]
        return (
            self.n_genotypes
            < n_units - n_fish + contrast_ranks[0]
            < n_fish + contrast_ranks[1]
            < self.n_shares
        )

    def maximise(self) -> list[float]:
        """Maximise the likelihood by adaptive grid search and return the variances in ``VARIANCE_SOURCES`` order."""
        explained_ss = (self.plain[-1, :-1] ** 2 / np.diag(self.plain)[:-1]).sum()
        if explained_ss >= self.plain[-1, -1] * (1 - 1e-12):
            return [0.0] * len(VARIANCE_SOURCES)
        lower, upper = _LOG_RATIO_RANGE
        centre = np.full(2, (lower + upper) / 2)
        radius = (upper - lower) / 2
        steps = min(max(math.isqrt(_SUMS_PER_PASS // self.plain.size) // 2, 2), 10)
        offsets = (np.indices([2 * steps + 1] * 2).reshape(2, -1).T - steps) / steps
        for _ in range(_MAX_PASSES):
            grid = np.clip(centre + radius * offsets, lower, upper)
            deviance, day_variance = np.transpose(list(self.deviances(np.exp(grid))))
            best = deviance.argmin()
            centre = grid[best]
            improvement = deviance[len(grid) // 2] - deviance[best]
            # If the best point is on the grid's boundary, the optimum may lie outside it, so widen the search.
            if (
                improvement > 1e-6
                and (
                    (np.abs(offsets[best]) == 1) & (lower < centre) & (centre < upper)
                ).any()
            ):
                radius *= 2
            elif radius / steps > _MIN_STEP_SIZE:
                radius /= max(steps / 2, 2)
            else:
                ratios = np.where(centre > lower, np.exp(centre), 0.0)
                return (np.append(ratios, 1.0) * day_variance[best]).tolist()
        raise ConvergenceError(
            f"the variance ratios still move after {_MAX_PASSES} passes"
        )


def _units(cells: DataFrame) -> DataFrame:
    """Return one row per fish and one per experiment, with its sums by ``fish_size`` and genotype ``level`` as ``parts``."""
    fish_keys = ["experiment", FISH_ID]
    sized = cells.withColumn(
        "fish_size", F.sum("n").over(Window.partitionBy(*fish_keys))
    )
    pooled = summarise(
        sized, ["experiment", "fish_size", "level"], n=F.sum("n"), total=F.sum("total")
    )
    parts = collect_list(struct("fish_size", "level", "n", "total"))
    per_fish = summarise(sized, fish_keys, parts=parts).selectExpr(
        "true AS is_fish", "parts"
    )
    return per_fish.union(
        summarise(pooled, ["experiment"], parts=parts).selectExpr("false", "parts")
    )


def variance_components(shares: DataFrame) -> DataFrame:
    """Estimate the ``variance`` of each of the ``VARIANCE_SOURCES`` from daily shares by experiment, fish and genotype.

    All three are null if they are not identifiable from the design, as with a single experiment.
    """
    share = col("share")
    aggregates = {
        "n": F.count("*"),
        "total": F.sum(share),
        "squares": F.sum(share * share),
    }
    cells = materialise(
        summarise(shares, ["experiment", FISH_ID, "genotype"], **aggregates)
    )
    cohorts = (
        summarise(cells, ["genotype"], **{name: F.sum(name) for name in aggregates})
        .toArrow()
        .sort_by("genotype")
    )
    counts, totals, squares = (cohorts[name].to_numpy() for name in aggregates)
    n_shares = int(counts.sum())
    variances = [None] * len(VARIANCE_SOURCES)
    if n_shares:
        cross_products = np.diag([*counts, squares.sum()])
        cross_products[-1, :-1] = totals
        levels = pa.table(
            {"genotype": cohorts["genotype"], "level": np.arange(len(cohorts))}
        )
        lookup = shares.sparkSession.createDataFrame(levels)
        units = _units(
            join_lookup(cells, lookup, ["genotype"], lookup_bytes=levels.nbytes)
        )
        likelihood = _RestrictedLikelihood(materialise(units), cross_products, n_shares)
        if likelihood.separates_sources():
            variances = likelihood.maximise()
    table = {
        "source": VARIANCE_SOURCES,
        "n_shares": [n_shares] * 3,
        "variance": pa.array(variances, pa.float64()),
    }
    return shares.sparkSession.createDataFrame(pa.table(table))
