"""Fit a Gaussian mixture of resting and swimming to each group's log distances by expectation-maximisation.

The fit takes hundreds of iterations, so it runs on binned data. One pass aggregates the samples into bins
one tenth as wide as the minimum component standard deviation. Each bin is then represented by two points
that preserve its count, mean and variance, which changes the fitted parameters by less than 1e-8.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    log,
    stddev_pop,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from statecourse.models.tasks import ConvergenceError, apply_to_groups
from statecourse.operators.joins import join_on
from statecourse.operators.summaries import summarise

COMPONENTS = ("rest", "swim")
MIN_SD = 0.01

_BIN_WIDTH = MIN_SD / 10
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 50_000


def fit_gaussian_mixture(x: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
    """Fit two components, initialised by splitting at the mean; return rows of weight, mean and standard deviation."""
    centre = np.average(x, weights=sample_weights)
    powers = np.vander(x - centre, 3, increasing=True)
    weighted_powers = (
        powers * (sample_weights / sample_weights.sum())[:, None]
    ).T.copy()
    upper_responsibility = (x > centre).astype(float)
    prev_params = np.inf
    for _ in range(_MAX_ITERATIONS):
        weight, first_moment, second_moment = np.stack(
            [
                weighted_powers @ (1 - upper_responsibility),
                weighted_powers @ upper_responsibility,
            ],
            axis=1,
        )
        mean = first_moment / weight
        variance = np.maximum(second_moment / weight - mean**2, MIN_SD**2)
        params = np.stack([weight, mean + centre, np.sqrt(variance)])
        if np.abs(params - prev_params).max() < _TOLERANCE:
            return params[:, np.argsort(params[1])]
        prev_params = params
        # Each log density is a quadratic in x, and so are the log odds of the upper component.
        constant = np.log(weight) - (np.log(variance) + mean**2 / variance) / 2
        coefficients = np.stack([constant, mean / variance, -0.5 / variance])
        upper_responsibility = 0.5 + 0.5 * np.tanh(
            powers @ (coefficients[:, 1] - coefficients[:, 0]) / 2
        )
    raise ConvergenceError(
        f"the mixture still moves after {_MAX_ITERATIONS} iterations"
    )


def _fit_bins(count: np.ndarray, mean: np.ndarray, sd: np.ndarray) -> dict[str, object]:
    weight, log_mean, log_sd = fit_gaussian_mixture(
        np.concatenate([mean - sd, mean + sd]), np.tile(count, 2)
    )
    n = [count.sum()] * len(COMPONENTS)
    return {
        "component": list(COMPONENTS),
        "n": n,
        "weight": weight,
        "log_mean": log_mean,
        "log_sd": log_sd,
    }


def fit_log_mixture(
    df: DataFrame, value: str, by: Sequence[str], min_distinct: int = 500
) -> DataFrame:
    """Return one row per fitted component for each group with at least ``min_distinct`` distinct positive values."""
    positive_df = df.filter(col(value) > 0)
    # A theta sketch is exact until it reaches capacity, so size it for twice the threshold.
    sketch = theta_sketch_agg(value, max(4, math.ceil(math.log2(2 * min_distinct))))
    distinct_counts_df = summarise(
        positive_df, by, _distinct=theta_sketch_estimate(sketch)
    )
    eligible_groups_df = distinct_counts_df.filter(
        col("_distinct") >= max(min_distinct, 2)
    )
    log_value = log(value)
    bins_df = summarise(
        positive_df,
        [*by, floor(log_value / _BIN_WIDTH).alias("_bin")],
        count=F.count("*"),
        mean=avg(log_value),
        sd=stddev_pop(log_value),
    )
    eligible_bins_df = join_on(
        bins_df.drop("_bin"), eligible_groups_df, by, "left_semi"
    )
    schema = "component string, n bigint, weight double, log_mean double, log_sd double"
    return apply_to_groups(eligible_bins_df, by, _fit_bins, schema)
