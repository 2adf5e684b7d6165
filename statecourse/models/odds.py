"""Smooth 24-hour sleep probability curves, fitted by ridge-penalised logistic regression.

The only predictor is the minute of the day, so Spark losslessly aggregates a group's samples to at most
1,440 rows of counts. Newton's method on those counts finds the exact optimum, for all groups in parallel.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from statecourse.functions.times import minutes_since_midnight
from statecourse.models.tasks import ConvergenceError, apply_to_groups
from statecourse.operators.rows import where_not_null
from statecourse.operators.sleep import is_asleep, filter_scored_samples
from statecourse.operators.summaries import summarise
from statecourse.protocol import TIME

_MAX_STEPS = 200


def _harmonic_design_matrix(minute: np.ndarray, harmonics: int) -> np.ndarray:
    angles = np.outer(minute * (2 * np.pi / 1440), np.arange(1, harmonics + 1))
    return np.column_stack([np.ones(len(minute)), np.sin(angles), np.cos(angles)])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Return the coefficients that maximise the log-likelihood minus an L2 penalty of half their sum of squares."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        log_loss = successes @ np.logaddexp(0, -log_odds) + (
            trials - successes
        ) @ np.logaddexp(0, log_odds)
        return log_loss + coefficients @ coefficients / 2

    beta = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        # Compute both probabilities directly: 1 - p would lose precision that matters when the counts are huge.
        p_success = _sigmoid(design @ beta)
        p_failure = _sigmoid(-design @ beta)
        gradient = (
            design.T @ ((trials - successes) * p_success - successes * p_failure) + beta
        )
        hessian = (design.T * (trials * p_success * p_failure)) @ design + np.eye(
            len(beta)
        )
        step = np.linalg.solve(hessian, gradient)
        max_loss = loss(beta) * (1 + 1e-12)
        while loss(beta - step) > max_loss:
            step /= 2
        beta -= step
        if np.abs(step).max() < 1e-11:
            return beta
    raise ConvergenceError(f"the coefficients still move after {_MAX_STEPS} steps")


def _fit_hourly_curve(
    minute: np.ndarray, n: np.ndarray, asleep: np.ndarray, harmonics: int
) -> dict[str, object]:
    coefficients = fit_logistic(_harmonic_design_matrix(minute, harmonics), n, asleep)
    hour = np.arange(24)
    probability = _sigmoid(
        _harmonic_design_matrix(hour * 60 + 30, harmonics) @ coefficients
    )
    return {"hour": hour, "n": np.full(24, n.sum()), "sleep_probability": probability}


def fit_sleep_probability_curves(
    samples: DataFrame, by: Sequence[str], harmonics: int = 2
) -> DataFrame:
    """Return each group's fitted ``sleep_probability`` at half past every hour, including unobserved hours."""
    minute_counts = summarise(
        where_not_null(filter_scored_samples(samples), TIME),
        [*by, minutes_since_midnight(TIME).alias("minute")],
        n=count("*"),
        asleep=count_if(is_asleep()),
    )
    fit_curve = partial(_fit_hourly_curve, harmonics=harmonics)
    return apply_to_groups(
        minute_counts, by, fit_curve, "hour int, n bigint, sleep_probability double"
    )
