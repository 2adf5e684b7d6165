"""Exact iterative sigma clipping, using far fewer passes over the data than iterations.

The values retained by an iteration always form an interval. Each pass aggregates a group's remaining values
into a fine-grained histogram with a count, mean, variance, minimum and maximum per bin. Iterations then run on
the histogram as long as every clipping threshold falls between bins. When a threshold falls inside a bin, that
iteration's bounds are used for another pass, which covers only the groups that have not converged.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, floor, log, try_divide, var_pop, when

from statecourse.models.tasks import apply_to_groups
from statecourse.operators.joins import join_lookup
from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import summarise
from statecourse.sources.scratch import materialise

CELLS_PER_UNIT = 4096

_PASS_SCHEMA = """n bigint, n_kept bigint, n_rounds int, mean_kept double, sd_kept double,
    min_kept double, max_kept double, finished boolean"""


def clip_cells(
    count: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    limit: float,
) -> dict[str, list]:
    """Sigma-clip one group's histogram until it converges or a threshold falls inside a bin."""
    n, num_iterations = count.sum(), 0
    while True:
        n_kept = count.sum()
        min_kept = low.min()
        max_kept = high.max()
        if min_kept == max_kept:
            mean_kept = min_kept
            sd = 0.0 if n_kept > 1 else None
            converged = True
            break
        mean_kept = count @ mean / n_kept
        sd = np.sqrt(count @ (variance + (mean - mean_kept) ** 2) / (n_kept - 1))
        lower_bound = mean_kept - limit * sd
        upper_bound = mean_kept + limit * sd
        has_outliers = (low < lower_bound) | (high > upper_bound)
        converged = not has_outliers.any()
        if converged:
            break
        num_iterations += 1
        if (has_outliers & (high >= lower_bound) & (low <= upper_bound)).any():
            min_kept = max(min_kept, lower_bound)
            max_kept = min(max_kept, upper_bound)
            break
        count, mean, variance, low, high = (
            stat[~has_outliers] for stat in (count, mean, variance, low, high)
        )
    return {
        "n": [n],
        "n_kept": [n_kept],
        "n_rounds": [num_iterations],
        "mean_kept": [mean_kept],
        "sd_kept": [sd],
        "min_kept": [min_kept],
        "max_kept": [max_kept],
        "finished": [converged],
    }


def sigma_clip(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    limit: float = 5.0,
    cells_per_unit: int = CELLS_PER_UNIT,
) -> DataFrame:
    """Iteratively remove values more than ``limit`` standard deviations from their group's mean until convergence.

    Returns, per group, the counts before (``n``) and after (``n_kept``) clipping, the number of iterations that
    removed values (``n_rounds``), and the mean, standard deviation and maximum of the remaining values.
    ``cells_per_unit`` sets the histogram resolution, which affects performance but not the result.
    """
    if limit < 1:
        raise ValueError(f"a limit of {limit} deviations could remove every value")
    values_df = where_not_null(df, *by, value).select(*by, value)
    x = col(value)

    def run_pass(remaining_df: DataFrame, scaled_value: Column) -> DataFrame:
        histogram_df = summarise(
            remaining_df,
            [*by, floor(scaled_value * cells_per_unit).alias("_cell")],
            count=F.count("*"),
            mean=avg(x),
            variance=var_pop(x),
            low=F.min(x),
            high=F.max(x),
        )
        clip_group = partial(clip_cells, limit=limit)
        return materialise(
            apply_to_groups(histogram_df.drop("_cell"), by, clip_group, _PASS_SCHEMA)
        )

    # Both binning scales (asinh, then logit) are logarithmic, which bounds the number of bins per group. The logit
    # scale is finest near the ends of the interval, where the next thresholds will fall.
    normalised = try_divide(x - col("min_kept"), col("max_kept") - col("min_kept"))
    logit = log((normalised + 1e-4) / (1 - normalised + 1e-4))

    pass_results = [run_pass(values_df, asinh(x))]
    while not (unconverged_df := pass_results[-1].filter("NOT finished")).isEmpty():
        joined_df = join_lookup(
            values_df, unconverged_df.select(*by, "min_kept", "max_kept"), by
        )
        pass_results.append(
            run_pass(
                joined_df.filter(x.between(col("min_kept"), col("max_kept"))), logit
            )
        )

    def get_converged_value(column: str) -> Column:
        return F.max(when(col("finished"), col(column)))

    return summarise(
        reduce(DataFrame.unionByName, pass_results),
        by,
        n=F.max("n"),
        n_kept=get_converged_value("n_kept"),
        n_rounds=F.sum("n_rounds").cast("int"),
        **{
            column: get_converged_value(column)
            for column in ("mean_kept", "sd_kept", "max_kept")
        },
    )
