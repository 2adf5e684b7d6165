"""Decompose sleep shares into fish and hour effects using ridge regression.

Given the hour effects, each fish's effect is a shrunken mean of its own residuals. Substituting that
back leaves 24 linear equations in the hour effects, regardless of the number of fish. Spark aggregates
their coefficients in one pass, so the solution is exact and needs no iteration.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    expr,
    map_from_entries,
    sort_array,
    struct,
)

from statecourse.models.tasks import array_literal
from statecourse.operators.sleep import HOURS, hourly_sleep_shares
from statecourse.operators.summaries import summarise
from statecourse.protocol import FISH_ID
from statecourse.sources.scratch import materialise


def fit_fish_and_hour_effects(samples: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return each fish's ``raw_share`` of sleep and its ``adjusted_share`` with the hour effects removed.

    The effects minimise the squared error over the mean-centred (fish, hour) shares, plus
    ``penalty`` times the sum of all squared effects.
    """
    if penalty <= 0:
        raise ValueError("the effects are unique only with a positive penalty")
    fish_stats_df = materialise(
        summarise(
            hourly_sleep_shares(samples),
            [FISH_ID],
            n_hours=count("*").cast("int"),
            hours=sort_array(collect_list("hour")),
            shares=map_from_entries(collect_list(struct("hour", "share"))),
            total=F.sum("share"),
        ).withColumn("shrink", 1 / (col("n_hours") + penalty))
    )
    global_mean, hour_effects = _solve_hour_effects(fish_stats_df, penalty)
    expected_shares = array_literal(global_mean + hour_effects)
    residual = aggregate(
        "hours", col("total"), lambda acc, hour: acc - expected_shares[hour]
    )
    return fish_stats_df.select(
        FISH_ID,
        "n_hours",
        (col("total") / col("n_hours")).alias("raw_share"),
        (residual * col("shrink") + global_mean).alias("adjusted_share"),
    )


def _solve_hour_effects(
    fish_stats_df: DataFrame, penalty: float
) -> tuple[float, np.ndarray]:
    """Solve the reduced normal equations and return the global mean share and the 24 hour effects."""
    coupling_sql = ", ".join(
        f"sum(if(array_contains(hours, {other_hour}), shrink, 0))"
        for other_hour in HOURS
    )
    equations = summarise(
        fish_stats_df.select("*", explode("shares").alias("hour", "share")),
        ["hour"],
        cells=count("*"),
        shares=F.sum("share"),
        absorbed=F.sum(col("total") * col("shrink")),
        coupling=expr(f"array({coupling_sql})"),
    ).collect()
    global_mean = sum(row.shares for row in equations) / max(
        sum(row.cells for row in equations), 1
    )
    matrix = penalty * np.eye(len(HOURS))
    rhs = np.zeros(len(HOURS))
    for row in equations:
        matrix[row.hour] -= row.coupling
        matrix[row.hour, row.hour] += row.cells
        rhs[row.hour] = (
            row.shares - row.absorbed - global_mean * (row.cells - sum(row.coupling))
        )
    return global_mean, np.linalg.solve(matrix, rhs)
