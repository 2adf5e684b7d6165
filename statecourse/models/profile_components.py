"""Principal component analysis (PCA) of how daily sleep profiles differ between fish.

Spark computes the mean profile, then the scatter matrix of the centred profiles. Only that 24 by 24 matrix is decomposed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zip_with,
)

from statecourse.functions.vectors import vector_sum
from statecourse.models.tasks import array_literal, sum_over_batches
from statecourse.operators.sleep import HOURS
from statecourse.protocol import FISH_ID
from statecourse.sources.scratch import materialise

# A component with less variance than this is degenerate: the fish do not differ along it, so its direction is arbitrary.
MIN_VARIANCE = 1e-12

_FISH_PER_BATCH = 10_000


@dataclass(frozen=True)
class ProfileComponents:
    """PCA result: each component's hourly loadings (``curves``) and each fish's component ``scores``."""

    curves: DataFrame
    scores: DataFrame


def principal_components(
    profiles: DataFrame, n_components: int = 3
) -> ProfileComponents:
    """Compute the leading components of complete 24-hour profiles, each signed so that its largest weight is positive.

    The curves have ``component_no``, ``hour``, the unit-norm loading ``weight``, and the ``mean_share`` used for centring.
    The scores have a row per fish and component, with its ``score`` and the component's ``explained_share``. Weights,
    scores and explained shares are null for a zero-variance component, and so for every component with a single fish.
    """
    profiles = materialise(profiles.select(FISH_ID, "profile"))
    n_fish, *hourly_means = profiles.agg(
        count("*"), *(avg(col("profile")[hour]) for hour in HOURS)
    ).first()
    mean = np.array([share or 0.0 for share in hourly_means])

    def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = batch["profile"].flatten().to_numpy().reshape(-1, len(HOURS)) - mean
        return centred.T @ centred

    scatter = sum_over_batches(
        profiles.select("profile"),
        compute_scatter,
        (len(HOURS), len(HOURS)),
        _FISH_PER_BATCH,
    )
    variances, axes = np.linalg.eigh(scatter / max(n_fish - 1, 1))

    def build_component(component_no: int) -> Column:
        variance = variances[-component_no]
        axis = axes[:, -component_no]
        has_variance = lit(bool(variance >= MIN_VARIANCE))
        return struct(
            lit(component_no).alias("component_no"),
            when(
                has_variance, array_literal(axis * np.sign(axis[np.abs(axis).argmax()]))
            ).alias("weights"),
            when(has_variance, try_divide(lit(variance), lit(variances.sum()))).alias(
                "explained_share"
            ),
        )

    components = inline(array(*map(build_component, range(1, n_components + 1))))
    centred = zip_with(
        "profile", array_literal(mean), lambda share, mean_share: share - mean_share
    )
    score = vector_sum(
        zip_with(centred, "weights", lambda deviation, weight: deviation * weight)
    ).alias("score")
    hours = profiles.sparkSession.range(len(HOURS) if n_fish else 0).selectExpr(
        "int(id) AS hour"
    )
    hourly_columns = get("weights", "hour").alias("weight"), get(
        array_literal(mean), "hour"
    ).alias("mean_share")
    return ProfileComponents(
        curves=hours.select("hour", components).select(
            "component_no", "hour", *hourly_columns
        ),
        scores=profiles.select("*", components).select(
            FISH_ID, "component_no", score, "explained_share"
        ),
    )
