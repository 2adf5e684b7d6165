"""Approximate aggregations using mergeable sketches, which scan once and shuffle only fixed-size state."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import summarise


def approximate_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the count ``n`` and approximate quantiles per group, accurate to within ``rank_error * n`` ranks."""
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    grouped = summarise(
        where_not_null(df, value), by, n=count("*"), _estimates=estimates
    )
    return grouped.select(
        *by,
        "n",
        *(get("_estimates", i).alias(name) for i, name in enumerate(quantiles)),
    )


def approximate_distinct_counts(
    df: DataFrame,
    by: Sequence[str],
    subtotal_over: str,
    distinct: Mapping[str, Sequence[str]],
    log2_entries: int = 14,
) -> DataFrame:
    """Compute the row count ``n`` and named distinct counts per group and value of ``subtotal_over``.

    Each group also gets a subtotal row, with a null ``subtotal_over``, computed by merging its
    sketches. Theta sketches are exact up to ``2 ** log2_entries`` values, with a standard error of 0.8%
    beyond that by default. Unlike ``hll_sketch_agg`` they give the same estimate in any row order.
    """
    sketches = {
        name: theta_sketch_agg(xxhash64(*key), log2_entries)
        for name, key in distinct.items()
    }
    grouped = summarise(
        where_not_null(df, subtotal_over),
        [subtotal_over, *by],
        n=count("*"),
        **sketches,
    )
    return grouped.groupingSets(
        [[subtotal_over, *by], list(by)], subtotal_over, *by
    ).agg(
        F.sum("n").alias("n"),
        *(
            theta_sketch_estimate(theta_union_agg(name, log2_entries)).alias(name)
            for name in distinct
        ),
    )
