"""Distribution drift of each group relative to a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide

from statecourse.operators.joins import join_lookup
from statecourse.operators.ordering import with_exclusive_prefix_sum
from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import count_by, summarise
from statecourse.sources.scratch import materialise


def drift_from_baseline(
    df: DataFrame,
    baseline: DataFrame,
    value: str,
    by: Sequence[str],
    strata: Sequence[str],
) -> DataFrame:
    """Return ``n``, ``n_baseline``, ``mean_diff`` and the exact Kolmogorov-Smirnov ``ks_distance`` per group and stratum.

    Null values are ignored, and both metrics are null if there is no baseline. The maximum difference between two
    empirical CDFs occurs at, or just before, one of the group's own values. The baseline CDF is therefore computed
    once, over balanced range partitions, and joined on those values instead of being replicated for each group.
    """
    group_keys = [*by, *strata]
    value_keys = [*strata, value]
    weighted_value = col(value) * col("_n")
    group_counts = materialise(
        count_by(where_not_null(df, value), [*group_keys, value], "_n")
    )
    cdf_points = (
        where_not_null(baseline, value)
        .select(*value_keys, lit(1).alias("_n"))
        .union(group_counts.select(*value_keys, lit(0)))
    )
    baseline_counts = materialise(summarise(cdf_points, value_keys, _n=F.sum("_n")))

    baseline_cdf = with_exclusive_prefix_sum(
        baseline_counts, [value], "_n", "_base_before", group_by=strata
    ).withColumnRenamed("_n", "_base_n")
    totals = join_lookup(
        summarise(
            group_counts, group_keys, n=F.sum("_n"), _total=F.sum(weighted_value)
        ),
        summarise(
            baseline_counts,
            strata,
            n_baseline=F.sum("_n"),
            _base_total=F.sum(weighted_value),
        ),
        strata,
    )

    def normalized_diff(group_sum: Column, baseline_sum: Column) -> Column:
        return group_sum / col("n") - try_divide(baseline_sum, "n_baseline")

    totals = totals.withColumn(
        "mean_diff", normalized_diff(col("_total"), col("_base_total"))
    )
    group_cdf = with_exclusive_prefix_sum(
        group_counts, [value], "_n", "_before", group_by=group_keys
    )
    joined_df = join_lookup(
        join_lookup(group_cdf, baseline_cdf, value_keys), totals, group_keys
    )
    diff_before_value = normalized_diff(col("_before"), col("_base_before"))
    diff_at_value = normalized_diff(
        col("_before") + col("_n"), col("_base_before") + col("_base_n")
    )
    ks_distance = F.max(greatest(F.abs(diff_before_value), F.abs(diff_at_value)))
    return summarise(
        joined_df,
        [*group_keys, "n", "n_baseline", "mean_diff"],
        ks_distance=ks_distance,
    )
