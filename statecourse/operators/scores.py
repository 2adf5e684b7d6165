"""Per-group standardisation: z-scores and cumulative distribution ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide, when

from statecourse.operators.joins import join_lookup
from statecourse.operators.ordering import with_cumulative_count
from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import summarise


def with_standard_scores(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add the z-score ``z`` and ``rank_share``, the exact fraction of the group's values at or below the row's.

    ``z`` is null in a group whose values are all equal. Rows with a null group key or value are dropped.
    """
    rows = where_not_null(df, *by, value)
    stddev = when(F.max(value) > F.min(value), stddev_samp(value))
    group_stats = summarise(rows, by, _size=count("*"), _mean=avg(value), _sd=stddev)
    ranked = with_cumulative_count(rows, value, by, "_rank")
    return join_lookup(ranked, group_stats, by).select(
        *rows.columns,
        try_divide(col(value) - col("_mean"), "_sd").alias("z"),
        (col("_rank") / col("_size")).alias("rank_share"),
    )
