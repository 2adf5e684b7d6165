"""Grouped aggregations of the observations table, and the joins that combine them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from statecourse.functions import stats
from statecourse.functions.text import composite_key
from statecourse.operators import summaries
from statecourse.operators.joins import join_on, natural_join
from statecourse.operators.shares import COHORT_HOUR, with_share_of_group
from statecourse.operators.summaries import count_by, summarise
from statecourse.plans.columns import CELL_KEY
from statecourse.plans.inputs import (
    TIMED,
    WILD_TYPE_SQL,
    read_observations,
    sem_sql,
    state_shares_sql,
    read_observations_with_date_parts,
    strict_aggregate_sql,
    read_wild_type,
)
from statecourse.protocol import DISTANCE

_DAILY_CELL = ("day", "hour", "genotype")
_CURVE_POINT = ("hour", "state", "genotype")
_DAILY_SHARES = state_shares_sql(TIMED, *_DAILY_CELL)


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per day, hour, genotype and state."""
    return count_by(
        read_observations_with_date_parts(spark, data_dir), [*_DAILY_CELL, "state"]
    )


GROUP_COUNT_SQL = (
    f"SELECT day, hour, genotype, state, count(*) AS n FROM {TIMED} GROUP BY ALL"
)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts from ``group_count`` across states."""
    return summarise(group_count(spark, data_dir), _DAILY_CELL, total=stats.total("n"))


GROUP_SUM_SQL = (
    f"SELECT day, hour, genotype, count(*) AS total FROM {TIMED} GROUP BY ALL"
)


def share_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each count from ``group_count`` as a proportion of its day, hour and genotype total."""
    return with_share_of_group(group_count(spark, data_dir), _DAILY_CELL)


SHARE_OF_GROUP_SQL = f"SELECT * FROM {_DAILY_SHARES}"


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean distance per hour and genotype, both propagating and skipping nulls."""
    return summarise(
        read_observations_with_date_parts(spark, data_dir),
        COHORT_HOUR,
        mean_dist=stats.mean(DISTANCE),
        mean_known=stats.mean(DISTANCE, skip_nulls=True),
    )


GROUP_MEAN_SQL = f"""
    SELECT hour, genotype, {strict_aggregate_sql("avg", "dist_6s")} AS mean_dist, avg(dist_6s) AS mean_known
    FROM {TIMED} GROUP BY ALL
"""


def group_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of distance per hour and genotype, both propagating and skipping nulls."""
    return summarise(
        read_observations_with_date_parts(spark, data_dir),
        COHORT_HOUR,
        sd=stats.sd(DISTANCE),
        sd_known=stats.sd(DISTANCE, skip_nulls=True),
    )


GROUP_SD_SQL = f"""
    SELECT hour, genotype, {strict_aggregate_sql("stddev_samp", "dist_6s")} AS sd, stddev_samp(dist_6s) AS sd_known
    FROM {TIMED} GROUP BY ALL
"""


def group_multi_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of the daily proportions and the total sample count per hour and state."""
    return summarise(
        share_of_group(spark, data_dir),
        ["hour", "state"],
        sd=stats.sd("proportion"),
        sd_n=stats.total("n"),
    )


GROUP_MULTI_AGG_SQL = f"""
    SELECT hour, state, stddev_samp(proportion) AS sd, sum(n)::BIGINT AS sd_n
    FROM {_DAILY_SHARES} GROUP BY ALL
"""


def group_sem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of the daily proportions, using the number of days as the sample size."""
    return summarise(
        share_of_group(spark, data_dir), _CURVE_POINT, sem=stats.sem("proportion")
    )


GROUP_SEM_SQL = f"""
    SELECT hour, state, genotype, {sem_sql("proportion")} AS sem FROM {_DAILY_SHARES} GROUP BY ALL
"""


def group_sem_by_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of the daily proportions, using the raw sample count as the sample size."""
    sem = stats.sem_by_observations("proportion", "n")
    return summarise(share_of_group(spark, data_dir), _CURVE_POINT, sem=sem)


GROUP_SEM_BY_OBSERVATIONS_SQL = f"""
    SELECT hour, state, genotype, stddev_samp(proportion) / sqrt(sum(n)) AS sem
    FROM {_DAILY_SHARES} GROUP BY ALL
"""


def column_sem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of all wild-type distances."""
    return summarise(
        read_wild_type(spark, data_dir), **summaries.standard_error(col(DISTANCE))
    )


COLUMN_SEM_SQL = (
    f"SELECT count(dist_6s) AS n, {sem_sql('dist_6s')} AS sem FROM {WILD_TYPE_SQL}"
)


def columnwise_sem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of every numeric column of the wild-type rows, excluding ``row_id``."""
    return summaries.columnwise_sem(read_wild_type(spark, data_dir).drop("row_id"))


COLUMNWISE_SEM_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, count({column}) AS n, {sem_sql(column)} AS sem FROM {WILD_TYPE_SQL}"
    for column in ("track_id", "dist_6s", "day", "hour", "minute")
)


def columnwise_sem_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of every numeric column of the wild-type rows, per hour of the day."""
    return summaries.columnwise_sem(
        read_wild_type(spark, data_dir).drop("row_id"), ["hour"]
    )


COLUMNWISE_SEM_BY_HOUR_SQL = " UNION ALL ".join(
    f"SELECT hour, '{column}' AS column_name, count({column}) AS n, {sem_sql(column)} AS sem FROM {WILD_TYPE_SQL} GROUP BY hour"
    for column in ("track_id", "dist_6s", "day", "minute")
)


def apply_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom aggregation per key: here, the standard error of wild-type distance by hour."""
    return summaries.apply_per_key(
        read_wild_type(spark, data_dir), ["hour"], DISTANCE, summaries.standard_error
    )


APPLY_PER_KEY_SQL = f"SELECT hour, count(dist_6s) AS n, {sem_sql('dist_6s')} AS sem FROM {WILD_TYPE_SQL} GROUP BY hour"


def mean_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily mean distances across days, per hour and genotype."""
    means_df = summaries.mean_of_means(
        read_observations_with_date_parts(spark, data_dir),
        DISTANCE,
        COHORT_HOUR,
        across=["day"],
    )
    return means_df.withColumnsRenamed({"n_units": "n_days", "mean": "mean_dist"})


MEAN_OF_MEANS_SQL = f"""
    SELECT hour, genotype, count(*) AS n_days, count(daily) AS n_known,
        {strict_aggregate_sql("avg", "daily")} AS mean_dist, {sem_sql("daily")} AS sem
    FROM (SELECT day, hour, genotype, {strict_aggregate_sql("avg", "dist_6s")} AS daily FROM {TIMED} GROUP BY ALL)
    GROUP BY ALL
"""


def column_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum distance per genotype, both propagating and skipping nulls."""
    return summarise(
        read_observations(spark, data_dir),
        ["genotype"],
        n_null=count("*") - count(DISTANCE),
        min_dist=stats.minimum(DISTANCE),
        max_dist=stats.maximum(DISTANCE),
        min_known=stats.minimum(DISTANCE, skip_nulls=True),
        max_known=stats.maximum(DISTANCE, skip_nulls=True),
    )


COLUMN_MIN_MAX_SQL = f"""
    SELECT genotype, count(*) FILTER (dist_6s IS NULL) AS n_null,
        {strict_aggregate_sql("min", "dist_6s")} AS min_dist, {strict_aggregate_sql("max", "dist_6s")} AS max_dist,
        min(dist_6s) AS min_known, max(dist_6s) AS max_known
    FROM observations GROUP BY genotype
"""


def natural_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each track's hourly state counts to their totals, adding a composite key and the proportion."""
    group_keys = ["day", "hour", "track_id", "genotype"]
    counts_df = count_by(
        read_observations_with_date_parts(spark, data_dir), [*group_keys, "state"]
    )
    joined_df = natural_join(
        counts_df, summarise(counts_df, group_keys, total=F.sum("n"))
    )
    proportion = (col("n") / col("total")).alias("proportion")
    return joined_df.select(
        *group_keys,
        "state",
        composite_key(*group_keys).alias("cell_key"),
        "n",
        "total",
        proportion,
    )


NATURAL_JOIN_TOTALS_SQL = f"""
    SELECT day, hour, track_id, genotype, state, {CELL_KEY} AS cell_key, n, total, proportion
    FROM {state_shares_sql(TIMED, "day", "hour", "track_id", "genotype")}
"""


def natural_join_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and standard error of distance per hour and genotype.

    All three share the same grouping keys, so a single aggregation produces them without a join.
    """
    return summarise(
        read_observations_with_date_parts(spark, data_dir),
        COHORT_HOUR,
        mean_dist=stats.mean(DISTANCE),
        sd=stats.sd(DISTANCE),
        sem=stats.sem(DISTANCE),
    )


NATURAL_JOIN_SUMMARIES_SQL = f"""
    SELECT hour, genotype, {strict_aggregate_sql("avg", "dist_6s")} AS mean_dist,
        {strict_aggregate_sql("stddev_samp", "dist_6s")} AS sd, {sem_sql("dist_6s")} AS sem
    FROM {TIMED} GROUP BY ALL
"""


def attach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the state counts per hour and genotype to their totals, by key rather than by row position."""
    counts_df = count_by(
        read_observations_with_date_parts(spark, data_dir), [*COHORT_HOUR, "state"]
    )
    return join_on(
        counts_df,
        summarise(counts_df, COHORT_HOUR, total=F.sum("n")),
        COHORT_HOUR,
        "left",
    )


ATTACH_TOTALS_SQL = (
    f"SELECT * EXCLUDE (proportion) FROM {state_shares_sql(TIMED, *COHORT_HOUR)}"
)
