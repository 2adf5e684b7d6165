"""Time series of distance moved, from raw samples to hourly means."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from statecourse.functions.times import hours_since_midnight, parse_time
from statecourse.jobs.cohort_report import write_cohort_report
from statecourse.operators import charts
from statecourse.operators.bands import with_band
from statecourse.operators.rolling import with_trailing_mean
from statecourse.operators.rows import (
    where_date_part,
    where_equal,
    where_not_null,
    with_date_parts,
)
from statecourse.operators.sampling import sample_per_group
from statecourse.plans.inputs import (
    ARCHIVE_SQL,
    TIMED,
    WILD_TYPE_SQL,
    read_observations,
    strict_aggregate_sql,
)
from statecourse.protocol import DETAIL_DAY, DISTANCE, STUDY_YEAR, TIME, WILD_TYPE
from statecourse.sources.scratch import new_scratch_path
from statecourse.sources.tables import STORED_DATE, read_date_partitioned, read_table

_MEANS = f"count(*) AS n, {strict_aggregate_sql('avg', 'dist_6s')} AS mean_dist, avg(dist_6s) AS mean_known"
_ENVELOPE = """date_trunc('hour', sample_time + INTERVAL 30 MINUTE) AS rounded_time,
    count(*) AS n, min(dist_6s) AS min_dist, max(dist_6s) AS max_dist"""


def raw_timecourse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples as a single distance series, indexed in time order."""
    return charts.line_series(read_observations(spark, data_dir))


RAW_TIMECOURSE_SQL = """
    SELECT row_id, sample_time, dist_6s, row_number() OVER (ORDER BY sample_time, row_id) AS point_index
    FROM observations WHERE sample_time IS NOT NULL
"""


def line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one distance series per date and genotype, indexed in time order."""
    dated_df = with_date_parts(read_observations(spark, data_dir), "sample_date")
    return charts.line_series(dated_df, ["sample_date", "genotype"])


LINE_SERIES_SQL = """
    SELECT row_id, sample_time::DATE AS sample_date, genotype, sample_time, dist_6s,
        row_number() OVER (PARTITION BY sample_date, genotype ORDER BY sample_time, row_id) AS point_index
    FROM observations WHERE sample_time IS NOT NULL
"""


def cohort_day_timecourse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wild-type samples for ``DETAIL_DAY``, indexed in time order."""
    cohort_df = where_equal(
        read_date_partitioned(spark, data_dir), "genotype", WILD_TYPE
    )
    day_df = where_date_part(
        cohort_df, "day", DETAIL_DAY, years=(STUDY_YEAR, STUDY_YEAR), date=STORED_DATE
    )
    return charts.line_series(day_df)


COHORT_DAY_TIMECOURSE_SQL = f"""
    SELECT row_id, sample_time, dist_6s, row_number() OVER (ORDER BY sample_time, row_id) AS point_index
    FROM {WILD_TYPE_SQL} WHERE day = 11
"""


def time_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum distance, grouped by timestamp rounded to the nearest hour."""
    return charts.time_envelope(read_observations(spark, data_dir))


TIME_ENVELOPE_SQL = (
    f"SELECT {_ENVELOPE} FROM observations WHERE sample_time IS NOT NULL GROUP BY ALL"
)


def cohort_timecourse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wild-type report for the archive and return its hourly min/max envelope."""
    # Parsing in a plain projection lets Spark skip it for the row counts and for the other cohorts.
    samples_df = read_table(spark, data_dir, "archive_samples").withColumn(
        TIME, parse_time("time_text")
    )
    return write_cohort_report(
        samples_df, new_scratch_path(spark, "cohort-report")
    ).hourly


COHORT_TIMECOURSE_REPORT_SQL = f"""
    SELECT {_ENVELOPE} FROM {ARCHIVE_SQL} WHERE sample_time IS NOT NULL AND genotype = 'WT' GROUP BY ALL
"""


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean distance per day and hour across all fish."""
    return charts.hourly_activity(read_observations(spark, data_dir))


HOURLY_ACTIVITY_SQL = f"SELECT day, hour, {_MEANS} FROM {TIMED} GROUP BY ALL"


def hourly_activity_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean distance per day, hour and genotype, labelling each hour as day or night."""
    bands_df = read_table(spark, data_dir, "night_bands")
    return charts.shaded_hourly_activity(read_observations(spark, data_dir), bands_df)


HOURLY_ACTIVITY_BY_COHORT_SQL = f"""
    SELECT *, CASE
        WHEN EXISTS (SELECT 1 FROM night_bands WHERE start_hour <= hour AND hour < end_hour) THEN 'night'
        WHEN hour IS NOT NULL THEN 'day' END AS band
    FROM (SELECT day, hour, genotype, {_MEANS} FROM {TIMED} GROUP BY ALL)
"""


def time_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample with the scheduled night band that contains it, if any."""
    bands_df = read_table(spark, data_dir, "night_bands")
    labelled_df = with_band(
        read_observations(spark, data_dir), hours_since_midnight(TIME), bands_df
    )
    return labelled_df.select("row_id", "band_id", "band")


TIME_BAND_JOIN_SQL = """
    SELECT row_id, min(band_id) AS band_id,
        CASE WHEN count(band_id) > 0 THEN 'night' WHEN clock IS NOT NULL THEN 'day' END AS band
    FROM (SELECT row_id, epoch_us(sample_time::TIME) / 3600e6 AS clock FROM observations)
    LEFT JOIN night_bands ON start_hour <= clock AND clock < end_hour
    GROUP BY row_id, clock
"""


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample count and mean distance per six-hour tumbling window."""
    return charts.time_buckets(read_observations(spark, data_dir), timedelta(hours=6))


TIME_BUCKETS_SQL = f"""
    SELECT bucket_start, bucket_start + INTERVAL 6 HOUR AS bucket_end, {_MEANS}
    FROM (SELECT time_bucket(INTERVAL 6 HOUR, sample_time) AS bucket_start, dist_6s FROM observations)
    WHERE bucket_start IS NOT NULL GROUP BY bucket_start
"""


def timecourse_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each genotype's series with M4: the first, last, min and max points per ten-minute bucket."""
    return charts.downsample_m4(
        read_observations(spark, data_dir), timedelta(minutes=10), ["genotype"]
    )


TIMECOURSE_DOWNSAMPLE_SQL = """
    SELECT row_id, genotype, time_bucket(INTERVAL 10 MINUTE, sample_time) AS bucket_start,
        sample_time, dist_6s
    FROM observations WHERE sample_time IS NOT NULL AND dist_6s IS NOT NULL
    QUALIFY 1 IN (
        row_number() OVER (PARTITION BY genotype, bucket_start ORDER BY sample_time, row_id),
        row_number() OVER (PARTITION BY genotype, bucket_start ORDER BY sample_time DESC, row_id),
        row_number() OVER (PARTITION BY genotype, bucket_start ORDER BY dist_6s, row_id),
        row_number() OVER (PARTITION BY genotype, bucket_start ORDER BY dist_6s DESC, row_id))
"""


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each track's distance with a trailing ten-minute mean."""
    smoothed_df = with_trailing_mean(
        read_observations(spark, data_dir), ["track_id"], timedelta(minutes=10)
    )
    return smoothed_df.select("row_id", "track_id", TIME, "n_known", "mean_dist")


ROLLING_ACTIVITY_SQL = """
    SELECT row_id, track_id, sample_time,
        count(dist_6s) OVER span AS n_known, avg(dist_6s) OVER span AS mean_dist
    FROM observations WHERE track_id IS NOT NULL AND sample_time IS NOT NULL
    WINDOW span AS (
        PARTITION BY track_id ORDER BY epoch_us(sample_time)
        RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW)
"""


def cohort_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 2,000 points per genotype for a scatter plot, each with its sampling weight."""
    points_df = where_not_null(read_observations(spark, data_dir), TIME, DISTANCE)
    return sample_per_group(
        points_df.select("genotype", "row_id", TIME, DISTANCE), ["genotype"], 2000
    )
