"""Plans for activity distributions and circadian rhythms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statecourse.operators import rhythm, sketches
from statecourse.operators.drift import drift_from_baseline
from statecourse.operators.quantiles import box_stats
from statecourse.operators.rows import where_not_null, with_date_parts
from statecourse.operators.scores import with_standard_scores
from statecourse.plans.inputs import (
    MEASURED_SAMPLES_SQL,
    TIMED,
    read_observations,
    sem_sql,
    read_observations_with_date_parts,
)
from statecourse.protocol import DISTANCE, FISH_ID, PHASES, SAMPLE_KEY, WILD_TYPE
from statecourse.sources.tables import read_table


def _correlation_sql(x: str, y: str) -> str:
    return f"CASE WHEN max({x}) - min({x}) > 1e-11 AND max({y}) - min({y}) > 1e-11 THEN corr({x}, {y}) END"


def activity_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise distances within each track, so that fish with different activity levels can be compared."""
    distances = read_observations(spark, data_dir).select(
        "row_id", "track_id", DISTANCE
    )
    return with_standard_scores(distances, DISTANCE, ["track_id"]).drop(DISTANCE)


ACTIVITY_ZSCORES_SQL = """
    SELECT row_id, track_id,
        CASE WHEN max(dist_6s) OVER track > min(dist_6s) OVER track
            THEN (dist_6s - avg(dist_6s) OVER track) / stddev_samp(dist_6s) OVER track END AS z,
        cume_dist() OVER (PARTITION BY track_id ORDER BY dist_6s) AS rank_share
    FROM observations WHERE track_id IS NOT NULL AND dist_6s IS NOT NULL
    WINDOW track AS (PARTITION BY track_id)
"""


def activity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of distance per hour and genotype."""
    return box_stats(
        read_observations_with_date_parts(spark, data_dir),
        DISTANCE,
        ["hour", "genotype"],
    )


ACTIVITY_BOX_STATS_SQL = f"""
    SELECT hour, genotype, count(*) AS n, q1, median, q3,
        min(dist_6s) FILTER (inside) AS whisker_low, max(dist_6s) FILTER (inside) AS whisker_high,
        count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, dist_6s BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM (
            SELECT hour, genotype, quantile_cont(dist_6s, 0.25) AS q1, quantile_cont(dist_6s, 0.5) AS median,
                quantile_cont(dist_6s, 0.75) AS q3, unnest(list(dist_6s)) AS dist_6s
            FROM {TIMED} WHERE dist_6s IS NOT NULL GROUP BY hour, genotype)
    ) GROUP BY ALL
"""


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 distances per day, hour and genotype."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.approximate_quantiles(
        read_observations_with_date_parts(spark, data_dir),
        DISTANCE,
        ["day", "hour", "genotype"],
        quantiles,
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct fish and samples for each genotype, per date and overall."""
    samples = with_date_parts(
        where_not_null(read_observations(spark, data_dir), *SAMPLE_KEY), "sample_date"
    )
    distinct_keys = {"approx_fish": [FISH_ID], "approx_samples": SAMPLE_KEY}
    return sketches.approximate_distinct_counts(
        samples, ["genotype"], "sample_date", distinct_keys
    )


def light_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute activity around lights-on and lights-off, averaged across each genotype's fish."""
    return rhythm.light_change_response(read_observations(spark, data_dir))


LIGHT_CHANGE_RESPONSE_SQL = f"""
    SELECT light_change, minute_offset, genotype, count(*) AS n_fish, avg(own) AS mean_dist,
        {sem_sql("own")} AS sem
    FROM (
        SELECT if(hour = 8, 'on', 'off') AS light_change, minute - 30 AS minute_offset, genotype,
            unique_track_id, avg(dist_6s) AS own
        FROM {MEASURED_SAMPLES_SQL} WHERE hour IN (8, 22) GROUP BY ALL
    ) GROUP BY ALL
"""


def activity_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each fish's hourly activity at lags of up to 36 hours, to detect periodicity."""
    return rhythm.autocorrelation(read_observations(spark, data_dir))


ACTIVITY_AUTOCORRELATION_SQL = f"""
    WITH series AS (
        SELECT unique_track_id, date_trunc('hour', sample_time) AS hour_start, avg(dist_6s) AS level
        FROM {MEASURED_SAMPLES_SQL} GROUP BY ALL
    )
    SELECT a.unique_track_id, lag_hours::INT AS lag_hours, count(*) AS n_pairs,
        {_correlation_sql("a.level", "b.level")} AS r
    FROM (SELECT *, unnest(range(1, 37)) AS lag_hours FROM series) AS a
    JOIN series AS b
        ON b.unique_track_id = a.unique_track_id AND b.hour_start = a.hour_start + to_hours(lag_hours)
    GROUP BY ALL HAVING count(*) >= 3
"""


def daily_rhythm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 24-hour sinusoid to each fish's activity and return its mean level, amplitude and peak time."""
    return rhythm.fit_daily_rhythm(read_observations(spark, data_dir))


def rig_synchrony(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each fish's activity with the mean of the other fish in its experiment, to check independence."""
    return rhythm.synchrony_with_rig(read_observations(spark, data_dir))


RIG_SYNCHRONY_SQL = f"""
    SELECT experiment, unique_track_id, count(*) AS n_minutes, avg(companions) AS mean_companions,
        {_correlation_sql("own", "rest")} AS r
    FROM (
        SELECT *, count(*) OVER same_minute AS companions, avg(own) OVER same_minute AS rest
        FROM (
            SELECT experiment, unique_track_id, date_trunc('minute', sample_time) AS minute_start,
                avg(dist_6s) AS own
            FROM {MEASURED_SAMPLES_SQL} WHERE experiment IS NOT NULL GROUP BY ALL)
        WINDOW same_minute AS (PARTITION BY experiment, minute_start ORDER BY unique_track_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    ) WHERE companions > 0 GROUP BY ALL HAVING count(*) >= 10
"""


def control_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in wild-type activity from the archived baseline, per experiment and light phase."""
    is_control = (col("genotype") == WILD_TYPE) & col("daytime").isin(*PHASES)
    current = read_observations(spark, data_dir).filter(is_control)
    archived = read_table(spark, data_dir, "archive_samples").filter(is_control)
    return drift_from_baseline(current, archived, DISTANCE, ["experiment"], ["daytime"])


_IS_CONTROL = "genotype = 'WT' AND daytime IN ('day', 'night') AND dist_6s IS NOT NULL"

CONTROL_DRIFT_CHECK_SQL = f"""
    WITH pooled AS (
        SELECT experiment, daytime, dist_6s, true AS own FROM observations WHERE {_IS_CONTROL}
        UNION ALL
        SELECT groups.experiment, daytime, dist_6s, false
        FROM (SELECT DISTINCT experiment, daytime FROM observations WHERE {_IS_CONTROL}) AS groups
        JOIN (SELECT * FROM archive_samples WHERE {_IS_CONTROL}) USING (daytime)
    ), gaps AS (
        SELECT *, sum(own::INT) OVER so_far / sum(own::INT) OVER whole
            - sum(1 - own::INT) OVER so_far / nullif(sum(1 - own::INT) OVER whole, 0) AS gap
        FROM pooled WINDOW whole AS (PARTITION BY experiment, daytime),
            so_far AS (PARTITION BY experiment, daytime ORDER BY dist_6s)
    )
    SELECT experiment, daytime, count(*) FILTER (own) AS n, count(*) FILTER (NOT own) AS n_baseline,
        avg(dist_6s) FILTER (own) - avg(dist_6s) FILTER (NOT own) AS mean_diff, max(abs(gap)) AS ks_distance
    FROM gaps GROUP BY ALL
"""
