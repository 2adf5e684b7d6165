"""Plans that run the streaming jobs over all currently available data.

A stream's final result must match the equivalent batch computation, so the reference queries are batch SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from statecourse.plans.ingest import MONTH_EXTRACT_SQL
from statecourse.plans.inputs import (
    DEDUPLICATED_SAMPLES_SQL,
    SAMPLE_COLUMNS_SQL,
    LATEST_REVISIONS_SQL,
    write_exports_incrementally,
)
from statecourse.plans.shares import STATE_SHARE_ACROSS_DAYS_SQL
from statecourse.sources.exports import stream_export_lines
from statecourse.sources.scratch import new_scratch_path
from statecourse.sources.tables import stream_table
from statecourse.streaming.agreement import RescoringAgreement, build_paired_stream
from statecourse.streaming.episodes import SleepEpisodes
from statecourse.streaming.live_table import StreamingTable
from statecourse.streaming.samples import CurrentRevisions, DistinctSamples, MonthSubset
from statecourse.streaming.summaries import (
    HourlyActivity,
    SlidingSleepShare,
    StateShareCurves,
    TrackStatus,
)


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: type[StreamingTable],
    feed: str = "observations",
) -> DataFrame:
    return job(spark, new_scratch_path(spark, "stream")).catch_up(
        stream_table(spark, data_dir, feed)
    )


def stream_month_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month extract as export files arrive, appending each file's rows exactly once."""
    subset = MonthSubset(spark, new_scratch_path(spark, "stream"))
    for export_dir in write_exports_incrementally(spark, data_dir):
        subset.catch_up(stream_export_lines(spark, export_dir))
    return subset.read()


STREAM_MONTH_EXTRACT_SQL = MONTH_EXTRACT_SQL


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly activity per genotype as samples arrive."""
    return _run_streaming_job(spark, data_dir, HourlyActivity)


STREAM_HOURLY_ACTIVITY_SQL = """
    SELECT date_trunc('hour', sample_time) AS hour_start, genotype, count(*) AS n, count(dist_6s) AS n_known,
        avg(dist_6s) AS mean_known, min(dist_6s) AS min_known, max(dist_6s) AS max_known
    FROM observations WHERE sample_time IS NOT NULL GROUP BY ALL
"""


def stream_state_share_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each genotype's hourly sleep and wake shares, averaged across days."""
    return _run_streaming_job(spark, data_dir, StateShareCurves)


STREAM_STATE_SHARE_ACROSS_DAYS_SQL = f"""
    SELECT hour, state, genotype, n_days, mean_proportion, sd, sem FROM ({STATE_SHARE_ACROSS_DAYS_SQL})
"""


def stream_sliding_sleep_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sleep share per experiment and genotype over a one-hour window that slides every 15 minutes."""
    return _run_streaming_job(spark, data_dir, SlidingSleepShare)


STREAM_SLIDING_SLEEP_SHARE_SQL = """
    SELECT time_bucket(INTERVAL 15 MINUTE, sample_time) - to_minutes(earlier) AS window_start,
        experiment, genotype, count(*) AS n, count(*) FILTER (state = 'sleep') AS n_sleep,
        avg((state = 'sleep')::INT) AS sleep_share
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM observations)
    WHERE sample_time IS NOT NULL AND state IN ('sleep', 'wake') GROUP BY ALL
"""


def stream_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples resent by a rig before writing them to the output table."""
    return _run_streaming_job(spark, data_dir, DistinctSamples)


STREAM_DISTINCT_SAMPLES_SQL = f"SELECT DISTINCT {SAMPLE_COLUMNS_SQL} FROM observations"


def stream_sleep_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each fish's streamed sleep samples into episodes, merging across gaps of up to one minute."""
    return _run_streaming_job(spark, data_dir, SleepEpisodes)


STREAM_SLEEP_EPISODES_SQL = """
    SELECT unique_track_id, min(sample_time) AS episode_start, max(sample_time) AS episode_end, count(*) AS n
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY unique_track_id ORDER BY sample_time) AS episode
        FROM (
            SELECT *, if(sample_time <= lag(sample_time) OVER fish + INTERVAL 60 SECOND, 0, 1) AS opens
            FROM observations
            WHERE unique_track_id IS NOT NULL AND sample_time IS NOT NULL AND state = 'sleep'
            WINDOW fish AS (PARTITION BY unique_track_id ORDER BY sample_time))
    ) GROUP BY unique_track_id, episode
"""


def stream_track_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each track's latest state and running sleep total."""
    return _run_streaming_job(spark, data_dir, TrackStatus)


STREAM_TRACK_STATUS_SQL = """
    SELECT track_id, max(sample_time) AS last_time,
        last(state ORDER BY sample_time, row_id) AS last_state,
        last(dist_6s ORDER BY sample_time, row_id) AS last_dist,
        6 * count(*) AS recorded_seconds, 6 * count(*) FILTER (state = 'sleep') AS sleep_seconds,
        max(sample_time) FILTER (dist_6s > 0) AS last_moved
    FROM observations WHERE track_id IS NOT NULL AND sample_time IS NOT NULL GROUP BY track_id
"""


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision of each sample from a stream with out-of-order and duplicate records."""
    return _run_streaming_job(spark, data_dir, CurrentRevisions, "sample_revisions")


STREAM_REVISION_UPSERT_SQL = f"""
    SELECT revision_id, received_at, {SAMPLE_COLUMNS_SQL} FROM {LATEST_REVISIONS_SQL} WHERE NOT retracted
"""


def stream_rescoring_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the sample and revision streams and compute Cohen's kappa of original vs rescored states per experiment."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("observations", "sample_revisions")
    )
    return RescoringAgreement(spark, new_scratch_path(spark, "stream")).catch_up(
        build_paired_stream(*streams)
    )


STREAM_RESCORING_AGREEMENT_SQL = f"""
    WITH pairs AS (
        SELECT o.experiment, retracted, (o.state = 'sleep')::INT AS slept, (r.state = 'sleep')::INT AS sleeps,
            NOT retracted AND o.state IN ('sleep', 'wake') AND r.state IN ('sleep', 'wake') AS compared
        FROM {DEDUPLICATED_SAMPLES_SQL} o JOIN {LATEST_REVISIONS_SQL} r USING (unique_track_id, sample_time)
    )
    SELECT * EXCLUDE (agreement, p, q, chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa
    FROM (
        SELECT experiment, count(*) AS n_pairs, count(*) FILTER (retracted) AS n_retracted,
            count(*) FILTER (compared) AS n_compared, count(*) FILTER (compared AND slept > sleeps) AS n_to_wake,
            count(*) FILTER (compared AND slept < sleeps) AS n_to_sleep,
            avg((slept = sleeps)::INT) FILTER (compared) AS agreement,
            avg(slept) FILTER (compared) AS p, avg(sleeps) FILTER (compared) AS q, p * q + (1 - p) * (1 - q) AS chance
        FROM pairs GROUP BY experiment)
"""
