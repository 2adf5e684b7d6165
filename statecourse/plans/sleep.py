"""Plans for sleep duration, bout structure and differences between genotypes."""

from pyspark.sql import DataFrame, SparkSession

from statecourse.models import lamps
from statecourse.operators import sequences, sleep, survival
from statecourse.operators.bands import listed_bands
from statecourse.plans.inputs import (
    DEDUPLICATED_SAMPLES_SQL,
    SCORED_SAMPLES_SQL,
    read_observations,
    sem_sql,
)
from statecourse.sources.scratch import new_scratch_path
from statecourse.sources.store import save_table
from statecourse.sources.tables import read_table

_COHORT_PHASE = ("genotype", "daytime")


def _bouts_sql(samples: str) -> str:
    return f"""(
        SELECT unique_track_id, min(sample_time) AS bout_start, max(sample_time) AS bout_end, state,
            count(*) AS n, 6 * count(*) AS seconds,
            first(genotype ORDER BY sample_time) AS genotype, first(daytime ORDER BY sample_time) AS daytime
        FROM (
            SELECT *, sum(opens) OVER (PARTITION BY unique_track_id ORDER BY sample_time) AS bout
            FROM (
                SELECT *, if(sample_time <= lag(sample_time) OVER fish + INTERVAL 6 SECOND
                    AND state IS NOT DISTINCT FROM lag(state) OVER fish, 0, 1) AS opens
                FROM {samples} WINDOW fish AS (PARTITION BY unique_track_id ORDER BY sample_time))
        ) GROUP BY unique_track_id, bout, state
    )"""


_BOUTS = _bouts_sql(DEDUPLICATED_SAMPLES_SQL)


def fish_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sleep time, distance and waking activity per fish, date and light phase."""
    return sleep.daily_summary(read_observations(spark, data_dir))


FISH_DAILY_SUMMARY_SQL = """
    SELECT unique_track_id, genotype, sample_time::DATE AS sample_date, daytime,
        6 * count(*) AS recorded_seconds, 6 * count(*) FILTER (state = 'sleep') AS sleep_seconds,
        sum(dist_6s) AS total_dist, avg(dist_6s) FILTER (state = 'wake') AS waking_mean_dist
    FROM observations WHERE unique_track_id IS NOT NULL AND sample_time IS NOT NULL GROUP BY ALL
"""


def immobility_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fish's sleep as immobile periods of at least one minute, ignoring the recorded state."""
    return sleep.sleep_by_immobility(read_observations(spark, data_dir))


_STILLNESS = f"(SELECT * REPLACE (CASE WHEN dist_6s >= 0 THEN dist_6s < 1 END AS state) FROM {DEDUPLICATED_SAMPLES_SQL})"

IMMOBILITY_SLEEP_SQL = f"""
    SELECT unique_track_id, sum(seconds)::BIGINT AS measured_seconds,
        sum(if(state AND seconds >= 60, seconds, 0))::BIGINT AS sleep_seconds,
        count(*) FILTER (state AND seconds >= 60) AS n_sleep_bouts,
        sleep_seconds / measured_seconds AS sleep_share
    FROM {_bouts_sql(_STILLNESS)} WHERE state IS NOT NULL GROUP BY unique_track_id
"""


def day_night_sleep_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genotype's mean night-minus-day difference in sleep share, paired by fish."""
    return sleep.day_night_contrast(read_observations(spark, data_dir))


DAY_NIGHT_SLEEP_CONTRAST_SQL = f"""
    SELECT genotype, count(*) AS n_fish, avg(by_day) AS day_share, avg(by_night) AS night_share,
        avg(by_night - by_day) AS mean_diff, {sem_sql("by_night - by_day")} AS sem
    FROM (
        SELECT genotype, unique_track_id, avg(asleep) FILTER (daytime = 'day') AS by_day,
            avg(asleep) FILTER (daytime = 'night') AS by_night
        FROM {SCORED_SAMPLES_SQL} GROUP BY ALL
    ) WHERE by_day IS NOT NULL AND by_night IS NOT NULL GROUP BY genotype
"""


def genotype_sleep_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genotype's sleep share with wild type for each hour, using Welch's t-test."""
    shares = sleep.hourly_sleep_shares(read_observations(spark, data_dir), ["genotype"])
    return sleep.welch_t_test(shares, ["hour"])


def state_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each fish's consecutive samples into sleep and wake bouts."""
    return sequences.state_bouts(read_observations(spark, data_dir))


STATE_BOUTS_SQL = f"SELECT * EXCLUDE (genotype, daytime) FROM {_BOUTS}"


def bout_summary_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sleep and wake fragmentation as bout counts and durations per genotype and light phase."""
    bouts = sequences.state_bouts(read_observations(spark, data_dir), _COHORT_PHASE)
    return sequences.summarise_bouts(
        sleep.filter_scored_samples(bouts), [*_COHORT_PHASE, "state"]
    )


BOUT_SUMMARY_BY_COHORT_SQL = f"""
    SELECT genotype, daytime, state, count(*) AS n_bouts, avg(seconds) AS mean_seconds,
        median(seconds) AS median_seconds, max(seconds) AS max_seconds
    FROM {_BOUTS} WHERE state IN ('sleep', 'wake') GROUP BY ALL
"""


def bout_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves of sleep and wake bouts per genotype and light phase, accounting for censoring."""
    bouts = survival.extract_survival_bouts(
        read_observations(spark, data_dir), _COHORT_PHASE
    )
    return survival.kaplan_meier(bouts, [*_COHORT_PHASE, "state"])


_CALLED = f"(SELECT * FROM {DEDUPLICATED_SAMPLES_SQL} WHERE state IN ('sleep', 'wake'))"

BOUT_SURVIVAL_SQL = f"""
    WITH begun AS (
        SELECT *, coalesce(lead(bout_start) OVER fish <= bout_end + INTERVAL 6 SECOND, false) AS ended
        FROM {_bouts_sql(_CALLED)} WINDOW fish AS (PARTITION BY unique_track_id ORDER BY bout_start)
        QUALIFY bout_start <= lag(bout_end) OVER fish + INTERVAL 6 SECOND
    ), lengths AS (
        SELECT genotype, daytime, state, seconds,
            sum(count(*)) OVER (PARTITION BY genotype, daytime, state ORDER BY seconds DESC)::BIGINT AS n_at_risk,
            count(*) FILTER (ended) AS n_ended, count(*) FILTER (NOT ended) AS n_censored
        FROM begun GROUP BY genotype, daytime, state, seconds
    )
    SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY genotype, daytime, state ORDER BY seconds) AS survival
    FROM lengths
"""


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sleep/wake transition probabilities between consecutive samples, per genotype and light phase."""
    return sequences.state_transitions(
        read_observations(spark, data_dir), _COHORT_PHASE
    )


STATE_TRANSITIONS_SQL = f"""
    SELECT genotype, daytime, from_state, to_state, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY genotype, daytime, from_state) AS probability
    FROM (
        SELECT *, state AS from_state, lead(state) OVER fish AS to_state,
            lead(sample_time) OVER fish AS next_time
        FROM {DEDUPLICATED_SAMPLES_SQL} WINDOW fish AS (PARTITION BY unique_track_id ORDER BY sample_time)
    )
    WHERE next_time <= sample_time + INTERVAL 6 SECOND
        AND from_state IN ('sleep', 'wake') AND to_state IN ('sleep', 'wake')
    GROUP BY genotype, daytime, from_state, to_state
"""


def sleep_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from lights-off to first sleep for each fish and night."""
    return sleep.sleep_latency(read_observations(spark, data_dir))


SLEEP_LATENCY_SQL = """
    SELECT unique_track_id, shifted::DATE AS night_date,
        min(sample_time) FILTER (state = 'sleep') AS first_sleep,
        min(epoch_us(shifted::TIME)) FILTER (state = 'sleep') / 1e6 AS latency_seconds
    FROM (SELECT *, sample_time - INTERVAL 1350 MINUTE AS shifted FROM observations)
    WHERE unique_track_id IS NOT NULL AND hour(shifted) < 10
    GROUP BY ALL HAVING min(shifted::TIME) < TIME '00:01:00'
"""


def lamp_aligned_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save each experiment's light schedule, then compute hourly sleep shares aligned to it."""
    samples = read_observations(spark, data_dir)
    schedules = lamps.infer_lamp_schedules(
        samples, listed_bands(read_table(spark, data_dir, "night_bands"))
    )
    return lamps.sleep_share_by_lamp_hour(
        samples, save_table(schedules, new_scratch_path(spark, "lamp-schedules"))
    )


LAMP_ALIGNED_SLEEP_SQL = """
    WITH labels AS (
        SELECT experiment, daytime, epoch_us(sample_time::TIME) AS clock, count(*) AS n
        FROM observations WHERE experiment IS NOT NULL AND sample_time IS NOT NULL GROUP BY ALL
    ), darkness AS (
        SELECT clock, shift, bool_or(start_hour <= h AND h < end_hour) AS dark
        FROM (
            SELECT *, (clock + (1440 - shift) * 60000000) % 86400000000 / 3600000000 AS h
            FROM (SELECT DISTINCT clock FROM labels), range(-720, 720) AS shifts(shift)), night_bands
        GROUP BY ALL
    ), best AS (
        SELECT experiment, shift::INT AS shift_minutes,
            sum(if(daytime = if(dark, 'day', 'night'), n, 0))::BIGINT AS n_mismatched
        FROM labels JOIN darkness USING (clock) GROUP BY experiment, shift
        QUALIFY row_number() OVER (
            PARTITION BY experiment ORDER BY n_mismatched, shift % 60 != 0, abs(shift), shift DESC) = 1
    )
    SELECT experiment, genotype, hour(sample_time - to_minutes(shift_minutes))::INT AS lamp_hour,
        shift_minutes, n_mismatched, count(*) AS n, avg((state = 'sleep')::INT) AS sleep_share
    FROM observations JOIN best USING (experiment)
    WHERE sample_time IS NOT NULL AND state IN ('sleep', 'wake') GROUP BY ALL
"""
