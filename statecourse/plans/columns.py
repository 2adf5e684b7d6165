"""Plans for row-level derived columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from statecourse.functions import text, times
from statecourse.functions.arithmetic import safe_divide, safe_sqrt
from statecourse.operators.rows import derive_columns, with_date_parts
from statecourse.plans.inputs import (
    ARCHIVE_SQL,
    TIMED,
    read_archive,
    read_observations,
    read_observations_with_date_parts,
)
from statecourse.protocol import DISTANCE, SAMPLE_SECONDS, TIME

_PARTS = ("month", "day", "hour", "minute")
_PART_COLUMNS = ", ".join(f"{part}(sample_time)::INT AS {part}" for part in _PARTS)


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rigs' mixed-format timestamp strings to UTC and extract month, day, hour and minute."""
    return with_date_parts(
        read_archive(spark, data_dir).select("row_id", TIME), *_PARTS
    )


PARSE_DATETIME_SQL = f"SELECT row_id, sample_time, {_PART_COLUMNS} FROM {ARCHIVE_SQL}"


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month, day, hour and minute of each sample in the observations table."""
    return with_date_parts(read_observations(spark, data_dir), *_PARTS).select(
        "row_id", *_PARTS
    )


DATE_PARTS_SQL = f"SELECT row_id, {_PART_COLUMNS} FROM observations"


def round_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each sample's timestamp to the nearest hour."""
    return read_observations(spark, data_dir).select(
        "row_id", TIME, times.round_time(TIME).alias("rounded_time")
    )


ROUND_TIME_SQL = """
    SELECT row_id, sample_time, date_trunc('hour', sample_time + INTERVAL 30 MINUTE) AS rounded_time
    FROM observations
"""


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each sample's day, hour, track and genotype into a composite key."""
    key = text.composite_key("day", "hour", "track_id", "genotype")
    return read_observations_with_date_parts(spark, data_dir).select(
        "row_id", key.alias("cell_key")
    )


CELL_KEY = """concat_ws('_', coalesce(day::TEXT, 'NA'), coalesce(hour::TEXT, 'NA'),
    coalesce(track_id::TEXT, 'NA'), coalesce(genotype, 'NA'))"""

COMPOSITE_KEY_SQL = f"SELECT row_id, {CELL_KEY} AS cell_key FROM {TIMED}"


def column_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed, pace and square-root bounds per sample; null where undefined for a zero or negative distance."""
    distance = col(DISTANCE)
    seconds = lit(SAMPLE_SECONDS)
    return derive_columns(
        read_observations(spark, data_dir).select("row_id", DISTANCE),
        speed=safe_divide(distance, seconds),
        pace=safe_divide(seconds, distance),
        root_dist=safe_sqrt(distance),
        dist_low=distance - col("root_dist"),
        dist_high=distance + col("root_dist"),
    ).drop(DISTANCE)


COLUMN_ARITHMETIC_SQL = """
    SELECT row_id, dist_6s / 6 AS speed, 6 / nullif(dist_6s, 0) AS pace,
        CASE WHEN dist_6s >= 0 THEN sqrt(dist_6s) END AS root_dist,
        dist_6s - root_dist AS dist_low, dist_6s + root_dist AS dist_high
    FROM observations
"""


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with negative distances (tracker errors) set to null and a speed column added."""
    return derive_columns(
        read_observations(spark, data_dir),
        dist_6s=when(col(DISTANCE) >= 0, col(DISTANCE)),
        speed=safe_divide(DISTANCE, lit(SAMPLE_SECONDS)),
    )


DERIVE_COLUMN_SQL = """
    SELECT *, dist_6s / 6 AS speed
    FROM (SELECT * REPLACE (CASE WHEN dist_6s >= 0 THEN dist_6s END AS dist_6s) FROM observations)
"""
