"""Inspecting, filtering and sorting the observations table."""

from pyspark.sql import DataFrame, SparkSession

from statecourse.operators import inspection, ordering, rows
from statecourse.operators.summaries import count_by
from statecourse.plans.inputs import (
    ARCHIVE_SQL,
    TIMED,
    WILD_TYPE_SQL,
    read_archive,
    read_observations,
    read_observations_with_date_parts,
    read_wild_type,
)
from statecourse.protocol import DISTANCE, RAW_ONLY_COLUMNS, STUDY_MONTH, WILD_TYPE


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's name, type, row count, null count and first value."""
    return inspection.profile(read_observations(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six rows in load order."""
    return ordering.head_rows(read_observations(spark, data_dir), ["row_id"])


HEAD_ROWS_SQL = """
    SELECT (row_number() OVER (ORDER BY row_id))::INT AS place, *
    FROM (SELECT * FROM observations ORDER BY row_id LIMIT 6)
"""


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last six rows in load order."""
    return ordering.tail_rows(read_observations(spark, data_dir), ["row_id"])


TAIL_ROWS_SQL = """
    SELECT (row_number() OVER (ORDER BY row_id))::INT AS place, *
    FROM (SELECT * FROM observations ORDER BY row_id DESC LIMIT 6)
"""


def stable_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers ordered by state, with nulls last and ties broken by load order."""
    states_df = read_observations(spark, data_dir).select("row_id", "state")
    return ordering.with_row_number(states_df, ["state", "row_id"])


STABLE_SORT_SQL = """
    SELECT row_id, state, row_number() OVER (ORDER BY state NULLS LAST, row_id) AS place FROM observations
"""


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the observations to the wild-type genotype."""
    return rows.where_equal(read_observations(spark, data_dir), "genotype", WILD_TYPE)


FILTER_EQUALS_SQL = "SELECT * FROM observations WHERE genotype = 'WT'"


def filter_date_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the archived samples to the study month, regardless of year."""
    return rows.where_month(read_archive(spark, data_dir), STUDY_MONTH).drop(
        "time_text"
    )


FILTER_DATE_PART_SQL = (
    f"SELECT * EXCLUDE (time_text) FROM {ARCHIVE_SQL} WHERE month(sample_time) = 8"
)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns that only the raw exports need from the observations table."""
    return rows.drop_columns(read_observations(spark, data_dir), *RAW_ONLY_COLUMNS)


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (experiment, unique_track_id) FROM observations"


def select_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the distance column of the wild-type rows."""
    return rows.select_columns(read_wild_type(spark, data_dir), DISTANCE)


SELECT_COLUMN_SQL = f"SELECT dist_6s FROM {WILD_TYPE_SQL}"


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hours at which wild-type fish were recorded, in order of first appearance."""
    hours_df = inspection.distinct_in_order(read_wild_type(spark, data_dir), ["hour"])
    return hours_df.selectExpr("hour", "cast(place AS int) AS place")


DISTINCT_VALUES_SQL = f"""
    SELECT hour, (row_number() OVER (ORDER BY min(row_id)))::INT AS place FROM {WILD_TYPE_SQL} GROUP BY hour
"""


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per genotype and experiment, including zero counts, to check the study design."""
    return inspection.crosstab(
        read_observations(spark, data_dir), "genotype", "experiment"
    )


CROSSTAB_SQL = """
    WITH cells AS (
        SELECT unnest((SELECT list(DISTINCT genotype) FROM observations)) AS genotype, experiment
        FROM (SELECT DISTINCT experiment FROM observations)
    )
    SELECT genotype, experiment, count(row_id) AS n
    FROM cells LEFT JOIN observations USING (genotype, experiment)
    WHERE genotype IS NOT NULL AND experiment IS NOT NULL
    GROUP BY ALL
"""


def replicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two numbered copies of the total for each hour and genotype."""
    totals_df = count_by(
        read_observations_with_date_parts(spark, data_dir),
        ["hour", "genotype"],
        "total",
    )
    return rows.replicate_rows(totals_df, 2).select(
        "hour", "genotype", "copy_no", "total"
    )


REPLICATE_ROWS_SQL = f"""
    SELECT hour, genotype, unnest([1, 2]) AS copy_no, count(*) AS total FROM {TIMED} GROUP BY hour, genotype
"""
