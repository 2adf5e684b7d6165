"""Inputs shared by several plans, with their reference SQL."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from statecourse.functions.columns import with_pushdown_barrier
from statecourse.functions.times import parse_time
from statecourse.operators.rows import where_equal, with_date_parts
from statecourse.protocol import TIME, WILD_TYPE
from statecourse.sources.exports import write_export_files
from statecourse.sources.scratch import new_scratch_path
from statecourse.sources.tables import read_table


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations table."""
    return read_table(spark, data_dir, "observations")


def read_observations_with_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations table and add ``day``, ``hour`` and ``minute`` columns."""
    return with_date_parts(read_observations(spark, data_dir))


TIMED = """(
    SELECT *, day(sample_time)::INT AS day, hour(sample_time)::INT AS hour, minute(sample_time)::INT AS minute
    FROM observations
)"""

SCORED_SAMPLES_SQL = f"""(
    SELECT *, (state = 'sleep')::INT AS asleep
    FROM {TIMED} WHERE unique_track_id IS NOT NULL AND state IN ('sleep', 'wake')
)"""

MEASURED_SAMPLES_SQL = f"""(
    SELECT * FROM {TIMED}
    WHERE unique_track_id IS NOT NULL AND sample_time IS NOT NULL AND dist_6s IS NOT NULL
)"""

SAMPLE_COLUMNS_SQL = "sample_time, track_id, dist_6s, genotype, daytime, state, experiment, unique_track_id"

DEDUPLICATED_SAMPLES_SQL = """(
    SELECT * FROM observations WHERE unique_track_id IS NOT NULL AND sample_time IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY unique_track_id, sample_time)
)"""

LATEST_REVISIONS_SQL = """(
    SELECT * FROM sample_revisions
    WHERE unique_track_id IS NOT NULL AND sample_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY unique_track_id, sample_time ORDER BY received_at DESC, revision_id DESC) = 1
)"""


def read_wild_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wild-type rows of ``read_observations_with_date_parts``."""
    return where_equal(
        read_observations_with_date_parts(spark, data_dir), "genotype", WILD_TYPE
    )


WILD_TYPE_SQL = f"(SELECT * FROM {TIMED} WHERE genotype = 'WT')"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived samples, parsing each timestamp string exactly once."""
    parsed_time = with_pushdown_barrier(parse_time("time_text"))
    return read_table(spark, data_dir, "archive_samples").withColumn(TIME, parsed_time)


_PARSED_TIME_SQL = r"""
    CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(time_text,
        '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
    THEN try_cast(regexp_replace(replace(time_text, '/', '-'), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - to_minutes(CASE WHEN regexp_matches(time_text, '[+-]\d\d:\d\d$')
            THEN if(time_text[-6] = '-', -1, 1) * (time_text[-5:-4]::INT * 60 + time_text[-2:]::INT)
            ELSE 0 END)
    END"""

ARCHIVE_SQL = f"(SELECT *, {_PARSED_TIME_SQL} AS sample_time FROM archive_samples)"


def write_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the export lines as CSV files to a new directory and return its path."""
    export_dir = new_scratch_path(spark, "exports")
    write_export_files(read_table(spark, data_dir, "export_lines"), export_dir)
    return export_dir


def write_exports_incrementally(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> Iterator[str]:
    """Write the exports to a new directory in batches of complete files, yielding its path after each batch."""
    export_dir = new_scratch_path(spark, "exports")
    lines = read_table(spark, data_dir, "export_lines")
    for batch in range(n_batches):
        write_export_files(
            lines.filter(pmod(F.hash("file_name"), n_batches) == batch), export_dir
        )
        yield export_dir


INTEGER_PATTERN = r"'[+-]?\d+'"
DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_FIELD_PATTERN = """',("(?:[^"]|"")*"|[^",]*)'"""

SPLIT_LINES_SQL = f"""(
    SELECT *, {_PARSED_TIME_SQL} AS sample_time,
        if(regexp_full_match(f[2], {INTEGER_PATTERN}), try_cast(f[2] AS BIGINT), NULL) AS track_id,
        if(regexp_full_match(f[3], {DECIMAL_PATTERN}) AND isfinite(try_cast(f[3] AS DOUBLE)),
            try_cast(f[3] AS DOUBLE), NULL) AS dist_6s,
        nullif(f[4], 'NA') AS genotype, nullif(f[5], 'NA') AS daytime, nullif(f[6], 'NA') AS state,
        nullif(f[7], 'NA') AS experiment, nullif(f[8], 'NA') AS unique_track_id
    FROM (SELECT *, f[1] AS time_text FROM (
        SELECT *, regexp_full_match(',' || line_text, '(' || {_FIELD_PATTERN} || '){{8}}') AS well_formed,
            [if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)
                FOR x IN regexp_extract_all(',' || line_text, {_FIELD_PATTERN}, 1)] AS f
        FROM export_lines))
)"""

VALID_RECORDS_SQL = (
    f"(SELECT * FROM {SPLIT_LINES_SQL} WHERE well_formed AND time_text != 'time')"
)


def state_shares_sql(source: str, *group_cols: str) -> str:
    """Build SQL for each state's count, total and proportion per group, by joining counts to group totals."""
    keys = ", ".join(group_cols)
    join_condition = " AND ".join(
        f"counts.{key} IS NOT DISTINCT FROM totals.{key}" for key in group_cols
    )
    return f"""(
        SELECT counts.*, total, n / total AS proportion
        FROM (SELECT {keys}, state, count(*) AS n FROM {source} GROUP BY ALL) AS counts
        JOIN (SELECT {keys}, count(*) AS total FROM {source} GROUP BY ALL) AS totals ON {join_condition}
    )"""


def sem_sql(column: str) -> str:
    """Build SQL for the standard error of the mean of a column's non-null values."""
    return f"stddev_samp({column}) / sqrt(count({column}))"


def strict_aggregate_sql(aggregate: str, column: str) -> str:
    """Build SQL for an aggregate that returns null if any input is null."""
    return f"CASE WHEN count({column}) = count(*) THEN {aggregate}({column}) END"
