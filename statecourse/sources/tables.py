"""The study's Parquet tables. Each is a file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from statecourse.protocol import TIME

SAMPLE_TYPES = {
    "sample_time": "timestamp_ntz",
    "track_id": "bigint",
    "dist_6s": "double",
    "genotype": "string",
    "daytime": "string",
    "state": "string",
    "experiment": "string",
    "unique_track_id": "string",
}
SAMPLE_COLUMNS = tuple(SAMPLE_TYPES)
STORED_DATE = "stored_sample_date"


def sample_schema(columns: tuple[str, ...] = SAMPLE_COLUMNS) -> str:
    """Return the DDL schema string for the given sample columns (all of them by default)."""
    return ", ".join(f"{name} {SAMPLE_TYPES[name]}" for name in columns)


SCHEMAS = {
    "observations": f"row_id bigint, {sample_schema()}",
    "archive_samples": f"row_id bigint, time_text string, {sample_schema(SAMPLE_COLUMNS[1:])}",
    "export_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "sample_revisions": (
        f"revision_id bigint, received_at timestamp_ntz, retracted boolean, {sample_schema()}"
    ),
    "night_bands": "band_id bigint, start_hour double, end_hour double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``. The explicit schema avoids a pass over the Parquet footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def write_date_partitioned(samples_df: DataFrame, data_dir: str) -> None:
    """Write the observations table so that day and month filters can skip data. The table must not exist yet.

    Spark pushes date predicates down to Parquet, but not ``timestamp_ntz`` ones. Each row therefore gets a
    ``STORED_DATE``, and each file is sorted by it so that a page spans few dates. There is no shuffle, however
    skewed the dates are.
    """
    dated_df = samples_df.withColumn(STORED_DATE, col(TIME).cast("date"))
    dated_df.sortWithinPartitions(STORED_DATE, "row_id").write.parquet(
        table_path(data_dir, "observations")
    )


def read_date_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations with ``STORED_DATE``, which is null in files not written by ``write_date_partitioned``."""
    schema = f"{SCHEMAS['observations']}, {STORED_DATE} date"
    return spark.read.schema(schema).parquet(table_path(data_dir, "observations"))


def file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up new files of any age. By default Spark skips those over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    reader = file_stream_reader(spark, max_files_per_trigger).schema(
        SCHEMAS[table_name]
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimiser can prune from any query plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(0).select(columns).filter(lit(False))
