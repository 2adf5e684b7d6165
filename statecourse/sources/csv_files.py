"""Read and write CSV with a header row and ``NA`` for null, so that every value round-trips.

The one exception is the literal string ``NA``, which is read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statecourse.functions.columns import quoted
from statecourse.functions.text import MISSING

_DIALECT = {
    # Embedded quotes are doubled. Leaving charToEscapeQuoteEscaping unset would make NUL an escape character too.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": "true",
    "nullValue": MISSING,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    **_DIALECT,
    # Spark's default formats truncate to milliseconds.
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    # Multiline CSV is not splittable, so cap the size of the file that a single task has to read.
    "maxRecordsPerFile": "2000000",
}

READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

# Inferred types should not depend on the magnitude of the values or on the session time zone.
_INFERRED_TYPE_OVERRIDES = {"int": "bigint", "timestamp": "timestamp_ntz"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers to a new directory. To overwrite existing output, use a ``Store``."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or directory with headers, failing on a header or value that does not match the schema.

    Without a schema, types are inferred from all values, which costs an extra pass. Pass
    ``line_breaks=False`` if no field contains a newline, so that Spark can split large files across tasks.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", line_breaks)
    if schema is not None:
        return reader.schema(schema).csv(path)
    inferred_dtypes = reader.csv(path, inferSchema=True).dtypes
    schema_ddl = ", ".join(
        f"{quoted(name)} {_INFERRED_TYPE_OVERRIDES.get(dtype, dtype)}"
        for name, dtype in inferred_dtypes
    )
    return reader.schema(schema_ddl).csv(path)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header row and one record per line, leaving every column as a string."""
    return spark.read.options(**READ_OPTIONS).csv(path, multiLine=False)
