"""Narrow transformations that filter, project, derive and replicate. None of them triggers a shuffle."""

from calendar import monthrange
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql.types import StructField

from statecourse.functions.columns import as_column, quoted
from statecourse.functions.times import DATE_PARTS, date_parts
from statecourse.protocol import TIME


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"no such columns: {missing}; the table has {df.columns}")


def where_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value``. Rows where it is null are dropped."""
    return df.filter(as_column(column) == lit(value))


def where_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, the filter is pushed down to Parquet."""
    return df.filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) or "true"
    )


def where_date_part(
    df: DataFrame,
    part: str,
    value: int,
    time: str = TIME,
    years: tuple[int, int] | None = None,
    date: str | None = None,
) -> DataFrame:
    """Filter on one of ``DATE_PARTS``, such as a given month of any year or a given day of any month.

    This predicate cannot be pushed down. Given the table's first and last ``years``, known in advance or from
    ``inspection.years_spanned``, a month or day filter is also expressed as one time range per occurrence, and those
    are pushed down. Timestamps outside ``years`` are still read and filtered, so ``years`` never changes the result.

    Parquet can then skip row groups and pages on a date or zoned timestamp, but in Spark 4.1 not on ``timestamp_ntz``.
    For such a ``time``, pass a column holding its ``date``, as provided by ``tables.read_date_partitioned``. Rows with
    a null date are also read and filtered.
    """
    filtered = df.filter(DATE_PARTS[part](time) == value)
    if not years or part not in ("month", "day"):
        return filtered
    filtered = filtered.filter(
        _date_part_range_predicate(df.schema[time], part, value, years)
    )
    return (
        filtered.filter(
            as_column(date).isNull()
            | _date_part_range_predicate(df.schema[date], part, value, years)
        )
        if date
        else filtered
    )


def _date_part_range_predicate(
    field: StructField, part: str, value: int, years: tuple[int, int]
) -> Column:
    """Build a comparison-only predicate matching each occurrence of a month or day, and anything outside ``years``."""
    column = quoted(field.name)
    dtype = field.dataType.simpleString()

    def make_date_sql(year: int, month: int = 1, day: int = 1) -> str:
        return f"make_date({year}, {month}, {day})"

    first_year, last_year = years
    months = [
        (year, month)
        for year in range(first_year, last_year + 1)
        for month in range(1, 13)
    ]
    if part == "month":
        starts = [
            make_date_sql(year, month) for year, month in months if month == value
        ]
    else:
        starts = [
            make_date_sql(year, month, value)
            for year, month in months
            if 1 <= value <= monthrange(year, month)[1]
        ]
    ranges = [
        f"{column} >= {start}::{dtype} AND {column} < ({start} + INTERVAL 1 {part})::{dtype}"
        for start in starts
    ]
    outside_years = [
        f"{column} < {make_date_sql(first_year)}::{dtype}",
        f"{column} >= {make_date_sql(last_year + 1)}::{dtype}",
    ]
    return expr(" OR ".join(outside_years + ranges))


def where_month(
    df: DataFrame, month: int, year: int | None = None, time: str = TIME
) -> DataFrame:
    """Keep rows in the given month. With a ``year``, the filter is a time range that is pushed down to the reader."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be from 1 to 12, not {month}")
    if year is None:
        return where_date_part(df, "month", month, time)
    start = lit(f"{year:04d}-{month:02d}-01").cast("timestamp_ntz")
    return df.filter(
        (col(time) >= start) & (col(time) < start + expr("INTERVAL 1 MONTH"))
    )


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns."""
    require_columns(df, names)
    return df.select(*map(quoted, names))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, an unknown name raises an error."""
    require_columns(df, names)
    return df.drop(*names)


def derive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns in order, so each expression can reference the earlier ones."""
    for name, column in columns.items():
        df = df.withColumn(name, column)
    return df


def with_date_parts(df: DataFrame, *parts: str, time: str = TIME) -> DataFrame:
    """Add timestamp parts as columns; by default ``day`` (of the month), ``hour`` and ``minute``."""
    return df.withColumns(date_parts(time, *(parts or ("day", "hour", "minute"))))


def replicate_rows(df: DataFrame, copies: int, name: str = "copy_no") -> DataFrame:
    """Replicate every row, numbering its copies from 1."""
    if copies < 1:
        raise ValueError(f"copies must be at least 1, not {copies}")
    return df.withColumn(name, explode(sequence(lit(1), lit(copies))))
