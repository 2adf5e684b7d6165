"""Helpers for referencing columns and controlling predicate pushdown."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Resolve a string to the top-level column of that name; return a ``Column`` unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its value instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    repeat an expensive parse for every reference. It cannot push the filter below a generator.
    """
    return explode(array(column))
