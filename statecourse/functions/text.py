"""String expressions for parsing numbers, normalising labels and building composite keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, lower, nullif, trim, when

from statecourse.functions.columns import ColumnOrName, as_column

# Null marker used in CSV files and composite keys.
MISSING = "NA"

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def is_integer(text: ColumnOrName) -> Column:
    """Check whether the entire string is ASCII digits with an optional sign."""
    return as_column(text).rlike(_INTEGER_PATTERN)


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether the entire string is a decimal number with an optional sign and exponent."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer, returning null if invalid. Unlike a cast, this rejects surrounding whitespace."""
    return when(is_integer(text), as_column(text).try_cast("bigint"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite double, returning null if invalid. Unlike a cast, this rejects ``NaN`` and ``1d``."""
    number = when(is_decimal(text), as_column(text).try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def parse_label(text: ColumnOrName) -> Column:
    """Convert ``NA`` to null, leaving all other strings, including empty ones, unchanged."""
    return nullif(text, lit(MISSING))


def normalize_label(text: ColumnOrName, canonical_labels: Sequence[str]) -> Column:
    """Trim a label and map case-insensitive matches to ``canonical_labels``. Blank labels become null."""
    trimmed = trim(text)
    label = when(trimmed == "", None)
    for canonical in canonical_labels:
        label = label.when(lower(trimmed) == canonical.lower(), canonical)
    return label.otherwise(trimmed)


def composite_key(*parts: ColumnOrName, separator: str = "_") -> Column:
    """Concatenate columns into a single string, using ``NA`` for nulls.

    Distinct inputs can collide, so use this for display only and join or group on the original columns.
    """
    null_marker = lit(MISSING)
    return concat_ws(
        separator,
        *(coalesce(as_column(part).cast("string"), null_marker) for part in parts)
    )
