"""Parsing, date part extraction and bucketing for UTC ``TIMESTAMP_NTZ`` values.

``date_trunc`` and ``timestampdiff`` convert through the session's time zone, which shifts timestamps that
fall in a daylight-saving gap. Interval arithmetic does not, so this module uses it throughout.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    dayofmonth,
    expr,
    hour,
    length,
    lit,
    minute,
    month,
    replace,
    substring,
    to_date,
    when,
    year,
)

from statecourse.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

DATE_PARTS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "hour": hour,
    "minute": minute,
    "sample_date": to_date,
}

# Midnight on a Monday before any real timestamp, so bucket indices are positive and weeks start on Monday.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# A dash- or slash-separated date, then an optional time with optional fractional seconds and UTC offset.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}([-/])\d\d\1\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
_LENGTH_WITHOUT_ZONE = len("2024-08-11 01:02:03")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a rig's timestamp string to UTC. Malformed or invalid timestamps return null rather than raising.

    A missing offset defaults to UTC, and a missing time to midnight. Whitespace is not trimmed.
    """
    text = as_column(text)
    # The cast validates the date and the zone, but keeps the local time without applying the offset.
    local_ts = replace(text, lit("/"), lit("-")).try_cast("timestamp_ntz")
    has_offset = (length(text) > _LENGTH_WITHOUT_ZONE) & substring(text, -6, 1).isin(
        "+", "-"
    )
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        when(has_offset, local_ts - offset).otherwise(local_ts),
    )


def date_parts(timestamp: ColumnOrName, *parts: str) -> dict[str, Column]:
    """Return the requested ``DATE_PARTS`` as a mapping for ``withColumns``. ``day`` is the day of the month."""
    return {part: DATE_PARTS[part](timestamp) for part in parts}


def count_whole_intervals(interval: Column, width: timedelta) -> Column:
    """Divide an interval by ``width`` using integer division."""
    return call_function("div", interval, lit(width))


def time_bucket(
    timestamp: ColumnOrName, width: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the index of the fixed-width bucket that contains a timestamp.

    Widths that evenly divide a day are aligned to midnight plus ``offset``. Grouping by the index and then calling
    ``time_bucket_start`` on the groups is about twice as fast as grouping by a rounded timestamp.
    """
    if width <= timedelta(0):
        raise ValueError(f"a slot needs a positive width, not {width}")
    return count_whole_intervals(
        as_column(timestamp) - (expr(_ORIGIN) + lit(offset)), width
    )


def nearest_time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the bucket whose start is nearest to a timestamp, rounding half up."""
    return time_bucket(timestamp, width, -width / 2)


def time_bucket_start(bucket: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a bucket, assuming no offset."""
    return expr(_ORIGIN) + lit(width) * as_column(bucket)


def floor_time(timestamp: ColumnOrName, width: timedelta = HOUR) -> Column:
    """Truncate a timestamp to a multiple of ``width``."""
    return time_bucket_start(time_bucket(timestamp, width), width)


def round_time(timestamp: ColumnOrName, width: timedelta = HOUR) -> Column:
    """Round a timestamp to the nearest multiple of ``width``, rounding half up."""
    return time_bucket_start(nearest_time_bucket(timestamp, width), width)


def hours_since_midnight(timestamp: ColumnOrName) -> Column:
    """Return the fractional hours since midnight."""
    return (
        time_bucket(timestamp, MICROSECOND)
        % (ONE_DAY // MICROSECOND)
        / (HOUR // MICROSECOND)
    )


def minutes_since_midnight(timestamp: ColumnOrName) -> Column:
    """Return the whole minutes since midnight."""
    return (time_bucket(timestamp, MINUTE) % (ONE_DAY // MINUTE)).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return count_whole_intervals(as_column(end) - as_column(start), MICROSECOND) / 1e6


def time_range(timestamp: ColumnOrName) -> Column:
    """Aggregate to ``[min, max]`` timestamps, cast to strings to avoid time zone conversion on collect."""
    return array(F.min(timestamp), F.max(timestamp)).cast("array<string>")


def in_time_range(timestamp: ColumnOrName, bounds: Sequence[str | None]) -> Column:
    """Check whether a timestamp is within a collected ``time_range``, in a form that allows predicate pushdown."""
    return as_column(timestamp).between(
        *(lit(bound).cast("timestamp_ntz") for bound in bounds)
    )
