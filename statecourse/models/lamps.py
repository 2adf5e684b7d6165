"""Infer each experiment's light schedule from its lamp sensor readings.

Spark aggregates each experiment to counts of day and night labels per minute of the day. All 1,440 shifts of the
planned dark hours are then evaluated against those counts, in parallel across experiments.
"""

from bisect import bisect_left
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from statecourse.functions import stats
from statecourse.functions.times import HOUR, MICROSECOND, MINUTE, ONE_DAY, time_bucket
from statecourse.models.tasks import apply_to_groups
from statecourse.operators.joins import join_lookup
from statecourse.operators.rows import where_not_null
from statecourse.operators.sleep import is_asleep, filter_scored_samples
from statecourse.operators.summaries import summarise
from statecourse.protocol import DAY, NIGHT, NIGHT_BANDS, TIME

_MINUTE, _HOUR, _DAY = (duration // MICROSECOND for duration in (MINUTE, HOUR, ONE_DAY))
# Sorted in tie-break order: whole hours first, then the smaller absolute shift, then the positive one.
_CANDIDATE_SHIFTS = np.array(
    sorted(range(-720, 720), key=lambda shift: (shift % 60 != 0, abs(shift), shift < 0))
)
_HOURS_TYPE = pa.list_(
    pa.struct({"start_hour": pa.float64(), "end_hour": pa.float64()})
)


def _merge_dark_intervals(bands: Iterable[tuple[int, float, float]]) -> np.ndarray:
    """Merge the bands into sorted, non-overlapping (start, end) rows in microseconds since midnight."""
    spans = []
    for hours in sorted(band[1:] for band in bands):
        start, end = (
            bisect_left(range(_DAY), hour, key=lambda micros: micros / _HOUR)
            for hour in hours
        )
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        elif start < end:
            spans.append([start, end])
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_best_shift(
    clock: np.ndarray, n_day: np.ndarray, n_night: np.ndarray, spans: np.ndarray
) -> dict[str, object]:
    order = np.argsort(clock)
    prefix_sums = np.append(0, np.cumsum((n_day - n_night)[order]))
    day_offsets, times_of_day = np.divmod(
        spans + _CANDIDATE_SHIFTS[:, None, None] * _MINUTE, _DAY
    )
    sums_at_bounds = (
        day_offsets * prefix_sums[-1]
        + prefix_sums[np.searchsorted(clock[order], times_of_day)]
    )
    mismatch_counts = n_night.sum() + np.diff(sums_at_bounds).sum(axis=(1, 2))
    shift = _CANDIDATE_SHIFTS[mismatch_counts.argmin()]
    shifted_spans = (
        np.vstack([spans + shift * _MINUTE + day * _DAY for day in (-1, 0, 1)]).clip(
            0, _DAY
        )
        / _HOUR
    )
    dark_hours = pa.array(
        [[(start, end) for start, end in shifted_spans if start < end]], _HOURS_TYPE
    )
    return {
        "shift_minutes": [shift],
        "n_mismatched": [mismatch_counts.min()],
        "dark_hours": dark_hours,
    }


def infer_lamp_schedules(
    samples: DataFrame, bands: Iterable[tuple[int, float, float]] = NIGHT_BANDS
) -> DataFrame:
    """Return each experiment's lamp delay, ``shift_minutes``, and the resulting ``dark_hours``.

    The shift minimises ``n_mismatched``, the number of labels that disagree with the shifted ``bands``.
    It is 0 for an experiment without labels.
    """
    spans = _merge_dark_intervals(bands)
    time_of_day = time_bucket(TIME, MICROSECOND) % _DAY
    # If a band starts or ends mid-minute, split every minute bucket at that offset to keep the counts exact.
    offset_in_minute = time_of_day % _MINUTE
    bucket_offsets = [
        when(offset_in_minute >= boundary, boundary)
        for boundary in sorted(set((spans % _MINUTE).ravel().tolist()), reverse=True)
    ]
    counts_df = summarise(
        where_not_null(samples, "experiment", TIME),
        [
            "experiment",
            (time_of_day - offset_in_minute + coalesce(*bucket_offsets, lit(0))).alias(
                "clock"
            ),
        ],
        n_day=count_if(col("daytime") == DAY),
        n_night=count_if(col("daytime") == NIGHT),
    )
    schema = "shift_minutes int, n_mismatched bigint, dark_hours array<struct<start_hour: double, end_hour: double>>"
    return apply_to_groups(
        counts_df, ["experiment"], partial(_find_best_shift, spans=spans), schema
    )


def sleep_share_by_lamp_hour(samples: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return ``sleep_share`` by experiment, genotype and ``lamp_hour``, the hour after subtracting the lamp shift."""
    schedule_cols = ["shift_minutes", "n_mismatched"]
    joined_df = join_lookup(
        where_not_null(filter_scored_samples(samples), TIME),
        schedules.select("experiment", *schedule_cols),
        ["experiment"],
    )
    lamp_hour = F.hour(col(TIME) - lit(MINUTE) * col("shift_minutes")).alias(
        "lamp_hour"
    )
    group_keys = ["experiment", "genotype", lamp_hour, *schedule_cols]
    return summarise(
        joined_df, group_keys, n=count("*"), sleep_share=stats.fraction(is_asleep())
    )
