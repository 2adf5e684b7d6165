"""Running aggregations over the sample stream. Each batch is pre-aggregated before it is merged into the state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    to_date,
    when,
    window,
)

from statecourse.functions.times import WEEK, floor_time, time_bucket, time_bucket_start
from statecourse.operators.joins import join_lookup, join_on
from statecourse.operators.rows import where_not_null, with_date_parts
from statecourse.operators.shares import shares_across_days_from_counts
from statecourse.operators.sleep import is_asleep, filter_scored_samples
from statecourse.operators.summaries import count_by, summarise
from statecourse.protocol import DISTANCE, SAMPLE_SECONDS, TIME
from statecourse.streaming.live_table import StreamingLogTable, StreamingStoreTable


class HourlyActivity(StreamingStoreTable):
    """Distance count, mean, minimum and maximum per hourly window and genotype.

    The query emits the windows that each batch updates, and these are upserted into the store.
    """

    schema = """hour_start timestamp_ntz, genotype string, n bigint, n_known bigint,
        mean_known double, min_known double, max_known double"""
    partition_by = ("week",)
    output_mode = "update"
    state_partitions = 8

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hourly_df = summarise(
            stream_df,
            [window(TIME, "1 hour"), "genotype"],
            n=count("*"),
            n_known=count(DISTANCE),
            mean_known=avg(DISTANCE),
            min_known=F.min(DISTANCE),
            max_known=F.max(DISTANCE),
        )
        window_start = col("window.start")
        return hourly_df.withColumns(
            {
                "hour_start": window_start,
                "week": to_date(floor_time(window_start, WEEK)),
            }
        ).drop("window")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return join_on(
                existing_df, updates_df, ["hour_start", "genotype"], "left_anti"
            ).unionByName(updates_df)

        self.store.merge(batch_df, upsert)


class StateShareCurves(StreamingStoreTable):
    """Hourly sleep and wake proportions, averaged across days.

    The streaming state is bounded at one count per day of the month, hour, genotype and sleep state,
    so every batch recomputes the curves in full.
    """

    schema = "hour int, state string, genotype string, n_days bigint, mean_proportion double, sd double, sem double"
    output_mode = "complete"
    state_partitions = 8

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_by(
            with_date_parts(stream_df), ["day", "hour", "genotype", "state"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.replace(shares_across_days_from_counts(batch_df))


class SlidingSleepShare(StreamingLogTable):
    """Sleep proportion per experiment and genotype, over sliding windows that start every ``slide``.

    Counts are stored once per slide interval and exploded on read into the windows that contain them.
    """

    schema = """window_start timestamp_ntz, experiment string, genotype string,
        n bigint, n_sleep bigint, sleep_share double"""
    slide = timedelta(minutes=15)
    slides_per_window = 4
    group = ("experiment", "genotype")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        slot = time_bucket(TIME, self.slide).alias("slot")
        return where_not_null(filter_scored_samples(stream_df), TIME).select(
            slot, *self.group, is_asleep().alias("asleep")
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return summarise(
            batch_df, ["slot", *self.group], n=count("*"), n_sleep=count_if("asleep")
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return summarise(
            rows, ["slot", *self.group], n=F.sum("n"), n_sleep=F.sum("n_sleep")
        )

    def stored(self) -> DataFrame:
        window_start_slots = sequence(
            col("slot") - (self.slides_per_window - 1), "slot"
        )
        windows_df = self.combine(
            super().stored().withColumn("slot", explode(window_start_slots))
        )
        return windows_df.withColumns(
            {
                "window_start": time_bucket_start("slot", self.slide),
                "sleep_share": col("n_sleep") / col("n"),
            }
        )


class TrackStatus(StreamingLogTable):
    """Each track's running totals and latest sample by event time, regardless of arrival order."""

    schema = """track_id bigint, last_time timestamp_ntz, last_state string, last_dist double,
        recorded_seconds bigint, sleep_seconds bigint, last_moved timestamp_ntz"""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return where_not_null(stream_df, "track_id", TIME).select(
            "track_id",
            struct(TIME, "row_id", "state", DISTANCE).alias("latest"),
            lit(SAMPLE_SECONDS).alias("recorded_seconds"),
            when(is_asleep(), SAMPLE_SECONDS).otherwise(0).alias("sleep_seconds"),
            when(col(DISTANCE) > 0, col(TIME)).alias("last_moved"),
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        # max() over a struct forces a sort aggregate, so first filter to the rows at each track's latest timestamp.
        samples_df = batch_df.withColumn("last_time", col("latest")[TIME])
        aggregations = self._totals()
        totals_df = summarise(
            samples_df, ["track_id"], last_time=F.max("last_time"), **aggregations
        )
        latest_df = join_lookup(
            samples_df.drop(*aggregations), totals_df, ["track_id", "last_time"]
        )
        return summarise(
            latest_df, ["track_id", *aggregations], latest=F.max("latest")
        ).select(batch_df.columns)

    def combine(self, rows: DataFrame) -> DataFrame:
        return summarise(rows, ["track_id"], latest=F.max("latest"), **self._totals())

    @staticmethod
    def _totals() -> dict[str, Column]:
        return {
            "recorded_seconds": F.sum("recorded_seconds"),
            "sleep_seconds": F.sum("sleep_seconds"),
            "last_moved": F.max("last_moved"),
        }

    def stored(self) -> DataFrame:
        latest = col("latest")
        flattened_columns = {
            "last_time": latest[TIME],
            "last_state": latest["state"],
            "last_dist": latest[DISTANCE],
        }
        return super().stored().withColumns(flattened_columns)
