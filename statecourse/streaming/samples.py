"""Streaming tables of samples: a monthly extract, deduplicated samples and current revisions."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from statecourse.functions.times import time_range, in_time_range
from statecourse.operators.joins import join_lookup
from statecourse.operators.revisions import summarise_copies, winning_revisions
from statecourse.operators.rows import (
    drop_columns,
    where_not_null,
    where_month,
    with_date_parts,
)
from statecourse.operators.skew import reduce_with_skew_handling
from statecourse.operators.summaries import summarise
from statecourse.protocol import RAW_ONLY_COLUMNS, SAMPLE_KEY, STUDY_MONTH, TIME
from statecourse.sources.csv_files import WRITE_OPTIONS, read_csv
from statecourse.sources.exports import export_samples
from statecourse.sources.folders import Folder
from statecourse.sources.scratch import materialise
from statecourse.sources.tables import SAMPLE_COLUMNS, sample_schema
from statecourse.streaming.live_table import StreamingLogTable, StreamingTable


class MonthSubset(StreamingTable):
    """A CSV extract of one month's samples, read from ``stream_export_lines``.

    The query is stateless, and the metadata log of Spark's file sink guarantees exactly-once output.
    """

    schema = sample_schema(
        tuple(column for column in SAMPLE_COLUMNS if column not in RAW_ONLY_COLUMNS)
    )

    def __init__(self, spark: SparkSession, base_path: str, month: int = STUDY_MONTH):
        super().__init__(spark, base_path)
        self.month = month

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        month_df = drop_columns(
            where_month(export_samples(stream_df), self.month), *RAW_ONLY_COLUMNS
        )
        return month_df.writeStream.format("csv").options(
            path=self.table_path, **WRITE_OPTIONS
        )

    def exists(self) -> bool:
        return Folder(self.spark, self.table_path).exists("_spark_metadata")

    def stored(self) -> DataFrame:
        return read_csv(self.spark, self.table_path, self.schema)


class DistinctSamples(StreamingLogTable):
    """Deduplicated samples, with no limit on how late a duplicate can arrive.

    The stored table is the deduplication state, so it survives restarts. Each batch scans only the time
    range it covers in each date partition, and shuffles only the stored rows that match its sample keys.
    Regardless of batch size, each task receives a bounded number of rows from adjacent dates.
    """

    schema = sample_schema()
    partition_by = ("sample_date",)
    rebalance = False

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_date_parts(stream_df.select(*SAMPLE_COLUMNS), "sample_date")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        def deduplicate(rows: DataFrame) -> DataFrame:
            return (
                summarise(rows, batch_df.columns, seen=bool_or("seen"))
                .filter("NOT seen")
                .drop("seen")
            )

        rows = batch_df.withColumn("seen", lit(False))
        if self.exists():
            rows = rows.unionByName(
                self._rivals(batch_df).withColumn("seen", lit(True))
            )
        return reduce_with_skew_handling(
            rows, ["sample_date", *SAMPLE_KEY], deduplicate, ranged=True
        )

    def _rivals(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose sample key (fish and time) appears in the batch."""
        date_ranges = summarise(
            batch_df, ["sample_date"], span=time_range(TIME)
        ).collect()
        time_filter = reduce(
            or_, (in_time_range(TIME, row.span) for row in date_ranges), isnull(TIME)
        )
        candidates_df = self.log.read((row.sample_date,) for row in date_ranges).filter(
            time_filter
        )
        return materialise(
            join_lookup(
                candidates_df,
                summarise_copies(batch_df, n=count("*")).drop("n"),
                SAMPLE_KEY,
                "left_semi",
            )
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows


class CurrentRevisions(StreamingLogTable):
    """The latest revision of each sample.

    If the latest revision is a retraction, it stays in the store as a tombstone, hidden from ``read``,
    so that a late-arriving older revision cannot restore the sample.
    """

    schema = f"revision_id bigint, received_at timestamp_ntz, {sample_schema()}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return where_not_null(stream_df, *SAMPLE_KEY)

    def combine(self, rows: DataFrame) -> DataFrame:
        return winning_revisions(rows)

    def stored(self) -> DataFrame:
        return super().stored().filter("NOT retracted")
