"""Base classes for streaming jobs, each with a directory that holds its checkpoint and output table.

Rigs deliver samples days late, so no job sets a watermark or drops late data. State can therefore
never be evicted. Aggregations whose state is bounded by the calendar use Spark's state store.
Jobs whose state grows with the study use a change log of reduced batches instead, so that the cost
of a batch depends only on its own size.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from statecourse.session import SHUFFLE_PARTITIONS, changed_settings
from statecourse.sources.change_log import ChangeLog
from statecourse.sources.store import Store
from statecourse.sources.tables import empty_table


class StreamingTable(ABC):
    """A table maintained by a streaming query. Restarting with the same path resumes from the checkpoint.

    Every micro-batch commits every state store partition, so jobs with small, bounded state set
    ``state_partitions`` lower than the session's shuffle partitions.
    """

    schema: str
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.table_path = f"{base_path}/table"
        self.checkpoint_path = f"{base_path}/checkpoint"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the streaming transformations and configure the sink."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether any output has been written."""

    @abstractmethod
    def stored(self) -> DataFrame:
        """Return the stored output, which must include all columns in ``schema``."""

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch, or an empty DataFrame if there is none."""
        empty_df = empty_table(self.spark, self.schema)
        return self.stored().select(empty_df.columns) if self.exists() else empty_df

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger)
        )
        # The query copies the session config when it starts, so a temporary override is enough.
        conf_overrides = (
            {SHUFFLE_PARTITIONS: self.state_partitions} if self.state_partitions else {}
        )
        with changed_settings(stream_df.sparkSession, conf_overrides):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the table."""
        self.start(stream_df).awaitTermination()
        return self.read()


class StreamingStoreTable(StreamingTable):
    """A streaming table backed by a ``Store``. Spark may replay a batch, so ``apply`` must be idempotent."""

    partition_by: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.store = Store(spark, self.table_path, self.partition_by)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the store with one micro-batch of the prepared stream."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )

    def exists(self) -> bool:
        return self.store.exists()

    def stored(self) -> DataFrame:
        return self.store.read()


class StreamingLogTable(StreamingStoreTable):
    """A merge-on-read streaming table that also serves as the job's state. Each batch is reduced and appended.

    Disable ``rebalance`` if ``reduce`` already leaves each task with only a few of the table's partitions.
    """

    rebalance = True

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.log = ChangeLog(spark, self.table_path, self.combine, self.partition_by)
        self.store = self.log.store

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Merge stored rows that belong to the same group."""

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the rows to append, in the stored schema."""
        return self.combine(batch_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Tag the commit with the batch ID so that a replayed batch is not double-counted.
        self.log.add(
            self.reduce(batch_df), tag=f"batch {batch_id}", rebalance=self.rebalance
        )

    def stored(self) -> DataFrame:
        return self.log.read()
