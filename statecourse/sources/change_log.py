"""Merge-on-read tables that append each batch of changes and are compacted periodically."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from statecourse.sources.store import Store

MAX_WRITES = 64


class ChangeLog:
    """A table that appends batches as they arrive and merges them with ``combine`` at read time.

    Applying ``combine`` to a subset of rows first must not change the final result. Once a partition (or an
    unpartitioned table) exceeds ``MAX_WRITES`` writes, one Spark job compacts its rows into a single write. This
    limits the directories a read opens, while batches that do not trigger compaction write only their own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        self.store = Store(spark, path, partition_by)
        self.combine = combine

    def add(
        self, rows: DataFrame, tag: str | None = None, rebalance: bool = True
    ) -> None:
        """Append a batch in one commit, unless the latest commit has the same ``tag``, then compact if needed."""
        if tag is None or self.store.latest().tag != tag:
            self.store.append(rows, tag, rebalance)
        self.store.compact(MAX_WRITES, self.combine)

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Return the merged rows, optionally restricted to the given partition values."""
        return self.combine(self.store.read(partitions))
