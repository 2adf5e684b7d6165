"""Maintain the stored working table as samples are re-scored, arrive late or are retracted."""

from pyspark.sql import DataFrame, SparkSession

from statecourse.operators.revisions import (
    apply_revisions,
    as_versioned,
    current_samples,
    winning_revisions,
)
from statecourse.operators.rows import with_date_parts
from statecourse.sources.change_log import ChangeLog
from statecourse.sources.store import Store


class WorkingTable:
    """A merge-on-read table of samples, partitioned by date, with a change log of later revisions.

    A merge writes only its own revisions, regardless of the dates they affect. ``compact`` applies the change log
    to the base table.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.store = Store(spark, base_path, ["sample_date"])

    @property
    def revisions(self) -> ChangeLog:
        """The change log. Each base table version has its own, so one commit replaces the table and resets the log."""
        path = f"{self.store.path}/since-{self.store.latest().version}/revisions"
        return ChangeLog(self.store.spark, path, winning_revisions)

    def create(self, samples: DataFrame) -> None:
        """Write the samples as the base table, overwriting any existing data."""
        self.store.replace(with_date_parts(as_versioned(samples), "sample_date"))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert revisions in one commit. Merging is idempotent and independent of ordering and batching."""
        latest_revisions = winning_revisions(as_versioned(revisions))
        if self.store.exists():
            self.revisions.add(latest_revisions)
        else:
            self.create(latest_revisions)

    def compact(self) -> None:
        """Rewrite the base table with all revisions applied. Use this once the change log slows down reads."""
        if self.revisions.store.exists():
            self.create(self._versioned())

    def read(self) -> DataFrame:
        """Return the current samples with all merged revisions applied."""
        return current_samples(self._versioned())

    def _versioned(self) -> DataFrame:
        change_log = self.revisions
        samples = self.store.read()
        return (
            apply_revisions(samples, change_log.read())
            if change_log.store.exists()
            else samples
        )
