"""Hourly state counts, updated incrementally from revision batches instead of being recomputed."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    lit,
    struct,
    zeroifnull,
)

from statecourse.functions.times import WEEK, time_bucket, time_range, in_time_range
from statecourse.operators.joins import join_lookup, size_in_bytes_expr
from statecourse.operators.rows import where_not_null, with_date_parts
from statecourse.operators.shares import with_share_of_group
from statecourse.operators.summaries import count_by, summarise
from statecourse.protocol import SAMPLE_KEY, TIME
from statecourse.sources.scratch import new_scratch_path
from statecourse.sources.store import Store

_GROUP_KEY = ("day", "hour", "genotype")
_LABEL_COLUMNS = ("genotype", "state")


class StateCounts:
    """Maintains the count and share of each state by day of the month, hour and genotype.

    When a revision supersedes a sample's current version, the old version is subtracted from the counts and
    the new one is added. The ``ledger`` is a changelog of those revisions, partitioned by ``step``: the version
    of ``counts`` that includes them. If a run fails before the counts catch up with the ledger, the next
    run ignores the uncommitted steps and rewrites them.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.counts = Store(spark, f"{base_dir}/counts")
        self.ledger = Store(spark, f"{base_dir}/ledger", ["step"])

    def create(self, samples: DataFrame) -> None:
        """Compute the initial counts from the unrevised samples, unless the table already exists."""
        if not self.counts.exists():
            self._write_counts(
                count_by(with_date_parts(samples), [*_GROUP_KEY, "state"])
            )

    def apply(self, samples: DataFrame, revisions: DataFrame) -> None:
        """Idempotently apply one batch of revisions. ``samples`` must be the data passed to ``create``."""
        self._apply_in_batches(samples, revisions, lit(0))

    def apply_by_week(self, samples: DataFrame, revisions: DataFrame) -> None:
        """Apply a backlog of revisions in weekly batches by ``received_at``, committing the counts after each.

        The samples and the ledger are scanned once, regardless of the number of weeks.
        """
        self._apply_in_batches(
            samples, revisions, zeroifnull(time_bucket("received_at", WEEK))
        )

    def read(self) -> DataFrame:
        """Return the current counts. States whose count has dropped to zero are omitted."""
        return self.counts.read()

    def _apply_in_batches(
        self, samples: DataFrame, revisions: DataFrame, batch_id: Column
    ) -> None:
        batched = where_not_null(revisions, *SAMPLE_KEY).withColumn("batch", batch_id)
        key_bytes = size_in_bytes_expr(batched.select(*SAMPLE_KEY, "batch"))
        revision_stats = summarise(
            batched,
            batches=collect_set("batch"),
            span=time_range(TIME),
            key_bytes=key_bytes,
        ).first()
        if not revision_stats.batches:
            return
        committed_step = self.counts.latest().version
        step_partitions = [
            (committed_step + 1 + i,) for i in range(len(revision_stats.batches))
        ]
        step = (
            committed_step
            + array_position(lit(sorted(revision_stats.batches)), col("batch"))
        ).cast("int")
        self.ledger.replace(
            self._news(
                batched.withColumn("step", step), revision_stats, committed_step
            ),
            step_partitions,
        )

        deltas = Store(
            self.spark, new_scratch_path(self.spark, "count-changes"), ["step"]
        )
        deltas.replace(
            _compute_count_deltas(
                samples, self.ledger.read(step_partitions), revision_stats
            )
        )
        for partition in step_partitions:
            self._add(deltas.read([partition]))

    def _news(
        self, revisions: DataFrame, revision_stats: Row, committed_step: int
    ) -> DataFrame:
        """Return a changelog row for each step that supersedes a sample, with its ``latest`` and any ``previous`` revision."""
        version = struct(
            "received_at", "revision_id", "retracted", *_LABEL_COLUMNS
        ).alias("latest")
        candidates = revisions.select(*SAMPLE_KEY, "step", version)
        if self.ledger.exists():
            committed = self.ledger.read((step,) for step in range(committed_step + 1))
            prior_revisions = _join_revised_keys(
                committed,
                revisions.select(*SAMPLE_KEY).distinct(),
                "left_semi",
                revision_stats,
            )
            candidates = candidates.union(
                prior_revisions.select(*SAMPLE_KEY, lit(committed_step), "latest")
            )
        # Pre-aggregate to one row per sample and step, so heavily revised samples do not skew the window.
        latest_per_step = summarise(
            candidates, [*SAMPLE_KEY, "step"], latest=F.max("latest")
        )
        prior_window = (
            Window.partitionBy(*SAMPLE_KEY)
            .orderBy("step")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_previous = latest_per_step.withColumn(
            "previous", F.max("latest").over(prior_window)
        ).filter(col("step") > committed_step)
        return with_previous.filter("previous IS NULL OR latest > previous")

    def _add(self, deltas: DataFrame) -> None:
        columns = [*_GROUP_KEY, "state", "n"]
        # Both inputs are already aggregated, so one shuffle on the group key serves both the sums and the shares.
        combined = (
            self.read()
            .select(columns)
            .union(deltas.select(columns))
            .repartition(*_GROUP_KEY)
        )
        self._write_counts(
            summarise(combined, [*_GROUP_KEY, "state"], n=F.sum("n")).filter("n != 0")
        )

    def _write_counts(self, counts: DataFrame) -> None:
        self.counts.replace(with_share_of_group(counts, _GROUP_KEY))


def _join_revised_keys(
    rows: DataFrame, keys: DataFrame, how: str, revision_stats: Row
) -> DataFrame:
    """Join stored rows to revised keys, using the time range and size bound in ``revision_stats`` to optimise the join."""
    rows_in_range = where_not_null(rows, *SAMPLE_KEY).filter(
        in_time_range(TIME, revision_stats.span)
    )
    return join_lookup(rows_in_range, keys, SAMPLE_KEY, how, revision_stats.key_bytes)


def _compute_count_deltas(
    samples: DataFrame, changelog: DataFrame, revision_stats: Row
) -> DataFrame:
    """Compute the count deltas for each step. A sample's first revision subtracts its originally loaded rows."""

    def build_deltas(version_column: str, sign: int) -> DataFrame:
        labels = [f"{version_column}.{label}" for label in _LABEL_COLUMNS]
        return changelog.filter(f"NOT {version_column}.retracted").select(
            "step", TIME, *labels, lit(sign).alias("n")
        )

    first_revisions = changelog.filter("previous IS NULL").select(*SAMPLE_KEY, "step")
    superseded = _join_revised_keys(
        samples.select(*SAMPLE_KEY, *_LABEL_COLUMNS),
        first_revisions,
        "inner",
        revision_stats,
    )
    deltas = (
        superseded.select("step", TIME, *_LABEL_COLUMNS, lit(-1).alias("n"))
        .unionByName(build_deltas("previous", -1))
        .unionByName(build_deltas("latest", 1))
    )
    return summarise(
        with_date_parts(deltas), ["step", *_GROUP_KEY, "state"], n=F.sum("n")
    )
