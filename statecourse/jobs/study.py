"""Incremental end-to-end study pipeline, from raw exports to chart tables.

Samples are processed once, when their export is ingested: they are written to the monthly subset and the raw time
course, then pre-aggregated. These outputs are partitioned by lot (see ``deliveries``). The chart tables are built
from the aggregates.
"""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from statecourse.functions.times import HOUR, MINUTE, ONE_DAY
from statecourse.jobs.deliveries import LOT, Delivery, ExportLedger, delivery_tag
from statecourse.operators import share_charts, tallies
from statecourse.operators.inspection import crosstab
from statecourse.operators.ordering import with_row_number
from statecourse.operators.rows import drop_columns, where_month
from statecourse.protocol import RAW_ONLY_COLUMNS, STUDY_MONTH, TIME
from statecourse.sources.exports import export_samples
from statecourse.sources.scratch import cached
from statecourse.sources.store import Store

log = logging.getLogger(__name__)

HEADLINE_TABLE = "state_share_across_days"

# Aggregate name -> (time bucket width, grouping columns).
AGGREGATE_SPECS = {
    "minutes": (MINUTE, ("genotype", "daytime", "state")),
    "tracks": (HOUR, ("genotype", "state", "track_id")),
    "experiments": (ONE_DAY, ("genotype", "experiment")),
}

# Chart table name -> (source aggregate, transform).
CHART_TABLES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "design": (
        "experiments",
        partial(crosstab, rows="genotype", columns="experiment", weight="n"),
    ),
    "hourly_activity": ("minutes", tallies.hourly_activity),
    "hourly_activity_by_cohort": ("minutes", tallies.shaded_hourly_activity),
    "time_envelope": ("minutes", tallies.time_envelope),
    "state_share_pooled": ("minutes", partial(share_charts.pooled, weight="n")),
    "state_share_day_night": ("minutes", partial(share_charts.day_night, weight="n")),
    HEADLINE_TABLE: ("minutes", partial(share_charts.across_days, weight="n")),
    "state_share_minutes_daily": (
        "minutes",
        partial(share_charts.minutes_daily, weight="n"),
    ),
    "state_share_minutes_then_days": (
        "minutes",
        partial(share_charts.minutes_then_days, weight="n"),
    ),
    "time_in_state": ("tracks", partial(share_charts.time_in_state, weight="n")),
    "state_share_across_individuals": (
        "tracks",
        partial(share_charts.across_individuals, weight="n"),
    ),
    "state_share_individuals_daily": (
        "tracks",
        partial(share_charts.individuals_daily, weight="n"),
    ),
    "state_share_individuals_then_days": (
        "tracks",
        partial(share_charts.individuals_then_days, weight="n"),
    ),
}

_MAX_CONCURRENT_TABLES = 4


class IncrementalAggregate:
    """An incrementally maintained aggregate, with per-lot partials in ``by_lot`` and their rollup in ``total``."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        bucket_width: timedelta,
        labels: tuple[str, ...],
    ):
        self.width, self.labels = bucket_width, labels
        self.by_lot = Store(spark, f"{base_path}/by_lot", LOT)
        self.total = Store(spark, f"{base_path}/total")

    def take(self, delivery: Delivery, samples: DataFrame) -> None:
        """Merge a delivery's samples into the total, or recompute it from the remaining lots if any are withdrawn."""
        partial_aggs = delivery.write(
            self.by_lot, tallies.tally(samples, self.width, [*self.labels, *LOT])
        )
        if delivery.withdrawn == [] and self.total.latest().tag == delivery_tag(
            delivery.number - 1
        ):
            partial_aggs = partial_aggs.drop(*LOT).unionByName(self.total.read())
        else:
            partial_aggs = self.by_lot.read()
        self.total.replace(
            tallies.merge_tallies(partial_aggs, [TIME, *self.labels]),
            tag=delivery_tag(delivery.number),
        )


class Study:
    """The stored tables for one month's study, including a ``Store`` for each entry in ``CHART_TABLES``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.ledger = ExportLedger(spark, f"{base_path}/ledger")
        self.subset = Store(spark, f"{base_path}/subset", LOT, "csv")
        self.points = Store(spark, f"{base_path}/raw_timecourse", LOT)
        self.tallies = {
            name: IncrementalAggregate(spark, f"{base_path}/tallies/{name}", *spec)
            for name, spec in AGGREGATE_SPECS.items()
        }
        self.charts = {
            name: Store(spark, f"{base_path}/{name}") for name in CHART_TABLES
        }

    def refresh(
        self, exports_dir: str, month: int = STUDY_MONTH, start_over: bool = False
    ) -> None:
        """Incrementally refresh all tables, detecting changed exports by file name, size and modification time.

        The result matches a full recompute, apart from floating-point rounding in sums. An interrupted run is
        completed by the next one. Nothing is written if no export has changed and no table is missing.
        """
        last_load_complete = all(
            self._is_current(aggregate.total) for aggregate in self.tallies.values()
        )
        delivery = self.ledger.next_delivery(
            exports_dir, f"month {month}", last_load_complete, start_over
        )
        if delivery:
            self._load(delivery, month)
        stale_charts = [
            name for name, store in self.charts.items() if not self._is_current(store)
        ]
        self._run_together(partial(self._write_chart, name) for name in stale_charts)

    def samples(self) -> DataFrame:
        """Read the monthly subset from its CSV files."""
        return self.subset.read().drop(*LOT)

    def raw_timecourse(self) -> DataFrame:
        """Return all samples with a chronological ``point_index``.

        Ties are broken by column values because export order is not preserved. The index is computed on read, since
        one late-arriving sample would shift every subsequent index.
        """
        points = self.points.read().drop(*LOT)
        return with_row_number(points, points.columns, name="point_index")

    def _is_current(self, store: Store) -> bool:
        return store.latest().tag == delivery_tag(self.ledger.last_number())

    def _load(self, delivery: Delivery, month: int) -> None:
        """Ingest a delivery. Totals are written after the lot partitions, so they act as the completion marker."""
        with cached(
            where_month(export_samples(delivery.lines(), LOT), month)
        ) as records:
            subset = delivery.write(
                self.subset, drop_columns(records, *RAW_ONLY_COLUMNS)
            )
            self.tallies["experiments"].take(delivery, records)
        points = delivery.write(self.points, subset)
        self._run_together(
            partial(self.tallies[name].take, delivery, points)
            for name in ("minutes", "tracks")
        )
        log.info("loaded delivery %d from %s", delivery.number, delivery.folder)

    def _write_chart(self, name: str) -> None:
        aggregate_name, transform = CHART_TABLES[name]
        self.charts[name].replace(
            transform(self.tallies[aggregate_name].total.read()),
            tag=delivery_tag(self.ledger.last_number()),
        )
        log.info("wrote %s", self.charts[name].path)

    def _run_together(self, writes: Iterable[Callable[[], None]]) -> None:
        """Run writes concurrently to keep cores busy, as the tables are small and their final stages have few tasks."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
            for future in [
                pool.submit(inheritable_thread_target(self.spark)(write))
                for write in writes
            ]:
                future.result()


def run_study(
    spark: SparkSession,
    exports_dir: str,
    output_dir: str,
    month: int = STUDY_MONTH,
    resume: bool = True,
) -> DataFrame:
    """Create or refresh the ``Study`` in ``output_dir`` and return its headline table.

    Pass ``resume=False`` to force a full refresh.
    """
    study = Study(spark, output_dir)
    study.refresh(exports_dir, month, start_over=not resume)
    return study.charts[HEADLINE_TABLE].read()
