"""Data quality checks that select fish for analysis and quarantine all other rows with a rejection reason."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    when,
    zeroifnull,
)

from statecourse.operators.joins import join_lookup, join_selective_lookup
from statecourse.operators.revisions import summarise_copies
from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import count_by, summarise
from statecourse.protocol import DISTANCE, FISH_ID, STATES, TIME
from statecourse.sources.scratch import materialise, staged
from statecourse.sources.store import Store

VERDICT_OK = "ok"

_FISH_KEY = ("experiment", FISH_ID)
_SAMPLE_KEY = (TIME, *_FISH_KEY)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a fish must meet, in addition to having exactly one genotype."""

    # Minimum percentage of the experiment's timestamps at which the fish must have a usable sample.
    usable_percent: int = 90
    # A fish whose recording ends with this many motionless samples (one hour) is considered dead or lost.
    still_samples: int = 600


def with_rejection_reason(rows: DataFrame) -> DataFrame:
    """Add a ``reason`` column: ``missing_key`` for null keys, ``superseded`` for older duplicates, otherwise null."""
    keyed_rows = where_not_null(rows, *_SAMPLE_KEY)
    key_stats = summarise_copies(
        keyed_rows, ["experiment"], _last=F.max("row_id"), _copies=count("*")
    )
    duplicate_keys = key_stats.filter("_copies > 1").drop("_copies")
    has_null_key = greatest(*map(isnull, _SAMPLE_KEY))
    reason = when(has_null_key, "missing_key").when(
        col("row_id") < col("_last"), "superseded"
    )
    return (
        join_selective_lookup(rows, duplicate_keys, _SAMPLE_KEY, "left")
        .withColumn("reason", reason)
        .drop("_last")
    )


def compute_fish_verdicts(
    samples: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each fish's counts and first matching ``verdict``, given samples that passed the row-level checks.

    Of a fish's ``n`` samples, ``n_usable`` have a non-negative distance and a valid state, and ``n_still_end`` follow
    its last movement. ``n_expected`` is the number of distinct timestamps in its experiment.
    """
    fish_stats = materialise(
        summarise(
            samples,
            _FISH_KEY,
            n=count("*"),
            n_usable=count_if((col(DISTANCE) >= 0) & col("state").isin(*STATES)),
            last_moved=F.max(when(col(DISTANCE) > 0, col(TIME))),
        )
    )
    with_last_moved = join_lookup(
        samples, fish_stats.select(*_FISH_KEY, "last_moved"), _FISH_KEY
    )
    still_counts = count_by(
        with_last_moved.filter(isnull("last_moved") | (col(TIME) > col("last_moved"))),
        _FISH_KEY,
        "n_still",
    )
    genotype_counts = summarise(
        samples, _FISH_KEY, n_genotypes=count_distinct("genotype")
    )
    expected_counts = summarise(
        samples, ["experiment"], n_expected=count_distinct(TIME)
    )
    verdict = (
        when(col("n_genotypes") != 1, "unclear_genotype")
        .when(
            100 * col("n_usable") < thresholds.usable_percent * col("n_expected"),
            "incomplete",
        )
        .when(col("n_still") >= thresholds.still_samples, "stopped_moving")
        .otherwise(VERDICT_OK)
    )
    metrics = (
        join_lookup(fish_stats, expected_counts, ["experiment"])
        .join(genotype_counts, list(_FISH_KEY))
        .join(still_counts, list(_FISH_KEY), "left")
    )
    count_columns = [
        "n",
        "n_usable",
        "n_expected",
        zeroifnull("n_still").alias("n_still_end"),
    ]
    return metrics.select(*_FISH_KEY, *count_columns, verdict.alias("verdict"))


class QualityGate:
    """Writes per-fish ``verdicts``, the ``accepted`` samples of passing fish, and all other rows to ``quarantine``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.verdicts = Store(spark, f"{base_dir}/verdicts")
        self.accepted = Store(spark, f"{base_dir}/accepted")
        self.quarantine = Store(spark, f"{base_dir}/quarantine")

    def run(
        self,
        observations: DataFrame,
        thresholds: QualityThresholds = QualityThresholds(),
    ) -> DataFrame:
        """Route each row, unchanged, to either ``accepted`` or ``quarantine``, and return the verdicts.

        A quarantined row's ``reason`` is its row-level failure, if any, or else its fish's verdict. A rerun overwrites
        all three tables. The verdicts are committed last, so they serve as the completion marker.
        """
        checked_rows = staged(with_rejection_reason(observations), "checked-rows")
        verdicts = materialise(
            compute_fish_verdicts(checked_rows.filter("reason IS NULL"), thresholds)
        )
        rejected_fish = verdicts.filter(col("verdict") != VERDICT_OK).select(
            *_FISH_KEY, col("verdict").alias("_verdict")
        )
        flagged_rows = join_lookup(
            checked_rows, rejected_fish, _FISH_KEY, "left"
        ).withColumn("reason", coalesce("reason", "_verdict"))
        self.accepted.replace(
            flagged_rows.filter("reason IS NULL").drop("reason", "_verdict")
        )
        self.quarantine.replace(
            flagged_rows.filter("reason IS NOT NULL").drop("_verdict")
        )
        self.verdicts.replace(verdicts)
        return self.verdicts.read()
