"""Streaming per-experiment agreement between the original and re-scored sleep states."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from statecourse.operators.joins import join_lookup
from statecourse.operators.rows import where_not_null, with_date_parts
from statecourse.operators.summaries import summarise
from statecourse.protocol import SAMPLE_KEY, SLEEP, WAKE
from statecourse.sources.change_log import ChangeLog
from statecourse.streaming.live_table import StreamingStoreTable

# Maps each confusion matrix cell to its (observed state, revised state).
_CONFUSION_MATRIX_CELLS = {
    "n_stay_asleep": (SLEEP, SLEEP),
    "n_to_wake": (SLEEP, WAKE),
    "n_to_sleep": (WAKE, SLEEP),
    "n_stay_awake": (WAKE, WAKE),
}
_COUNT_COLUMNS = ("n_pairs", "n_retracted", *_CONFUSION_MATRIX_CELLS)
_SIDE_COLUMNS = ("observed", "revised")


def build_paired_stream(samples_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Union both streams into the ``RescoringAgreement`` input, which uses each sample's highest version per side."""
    observed = struct("row_id", "state", "experiment").alias("observed")
    revised = struct("received_at", "revision_id", "retracted", "state").alias(
        "revised"
    )
    observed_df = samples_df.select(*SAMPLE_KEY, observed)
    revised_df = revisions_df.select(*SAMPLE_KEY, revised)
    return where_not_null(
        observed_df.unionByName(revised_df, allowMissingColumns=True), *SAMPLE_KEY
    )


class RescoringAgreement(StreamingStoreTable):
    """Per-experiment counts of revised samples and their state changes, with Cohen's ``kappa``.

    A sample and its revision can arrive in either order with unbounded delay, and either can be superseded, so versions
    from both streams are stored in a change log partitioned by date. Each batch looks up the logged versions of its
    samples, subtracts the previous pairs from the counts and adds the new pairs.
    """

    schema = """experiment string, n_pairs bigint, n_retracted bigint, n_compared bigint,
        n_to_wake bigint, n_to_sleep bigint, kappa double"""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.versions = ChangeLog(
            spark, f"{base_path}/versions", _keep_latest_versions, ["sample_date"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_date_parts(stream_df, "sample_date")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Update the counts first, as they need the pre-batch log. Commit tags make both writes idempotent on replay.
        tag = f"batch {batch_id}"
        if self.store.latest().tag != tag:
            counts_df = self._changes(batch_df)
            if self.exists():
                counts_df = counts_df.unionByName(
                    self.store.read().select(counts_df.columns)
                )
            totals_df = summarise(
                counts_df,
                ["experiment"],
                **{name: F.sum(name) for name in _COUNT_COLUMNS},
            )
            self.store.replace(_with_kappa(totals_df.filter("n_pairs > 0")), tag=tag)
        self.versions.add(batch_df, tag)

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return ``_COUNT_COLUMNS`` deltas for each affected pair: +1 for its new version, -1 for its previous one."""
        versions_df = batch_df.withColumn("logged", lit(False))
        log_store = self.versions.store
        if log_store.exists():
            keys_df = batch_df.select(*SAMPLE_KEY).distinct()
            logged_df = join_lookup(
                log_store.read(log_store.partitions_of(batch_df)),
                keys_df,
                SAMPLE_KEY,
                "left_semi",
            )
            versions_df = versions_df.unionByName(
                logged_df.withColumn("logged", lit(True))
            )

        def build_pair(condition: Column, sign: int) -> Column:
            return struct(
                lit(sign).alias("sign"),
                *(F.max(when(condition, col(s))).alias(s) for s in _SIDE_COLUMNS),
            )

        grouped_df = summarise(
            versions_df,
            SAMPLE_KEY,
            pairs=array(build_pair(lit(True), 1), build_pair(col("logged"), -1)),
        )
        pairs_df = where_not_null(grouped_df.select(inline("pairs")), *_SIDE_COLUMNS)
        is_retracted = col("revised.retracted")
        conditions = {"n_pairs": lit(True), "n_retracted": is_retracted}
        for name, (old_state, new_state) in _CONFUSION_MATRIX_CELLS.items():
            conditions[name] = (
                ~is_retracted
                & (col("observed.state") == old_state)
                & (col("revised.state") == new_state)
            )
        delta_columns = (
            when(condition, col("sign")).otherwise(0).alias(name)
            for name, condition in conditions.items()
        )
        return pairs_df.select("observed.experiment", *delta_columns)


def _keep_latest_versions(rows: DataFrame) -> DataFrame:
    return summarise(
        rows,
        [*SAMPLE_KEY, "sample_date"],
        **{side: F.max(side) for side in _SIDE_COLUMNS},
    )


def _with_kappa(counts_df: DataFrame) -> DataFrame:
    # In this binary form of kappa, the denominator is exactly zero if no pairs are compared or chance agreement is 1.
    a, b, c, d = (col(name).cast("double") for name in _CONFUSION_MATRIX_CELLS)
    kappa = try_divide(2 * (a * d - b * c), (a + b) * (b + d) + (a + c) * (c + d))
    return counts_df.withColumns(
        {"n_compared": sum(map(col, _CONFUSION_MATRIX_CELLS)), "kappa": kappa}
    )
