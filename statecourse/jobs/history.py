"""Version history of samples (SCD Type 2), for point-in-time reconstruction of the working table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from statecourse.operators.joins import (
    join_lookup,
    join_selective_lookup,
    join_on,
    estimate_size_in_bytes,
)
from statecourse.operators.ordering import with_row_number
from statecourse.operators.revisions import deduplicate_samples
from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import summarise
from statecourse.protocol import FISH_ID, SAMPLE_KEY, TIME
from statecourse.sources.scratch import staged
from statecourse.sources.store import Store
from statecourse.sources.tables import SAMPLE_COLUMNS

_VALUE_COLUMNS = tuple(column for column in SAMPLE_COLUMNS if column not in SAMPLE_KEY)
_HISTORY_COLUMNS = (
    FISH_ID,
    TIME,
    "version_no",
    "revision_id",
    "valid_from",
    "valid_to",
    "retracted",
    *_VALUE_COLUMNS,
)


def build_sample_versions(samples: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each sample's versions: its last-loaded row, if any, then its distinct revisions in order of receipt.

    A version is valid over ``[valid_from, valid_to)``; null means unbounded. Ties on receipt time are broken by
    ``revision_id``. Rows with a null fish id or timestamp are ignored. Each version is matched to the next by a
    self-join on row number rather than a window, so heavily revised samples do not cause skew.
    Only samples that may have been revised are shuffled more than once.
    """
    deduplicated = (
        where_not_null(revisions, *SAMPLE_KEY)
        .distinct()
        .withColumnRenamed("received_at", "valid_from")
    )
    numbered = with_row_number(deduplicated, [*SAMPLE_KEY, "valid_from", "revision_id"])
    first_revisions = staged(
        summarise(
            numbered, SAMPLE_KEY, start=F.min("place"), valid_to=F.min("valid_from")
        ),
        "revised",
    )

    joined = join_selective_lookup(
        where_not_null(samples, *SAMPLE_KEY),
        first_revisions,
        SAMPLE_KEY,
        "left",
        estimate_size_in_bytes(first_revisions),
    )
    originals = deduplicate_samples(joined.drop("start"))
    originals = originals.withColumns({"version_no": lit(1), "retracted": lit(False)})

    # An original row takes the row number just before its sample's first revision.
    original_offsets = where_not_null(joined, "start").selectExpr(
        *SAMPLE_KEY, "start - 1 AS start"
    )
    offsets = staged(
        summarise(
            first_revisions.drop("valid_to").unionByName(original_offsets),
            SAMPLE_KEY,
            start=F.min("start"),
        ),
        "starts",
    )
    end_times = numbered.selectExpr(
        *SAMPLE_KEY, "place - 1 AS place", "valid_from AS valid_to"
    )
    revised = join_lookup(
        numbered, offsets, SAMPLE_KEY, lookup_bytes=estimate_size_in_bytes(offsets)
    )
    revised = join_on(revised, end_times, [*SAMPLE_KEY, "place"], "left")
    revised = revised.withColumn("version_no", col("place") - col("start") + 1)
    return revised.unionByName(originals, allowMissingColumns=True).select(
        *_HISTORY_COLUMNS
    )


class SampleHistory:
    """History table that persists the output of ``build_sample_versions``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.store = Store(spark, base_dir)

    def build(self, samples: DataFrame, revisions: DataFrame) -> DataFrame:
        """Overwrite the history table and return it read back from storage."""
        self.store.replace(build_sample_versions(samples, revisions))
        return self.store.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the non-retracted sample versions that were valid at a UTC timestamp."""
        as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
        not_expired = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
        return (
            self.store.read()
            .filter(has_started & not_expired & ~col("retracted"))
            .select("revision_id", *SAMPLE_COLUMNS)
        )
