"""Exact deduplication against a persistent index of text digests, implemented entirely in Spark SQL."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, sha2, unhex

from statecourse.functions.columns import with_pushdown_barrier
from statecourse.llm.corpus import filter_by_verdicts, text_hash, text_or_empty
from statecourse.operators.joins import salted_join
from statecourse.session import get_shuffle_partitions
from statecourse.sources.folders import Folder
from statecourse.sources.scratch import materialise

_BUCKETS_FILE = "_buckets"


class DigestIndex:
    """Persistent mapping from each text's SHA-256 ``digest`` to the ``keep_id`` of its canonical document.

    The index is a Parquet table at ``path``, bucketed and sorted by digest, so joins shuffle only the new data.
    The number of ``buckets`` is fixed at creation and defaults to the number of shuffle partitions. Later
    sessions can reopen the index by path. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.exists(_BUCKETS_FILE):
            folder.create_text(
                _BUCKETS_FILE, str(buckets or get_shuffle_partitions(spark))
            )
        self.buckets = int(folder.read_text(_BUCKETS_FILE))
        if buckets not in (None, self.buckets):
            raise ValueError(f"the index at {path} has {self.buckets} buckets")
        self.spark = spark
        self.table = (
            f"digest_index_{hashlib.sha256(folder.uri.encode()).hexdigest()[:16]}"
        )
        location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )

    def read(self) -> DataFrame:
        """Refresh the table and return all index entries."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return entries for the ``digests`` (doc_id, digest) not yet indexed, using a sort-merge anti-join."""
        entries = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        # While the index is small, Catalyst would push the join below the aggregate, where a digest can be a hot key.
        partitioned = entries.withColumn(
            "digest", with_pushdown_barrier(col("digest"))
        ).repartition(self.buckets, "digest")
        return partitioned.join(self.read().hint("merge"), "digest", "left_anti")

    def add(self, digests: DataFrame) -> None:
        """Append the ``unseen`` entries. This is idempotent, so it is safe to retry after a failure."""
        self.unseen(digests).write.insertInto(self.table)

    def copy_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new ``path`` with one sorted file per bucket, leaving this index unchanged.

        Every append adds a file to each bucket. Use this to compact small files or to increase ``buckets``.
        """
        new_index = DigestIndex(self.spark, path, buckets or self.buckets)
        new_index.add(self.read().withColumnRenamed("keep_id", "doc_id"))
        return new_index


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, batches: int = 1
) -> DataFrame:
    """Add the texts of ``docs`` to the index and return a deduplication verdict for each row.

    The output columns are ``doc_id``, ``keep_id`` (the canonical document), ``group_size`` (the number of rows
    in ``docs`` with that text), ``kept``, ``text_sha256`` and ``text_hash``. Texts must match exactly, and null
    is treated as empty. A text that is already indexed keeps its canonical document. Otherwise the largest
    ``doc_id`` is chosen, and a null id only if there is no other. Duplicate rows get the same verdict. Other
    input columns are ignored. Empty input returns no verdicts and leaves the index unchanged.

    A large backfill can be split into ``batches`` that are appended separately, so a failure loses only one
    batch. Batches run in descending id order, so the result does not depend on their number.
    """
    digests = materialise(
        docs.select(
            "doc_id", text_hash(), unhex(sha2(text_or_empty(), 256)).alias("digest")
        )
    )
    remaining = digests
    if batches > 1:
        quantiles = [batch / batches for batch in range(batches - 1, 0, -1)]
        for cutoff in (
            digests.agg(percentile_approx("doc_id", quantiles, 100 * batches)).first()[
                0
            ]
            or []
        ):
            above_cutoff = (col("doc_id") > cutoff).eqNullSafe(True)
            index.add(remaining.filter(above_cutoff))
            remaining = remaining.filter(~above_cutoff)
    index.add(remaining)

    group_sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
    groups = group_sizes.join(index.read().hint("merge"), "digest")
    return salted_join(digests, groups, ["digest"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, batches: int = 1
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, unchanged, with one row per distinct id and text."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs, index, batches))
