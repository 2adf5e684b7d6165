"""Detect duplicate exports by content rather than file name, so that no file is counted twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    min_by,
    nullif,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from statecourse.operators.joins import join_lookup, salted_join
from statecourse.operators.summaries import count_by, summarise
from statecourse.sources.exports import EXPORT_FIELDS, export_records
from statecourse.sources.scratch import materialise, staged
from statecourse.sources.store import Store

VERDICT_RESENT = "resent"


def classify_exports(lines: DataFrame) -> DataFrame:
    """Classify each export's ``verdict`` as ``empty``, ``new``, ``overlapping`` or ``resent``.

    ``n_records`` counts its distinct records and ``n_seen`` those already present in an earlier export. Exports are
    ordered by their lowest ``line_id``. ``main_source`` is the export that introduced most of the duplicate records,
    with ties going to the earliest.

    Records are equal if their unquoted fields match. Only their SHA-256 digests are shuffled, and each is joined only
    to its first occurrence, which avoids comparing exports pairwise.
    """
    files = materialise(summarise(lines, ["file_name"], arrival=F.min("line_id")))
    digest = unhex(sha2(concat_ws("\n", *EXPORT_FIELDS), 256)).alias("record")
    records = join_lookup(
        export_records(lines).select("file_name", digest), files, ["file_name"]
    )
    distinct_records = staged(records.select("record", "arrival").distinct(), "records")

    record_origins = summarise(
        distinct_records, ["record"], origin=F.min("arrival"), n_files=count("*")
    )
    records_with_origin = salted_join(
        distinct_records, record_origins.filter("n_files > 1"), ["record"], "left"
    )
    counts = summarise(
        count_by(
            records_with_origin,
            ["arrival", nullif("origin", "arrival").alias("source")],
        ),
        ["arrival"],
        n_records=F.sum("n"),
        n_seen=F.sum(when(col("source").isNotNull(), col("n"))),
        source=min_by("source", struct(isnull("source"), -col("n"), "source")),
    )
    verdict = (
        when(isnull("n_records"), "empty")
        .when(isnull("n_seen"), "new")
        .when(col("n_seen") < col("n_records"), "overlapping")
        .otherwise(VERDICT_RESENT)
    )
    report = join_lookup(
        files.join(counts, "arrival", "left"),
        files.toDF("main_source", "source"),
        ["source"],
        "left",
    )
    count_cols = (zeroifnull(name).alias(name) for name in ("n_records", "n_seen"))
    return report.select(
        "file_name", *count_cols, "main_source", verdict.alias("verdict")
    )


class ResendScreen:
    """Quarantine lines of resent exports in ``set_aside``, keep the rest in ``accepted``, and record ``verdicts``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.accepted = Store(spark, f"{base_path}/accepted")
        self.set_aside = Store(spark, f"{base_path}/set_aside")
        self.verdicts = Store(spark, f"{base_path}/verdicts")

    def run(self, lines: DataFrame) -> DataFrame:
        """Write each line unchanged to either ``accepted`` or ``set_aside``, and return the per-export verdicts.

        A rerun overwrites all three tables. The verdicts are committed last, so they act as the completion marker.
        """
        verdicts = materialise(classify_exports(lines))
        resent_files = verdicts.filter(col("verdict") == VERDICT_RESENT).select(
            "file_name"
        )
        self.accepted.replace(
            join_lookup(lines, resent_files, ["file_name"], "left_anti")
        )
        self.set_aside.replace(
            join_lookup(lines, resent_files, ["file_name"], "left_semi")
        )
        self.verdicts.replace(verdicts)
        return self.verdicts.read()
