"""Normalize the flat working table into experiment and fish dimension tables and a samples fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct

from statecourse.operators.joins import join_lookup
from statecourse.operators.ordering import with_row_number
from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import count_by, summarise
from statecourse.protocol import FISH_ID
from statecourse.sources.scratch import materialise
from statecourse.sources.store import Store

_MANIFEST_SCHEMA = "table_name string, version int, n_rows bigint, columns array<struct<name: string, type: string>>"


class ReleaseIntegrityError(RuntimeError):
    """Raised when the release tables violate referential integrity or do not match the manifest."""


def _with_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """Assign surrogate keys in ``first_row`` order, so rows loaded later never change existing keys."""
    return with_row_number(df, ["first_row"], name=key_col).select(
        key_col, *df.drop("first_row").columns
    )


class StudyRelease:
    """A study's ``experiments``, ``fish`` and ``samples`` tables, with a ``manifest`` of schemas and row counts."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.tables = {
            name: Store(spark, f"{base_path}/{name}")
            for name in ("experiments", "fish", "samples")
        }
        self.experiments, self.fish, self.samples = self.tables.values()
        self.manifest = Store(spark, f"{base_path}/manifest")

    def publish(self, observations: DataFrame) -> None:
        """Normalize the observations and overwrite any previous release.

        The manifest is written only after the foreign keys are validated. Experiment and fish keys start at 1 in order
        of first appearance, and a null name gets a null key. ``fish_genotype`` is the fish's most frequent genotype,
        with ties broken by first appearance.
        """
        group_cols = ["experiment", FISH_ID, "genotype"]
        counts = materialise(
            summarise(observations, group_cols, n=count("*"), first_row=F.min("row_id"))
        )
        first_row = F.min("first_row")
        experiments = summarise(
            where_not_null(counts, "experiment"), ["experiment"], first_row=first_row
        )
        genotype_counts = summarise(
            where_not_null(counts, FISH_ID),
            [FISH_ID, "genotype"],
            n=F.sum("n"),
            first_row=first_row,
        )
        modal_genotype = min_by(
            "genotype", struct(isnull("genotype"), -col("n"), "first_row")
        )
        self.experiments.replace(_with_surrogate_key(experiments, "experiment_no"))
        self.fish.replace(
            _with_surrogate_key(
                summarise(
                    genotype_counts,
                    [FISH_ID],
                    fish_genotype=modal_genotype,
                    first_row=first_row,
                ),
                "fish_no",
            )
        )

        fact_df = join_lookup(
            observations, self.experiments.read(), ["experiment"], "left"
        ).drop("experiment")
        self.samples.replace(
            join_lookup(
                fact_df, self.fish.read().drop("fish_genotype"), [FISH_ID], "left"
            ).drop(FISH_ID)
        )
        self.check_links()
        manifest_rows = [
            (name, store.latest().version, store.read().count(), store.read().dtypes)
            for name, store in self.tables.items()
        ]
        self.manifest.replace(
            self.spark.createDataFrame(manifest_rows, _MANIFEST_SCHEMA).coalesce(1)
        )

    def check_links(self) -> None:
        """Raise ``ReleaseIntegrityError`` unless every non-null foreign key matches exactly one dimension row."""
        foreign_keys = materialise(
            self.samples.read().select("experiment_no", "fish_no").distinct()
        )
        for key_col, dimension in {
            "experiment_no": self.experiments,
            "fish_no": self.fish,
        }.items():
            unique_keys = count_by(dimension.read(), [key_col]).filter("n = 1")
            violation = (
                where_not_null(foreign_keys, key_col)
                .select(key_col)
                .distinct()
                .join(unique_keys, key_col, "left_anti")
                .first()
            )
            if violation:
                raise ReleaseIntegrityError(
                    f"{key_col} {violation[0]} does not have exactly one entry in {dimension.path}"
                )

    def rebuild(self) -> DataFrame:
        """Join the three stored tables back into the working table, with both surrogate keys and ``fish_genotype``.

        Raises ``ReleaseIntegrityError`` if a table's version differs from the manifest, e.g. after a partial publish.
        """
        for entry in self.manifest.read().collect():
            if self.tables[entry.table_name].latest().version != entry.version:
                raise ReleaseIntegrityError(
                    f"the {entry.table_name} have changed since the manifest was written"
                )
        samples = self.samples.read()
        joined_df = join_lookup(samples, self.fish.read(), ["fish_no"], "left")
        joined_df = join_lookup(
            joined_df, self.experiments.read(), ["experiment_no"], "left"
        )
        leading_cols = ["row_id", "experiment_no", "fish_no", "fish_genotype"]
        return joined_df.select(
            *leading_cols, *samples.drop(*leading_cols).columns, "experiment", FISH_ID
        )
