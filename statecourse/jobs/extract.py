"""Jobs that ingest raw CSV exports into analysis-ready tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from statecourse.operators.inspection import crosstab
from statecourse.operators.ordering import with_file_order
from statecourse.operators.rows import (
    require_columns,
    drop_columns,
    where_month,
    with_date_parts,
)
from statecourse.protocol import NIGHT_BANDS, RAW_ONLY_COLUMNS, STUDY_MONTH
from statecourse.sources.csv_files import read_csv_as_text
from statecourse.sources.exports import (
    EXPORT_FIELDS,
    export_samples,
    read_export_lines,
    typed_sample,
)
from statecourse.sources.scratch import cached
from statecourse.sources.store import Store, save_table
from statecourse.sources.tables import (
    SAMPLE_COLUMNS,
    SCHEMAS,
    read_table,
    table_path,
    write_date_partitioned,
)

log = logging.getLogger(__name__)


class MonthExtract:
    """Writes one month of samples as CSV to ``subset``, and their genotype-by-experiment counts to ``design``.

    Use a ``Study`` to keep both up to date as exports are added or removed.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.subset = Store(spark, f"{base_dir}/subset", file_format="csv")
        self.design = Store(spark, f"{base_dir}/design", file_format="csv")

    def run(
        self, exports_dir: str, month: int = STUDY_MONTH, year: int | None = None
    ) -> DataFrame:
        """Extract the given month, across all years by default, and return the subset read back from storage.

        A rerun overwrites both outputs. The subset is committed last, so it serves as the completion marker.
        """
        with cached(
            where_month(
                export_samples(read_export_lines(self.spark, exports_dir)), month, year
            )
        ) as samples:
            self.design.replace(crosstab(samples, "genotype", "experiment"))
            self.subset.replace(drop_columns(samples, *RAW_ONLY_COLUMNS))
        log.info(
            "the month is in %s, and its design counts in %s",
            self.subset.path,
            self.design.path,
        )
        return self.subset.read()


@dataclass(frozen=True)
class LoadReport:
    """A loaded table with its row count and column types."""

    table: DataFrame
    n_rows: int
    column_types: dict[str, str]


def load_observations(
    spark: SparkSession, exports_dir: str, table_dir: str
) -> LoadReport:
    """Write all export records as typed Parquet, adding ``day``, ``hour`` and ``minute`` columns."""
    table = save_table(
        with_date_parts(export_samples(read_export_lines(spark, exports_dir))),
        table_dir,
    )
    report = LoadReport(table, table.count(), dict(table.dtypes))
    log.info(
        "loaded %d rows into %s as %s", report.n_rows, table_dir, report.column_types
    )
    return report


def import_samples(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Import a tidy CSV file or directory into a new data directory that the named analyses can read.

    Columns are matched by header in any order, using either the export names or this library's names. Missing
    columns are filled with null. ``row_id`` follows file order, and the night bands come from the protocol.
    The table is written with ``write_date_partitioned``.
    """
    raw_df = with_file_order(read_csv_as_text(spark, csv_path).drop("row_id"))
    column_mapping = dict(
        zip(SAMPLE_COLUMNS + EXPORT_FIELDS, EXPORT_FIELDS * 2, strict=True)
    )
    renamed_df = raw_df.withColumnsRenamed(column_mapping)
    require_columns(renamed_df, ["time"])
    missing_columns = {
        field: lit(None).cast("string")
        for field in EXPORT_FIELDS
        if field not in renamed_df.columns
    }
    typed_df = renamed_df.withColumns(missing_columns).select(
        "row_id", typed_sample().alias("sample")
    )
    write_date_partitioned(typed_df.select("row_id", "sample.*"), data_dir)
    night_bands = spark.createDataFrame(NIGHT_BANDS, SCHEMAS["night_bands"])
    night_bands.coalesce(1).write.parquet(table_path(data_dir, "night_bands"))
    return read_table(spark, data_dir, "observations")
