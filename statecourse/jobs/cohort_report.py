"""Time series report for a single cohort at three time scales."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from statecourse.operators.charts import line_series, time_envelope
from statecourse.operators.rows import where_date_part, where_equal
from statecourse.protocol import DETAIL_DAY, DISTANCE, TIME, WILD_TYPE
from statecourse.sources.scratch import cached
from statecourse.sources.store import save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CohortReport:
    """Row counts before and after the cohort filter, and the three saved time series."""

    rows_before: int
    rows_after: int
    raw: DataFrame
    hourly: DataFrame
    one_day: DataFrame


def write_cohort_report(
    samples: DataFrame, output_dir: str, cohort: str = WILD_TYPE, day: int = DETAIL_DAY
) -> CohortReport:
    """Write the cohort's raw time series, its hourly envelope, and the series for one day of the month."""
    rows_before, rows_after = samples.agg(
        count("*"), count_if(col("genotype") == cohort)
    ).first()
    log.info("cohort %s has %d of the %d rows", cohort, rows_after, rows_before)
    with cached(
        where_equal(samples, "genotype", cohort).select("row_id", TIME, DISTANCE)
    ) as cohort_df:
        return CohortReport(
            rows_before,
            rows_after,
            raw=save_table(line_series(cohort_df), f"{output_dir}/raw"),
            hourly=save_table(time_envelope(cohort_df), f"{output_dir}/hourly"),
            one_day=save_table(
                line_series(where_date_part(cohort_df, "day", day)),
                f"{output_dir}/one_day",
            ),
        )
