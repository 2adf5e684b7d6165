"""Checks on the balance of genotypes across experiments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, try_divide, when

from statecourse.functions import stats
from statecourse.functions.arithmetic import clamp
from statecourse.functions.columns import as_column
from statecourse.operators.inspection import wide_crosstab
from statecourse.operators.rows import where_not_null
from statecourse.operators.sleep import MIN_P_VALUE
from statecourse.operators.summaries import summarise
from statecourse.protocol import FISH_ID, GENOTYPES
from statecourse.sources.scratch import materialise


def count_fish_per_experiment(
    samples: DataFrame, genotypes: Sequence[str] = GENOTYPES
) -> DataFrame:
    """Count the fish per experiment, with a column for each of ``genotypes`` (e.g. ``n_wt``) plus ``n_other``.

    Each fish is counted under its first non-null genotype.
    """
    first_genotype = min_by(
        "genotype", when(col("genotype").isNotNull(), col("row_id"))
    )
    fish_df = summarise(
        where_not_null(samples, "experiment", FISH_ID),
        ["experiment", FISH_ID],
        genotype=first_genotype,
    )
    return wide_crosstab(
        fish_df,
        "experiment",
        "genotype",
        {f"n_{name.lower()}": name for name in genotypes},
        "n_other",
    )


def with_balance_test(crosstab: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Add Pearson's ``chi_square`` and its ``p_value``, testing each row's counts against all other rows combined.

    Both are null if the row, the other rows or any of ``count_cols`` sum to zero.
    """
    crosstab, counts = materialise(crosstab), list(map(as_column, count_cols))
    column_totals = [total or 0 for total in crosstab.agg(*map(F.sum, counts)).first()]
    row_share = try_divide(sum(counts), lit(sum(column_totals)))

    def chi_square_term(observed: Column, total: int) -> Column:
        # This row and the remaining rows have equal and opposite residuals, so one term covers both cells of a column.
        return try_divide(
            (observed - row_share * total) ** 2, row_share * (1 - row_share) * total
        )

    chi_square_df = crosstab.withColumn(
        "chi_square", sum(map(chi_square_term, counts, column_totals))
    )
    p_value = stats.chi_square_p_value("chi_square", len(count_cols) - 1)
    return chi_square_df.withColumn("p_value", clamp(p_value, MIN_P_VALUE, 1.0))
