"""Cleaning of common data quality issues in the logs. The analyses never apply it implicitly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from statecourse.functions.text import normalize_label
from statecourse.operators.joins import join_lookup
from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import count_by, summarise
from statecourse.protocol import DISTANCE, FISH_ID, GENOTYPES, PHASES, STATES


def clean_samples(
    samples: DataFrame, genotypes: Sequence[str] = GENOTYPES
) -> DataFrame:
    """Normalize labels, set negative distances to null and assign each fish a single genotype.

    Otherwise a spelling variant would form its own cohort, and a fish whose label changes mid-run would
    be counted in two. Each fish gets its most frequent genotype, with ties resolved to the first in
    code point order. No rows are dropped.
    """
    normalized_df = samples.withColumns(
        {
            "genotype": normalize_label("genotype", genotypes),
            "daytime": normalize_label("daytime", PHASES),
            "state": normalize_label("state", STATES),
            DISTANCE: when(col(DISTANCE) >= 0, col(DISTANCE)),
        }
    )
    genotype_counts = count_by(
        where_not_null(normalized_df, FISH_ID, "genotype"), [FISH_ID, "genotype"]
    )
    majority_df = summarise(
        genotype_counts,
        [FISH_ID],
        _majority=min_by("genotype", struct(-col("n"), "genotype")),
    )
    joined_df = join_lookup(normalized_df, majority_df, [FISH_ID], "left")
    return joined_df.withColumn("genotype", coalesce("_majority", "genotype")).drop(
        "_majority"
    )
