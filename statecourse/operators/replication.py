"""Random-effects meta-analysis of whether an effect replicates across experiments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from statecourse.operators.joins import join_lookup, salted_join
from statecourse.operators.summaries import summarise
from statecourse.protocol import WILD_TYPE
from statecourse.sources.scratch import materialise

# An effect with zero variance would get an infinite weight.
MIN_VARIANCE = 1e-12


def effects_against_control(
    df: DataFrame,
    value: str,
    strata: Sequence[str],
    cohort: str = "genotype",
    control: str = WILD_TYPE,
) -> DataFrame:
    """Compute each cohort's ``effect`` (its mean minus the control mean) and the effect's ``variance``, per stratum.

    An effect is omitted unless both cohorts have at least two observations and its variance is at least ``MIN_VARIANCE``.
    """
    means = summarise(
        df, [*strata, cohort], mean=avg(value), noise=var_samp(value) / count(value)
    )
    means = materialise(means.filter("noise IS NOT NULL"))
    is_control = col(cohort) == control
    controls = means.filter(is_control).select(
        *strata, struct("mean", "noise").alias("control")
    )
    joined_df = salted_join(means.filter(~is_control), controls, strata)
    effects = joined_df.selectExpr(
        *strata,
        cohort,
        "mean - control.mean AS effect",
        "noise + control.noise AS variance"
    )
    return effects.filter(col("variance") >= MIN_VARIANCE)


def pool_effects(effects: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pool each group's effects using the method of DerSimonian and Laird (1986).

    ``cochran_q`` measures the heterogeneity of the ``n_experiments`` effects, and ``tau2`` is the implied
    between-experiment variance; both are 0 for a single effect. ``pooled_diff`` and ``pooled_se`` account for that
    variance. All three steps use partial aggregation, so a group may have any number of effects.
    """
    effects = materialise(effects.select(*by, "effect", "variance"))
    effect = col("effect")
    fixed_weight = 1 / col("variance")
    weighted_means = summarise(
        effects, by, centre=F.sum(fixed_weight * effect) / F.sum(fixed_weight)
    )

    has_multiple_effects = count("*") > 1
    cochran_q = F.sum(fixed_weight * (effect - col("centre")) ** 2)
    raw_tau2 = try_divide(
        cochran_q - (count("*") - 1),
        F.sum(fixed_weight) - F.sum(fixed_weight * fixed_weight) / F.sum(fixed_weight),
    )
    heterogeneity = summarise(
        join_lookup(effects, weighted_means, by),
        by,
        n_experiments=count("*"),
        cochran_q=when(has_multiple_effects, cochran_q).otherwise(0.0),
        tau2=when(has_multiple_effects & (raw_tau2 > 0), raw_tau2).otherwise(0.0),
    )

    random_effects_weight = 1 / (col("variance") + col("tau2"))
    return summarise(
        join_lookup(effects, heterogeneity, by),
        heterogeneity.columns,
        pooled_diff=F.sum(random_effects_weight * effect)
        / F.sum(random_effects_weight),
        pooled_se=1 / sqrt(F.sum(random_effects_weight)),
    )
