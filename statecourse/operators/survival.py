"""Survival analysis of bout durations, accounting for right-censored bouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, product

from statecourse.operators.sequences import state_bouts, with_adjacent_values
from statecourse.operators.summaries import summarise
from statecourse.protocol import SAMPLE_PERIOD, STATES, TIME
from statecourse.sources.scratch import materialise


def extract_survival_bouts(samples: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Return the sleep and wake bouts that directly follow another bout, so that their start was observed.

    ``ended`` is true if another bout follows directly, and false if the bout is right-censored.
    Samples without a valid state are treated as missing.
    """
    bouts = state_bouts(samples, label_cols, only=STATES).withColumnRenamed(
        "bout_start", TIME
    )
    with_neighbours = with_adjacent_values(
        materialise(bouts.withColumn("row_id", lit(0))),
        [*label_cols, "state", "seconds", "bout_end"],
        before={"previous_end": col("bout_end")},
        after={"next_start": col(TIME)},
    )
    start_observed = col(TIME) - col("previous_end") <= lit(SAMPLE_PERIOD)
    end_observed = (
        col("next_start") - col("bout_end") <= lit(SAMPLE_PERIOD)
    ).eqNullSafe(True)
    return with_neighbours.filter(start_observed).select(
        *label_cols, "state", "seconds", end_observed.alias("ended")
    )


def kaplan_meier(bouts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute at-risk, ended and censored counts and Kaplan-Meier ``survival`` per group and duration in ``seconds``.

    The window functions run over distinct durations only, so their partitions stay small.
    """
    counts = summarise(
        bouts,
        [*by, "seconds"],
        n_ended=count_if("ended"),
        n_censored=count_if(~col("ended")),
    )
    window = Window.partitionBy(*by)
    n_bouts = col("n_ended") + col("n_censored")
    at_risk = counts.withColumn(
        "n_at_risk", F.sum(n_bouts).over(window.orderBy(desc("seconds")))
    )
    survival = product(1 - col("n_ended") / col("n_at_risk")).over(
        window.orderBy("seconds")
    )
    return at_risk.select(
        *by, "seconds", "n_at_risk", "n_ended", "n_censored", survival.alias("survival")
    )
