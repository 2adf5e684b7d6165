"""Sessionization of each fish's events into episodes, in which consecutive events are at most a given gap apart.

Merging the episodes of separate batches gives the same result as processing all their events together, so a
stream can extend and merge stored episodes without retaining the events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from statecourse.functions.times import time_bucket
from statecourse.operators.rows import where_not_null
from statecourse.operators.summaries import summarise
from statecourse.protocol import FISH_ID, TIME


def build_episode_fragments(
    events: DataFrame, gap: timedelta, by: Sequence[str] = (FISH_ID,)
) -> DataFrame:
    """Pre-aggregate events into one fragment per ``gap``-wide time bucket; a bucket never spans two episodes."""
    fragments = summarise(
        where_not_null(events, *by, TIME),
        [*by, time_bucket(TIME, gap).alias("_slot")],
        episode_start=F.min(TIME),
        episode_end=F.max(TIME),
        n=count("*"),
    )
    return fragments.drop("_slot")


def merge_episodes(
    fragments: DataFrame, gap: timedelta, by: Sequence[str] = (FISH_ID,)
) -> DataFrame:
    """Merge each group's fragments that overlap or are at most ``gap`` apart, summing their event counts."""
    window = Window.partitionBy(*by).orderBy("episode_start")
    merge_cutoff = F.max("episode_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    flagged_df = fragments.withColumn(
        "_opens", coalesce(col("episode_start") > merge_cutoff, lit(True))
    )
    episodes = summarise(
        flagged_df.withColumn("_episode", count_if("_opens").over(window)),
        [*by, "_episode"],
        episode_start=F.min("episode_start"),
        episode_end=F.max("episode_end"),
        n=F.sum("n"),
    )
    return episodes.drop("_episode")
