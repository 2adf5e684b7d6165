"""Sessionise the sample stream into sleep episodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from statecourse.functions.times import MINUTE
from statecourse.operators.episodes import build_episode_fragments, merge_episodes
from statecourse.operators.rows import with_date_parts
from statecourse.operators.sleep import is_asleep
from statecourse.protocol import FISH_ID, TIME
from statecourse.streaming.live_table import StreamingLogTable

_FISH_DATE_KEY = (FISH_ID, "sample_date")


class SleepEpisodes(StreamingLogTable):
    """Sleep episodes per fish, merged across awakenings of up to ``gap``. A late sample can merge two episodes.

    Stored episodes are split at midnight, so a task processes at most one day of one fish at a time.
    The fragments are merged on read.
    """

    schema = f"{FISH_ID} string, episode_start timestamp_ntz, episode_end timestamp_ntz, n bigint"
    gap = MINUTE

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_date_parts(
            stream_df.filter(is_asleep()).select(FISH_ID, TIME), "sample_date"
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(build_episode_fragments(batch_df, self.gap, _FISH_DATE_KEY))

    def combine(self, rows: DataFrame) -> DataFrame:
        return merge_episodes(rows, self.gap, _FISH_DATE_KEY)

    def stored(self) -> DataFrame:
        gap = lit(self.gap)
        fragments_df = super().stored().drop("sample_date")
        near_midnight = to_date(col("episode_start") - gap) != to_date(
            col("episode_end") + gap
        )
        return fragments_df.filter(~near_midnight).unionByName(
            merge_episodes(fragments_df.filter(near_midnight), self.gap)
        )
