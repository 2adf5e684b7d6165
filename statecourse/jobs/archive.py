"""Sample archive partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from statecourse.operators.rows import where_month, with_date_parts
from statecourse.operators.summaries import summarise
from statecourse.protocol import TIME
from statecourse.sources.store import Store

_PARTITION_COLUMNS = ("year", "month")


class MonthlyArchive:
    """Samples partitioned by UTC year and month. Rows with a null timestamp go to the null partition."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.store = Store(spark, base_dir, _PARTITION_COLUMNS)

    def write_all(self, samples: DataFrame) -> None:
        """Overwrite the whole archive, writing all partitions in a single pass."""
        self.store.replace(with_date_parts(samples, *_PARTITION_COLUMNS))

    def write_month(self, samples: DataFrame, year: int, month: int) -> None:
        """Overwrite one month's partition with the matching rows of ``samples``, leaving the others unchanged."""
        month_df = with_date_parts(
            where_month(samples, month, year), *_PARTITION_COLUMNS
        )
        self.store.replace(month_df, [(year, month)], rebalance=False)

    def read_month(self, year: int, month: int) -> DataFrame:
        """Read one month's samples without listing any other partition."""
        return self.store.read([(year, month)])

    def inventory(self) -> DataFrame:
        """Return the row count, track count and time range of each partition."""
        return summarise(
            self.store.read(),
            _PARTITION_COLUMNS,
            n=count("*"),
            n_tracks=count_distinct("track_id"),
            first_time=F.min(TIME),
            last_time=F.max(TIME),
        )
