"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from statecourse.operators.joins import join_lookup
from statecourse.operators.summaries import count_by, summarise


def sample_per_group(
    df: DataFrame, by: Sequence[str], size: int, row_id: str = "row_id", seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping all rows of smaller groups.

    The rows with the lowest hashes of the unique ``row_id`` are selected, so storage order does not matter.
    A log2 histogram of the hashes gives a threshold for each group. Only the rows within that threshold,
    at most about twice ``size``, are shuffled. ``draw_no`` numbers the sampled rows in ``row_id`` order,
    and ``weight`` is the number of rows in the group that each sampled row represents.
    """
    hashed = df.withColumn("_hash", shiftrightunsigned(xxhash64(row_id, lit(seed)), 1))
    hashed = hashed.withColumn("_magnitude", floor(log2(col("_hash") + 1.0)))
    magnitude_window = Window.partitionBy(*by).orderBy("_magnitude")
    histogram = count_by(hashed, [*by, "_magnitude"]).withColumn(
        "_below", F.sum("n").over(magnitude_window) - col("n")
    )
    thresholds = summarise(
        histogram,
        by,
        _eligible=F.sum("n"),
        _mark=F.max(when(col("_below") < size, col("_magnitude"))),
    )
    group_window = Window.partitionBy(*by)
    candidates = join_lookup(hashed, thresholds, by).filter("_magnitude <= _mark")
    ranked = candidates.withColumn(
        "_rank", row_number().over(group_window.orderBy("_hash", row_id))
    )
    return ranked.filter(col("_rank") <= size).select(
        *by,
        row_number().over(group_window.orderBy(row_id)).alias("draw_no"),
        *(column for column in df.columns if column not in by),
        (col("_eligible") / least("_eligible", lit(size))).alias("weight"),
    )
