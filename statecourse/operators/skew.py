"""Data skew handling: detect hot keys and bound the number of rows per task."""

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when, xxhash64

from statecourse.functions.columns import as_column
from statecourse.session import get_shuffle_partitions
from statecourse.sources.scratch import cached

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 20_000
# Target rows per task. Sorting this many samples takes about 200 MB.
TASK_ROWS = 1_000_000

_SMALLEST_TASK_ROWS = 10_000
_SAMPLED_ROWS_OF_HOT_KEY = 20
_SAMPLED_ROWS_OF_PART = 5
_PARTS_PER_TASK = 4
_FEWEST_TASKS = 512


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in ``rows``, for use on any table with those keys."""
    return xxhash64(
        *(as_column(key).try_cast(rows.schema[key].dataType) for key in keys)
    )


def hot_key_salt_count(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the salt count for each key of ``rows``, usable on any table with those keys, or None if no key is hot.

    The salt count scales with the key's row count. Keys are selected largest first, four per shuffle
    partition, so an unsalted key cannot hold more than a quarter of an average partition's rows.

    This eagerly samples ``rows``. Use the estimate only to choose an execution strategy, never to determine results.
    """
    return _salt_count_from_sample(_sample_for_hot_keys(rows), keys)


def _sample_for_hot_keys(rows: DataFrame) -> DataFrame:
    return rows.sample(_SAMPLED_ROWS_OF_HOT_KEY / HOT_KEY_ROWS, seed=0)


def _salt_count_from_sample(sample: DataFrame, keys: Sequence[str]) -> Column | None:
    n_partitions = get_shuffle_partitions(sample.sparkSession)
    hashed_key = key_hash(sample, keys)
    hot_keys = (
        sample.groupBy(hashed_key)
        .count()
        .filter(col("count") >= _SAMPLED_ROWS_OF_HOT_KEY)
    )
    top_keys = hot_keys.orderBy(desc("count")).take(
        _PARTS_PER_TASK * max(n_partitions, _FEWEST_TASKS)
    )

    def get_salt_count(sampled_rows: int) -> int:
        return min(
            2 ** (sampled_rows // _SAMPLED_ROWS_OF_PART).bit_length(),
            _PARTS_PER_TASK * n_partitions,
        )

    by_salt_count = groupby(top_keys, lambda row: get_salt_count(row[1]))
    cases = [
        when(hashed_key.isin([row[0] for row in group]), salt_count)
        for salt_count, group in by_salt_count
    ]
    return coalesce(*cases, lit(1)) if cases else None


def hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the keys that ``hot_key_salt_count`` salts, or None if there are none."""
    salt_count = hot_key_salt_count(rows, keys)
    return None if salt_count is None else salt_count > 1


def reduce_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
    ranged: bool = False,
) -> DataFrame:
    """Apply ``reduce``, a high-cardinality aggregation that groups by at least ``keys`` and barely reduces the rows.

    Map-side aggregation saves nothing on such data, and makes a task buffer or spill its whole file split. So rows are
    first shuffled into partitions of at most about ``TASK_ROWS``, using range partitioning if ``ranged`` is set. Only
    hot keys are aggregated before their shuffle. Sizes are estimated by eagerly sampling ``rows``.
    """
    with cached(_sample_for_hot_keys(rows.select(*map(as_column, keys)))) as sample:
        estimated_rows = sample.count() * HOT_KEY_ROWS // _SAMPLED_ROWS_OF_HOT_KEY
        salt_count = (
            _salt_count_from_sample(sample, keys)
            if estimated_rows >= HOT_KEY_ROWS
            else None
        )
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimated_rows // _SMALLEST_TASK_ROWS,
    )
    n_partitions = max(estimated_rows // TASK_ROWS + 1, parallelism, 2)
    non_skewed_rows = rows if salt_count is None else rows.filter(salt_count == 1)
    repartition = (
        non_skewed_rows.repartitionByRange if ranged else non_skewed_rows.repartition
    )
    reduced = reduce(repartition(n_partitions, *map(as_column, keys)))
    return (
        reduced
        if salt_count is None
        else reduced.unionByName(reduce(rows.filter(salt_count > 1)))
    )


def row_hash(df: DataFrame) -> Column:
    """Return a deterministic hash for distributing rows. Unlike a random value, it is stable across task retries."""
    if "row_id" in df.columns:
        return xxhash64("row_id")
    # Spark cannot hash map columns, so cast them to strings.
    columns = [
        as_column(name).cast("string") if "map<" in dtype else as_column(name)
        for name, dtype in df.dtypes
    ]
    return xxhash64(*columns)
