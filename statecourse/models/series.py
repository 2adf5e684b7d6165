"""Functions over each key's full ordered series, such as a standard error adjusted for autocorrelation."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    posexplode,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statecourse.functions.columns import as_column, quoted
from statecourse.models.tasks import apply_to_groups
from statecourse.operators.joins import join_lookup
from statecourse.operators.ordering import with_row_number
from statecourse.operators.summaries import count_by, summarise
from statecourse.sources.scratch import materialise

LONG_SERIES_ROWS = 2_000_000
BLOCK_ROWS = 2**18
EFFECTIVE_SEM_SCHEMA = "n bigint, n_effective double, sem double"

# Autocorrelations are summed until one falls below this threshold.
_CORRELATION_CUTOFF = 1e-9
_LAG_GROWTH_FACTOR = 8

# A pandas DataFrame, or a single row as a mapping from column name to value.
Rows = pd.DataFrame | Mapping[str, object]


def map_sorted_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[pd.DataFrame]], Iterable[Rows]],
    schema: str,
) -> DataFrame:
    """Call the Python function ``func`` once per key with an iterator over that key's rows, and return the rows it yields.

    The rows arrive in batches of the session's Arrow batch size, without the key columns, ascending by ``order_by`` with
    nulls last. The function may yield any number of ``Rows`` matching ``schema`` at any time, and may stop early. The key
    columns are prepended to its output. Null keys are grouped like any other value.

    Spark sorts the rows and spills as needed, so a group of any size uses only the memory that the function retains.
    Each group still runs in a single task; ``folds.reduce_by_key`` avoids that for mergeable statistics.
    """
    if not by:
        raise ValueError("a series needs at least one key")
    keys = list(by)
    value_schema = StructType.fromDDL(schema)
    result_schema = StructType([df.schema[key] for key in keys] + value_schema.fields)
    arrow_schema = to_arrow_schema(value_schema)

    def process_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batch.drop_columns(keys).to_pandas() for batch in batches):
            if isinstance(result, Mapping):
                rows = pa.RecordBatch.from_pydict(
                    {name: [result[name]] for name in arrow_schema.names}, arrow_schema
                )
            else:
                rows = pa.RecordBatch.from_pandas(
                    result, arrow_schema, preserve_index=False
                )
            yield pa.record_batch(
                [
                    *(pa.repeat(key_value, len(rows)) for key_value in key),
                    *rows.columns,
                ],
                result_schema.names,
            )

    # This partitioning and sort order already satisfy the groupBy, so Spark adds no further shuffle or sort.
    group_columns = list(map(quoted, keys))
    sort_columns = [as_column(column).asc_nulls_last() for column in order_by]
    sorted_df = df.repartition(*group_columns).sortWithinPartitions(
        *group_columns, *sort_columns
    )
    return sorted_df.groupBy(group_columns).applyInArrow(process_group, result_schema)


def apply_to_sorted_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pd.DataFrame], Rows],
    schema: str,
    for_long_series: Callable[[DataFrame], DataFrame] | None = None,
    max_rows: int = LONG_SERIES_ROWS,
) -> DataFrame:
    """Like ``map_sorted_groups``, but pass all of a key's rows to ``func`` as one pandas DataFrame, regardless of size.

    ``for_long_series`` is an optional Spark implementation of the same computation. If given, it handles the keys
    with more than ``max_rows`` rows, so that no task has to hold those groups in memory.
    """

    def concat_and_apply(batches: Iterator[pd.DataFrame]) -> Iterator[Rows]:
        yield func(pd.concat(batches, ignore_index=True))

    if for_long_series is None:
        return map_sorted_groups(df, by, order_by, concat_and_apply, schema)
    long_keys = materialise(count_by(df, by, "_rows").where(col("_rows") > max_rows))
    results = map_sorted_groups(
        join_lookup(df, long_keys, by, "left_anti"),
        by,
        order_by,
        concat_and_apply,
        schema,
    )
    return results.unionByName(
        for_long_series(join_lookup(df, long_keys, by, "left_semi"))
    )


def _lagged_products(earlier: np.ndarray, later: np.ndarray, n_lags: int) -> np.ndarray:
    """Cross-correlate by FFT: for each lag from 0, return the sum of earlier[i] * later[i + lag]."""
    fft_size = 1 << (max(len(earlier) + n_lags, len(later)) - 1).bit_length()
    return np.fft.irfft(
        np.fft.rfft(earlier, fft_size).conj() * np.fft.rfft(later, fft_size), fft_size
    )[:n_lags]


def _sum_until_cutoff(correlations: np.ndarray) -> tuple[float, bool]:
    """Return the sum of the correlations before the first one below the cutoff, and whether the cutoff was reached."""
    before_cutoff = np.logical_and.accumulate(correlations >= _CORRELATION_CUTOFF)
    return correlations[before_cutoff].sum(), not before_cutoff.all()


def effective_sem(
    rows: pd.DataFrame, value: str, block_rows: int = BLOCK_ROWS
) -> dict[str, object]:
    """Return a series' length ``n``, its effective sample size ``n_effective``, and the ``sem`` based on that size.

    The last two are null if the series is constant.
    """
    n, values = len(rows), rows[value].to_numpy()
    if values.min() == values.max():
        return {"n": n, "n_effective": None, "sem": None}
    deviations = values - values.mean()
    sum_squares = deviations @ deviations
    correlation_sum = 0.0
    # Compute the lags one block at a time to keep the FFTs small. The first block usually reaches the cutoff.
    for first_lag in range(1, n, block_rows):
        n_lags, starts = min(block_rows, n - first_lag), range(
            0, n - first_lag, block_rows
        )
        blocks = (
            (
                deviations[start:][:block_rows],
                deviations[start + first_lag :][: block_rows + n_lags],
            )
            for start in starts
        )
        partial_sum, reached_cutoff = _sum_until_cutoff(
            sum(_lagged_products(*block, n_lags) for block in blocks) / sum_squares
        )
        correlation_sum += partial_sum
        if reached_cutoff:
            break
    n_effective = n / (1 + 2 * correlation_sum)
    return {
        "n": n,
        "n_effective": n_effective,
        "sem": np.sqrt(sum_squares / (n - 1) / n_effective),
    }


def _iter_column_blocks(
    batches: Iterator[pd.DataFrame], value: str, min_rows: int
) -> Iterator[np.ndarray]:
    """Yield one column of the batches in arrays of at least ``min_rows`` rows. The last array may be shorter."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch[value].to_numpy(float, copy=True))
        n_buffered += len(batch)
        if n_buffered >= min_rows:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def effective_sem_of_batches(
    batches: Iterator[pd.DataFrame], value: str, max_lag: int = BLOCK_ROWS
) -> Iterator[Rows]:
    """Compute ``effective_sem`` in one streaming pass for ``map_sorted_groups``, buffering a few times ``max_lag`` values.

    The mean is not known until the end, so lagged products are centred on the first block's mean and then corrected
    using the sums of the series' head and tail. ``settled`` is false if the result needs lags beyond ``max_lag``.
    """
    blocks = _iter_column_blocks(batches, value, max_lag + 1)
    first_block = next(blocks)
    initial_mean = first_block.mean()
    n_lags = min(max_lag + 1, len(first_block))
    n = 0
    total = 0.0
    has_variance = False
    products = np.zeros(n_lags)
    tail = np.zeros(0)
    for block in chain([first_block], blocks):
        reversed_values = np.append(block[::-1] - initial_mean, tail)
        current = reversed_values[: len(block)]
        tail = reversed_values[:n_lags]
        products += _lagged_products(current, reversed_values, n_lags)
        n = n + len(block)
        total = total + current.sum()
        has_variance = has_variance or (block != first_block[0]).any()
    if not has_variance:
        yield {"n": n, "n_effective": None, "sem": None, "settled": True}
        return
    edge_sums = first_block[:n_lags] - initial_mean + tail
    mean_shift = total / n
    centred = products + mean_shift * (
        np.cumsum(edge_sums) - edge_sums - total - mean_shift * np.arange(n_lags)
    )
    correlation_sum, reached_cutoff = _sum_until_cutoff(centred[1:] / centred[0])
    n_effective = n / (1 + 2 * correlation_sum)
    sem = np.sqrt(centred[0] / (n - 1) / n_effective)
    yield {
        "n": n,
        "n_effective": n_effective,
        "sem": sem,
        "settled": reached_cutoff or n_lags == n,
    }


def effective_sem_per_key(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    max_lag: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute each key's ``effective_sem`` by streaming its rows in order. ``value`` must not be null.

    Memory scales with a series' correlation length, not its row count. A series that is still correlated at
    ``max_lag`` is reprocessed with more lags, so that parameter never changes the result.
    """
    compute_sem = partial(effective_sem_of_batches, value=value, max_lag=max_lag)
    results = materialise(
        map_sorted_groups(
            df, by, order_by, compute_sem, f"{EFFECTIVE_SEM_SCHEMA}, settled boolean"
        )
    )
    completed = results.where("settled").drop("settled")
    retry_keys = results.where("NOT settled").select(*map(quoted, by))
    if retry_keys.isEmpty():
        return completed
    retry_rows = join_lookup(df, retry_keys, by, "left_semi")
    return completed.unionByName(
        effective_sem_per_key(
            retry_rows, by, order_by, value, _LAG_GROWTH_FACTOR * max(max_lag, 1)
        )
    )


def effective_sem_in_blocks(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute ``effective_sem`` over distributed blocks, for series of any length.

    Each pass correlates every block with the two blocks at a given offset ahead, which yields the next ``block_rows``
    lags. A series is excluded from later passes once its autocorrelation falls below the cutoff, usually in the first.
    """
    rows, x = materialise(df), col(value)
    moments = summarise(
        rows,
        by,
        n=F.count("*"),
        mean=avg(x),
        sd=when(F.min(x) < F.max(x), stddev_samp(x)),
    )
    state = materialise(
        moments.withColumns(
            {"total": when(col("sd").isNotNull(), 0.0), "ended": isnull("sd")}
        )
    )
    numbered = join_lookup(
        with_row_number(rows, order_by, by), state.where("NOT ended"), by
    )
    scaled = struct(
        "place", ((x - col("mean")) / (col("sd") * sqrt(col("n") - 1))).alias("scaled")
    )
    block = expr(f"(place - 1) div {block_rows}").alias("block")
    blocks = materialise(
        summarise(
            numbered, [*by, block], values=sort_array(collect_list(scaled)).scaled
        )
    )

    def correlate(role: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
        current, *ahead = values[np.argsort(role)]
        return {
            "lag": np.arange(block_rows),
            "part": _lagged_products(
                current, np.concatenate([*ahead, [0]]), block_rows
            ),
        }

    def sum_correlations(lag: np.ndarray, correlation: np.ndarray) -> dict[str, list]:
        partial_sum, reached_cutoff = _sum_until_cutoff(correlation[np.argsort(lag)])
        return {"added": [partial_sum], "ends": [reached_cutoff]}

    for block_offset in count():
        active = state.where("NOT ended")
        if active.isEmpty():
            break
        target_blocks = array(
            *(col("block") - offset for offset in (0, block_offset, block_offset + 1))
        )
        exploded_targets = posexplode(target_blocks).alias("role", "block")
        triples = (
            join_lookup(blocks, active, by, "left_semi")
            .select(*by, exploded_targets, "values")
            .where("block >= 0")
        )
        partial_correlations = apply_to_groups(
            triples, [*by, "block"], correlate, "lag int, part double"
        )
        correlations = summarise(
            partial_correlations, [*by, "lag"], correlation=F.sum("part")
        )
        sums = apply_to_groups(
            correlations, by, sum_correlations, "added double, ends boolean"
        )
        updates = {
            "total": col("total") + zeroifnull("added"),
            "ended": coalesce("ends", "ended"),
        }
        state = materialise(
            join_lookup(state, sums, by, "left")
            .withColumns(updates)
            .drop("added", "ends")
        )
    # The total includes the correlation of 1 at lag 0.
    n_effective = col("n") / (2 * col("total") - 1)
    return state.select(
        *by,
        "n",
        n_effective.alias("n_effective"),
        (col("sd") / sqrt(n_effective)).alias("sem"),
    )
