"""Exact near-duplicate detection for embeddings using an epsilon grid order join.

1. Sort the vectors by grid cell along the leading principal axes and split the sequence into equal-sized blocks,
   regardless of skew. Consecutive blocks form a hierarchy of intervals, up to the whole sequence.
2. Self-join the sequence top-down. Interval pairs whose bounds rule out any match are pruned. Those whose bounds
   guarantee that all vectors match, as in a group of duplicates, are counted without comparison. The rest are split.
3. Process each remaining pair of blocks in a task that continues the recursion in memory. At the leaves, the leading
   coordinates filter out nearly all vector pairs, and only the remainder are compared in full.

Pruning depends on the data. If a few axes explain most of the variance, the cost is close to linear.
If the variance is spread evenly over dozens of dimensions, no blocks can be pruned and the cost is quadratic.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    zeroifnull,
    zip_with,
)

from statecourse.functions.vectors import euclidean_distance, vector_sum
from statecourse.llm.batches import pack_binary
from statecourse.llm.components import connected_components
from statecourse.llm.grid_order import (
    MARGIN,
    Bounds,
    EpsilonGrid,
    SequenceJoin,
    normalize_vectors,
)
from statecourse.llm.vectors import (
    VECTOR_COLUMN,
    to_matrix,
    infer_dimensions,
    is_valid_vector,
    with_vector_columns,
)
from statecourse.models.tasks import apply_to_groups, split_batches, sum_over_batches
from statecourse.operators.joins import join_lookup, salted_join
from statecourse.operators.ordering import with_row_number
from statecourse.operators.summaries import summarise
from statecourse.session import get_shuffle_partitions
from statecourse.sources.scratch import materialise, staged
from statecourse.sources.tables import empty_table

THRESHOLD = 0.9
LEADING_AXES = 16
# Maximum vector entries (rows x dimensions) per block. A task holds two blocks, at about 30 bytes per entry.
BLOCK_ENTRIES = 2**21
FAN_OUT = 16

_ROWS_AT_ONCE = 4096
_LINKS = "place bigint, vec_id bigint, n_links bigint, linked_id bigint"
_INTERVAL = "first_id bigint, n bigint, low array<double>, high array<double>, centre array<double>, radius double"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    leading_axes: int = LEADING_AXES,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Transitively group vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other rows directly linked to it;
    ``component_id``, the smallest id in the group; and ``kept``, true for that id. ``leading_axes`` and
    ``block_entries`` affect performance only.

    Vectors that are null, empty, zero, of the wrong length, or contain a null or non-finite entry are never linked.
    Rows with a null id are never linked and are kept with a null component. Duplicate rows are linked to each other,
    and rows that share an id share a group. Other columns are ignored. Empty input produces empty output.
    """
    if not -1 <= threshold < 1:
        raise ValueError("the threshold must be at least -1 and below 1")
    vectors = embeddings.select(col("vec_id").cast("bigint"), VECTOR_COLUMN)
    dimensions = infer_dimensions(vectors)
    is_nonzero = (array_min(VECTOR_COLUMN) != 0) | (array_max(VECTOR_COLUMN) != 0)
    is_valid = is_valid_vector(dimensions) & is_nonzero & col("vec_id").isNotNull()

    n, axes, variances = _compute_principal_axes(vectors.filter(is_valid), dimensions)
    grid = EpsilonGrid.along(axes, variances, threshold, leading_axes)
    # Blocks are replicated for each pair they join, so split a small table only enough to keep all tasks busy.
    min_blocks = isqrt(get_shuffle_partitions(vectors.sparkSession)) + 1
    block_rows = max(min(block_entries // max(dimensions, 1), -(-n // min_blocks)), 1)
    links = _join_sequence(vectors.filter(is_valid), grid, n, block_rows)

    link_counts = summarise(
        links.filter("place IS NOT NULL"), ["place", "vec_id"], n_links=F.sum("n_links")
    ).drop("place")
    link_counts = link_counts.union(vectors.filter(~is_valid).select("vec_id", lit(0)))
    components = connected_components(
        links.filter("vec_id != linked_id").select("vec_id", "linked_id")
    )
    labelled = salted_join(
        link_counts, components.toDF("vec_id", "component_id"), ["vec_id"], "left"
    )
    component_id = coalesce("component_id", "vec_id")
    is_kept = component_id.eqNullSafe(col("vec_id"))
    return labelled.select(
        "vec_id", "n_links", component_id.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose id ``find_near_duplicate_vectors`` marks as kept, unchanged."""
    duplicate_ids = (
        find_near_duplicate_vectors(embeddings, threshold)
        .filter("NOT kept")
        .select("vec_id")
        .distinct()
    )
    rows = embeddings.select("vec_id", struct("*").alias("row"))
    return salted_join(rows, duplicate_ids, ["vec_id"], "left_anti").select("row.*")


def _compute_principal_axes(
    vectors: DataFrame, dimensions: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Run PCA on the normalised vectors and return the row count, axes (as columns) and descending variances."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.insert(
            normalize_vectors(to_matrix(batch[VECTOR_COLUMN])), 0, 1, axis=1
        )
        return augmented.T @ augmented

    moments = sum_over_batches(
        vectors.select(VECTOR_COLUMN),
        compute_moments,
        (dimensions + 1, dimensions + 1),
        _ROWS_AT_ONCE,
    )
    n, totals = int(moments[0, 0]), moments[0, 1:]
    eigenvalues, axes = np.linalg.eigh(
        moments[1:, 1:] - np.outer(totals, totals) / max(n, 1)
    )
    return n, axes[:, ::-1], eigenvalues[::-1] / max(n, 1)


def _join_sequence(
    vectors: DataFrame, grid: EpsilonGrid, n: int, block_rows: int
) -> DataFrame:
    """Self-join the vectors in grid order and return rows with the ``_LINKS`` schema.

    Summing ``n_links`` by ``place`` gives each vector's link count. The id pairs yield the same connected
    components as the full set of links.
    """
    if not n:
        return empty_table(vectors.sparkSession, _LINKS)

    def compute_sort_keys(matrix: np.ndarray) -> dict:
        cells = grid.cells(matrix)
        return {
            "cell": pack_binary(
                cells.ravel(), np.arange(len(matrix) + 1) * cells.shape[1]
            )
        }

    numbered = with_row_number(
        with_vector_columns(vectors, compute_sort_keys, "cell binary"),
        ["cell", "vec_id"],
    )
    sequence = numbered.selectExpr(
        f"(place - 1) DIV {block_rows} AS number", "place", "vec_id", VECTOR_COLUMN
    )

    levels = [_merge_bounds(_compute_partial_bounds(sequence, grid))]
    while block_rows * FAN_OUT ** len(levels) < n:
        levels.insert(
            0,
            _merge_bounds(
                levels[0].withColumn("number", expr(f"number DIV {FAN_OUT}"))
            ),
        )
    candidate_pairs, bulk_counts, interval_links = _join_intervals_by_level(
        levels, grid.epsilon
    )

    bulk_links = join_lookup(sequence, bulk_counts, ["number"], "left")
    bulk_links = bulk_links.select(
        "place", "vec_id", zeroifnull("n_links").alias("n_links"), "linked_id"
    )
    links = bulk_links.union(_join_blocks(sequence, candidate_pairs, grid)).unionByName(
        interval_links, allowMissingColumns=True
    )
    return staged(links, "links")


def _bounds_to_row(first_id: int, bounds: Bounds) -> dict[str, list]:
    return {
        name: [value] for name, value in {"first_id": first_id, **vars(bounds)}.items()
    }


def _compute_partial_bounds(sequence: DataFrame, grid: EpsilonGrid) -> DataFrame:
    """Compute partial bounds for each block within each batch, to avoid shuffling the vectors."""

    def compute_batch_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _ROWS_AT_ONCE):
            block_ids = batch["number"].to_numpy()
            ids = batch["vec_id"].to_numpy()
            unit_vectors = normalize_vectors(to_matrix(batch[VECTOR_COLUMN]))
            for block_id in np.unique(block_ids):
                in_block = block_ids == block_id
                bounds_row = _bounds_to_row(
                    ids[in_block].min(), Bounds.of(unit_vectors[in_block], grid.axes)
                )
                yield pa.record_batch({"number": [block_id], **bounds_row})

    return sequence.drop("place").mapInArrow(
        compute_batch_bounds, f"number bigint, {_INTERVAL}"
    )


def _merge_bounds(partial_bounds: DataFrame) -> DataFrame:
    """Merge partial bounds into one interval per ``number``."""

    def merge(first_id: np.ndarray, **fields: np.ndarray) -> dict:
        return _bounds_to_row(
            first_id.min(),
            Bounds(
                **{name: np.stack(values) for name, values in fields.items()}
            ).merged(),
        )

    return materialise(
        apply_to_groups(partial_bounds, ["number"], merge, _INTERVAL).hint("rebalance")
    )


def _join_intervals_by_level(
    levels: list[DataFrame], epsilon: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Self-join the intervals level by level, down to individual blocks.

    Returns the block pairs (one, other) that still need comparing; per block, the ``n_links`` counted in bulk for
    each of its vectors and a ``linked_id`` they are connected to; and the links between those ids.
    """
    spark = levels[0].sparkSession
    pairs = spark.range(1, numPartitions=1).selectExpr("id AS one", "id AS other")
    bulk_counts = empty_table(spark, "number bigint, n_links bigint, linked_id bigint")
    interval_links = empty_table(spark, "vec_id bigint, linked_id bigint")
    min_distance, max_distance = _distance_bounds(col("a"), col("b"))

    def explode_children(df: DataFrame, interval_col: str) -> DataFrame:
        first_child = col(interval_col) * FAN_OUT
        return df.withColumn(
            interval_col, explode(F.sequence(first_child, first_child + FAN_OUT - 1))
        )

    for level in levels:
        intervals = level.select("number", struct("*"))
        child_pairs = explode_children(explode_children(pairs, "one"), "other").filter(
            "one <= other"
        )
        child_pairs = child_pairs.join(intervals.toDF("one", "a"), "one").join(
            intervals.toDF("other", "b"), "other"
        )
        candidates = child_pairs.filter(min_distance <= epsilon + MARGIN).withColumn(
            "linked", max_distance < epsilon - MARGIN
        )
        pruned_structs = {
            side: struct(f"{side}.n", f"{side}.first_id") for side in "ab"
        }
        classified = materialise(candidates.withColumns(pruned_structs))

        pairs = classified.filter("NOT linked").select("one", "other")
        linked_pairs = classified.filter("linked")
        left_counts = linked_pairs.selectExpr(
            "one", "b.n - int(one = other)", "a.first_id"
        )
        right_counts = linked_pairs.filter("one < other").select(
            "other", "a.n", "b.first_id"
        )
        bulk_counts = (
            explode_children(bulk_counts, "number")
            .union(left_counts)
            .union(right_counts)
        )
        bulk_counts = summarise(
            bulk_counts,
            ["number"],
            n_links=F.sum("n_links"),
            linked_id=F.min("linked_id"),
        )
        interval_links = interval_links.union(
            linked_pairs.select("a.first_id", "b.first_id")
        )
    return pairs, bulk_counts, interval_links


def _distance_bounds(a: Column, b: Column) -> tuple[Column, Column]:
    """Return lower and upper distance bounds between two interval columns, mirroring ``Bounds.distances_to``."""

    def sum_squared_gaps(low: Column, high: Column) -> Column:
        return vector_sum(
            zip_with(low, high, lambda start, end: greatest(start - end, lit(0.0)) ** 2)
        )

    box_distance = sqrt(
        sum_squared_gaps(a.low, b.high) + sum_squared_gaps(b.low, a.high)
    )
    centre_distance = euclidean_distance(a.centre, b.centre)
    radius_sum = a.radius + b.radius
    return (
        greatest(box_distance, centre_distance - radius_sum),
        centre_distance + radius_sum,
    )


def _join_blocks(sequence: DataFrame, pairs: DataFrame, grid: EpsilonGrid) -> DataFrame:
    """Join each pair of blocks, returning one ``_LINKS`` row per vector that has a link within that pair."""

    def join_block_pair(
        number: np.ndarray, place: np.ndarray, vec_id: np.ndarray, embedding: np.ndarray
    ) -> dict:
        order = np.argsort(place)
        positions = place[order]
        ids = vec_id[order]
        joiner = SequenceJoin(np.stack(embedding[order], dtype=float), grid)
        first_block = joiner.interval(0, np.count_nonzero(number == number.min()))
        joiner.join(
            first_block,
            (
                first_block
                if first_block.size == len(ids)
                else joiner.interval(first_block.size, len(ids))
            ),
        )
        columns = {
            "place": positions,
            "vec_id": ids,
            "n_links": joiner.n_links,
            "linked_id": ids[joiner.roots],
        }
        return {name: values[joiner.n_links > 0] for name, values in columns.items()}

    pair_blocks = pairs.withColumn(
        "number", explode(array_distinct(array("one", "other")))
    )
    return apply_to_groups(
        join_lookup(sequence, pair_blocks, ["number"]),
        ["one", "other"],
        join_block_pair,
        _LINKS,
    ).drop("one", "other")
