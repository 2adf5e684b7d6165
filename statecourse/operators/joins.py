"""Null-safe equi-joins, so that groups with a null join key still match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from statecourse.functions.columns import quoted
from statecourse.operators.skew import hot_key_salt_count, key_hash, row_hash
from statecourse.sources.scratch import materialise

MAX_BROADCAST_BYTES = 64 * 2**20

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
# The Bloom filter is stored as a table of 64-bit words. Each key sets three bits in a single word.
_KEYS_PER_WORD = 6
_WORD_ROW_BYTES = 48


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the join key columns of the left side."""
    if not keys:
        raise ValueError("a join needs at least one key")
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def natural_join(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Inner-join DataFrames on all their common columns. Raise ``ValueError`` if there are none."""

    def join_on_common_columns(left: DataFrame, right: DataFrame) -> DataFrame:
        return join_on(
            left, right, [name for name in left.columns if name in right.columns]
        )

    return reduce(join_on_common_columns, others, first)


def size_in_bytes_expr(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of rows with the schema of ``df``."""
    field_sizes = [
        f"coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    row_size = " + ".join([f"{16 * (len(df.columns) + 1)}L", *field_sizes])
    return expr(f"coalesce(sum({row_size}), 0)")


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Evaluate ``size_in_bytes_expr`` over the whole DataFrame."""
    return df.select(size_in_bytes_expr(df)).first()[0]


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``join_on`` to two large DataFrames when ``rows`` may be skewed on the join key.

    The rows of a hot key are salted, and its lookup rows are replicated for each salt value. Other keys are
    joined as usual.
    """
    n_salts = hot_key_salt_count(rows, keys)
    if n_salts is None:
        return join_on(rows, lookup.hint("merge"), keys, how)
    salted_df = rows.withColumn("_salt", pmod(row_hash(rows), n_salts).cast("int"))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return join_on(
        salted_df, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a per-group lookup table of unknown size onto a large DataFrame.

    Unless ``lookup_bytes`` is given, the lookup is materialised eagerly to estimate its size. A small lookup
    is broadcast to avoid shuffling ``rows``; a large one uses ``salted_join``.
    """
    if lookup_bytes is None:
        lookup = materialise(lookup)
        lookup_bytes = estimate_size_in_bytes(lookup)
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return join_on(rows, broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how)


def join_selective_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Apply ``join_lookup`` to a lookup that matches a small fraction of the rows, such as revisions to samples.

    If it is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the rows that pass are
    shuffled for the exact join. The filter's size is capped, so a very large lookup yields more false positives.
    ``rows`` is evaluated several times and must be deterministic.
    """
    if lookup_bytes is None:
        lookup = materialise(lookup)
        lookup_bytes = estimate_size_in_bytes(lookup)
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return join_lookup(rows, lookup, keys, how, lookup_bytes)
    candidate_df, unmatched_df = _split_by_bloom_filter(rows, lookup, keys)
    joined_df = join_lookup(candidate_df, lookup, keys, how, lookup_bytes)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose keys might be in the lookup and those whose keys definitely are not."""
    n_words = min(
        lookup.count() // _KEYS_PER_WORD, MAX_BROADCAST_BYTES // _WORD_ROW_BYTES
    )
    hash_value = key_hash(rows, keys)
    word_index = pmod(shiftright(hash_value, 18), max(n_words, 1))
    bit_positions = (
        shiftright(hash_value, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = materialise(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    probed_df = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_contain = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_contain).drop(
        *bloom_filter.columns
    ), probed_df.filter(~might_contain).drop(*bloom_filter.columns)
