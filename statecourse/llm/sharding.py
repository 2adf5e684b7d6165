"""Sharding by weighted rendezvous hashing, implemented entirely in Spark SQL.

Each (key, shard) pair is hashed to a score, and the key is assigned to the highest-scoring shard. Scores are
independent of the other shards, so adding or removing a shard only moves rows to or from that shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    from_json,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from statecourse.functions.columns import ColumnOrName, as_column, quoted
from statecourse.operators.ordering import with_row_number
from statecourse.sources.scratch import materialise
from statecourse.sources.store import Store

_MANTISSA_BITS = 52


def _key_hash(key: ColumnOrName) -> Column:
    """Hash the key as a string, so that widening its type does not change shard assignments."""
    return xxhash64(as_column(key).cast("string"))


def assign_shard(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the shard for a key. Shard ``i`` receives keys in proportion to ``weights[i]``; weight 0 disables it."""
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )

    def score_shard(key_hash: Column, weight: Column, shard: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(key_hash, shard), 64 - _MANTISSA_BITS)
        score = try_divide(log((hash_bits + 0.5) / 2**_MANTISSA_BITS), weight)
        return struct(score.alias("bid"), shard.alias("shard"))

    def select_shard(key_hash: Column) -> Column:
        weights_array = from_json(
            lit(str([float(weight) for weight in weights])), "array<double>"
        )
        return array_max(
            transform(
                weights_array,
                lambda weight, shard: score_shard(key_hash, weight, shard),
            )
        ).shard

    # Bind the key hash to a lambda argument so that it is evaluated once rather than once per shard.
    return transform(array(_key_hash(key)), select_shard)[0]


def with_shards(rows: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Append ``shard`` and ``slot`` (the position within the shard), replacing input columns with those names.

    Slots are consecutive from 0, in a deterministic pseudo-random key order. Rows with equal keys, including
    null keys, get the same shard and adjacent slots. Row numbering is distributed across tasks regardless of
    shard size. Empty input produces empty output.
    """
    payload_cols = [
        quoted(name) for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    sort_key = _key_hash(key).alias("draw")
    shard = assign_shard(key, weights).alias("shard")
    keyed_df = rows.select(struct(*payload_cols).alias("others"), sort_key, shard)
    materialised_df = materialise(
        keyed_df.withColumn("tie", monotonically_increasing_id())
    )
    return with_row_number(materialised_df, ["draw", "tie"], ["shard"]).selectExpr(
        "others.*", "shard", "place - 1 AS slot"
    )


def find_reassigned_rows(
    rows: DataFrame,
    key: str,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
) -> DataFrame:
    """Return the rows that change shard under the new weights, adding or replacing ``from_shard`` and ``to_shard``."""
    assignments = {
        "from_shard": assign_shard(key, old_weights),
        "to_shard": assign_shard(key, new_weights),
    }
    return rows.withColumns(assignments).filter("from_shard != to_shard")


def write_shards(
    rows: DataFrame, key: str, weights: Sequence[float], path: str
) -> Store:
    """Write the rows partitioned by ``shard``. Large shards are written by multiple tasks."""
    store = Store(rows.sparkSession, path, ["shard"])
    store.replace(rows.withColumn("shard", assign_shard(key, weights)))
    return store
