"""Custom Python aggregations that scale to groups of any size."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statecourse.functions.columns import quoted

Reducer = Callable[[pd.DataFrame], Mapping[str, object]]

_MERGE_FAN_IN = 1024


def reduce_by_key(
    df: DataFrame, by: Sequence[str], partial: Reducer, merge: Reducer, schema: str
) -> DataFrame:
    """Reduce each group to one row of ``schema`` using the given pandas functions.

    ``partial`` aggregates a subset of a group's rows, and ``merge`` combines a frame of partial aggregates
    into one with the same schema. ``merge`` must be commutative and associative. Rows are reduced
    map-side, one batch at a time, so a whole group is never shuffled or held in memory.
    """
    if not by:
        raise ValueError("a fold needs at least one key")
    keys = list(by)
    result_schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(result_schema)

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(range(len(batch)))
            )
            groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "list")]
            )
            values = batch.drop_columns(keys)
            partial_aggs = [
                {**key, **partial(values.take(row_indices.values).to_pandas())}
                for key, row_indices in zip(
                    groups.select(keys).to_pylist(), groups["_row_list"], strict=True
                )
            ]
            yield pa.RecordBatch.from_pylist(partial_aggs, arrow_schema)

    def merge_group(partial_aggs: pa.Table) -> pa.Table:
        key = partial_aggs.select(keys).slice(0, 1).to_pylist()[0]
        merged = merge(partial_aggs.select(arrow_schema.names[len(keys) :]).to_pandas())
        return pa.Table.from_pylist([{**key, **merged}], arrow_schema)

    partial_df = df.mapInArrow(reduce_batches, result_schema)
    salt = pmod(F.hash(*map(quoted, partial_df.columns)), lit(_MERGE_FAN_IN))
    salted_df = (
        partial_df.withColumn("_salt", salt)
        .groupBy(*keys, "_salt")
        .applyInArrow(merge_group, result_schema)
    )
    return salted_df.groupBy(*keys).applyInArrow(merge_group, result_schema)
