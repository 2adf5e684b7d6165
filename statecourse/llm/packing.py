"""Pack documents into training sequences, ordered along a space-filling curve.

Documents are range-sorted by Hilbert key and concatenated, and the token stream is split at every multiple
of the sequence length. Each sequence therefore holds similar documents, and only the last one can be short.
Texts are tokenised once. Only keys and lengths are sorted; token ids are shuffled once, using the smallest
integer type that fits them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from statecourse.llm.batches import (
    pack_binary,
    iter_slices,
    unpack_binary,
    with_arrow_columns,
)
from statecourse.llm.bpe import CHUNK_BYTES, CHUNK_ROWS, ID_TYPE, Tokenizer
from statecourse.llm.corpus import text_or_empty
from statecourse.llm.hilbert import HilbertCurve
from statecourse.operators.ordering import with_exclusive_prefix_sum
from statecourse.sources.scratch import staged

SEQUENCE_LENGTH = 4096
EOS_ID = 2

_ID_BYTES = np.dtype(ID_TYPE).itemsize


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_ID,
    curve: HilbertCurve = HilbertCurve(),
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split at sequence boundaries into one row per segment.

    The columns are ``doc_id``; ``start``, the segment's token offset in the document; ``length``; ``ids``, as
    little-endian unsigned 32-bit integers; ``doc_tokens``; the zero-based ``sequence_id``; ``offset``, the token
    offset in that sequence; and ``curve_key``. Other input columns are ignored.

    A null or empty text yields only ``eos_id``, and a long text spans as many sequences as needed. Ties on the
    key are broken by ``doc_id``, nulls first, so that any number of duplicates can be split across tasks.
    Duplicate rows are each packed. Empty input produces empty output.
    """
    compact_dtype = np.min_scalar_type(max(len(tokenizer) - 1, eos_id))

    def tokenise(texts: pa.Array) -> dict:
        ids, offsets = tokenizer.encode(texts)
        ids_with_eos = pack_binary(
            np.insert(ids.astype(compact_dtype), offsets[1:], eos_id),
            offsets + np.arange(len(offsets)),
        )
        keys = [
            curve.keys(*unpack_binary(chunk, compact_dtype))
            for chunk in iter_slices(ids_with_eos, max_rows=1024)
        ]
        return {
            "ids": ids_with_eos,
            "doc_tokens": np.diff(offsets) + 1,
            "curve_key": np.concatenate(keys),
        }

    def upcast_ids(packed_ids: pa.Array) -> dict:
        ids, offsets = unpack_binary(packed_ids, compact_dtype)
        return {"ids": pack_binary(ids.astype(ID_TYPE), offsets)}

    schema = "ids binary, doc_tokens bigint, curve_key bigint"
    tokenised = with_arrow_columns(
        docs.select("doc_id", "text"),
        text_or_empty(),
        tokenise,
        schema,
        CHUNK_BYTES,
        CHUNK_ROWS,
    )
    tokens = staged(
        tokenised.drop("text").withColumn("row", monotonically_increasing_id()),
        "tokens",
    )
    sort_cols = ["curve_key", "doc_id", "doc_tokens", "row"]
    doc_offsets = with_exclusive_prefix_sum(
        tokens.select(sort_cols), sort_cols, "doc_tokens", "begin"
    ).select("row", "begin")
    # Use a shuffle hash join: the build side is two numbers per document, and the token ids stream through unsorted.
    positioned = tokens.join(doc_offsets.hint("shuffle_hash"), "row")

    sequence_ids = expr(
        f"sequence(begin DIV {sequence_length}, (begin + doc_tokens - 1) DIV {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest("begin", sequence_start)
    start_in_doc = segment_start - col("begin")
    length = (
        least(col("begin") + col("doc_tokens"), sequence_start + sequence_length)
        - segment_start
    )
    segments = positioned.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start_in_doc.alias("start"),
        length.alias("length"),
        substring(
            "ids",
            start_in_doc * compact_dtype.itemsize + 1,
            length * compact_dtype.itemsize,
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        "curve_key",
    )
    return with_arrow_columns(segments, col("ids"), upcast_ids, "ids binary")


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into one row per sequence.

    The columns are ``sequence_id``, ``n_tokens``, ``ids``, and the ``doc_ids`` and ``offsets`` of the segments.
    The ids are padded to ``sequence_length`` unless the token count is a power of two.
    """
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        rpad(
            concatenated_ids,
            padded_length * _ID_BYTES,
            lit(pad_id.to_bytes(_ID_BYTES, "little")),
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
