"""Format chats by prefix-target expansion, producing one training example per assistant turn.

Each turn is rendered as ``<turn>role<turn:text>text</turn>`` followed by a newline. Any ``<turn`` or ``</turn``
in a role or text is escaped by inserting a backslash after the bracket, even if backslashes are already there.
All other content is unchanged, and input text cannot inject a template marker.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statecourse.llm.corpus import text_or_empty
from statecourse.operators.joins import join_lookup, salted_join
from statecourse.operators.ordering import with_row_number
from statecourse.sources.scratch import materialise

OPEN = "<turn>"
SAYS = "<turn:text>"
CLOSE = "</turn>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256


def escape(text: Column) -> Column:
    """Escape chat template markers in ``text``."""
    return regexp_replace(text, r"<(?=\\*+/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    """Restore the original text. Exact inverse of ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*+/?turn)", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, SAYS, 1), OPEN, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, SAYS, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, CLOSE), ""), parse_turn)


def build_prefix_examples(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into one example per assistant reply, prefixed by all earlier turns.

    The output columns are ``conv_id``; ``example``, the zero-based index of its last turn; ``part``; ``text``;
    ``loss_start`` and ``loss_chars``, the loss mask in code points of ``text``, which covers only the reply;
    ``trainable``; ``complete``, which flags the example containing the whole conversation; and ``split``.
    A conversation that does not end in a reply also gets a complete example, with ``trainable`` false.

    An example with at most ``turns_per_part`` turns is a single row with part 0. Longer examples are split into
    consecutive parts, so no row or task holds the whole conversation. All of that conversation's rows set ``split``.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored. Empty input yields no examples.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_counts = rows.groupBy("conv_id").agg(count("*").alias("n_turns"))
    long_conversations = materialise(turn_counts.where(col("n_turns") > turns_per_part))
    if long_conversations.isEmpty():
        return _build_single_part_examples(rows, turns_per_part)

    numbered_turns = with_row_number(
        materialise(join_lookup(rows, long_conversations, ["conv_id"])),
        ["turn", "role", "text"],
        ["conv_id"],
    )
    part_index, last_part_index = (
        expr(f"({col_name} - 1) DIV {turns_per_part}")
        for col_name in ("place", "n_turns")
    )
    parts = materialise(
        _render_conversations(
            numbered_turns,
            part_index.alias("part"),
            (part_index == last_part_index).alias("last_part"),
        )
    )
    last_parts = _build_last_parts(parts, turns_per_part)
    preceding_part = explode(sequence(lit(0), col("part") - 1)).alias("part")
    context_keys = last_parts.where("part > 0").select(
        "conv_id", "example", preceding_part, "trainable", "complete"
    )
    contexts = parts.selectExpr(
        "conv_id",
        "part",
        "array_join(turns.shown, '') text",
        "0 loss_start",
        "0 loss_chars",
    )
    split_examples = last_parts.unionByName(
        salted_join(context_keys, contexts, ["conv_id", "part"])
    ).withColumn("split", lit(True))
    return _build_single_part_examples(
        join_lookup(rows, long_conversations, ["conv_id"], "left_anti"), turns_per_part
    ).unionByName(split_examples)


def _build_single_part_examples(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Build examples for conversations that fit in one part. The output is partitioned by ``conv_id``."""
    # Repartition first: map-side aggregation would add a sort without reducing the shuffle size.
    rendered = _render_conversations(rows.repartition("conv_id"))
    single_parts = rendered.withColumns(
        {"part": lit(0).cast("bigint"), "last_part": lit(True)}
    )
    return _build_last_parts(single_parts, turns_per_part).withColumn(
        "split", lit(False)
    )


def _render_conversations(rows: DataFrame, *part_keys: Column) -> DataFrame:
    """Return one row per conversation, or per conversation part, with its rendered turns in order."""

    def render_turn(turn: Column) -> Column:
        escaped_text = escape(turn.text)
        return struct(
            (turn.role == TRAINED_ROLE).alias("trainable"),
            concat(
                lit(OPEN), escape(turn.role), lit(SAYS), escaped_text, lit(CLOSE)
            ).alias("shown"),
            length(escaped_text).alias("chars"),
        )

    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )
    return rows.groupBy("conv_id", *part_keys).agg(
        transform(sorted_turns, render_turn).alias("turns")
    )


def _build_last_parts(parts: DataFrame, turns_per_part: int) -> DataFrame:
    """Build the part of each example that contains its last turn."""
    trainable = get("turns", "index").trainable
    complete = col("last_part") & (col("index") == size("turns") - 1)
    last_turns = parts.withColumn(
        "index", explode(sequence(lit(0), size("turns") - 1))
    ).where(trainable | complete)
    loss_chars = when(trainable, get("turns", "index").chars).otherwise(0)
    return last_turns.withColumn(
        "text", array_join(F.slice("turns.shown", 1, col("index") + 1), "")
    ).select(
        "conv_id",
        (col("part") * turns_per_part + col("index")).alias("example"),
        "part",
        "text",
        (length("text") - len(CLOSE) - loss_chars).alias("loss_start"),
        loss_chars.alias("loss_chars"),
        trainable.alias("trainable"),
        complete.alias("complete"),
    )


def compute_round_trip_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the formatted examples, to verify that nothing was lost or injected.

    ``n_turns`` and ``turns_sha256`` cover the newline-terminated role and text of every turn parsed from the
    complete example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under all loss masks, in order.
    ``formatted_chars`` is the total length of all examples. Parts are streamed through the digests one at a time.

    Hashing is sequential, so each conversation is processed by one task. That task receives only the parts that
    contribute to a digest, which grow linearly with the turn count. Context parts grow quadratically, so only their
    lengths are summed.
    """
    result_type = StructType.fromDDL(
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    result_type = StructType([examples.schema["conv_id"], *result_type])
    arrow_schema = to_arrow_schema(result_type)

    def digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["trained"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["trained"])
            formatted_chars += part["chars"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(arrow_schema.names, values))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    parsed = examples.withColumn(
        "turns", parse_turns(when(col("complete"), col("text")).otherwise(""))
    )
    digest_inputs = parsed.select(
        "conv_id",
        "example",
        "part",
        "split",
        (col("complete") | (col("loss_chars") > 0)).alias("in_digest"),
        size("turns").alias("n_turns"),
        expr(
            r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
        ).alias("turns"),
        unescape(substring("text", col("loss_start") + 1, col("loss_chars"))).alias(
            "trained"
        ),
        length("text").alias("chars"),
    )

    def compute_digests(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "example", "part"
        )
        return sorted_df.drop("split", "in_digest").mapInArrow(
            digest_partition, result_type
        )

    # Collapse each conversation's context parts into one empty placeholder part that carries their total length.
    context_lengths = (
        digest_inputs.where("split AND NOT in_digest")
        .groupBy("conv_id")
        .agg(F.sum("chars").alias("chars"))
    )
    placeholder_parts = context_lengths.selectExpr(
        "*", "0 AS n_turns", "'' AS turns", "'' AS trained"
    )
    split_inputs = digest_inputs.where("split AND in_digest").unionByName(
        placeholder_parts, allowMissingColumns=True
    )
    # Handled separately, unsplit conversations keep their existing partitioning, so Catalyst eliminates their shuffle.
    return compute_digests(digest_inputs.where("NOT split")).union(
        compute_digests(split_inputs)
    )
