"""Text quality rules, backed by a stored table of per-document metrics and failure bits.

The texts are scanned once, to write the metrics table. A policy is a bitmask over the failure bits, so applying a
new policy or running a rule ablation never rescans the texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bitwise_not,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from statecourse.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    unpack_binary,
    with_arrow_columns,
)
from statecourse.llm.corpus import text_or_empty
from statecourse.llm.words import unique_per_segment, split_words
from statecourse.sources.store import save_table

METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_lines": "lines with a word",
    "dup_line_chars": "code points in the lines of n_dup_lines",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words of several characters whose letters are all capitals",
}
SYMBOLS = b"#*$%&|<>"

# Failure condition of each rule. A rule's position is its bit index in stored tables, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "too_many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * word_chars",
    "too_few_letters": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_capital_words > 40 * n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Add a new version rather than modifying one in use."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({RULE_BITS[name] for name in self.rules})

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to the rules this policy enforces."""
        return col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    "prose-1",
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "too_many_symbols",
        "repeated_lines",
        "too_few_letters",
        "shouting",
    ),
)
WEB_POLICY = QualityPolicy("web-1", (*PROSE_POLICY.rules, "too_many_words"))


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Compute metrics over each full ``text``, evaluate every rule once, save the result and return the saved table.

    The output has one row per input row, including duplicates: ``doc_id``, the ``METRICS`` and ``failure_bits``.
    Other input columns are ignored. Null text is treated as empty and fails only ``too_few_words``.
    Empty input produces an empty table.
    """
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    metrics_df = with_arrow_columns(
        docs.select("doc_id", "text"), text_or_empty(), _compute_text_metrics, schema
    )
    bits_expr = " | ".join(
        f"if({RULES[name]}, {bit}L, 0L)" for name, bit in RULE_BITS.items()
    )
    return save_table(
        metrics_df.selectExpr("doc_id", *METRICS, f"{bits_expr} AS failure_bits"), path
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add or replace the ``kept`` flag and the ``policy`` version used to compute it."""
    return metrics_df.withColumns(
        {"kept": policy.failures() == 0, "policy": lit(policy.version)}
    )


def compute_rule_ablation(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Compute the impact of each rule in a single aggregation over the distinct failure patterns.

    Returns one row per rule, or none for empty input. ``enforced`` indicates whether the policy includes the rule,
    and ``n_failing`` counts the documents that fail it. ``n_decided`` and ``decided_words`` count the documents and
    words whose outcome would change if only that rule were toggled. ``implied_bits`` marks the other rules that
    every failing document also fails; enforcing any of them makes this rule redundant.
    """
    pattern_counts = metrics_df.groupBy("failure_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = [
        struct(lit(name).alias("rule"), lit(bit).alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    bit = col("bit")
    other_bits = bitwise_not("bit")
    fails_rule = col("failure_bits").bitwiseAND(bit) != 0
    is_sole_failure = fails_rule & (policy.failures().bitwiseAND(other_bits) == 0)
    return (
        pattern_counts.select("*", inline(array(*rules)))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            F.sum(fails_rule.cast("int") * col("n_docs")).alias("n_failing"),
            F.sum(is_sole_failure.cast("int") * col("n_docs")).alias("n_decided"),
            F.sum(is_sole_failure.cast("int") * col("n_words")).alias("decided_words"),
            bit_and(when(fails_rule, col("failure_bits").bitwiseAND(other_bits))).alias(
                "implied_bits"
            ),
        )
    )


def _compute_text_metrics(texts: pa.Array) -> dict:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(vocab_values.to_numpy(zero_copy_only=False)[codes], offsets)

    data, byte_offsets = unpack_binary(encoded.dictionary)
    return {
        "n_words": np.diff(offsets),
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(
            pa.array(segment_sums(np.isin(data, list(SYMBOLS)), byte_offsets))
        ),
        "n_repeat_words": segment_sums(_in_repeated_window(codes, offsets), offsets),
        "n_letter_words": sum_per_text(
            pc.match_substring_regex(encoded.dictionary, r"\pL")
        ),
        "n_capital_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(encoded.dictionary), pc.greater(lengths, 1))
        ),
        **_compute_line_metrics(texts),
    }


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(first, second)`` pair as a dense integer code."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _in_repeated_window(word_codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    prefix_codes = text_ids[starts]
    # A trigram can only repeat within a text if its prefix does, so prune the candidates after each word.
    for step in range(3):
        prefix_codes = _factorize_pairs(prefix_codes, word_codes[starts + step])
        is_repeated = np.bincount(prefix_codes)[prefix_codes] > 1
        starts = starts[is_repeated]
        prefix_codes = prefix_codes[is_repeated]
    mask = np.zeros(len(word_codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _compute_line_metrics(texts: pa.Array) -> dict:
    raw_lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(raw_lines.values)).to_numpy() > 0
    )
    lines = raw_lines.values.filter(is_nonblank).dictionary_encode()
    offsets = lengths_to_offsets(is_nonblank)[raw_lines.offsets.to_numpy()]
    codes = lines.indices.to_numpy()
    lengths = pc.utf8_length(lines.dictionary).to_numpy()
    unique_codes, unique_offsets = unique_per_segment(codes, offsets)
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": np.diff(offsets - unique_offsets),
        "dup_line_chars": segment_sums(lengths[codes], offsets)
        - segment_sums(lengths[unique_codes], unique_offsets),
    }
