"""A pair of Kneser-Ney bigram models, one per class, that back off through shared counts.

Each class keeps only the class-specific part of an n-gram's count: the excess over a discount plus a
multiple of the count predicted by the other class's rate. The remainder is pooled. Probabilities are
interpolated with absolute discounting along this backoff chain::

    class bigrams -> shared bigrams -> class continuation counts -> shared continuation counts -> uniform

An n-gram that is rare, or common to both classes, therefore gets nearly the same probability from both models
and has little effect on the likelihood ratio. The same holds for chance differences in language or topic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, shiftright

from statecourse.llm.batches import with_arrow_columns
from statecourse.llm.words import unique_per_segment, normalize_text, hash_words
from statecourse.sources.scratch import cached

# A word is a 32-bit hash. An n-gram packs its word in the low bits and its context, if any, in the high bits.
WORD_BITS = 32
_WORD_MASK = 2**WORD_BITS - 1


@dataclass(frozen=True)
class Smoothing:
    """Parameters that control how much of each count is shared between the classes."""

    # A class's discount is the count at which all occurrences fall in that class by chance with this probability.
    chance: float = 1e-3
    # Bigrams get a larger discount because duplicate documents inflate their counts but not the continuation counts.
    bigram_factor: float = 4.0
    # Counts are shared up to this multiple of the other class's rate.
    shared_ratio: float = 8.0


def extract_word_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return packed word bigrams and per-text offsets. The first word of a text is paired with a start token."""
    hashes, offsets = hash_words(normalize_text(texts))
    words = hashes >> WORD_BITS
    previous = np.roll(words, 1)
    previous[offsets[offsets < len(words)]] = 0
    return (previous << WORD_BITS | words).view(np.int64), offsets


@dataclass(frozen=True)
class _NgramTable:
    """Per-class table where P(gram) = direct[gram] + backoff[context] * P(lower order).

    The last row of each array is the fallback for unseen n-grams or contexts.
    """

    grams: pd.Index
    direct: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray

    def probabilities(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        backoff = self.backoff.take(
            self.contexts.get_indexer(ngrams >> WORD_BITS), axis=0
        )
        return (
            self.direct.take(self.grams.get_indexer(ngrams), axis=0)
            + backoff * lower_order_probs
        )


@dataclass(frozen=True)
class ModelPair:
    """The bigram language models for class 0 and class 1."""

    words: _NgramTable
    bigrams: _NgramTable

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(word | previous word) for each bigram, with one column per class."""
        return self.bigrams.probabilities(
            bigrams, self.words.probabilities(bigrams & _WORD_MASK, 2.0**-WORD_BITS)
        )


def fit_model_pairs(
    examples: DataFrame, subsets: Sequence[Column], smoothing: Smoothing
) -> list[ModelPair]:
    """Fit a model pair to each subset of ``examples`` (text, label 0 or 1), counting all subsets in one pass.

    Each bigram is counted once per example, so a single repetitive text cannot bias a phrase towards its class.
    """

    def extract_distinct_bigrams(texts: pa.Array) -> dict:
        ngrams, offsets = unique_per_segment(*extract_word_bigrams(texts))
        return {"gram": pa.ListArray.from_arrays(offsets, ngrams)}

    conditions = [
        subset & (col("label") == label) for subset in subsets for label in (0, 1)
    ]
    count_cols = ["total", *(f"n{i}" for i in range(len(conditions)))]
    flagged = examples.select(
        "text",
        *(cond.alias(name) for cond, name in zip([lit(True), *conditions], count_cols)),
    )
    ngrams = with_arrow_columns(
        flagged, col("text"), extract_distinct_bigrams, "gram array<bigint>"
    ).withColumn("gram", explode("gram"))
    with cached(
        ngrams.groupBy("gram").agg(*(count_if(name).alias(name) for name in count_cols))
    ) as bigram_counts:
        by_word = bigram_counts.groupBy(
            col("gram").bitwiseAND(_WORD_MASK).alias("gram")
        )
        with cached(
            by_word.agg(*(count_if(col(name) > 0).alias(name) for name in count_cols))
        ) as continuation_counts:
            unigram_tables = _fit_ngram_tables(continuation_counts, smoothing, 1.0)
        return list(
            map(
                ModelPair,
                unigram_tables,
                _fit_ngram_tables(bigram_counts, smoothing, smoothing.bigram_factor),
            )
        )


def _fit_ngram_tables(
    counts: DataFrame, smoothing: Smoothing, discount_factor: float
) -> list[_NgramTable]:
    """Fit one n-gram order for each subset. Only n-grams and contexts above the smallest discount are collected."""
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns[1:]
    ]
    _, *class_totals = counts.agg(*sum_exprs).first()
    class_totals = np.reshape(class_totals, (-1, 2)) + 1.0
    priors = class_totals / class_totals.sum(axis=1, keepdims=True)
    discounts = discount_factor * np.log(smoothing.chance) / np.log(priors)

    def collect_frequent(df: DataFrame) -> tuple[pd.Index, np.ndarray]:
        rows = df.where(col("total") > float(discounts.min())).toArrow().sort_by("gram")
        values = np.array([column.to_numpy() for column in rows.columns[2:]], float)
        return pd.Index(rows["gram"].to_numpy()), values.reshape(
            len(priors), 2, len(rows)
        )

    ngrams, ngram_counts = collect_frequent(counts)
    contexts, context_counts = collect_frequent(
        counts.groupBy(shiftright("gram", WORD_BITS).alias("gram")).agg(*sum_exprs)
    )
    ratios = smoothing.shared_ratio * priors / priors[:, ::-1]
    return [
        _build_smoothed_table(ngrams, contexts, *subset)
        for subset in zip(ngram_counts, context_counts, discounts, ratios)
    ]


def _build_smoothed_table(
    ngrams: pd.Index,
    contexts: pd.Index,
    counts: np.ndarray,
    context_counts: np.ndarray,
    discounts: np.ndarray,
    ratios: np.ndarray,
) -> _NgramTable:
    context_idx = contexts.get_indexer(ngrams.to_numpy() >> WORD_BITS)

    def normalize_counts(
        discounted: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the discounted counts as conditional probabilities, and each context's backoff weight."""
        direct = np.divide(
            discounted,
            totals[context_idx],
            out=np.zeros(len(discounted)),
            where=discounted > 0,
        )
        return direct, 1 - np.bincount(context_idx, direct, len(contexts))

    shared_counts = np.minimum(
        counts, discounts[:, None] + ratios[:, None] * counts[::-1]
    )
    class_probs, class_backoff = map(
        np.array, zip(*map(normalize_counts, counts - shared_counts, context_counts))
    )
    pooled_counts = np.maximum(shared_counts.sum(axis=0) - discounts.min(), 0)
    shared_probs, shared_backoff = normalize_counts(
        pooled_counts, (class_backoff * context_counts).sum(axis=0)
    )
    direct = class_probs + class_backoff[:, context_idx] * shared_probs
    backoff = class_backoff * shared_backoff
    return _NgramTable(
        ngrams,
        np.vstack([direct.T, [0, 0]]).copy(),
        contexts,
        np.vstack([backoff.T, [1, 1]]).copy(),
    )
