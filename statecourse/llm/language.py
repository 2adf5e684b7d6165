"""Language identification using string kernels.

The kernel of two texts is the number of distinct n-grams they share across all configured lengths, normalized
so that a text's kernel with itself is 1. One-versus-rest kernel ridge regression is solved in the span of a
small set of landmark texts (the Nyström approximation). N-grams are taken over UTF-8 bytes after normalizing
case and punctuation, and are hashed to a fixed width, so scoring a batch of texts is a matrix product.

The regression only chooses among the languages it was trained on, and is always fully confident if there is just one.
A separate familiarity score detects unknown languages by measuring how much of a text is covered by the n-grams of
the predicted language's landmarks.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from statecourse.functions.columns import quoted
from statecourse.llm.batches import (
    MAX_SLICE_BYTES,
    offsets_to_segment_ids,
    pack_binary,
    unpack_binary,
    with_arrow_columns,
)
from statecourse.llm.corpus import text_or_empty
from statecourse.llm.training import labelled_sample
from statecourse.llm.words import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64,
    normalize_text,
)

UNDETERMINED = "und"
MAX_EXAMPLES = 8_000
NUM_LANDMARKS = 256
MIN_FAMILIARITY = 0.5

_LETTER_PATTERN = r"\p{L}"
# Numbers, codes and runs of spaces are language-neutral, so they are excluded from the familiarity score.
_NON_WORD_PATTERN = r"(?: |[0-9]\w*){2,}"
# Target number of cells in one batch's presence matrix.
_BATCH_CELLS = 2**21
# Pseudocount that smooths the familiarity score, so that one rare word does not get a text rejected.
_NEUTRAL_GRAMS = 8


@dataclass(frozen=True)
class NgramConfig:
    """The n-gram lengths to extract (each at most 8 bytes) and the hash width in bits."""

    lengths: tuple[int, ...] = (2, 3, 4)
    bits: int = 16

    @property
    def batch_rows(self) -> int:
        """The number of texts per presence matrix."""
        return max(_BATCH_CELLS >> self.bits, 1)

    def grams(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield all n-gram occurrences in bounded chunks, each packed as ``text_index << bits | hash``."""
        data, offsets = unpack_binary(
            pc.binary_join_element_wise("", normalize_text(texts), "", " ")
        )
        windows = sliding_uint64(data)
        for start in range(0, len(data), MAX_SLICE_BYTES):
            row_ids = offsets_to_segment_ids((offsets - start).clip(0, MAX_SLICE_BYTES))
            remaining_bytes = (offsets[1:] - start)[row_ids] - np.arange(len(row_ids))
            row_ids <<= self.bits
            for length in self.lengths:
                hashes = (
                    (windows[start : start + MAX_SLICE_BYTES] & LOW_BYTE_MASKS[length])
                    * GOLDEN_GAMMA
                ) >> (64 - self.bits)
                yield (row_ids + hashes.view(np.int64))[remaining_bytes >= length]

    def presence(self, texts: pa.Array, dtype: type = np.float32) -> np.ndarray:
        """Return a binary n-gram presence matrix with one row per text."""
        flat_matrix = np.zeros(len(texts) << self.bits, dtype)
        for ngrams in self.grams(texts):
            flat_matrix[ngrams] = 1
        return flat_matrix.reshape(len(texts), 1 << self.bits)


# Long n-grams distinguish languages that share a script, and wide hashes limit false matches from collisions.
_VOCABULARY_NGRAM_CONFIG = NgramConfig(lengths=(4,), bits=19)


@dataclass(frozen=True)
class Vocabularies:
    """Per-language bitsets of landmark n-grams (``known``) and the typical fraction of a text they cover (``usual``)."""

    known: np.ndarray
    usual: np.ndarray

    def familiarity(self, texts: pa.Array, language_ids: np.ndarray) -> np.ndarray:
        """Return each text's n-gram coverage relative to its language's baseline, or 1 if there is no baseline."""
        hits, totals = np.zeros((2, len(texts)))
        for ngrams in _VOCABULARY_NGRAM_CONFIG.grams(
            pc.replace_substring_regex(normalize_text(texts), _NON_WORD_PATTERN, " ")
        ):
            row_ids = ngrams >> _VOCABULARY_NGRAM_CONFIG.bits
            hashes = ngrams & 2**_VOCABULARY_NGRAM_CONFIG.bits - 1
            in_vocabulary = (
                self.known[language_ids[row_ids], hashes >> 3] >> (7 - (hashes & 7)) & 1
            )
            hits += np.bincount(row_ids, in_vocabulary, len(texts))
            totals += np.bincount(row_ids, minlength=len(texts))
        scaled_hits = np.divide(
            hits,
            self.usual[language_ids],
            out=totals.copy(),
            where=self.usual[language_ids] > 0,
        )
        return (scaled_hits + _NEUTRAL_GRAMS) / (totals + _NEUTRAL_GRAMS)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    The product of ``factors`` maps n-gram features to per-language outputs. No factor is larger than the
    landmark matrix.
    """

    spectrum: NgramConfig
    languages: tuple[str, ...] = ()
    factors: tuple[np.ndarray, ...] = ()
    vocabularies: Vocabularies | None = None


def has_letter() -> Column:
    """Return whether ``text`` contains at least one Unicode letter."""
    return text_or_empty().rlike(_LETTER_PATTERN)


def _row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(presence @ np.ones(presence.shape[1], np.float32), 1))[
        :, None
    ]


def _unpack_rows(packed: pa.ChunkedArray, dtype: str = "u1") -> np.ndarray:
    return unpack_binary(packed.combine_chunks(), dtype)[0].reshape(len(packed), -1)


def _build_landmark_matrix(landmark_bits: np.ndarray) -> np.ndarray:
    """Return a matrix with one unit-norm column per landmark. It uses 32 times the memory of ``landmark_bits``."""
    presence = np.unpackbits(landmark_bits, axis=1).astype(np.float32)
    presence /= _row_norms(presence)
    return presence.T


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_landmarks: int = NUM_LANDMARKS,
    ridge: float = 0.1,
    ngram_config: NgramConfig = NgramConfig(),
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` from up to ``max_examples`` documents, sampled evenly across languages.

    Rows with no language or no letters are ignored. Set ``n_landmarks`` to allow a few dozen per language.
    Fitting runs on the executors. Only the packed landmark n-grams and the model are collected to the driver.
    """
    sample = labelled_sample(docs, docs, "lang", max_examples).filter(has_letter())
    landmarks = (
        sample.select("draw", "label", "text")
        .orderBy("draw", "label")
        .limit(n_landmarks)
    )
    by_language = _aggregate_landmarks_by_language(landmarks, ngram_config).toArrow()
    if not len(by_language):
        return LanguageModel(ngram_config)
    landmark_bits = _unpack_rows(pc.list_flatten(by_language["bits"]))[
        pc.list_flatten(by_language["draws"]).to_numpy().argsort()
    ]

    solution = (
        _fit_ridge_regression(sample, landmark_bits, ridge, ngram_config)
        .toArrow()
        .sort_by("label")
    )
    languages = solution["label"].to_numpy()
    weights = _unpack_rows(solution["weights"], "f4").T.copy()
    factors = (
        (weights,)
        if len(languages) <= len(landmark_bits)
        else (_build_landmark_matrix(landmark_bits), weights)
    )

    bitsets = np.zeros(
        (len(languages), 2**_VOCABULARY_NGRAM_CONFIG.bits // 8), np.uint8
    )
    baselines = np.zeros(len(languages))
    language_ids = languages.searchsorted(by_language["label"].to_numpy())
    bitsets[language_ids], baselines[language_ids] = (
        _unpack_rows(by_language["known"]),
        by_language["usual"].to_numpy(),
    )
    return LanguageModel(
        ngram_config, tuple(languages), factors, Vocabularies(bitsets, baselines)
    )


def _aggregate_landmarks_by_language(
    landmarks: DataFrame, ngram_config: NgramConfig
) -> DataFrame:
    """Return one row per ``label`` with its landmarks' ``draws`` and packed ``bits``, and its ``Vocabularies`` entry.

    Baseline coverage is the median leave-one-out coverage of the language's landmarks.
    """

    def pack_presence_bits(texts: pa.Array) -> dict:
        configs = {"bits": ngram_config, "vocabulary": _VOCABULARY_NGRAM_CONFIG}
        return {
            name: list(map(bytes, np.packbits(config.presence(texts, bool), axis=1)))
            for name, config in configs.items()
        }

    def merge_landmarks(rows: pa.Table) -> pa.Table:
        bitsets = _unpack_rows(rows["vocabulary"])
        vocabulary, repeated = np.zeros((2, bitsets.shape[1]), np.uint8)
        for bitset in bitsets:
            repeated |= vocabulary & bitset
            vocabulary |= bitset
        hits, totals = (
            np.bitwise_count(bits).sum(axis=1) for bits in (bitsets & repeated, bitsets)
        )
        return pa.table(
            {
                "label": rows["label"][:1],
                "draws": [rows["draw"].to_pylist()],
                "bits": [rows["bits"].to_pylist()],
                "known": [vocabulary.tobytes()],
                "usual": [np.median(hits / np.maximum(totals, 1))],
            }
        )

    packed = with_arrow_columns(
        landmarks,
        col("text"),
        pack_presence_bits,
        "bits binary, vocabulary binary",
        max_rows=16,
    )
    schema = f"{_label_field(landmarks)}, draws array<bigint>, bits array<binary>, known binary, usual double"
    return packed.drop("text").groupBy("label").applyInArrow(merge_landmarks, schema)


def _fit_ridge_regression(
    sample: DataFrame,
    landmark_bits: np.ndarray,
    ridge: float,
    ngram_config: NgramConfig,
) -> DataFrame:
    """Return each ``label``'s packed ``weights``: per n-gram, or per landmark if labels outnumber landmarks.

    Kernel rows are computed in parallel. The sample is bounded, so a single task then solves the linear system.
    """

    def compute_kernel_rows(texts: pa.Array) -> dict:
        basis = _build_landmark_matrix(landmark_bits)
        batch_rows = ngram_config.batch_rows
        blocks = (
            ngram_config.presence(texts.slice(start, batch_rows))
            for start in range(0, len(texts), batch_rows)
        )
        kernel = np.vstack([block @ basis / _row_norms(block) for block in blocks])
        return {
            "kernel": pack_binary(
                kernel.ravel(), np.arange(len(texts) + 1) * len(landmark_bits)
            )
        }

    def solve(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("draw")
        kernel = _unpack_rows(examples["kernel"], "f4").astype(float)
        _, first_indices, language_ids = np.unique(
            examples["label"].to_numpy(), return_index=True, return_inverse=True
        )
        targets = np.zeros((len(first_indices), len(landmark_bits)))
        np.add.at(targets, language_ids, kernel)

        basis = _build_landmark_matrix(landmark_bits)
        normal_matrix = kernel.T @ kernel + ridge * (basis.T @ basis)
        weights = np.linalg.lstsq(normal_matrix, targets.T, rcond=1e-9)[0].astype(
            np.float32
        )
        if len(first_indices) <= len(landmark_bits):
            weights = basis @ weights
        return pa.table(
            {
                "label": examples["label"].take(first_indices),
                "weights": [row.tobytes() for row in weights.T],
            }
        )

    kernel_df = with_arrow_columns(
        sample, col("text"), compute_kernel_rows, "kernel binary", max_bytes=2**22
    )
    schema = f"{_label_field(sample)}, weights binary"
    return (
        kernel_df.select("draw", "label", "kernel")
        .groupBy()
        .applyInArrow(solve, schema)
    )


def _label_field(examples: DataFrame) -> str:
    return f"label {examples.schema['label'].dataType.simpleString()}"


def with_language(
    docs: DataFrame, model: LanguageModel, familiarity: bool = False
) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1), predicted from the full ``text`` only.

    The score is the highest regression output plus ``(1 - sum(outputs)) / n_languages``, so a text unlike any
    training example scores about ``1 / n_languages``. The optional ``familiarity`` column is independent of the
    number of languages: it is about 1 for a text in the predicted language and near 0 for a dissimilar one.

    Ties go to the first language in sort order. Texts that are null or have no letters, and all texts if the model
    is empty, get ``und`` with both metrics set to 0. Rows are scored independently, including duplicates, and
    existing columns with these names are overwritten. Empty input gives empty output.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> dict:
        if not model.languages:
            return {
                "lang_pred": labels.repeat(len(texts)),
                **dict.fromkeys(["score", "familiarity"], [0] * len(texts)),
            }
        presence = model.spectrum.presence(texts)
        outputs = reduce(np.matmul, model.factors, presence) / _row_norms(
            presence
        ).astype(float)
        best_idx = outputs.argmax(axis=1)
        score = outputs.max(axis=1) + (1 - outputs.sum(axis=1)) / len(model.languages)
        contains_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        columns = {
            "lang_pred": labels[np.where(contains_letter, best_idx, -1)],
            "score": score.clip(0, 1) * contains_letter,
        }
        if familiarity:
            columns["familiarity"] = (
                model.vocabularies.familiarity(texts, best_idx) * contains_letter
            )
        return columns

    schema = "lang_pred string, score double" + (
        ", familiarity double" if familiarity else ""
    )
    return with_arrow_columns(
        docs, text_or_empty(), predict, schema, max_rows=model.spectrum.batch_rows
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Return, unchanged, the rows predicted as one of ``languages`` (default: all) that meet ``min_familiarity``."""
    wrapped_docs = docs.select("text", struct(*map(quoted, docs.columns)).alias("row"))
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = with_language(wrapped_docs, model, familiarity=True)
    return predictions.filter(
        is_allowed & (col("familiarity") >= min_familiarity)
    ).select("row.*")
