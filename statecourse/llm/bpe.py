"""Byte-pair encoding (BPE) and decoding for ``tokenizers``-format vocabularies with an end-of-word suffix.

Each task processes its partition in chunks. It deduplicates a chunk's words, batch-encodes the cache misses using
a pair occurrence index, and copies the token ids to every occurrence. Ids are stored as binary values of
little-endian unsigned 32-bit integers, the format that training code reads.
"""

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from statecourse.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    iter_slices,
    unpack_binary,
    with_arrow_columns,
)
from statecourse.llm.corpus import text_or_empty
from statecourse.llm.pair_index import MergeTable
from statecourse.llm.words import split_words

ID_TYPE = "<u4"
# Larger chunks benefit more from word deduplication, but a chunk needs about 15 times its size in memory.
CHUNK_BYTES = 2**23
CHUNK_ROWS = 2**20
# Per-task limit on results cached across chunks, applied separately to the word cache and the piece cache.
MEMO_BYTES = 2**24

_NORMALISER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Matches anything except visible Latin characters that are unchanged by NFC and lowercase to a single character.
_BEYOND_LATIN = r"[^\x21-\x7e\x{a1}-\x{12f}\x{131}-\x{17f}]"


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


class _TokenCache:
    """A string-to-token-ids cache capped at ``MEMO_BYTES``. Common strings appear early, so nothing is evicted."""

    def __init__(self):
        self._known = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def ids_of(
        self, parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the concatenated token ids for each list of strings, encoding each distinct cache miss once."""
        cached_strings, ids = self._known
        dict_encoded = parts.values.dictionary_encode()
        # Probe the chunk with the cached strings, so the hash table is built on the smaller side.
        matches = pc.index_in(cached_strings, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_strings = dict_encoded.dictionary.take(misses).cast(cached_strings.type)
            cache_indices[misses] = len(cached_strings) + np.arange(len(new_strings))
            ids = pa.concat_arrays([ids, encode(new_strings)])
            if cached_strings.nbytes + new_strings.nbytes + ids.nbytes <= MEMO_BYTES:
                self._known = pa.concat_arrays([cached_strings, new_strings]), ids
        ids_per_string = ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_string.offsets.take(parts.offsets), ids_per_string.values
        )


class Tokenizer:
    """A file-based BPE tokenizer that lowercases, drops whitespace, splits by regex and marks word ends."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            not model.get("end_of_word_suffix")
            or (config["normalizer"] or {}).get("normalizers") != _NORMALISER
            or [step["type"] for step in pre_tokenizers] != ["Split", "ByteLevel"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair vocabulary with word ends"
            )
        # The library only normalises and pre-tokenizes, so avoid loading a second copy of the vocabulary and merges.
        config_without_model = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config_without_model))
        self._normaliser = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer[0]
        self._piece_pattern = pre_tokenizers[0]["pattern"]["Regex"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_pattern = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or r"\b\B"
        )

        vocab = model["vocab"] | self._special
        self._word_end = model["end_of_word_suffix"]
        self._tokens = pa.array(sorted(vocab, key=vocab.get))
        byte_ids_by_suffix = [
            [vocab[char + suffix] for char in _build_byte_alphabet()]
            for suffix in ("", self._word_end)
        ]
        self._byte_ids = np.array(byte_ids_by_suffix, np.int32)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._known_words = _TokenCache()
        self._known_pieces = _TokenCache()

    def __len__(self) -> int:
        return len(self._tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, along with each text's offset."""
        ids = self._known_words.ids_of(
            pc.ascii_split_whitespace(texts), self._encode_words
        )
        return ids.values.to_numpy().view(ID_TYPE), ids.offsets.to_numpy()

    def decode(
        self, ids: np.ndarray, offsets: np.ndarray, readable: bool = False
    ) -> pa.Array:
        """Decode each segment of ids to text, skipping out-of-vocabulary ids.

        By default, return the raw vocabulary tokens joined by spaces. With ``readable``, return the
        normalised text instead, with words and punctuation separated by spaces.
        """
        in_vocab = ids < len(self)
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(in_vocab)[offsets], self._tokens.take(ids[in_vocab])
        )
        if not readable:
            return pc.binary_join(tokens, " ")
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(_build_byte_alphabet())
        }
        spaced_tokens = pc.replace_substring_regex(
            tokens.values, f"^({self._special_pattern})$|{self._word_end}$", r"\1 "
        )
        byte_level_texts = pc.binary_join(
            pa.ListArray.from_arrays(tokens.offsets, spaced_tokens), ""
        ).to_pylist()
        texts = [
            text.rstrip(" ")
            .translate(char_to_byte)
            .encode("latin-1")
            .decode(errors="replace")
            for text in byte_level_texts
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return self._known_pieces.ids_of(self._split(words), self._encode_pieces)

    def _split(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize words into normalised pieces, vectorised for Latin words with a per-word fallback for others."""
        spaced_words = pc.replace_substring_regex(
            pc.utf8_lower(words), self._piece_pattern, r"\0 "
        )
        needs_fallback = pc.match_substring_regex(
            words, f"{_BEYOND_LATIN}|{self._special_pattern}"
        )
        fallback_splits = [
            " ".join(self._split_unusual(word))
            for word in words.filter(needs_fallback).to_pylist()
        ]
        pieces, offsets = split_words(
            pc.replace_with_mask(
                spaced_words,
                needs_fallback,
                pa.array(fallback_splits, spaced_words.type),
            )
        )
        return pa.ListArray.from_arrays(offsets, pieces)

    def _split_unusual(self, word: str) -> list[str]:
        pieces = []
        for part in re.split(f"({self._special_pattern})", word):
            if part in self._special:
                pieces.append(part)
            else:
                pieces += [
                    piece
                    for piece, _ in self._splitter.pre_tokenize_str(
                        self._normaliser.normalize_str(part)
                    )
                ]
        return pieces

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        special_indices = pc.index_in(pieces, pa.array(self._special, pa.string()))
        # Substitute a one-byte placeholder for each special token, so that no merge can apply to it.
        data, offsets = unpack_binary(
            pc.if_else(special_indices.is_valid(), "?", pieces)
        )
        symbols = self._byte_ids[0][data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._byte_ids[1][data[last_indices]]
        special_ids = np.array(list(self._special.values()), np.int32)[
            special_indices.drop_null().to_numpy()
        ]
        symbols[
            last_indices[special_indices.is_valid().to_numpy(zero_copy_only=False)]
        ] = special_ids
        ids, offsets = self._merges.apply(symbols, offsets)
        return pa.ListArray.from_arrays(offsets, ids)


def with_token_ids(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``ids`` and ``n_tokens``. No special tokens are inserted.

    Null, empty or blank text yields no ids. A special token's string in the text is encoded as that token.
    With ``decode``, the same task also adds ``decoded``, as ``with_decoded`` would. Rows are encoded independently,
    including duplicates, and input columns with these names are replaced. Empty input yields empty output.
    """

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = tokenizer.encode(texts)
        columns = {"ids": pack_binary(ids, offsets), "n_tokens": np.diff(offsets)}
        if decode:
            decoded_slices = [
                tokenizer.decode(*unpack_binary(id_slice, ID_TYPE))
                for id_slice in iter_slices(columns["ids"])
            ]
            columns["decoded"] = pa.concat_arrays(decoded_slices)
        return columns

    schema = "ids binary, n_tokens bigint" + (", decoded string" if decode else "")
    return with_arrow_columns(
        docs, text_or_empty(), encode_batch, schema, CHUNK_BYTES, CHUNK_ROWS
    )


def with_decoded(
    encoded_df: DataFrame, tokenizer: Tokenizer, readable: bool = False
) -> DataFrame:
    """Add or replace ``decoded`` by applying ``Tokenizer.decode`` to ``ids``. Null ids yield empty text."""

    def decode_batch(ids: pa.Array) -> dict:
        return {"decoded": tokenizer.decode(*unpack_binary(ids, ID_TYPE), readable)}

    return with_arrow_columns(
        encoded_df, coalesce("ids", lit(b"")), decode_batch, "decoded string"
    )
