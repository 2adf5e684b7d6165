"""Vectorised word splitting and hashing. A word is a run of characters other than ASCII whitespace."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statecourse.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    segment_sums,
    unpack_binary,
)

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace every character except letters, combining marks and digits with a space."""
    data, offsets = unpack_binary(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    return pack_binary(
        np.frombuffer(data.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACE), np.uint8),
        offsets,
    ).view(pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and each text's offsets into it."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each full word, and each text's offsets into the hashes."""
    words, text_offsets = split_words(texts)
    data, byte_offsets = unpack_binary(words)
    chunk_offsets = lengths_to_offsets((np.diff(byte_offsets) + 7) >> 3)
    word_ids = offsets_to_segment_ids(chunk_offsets)
    chunk_starts = byte_offsets[word_ids] + 8 * (
        np.arange(len(word_ids)) - chunk_offsets[word_ids]
    )
    remaining_bytes = byte_offsets[word_ids + 1] - chunk_starts
    chunks = (
        sliding_uint64(data)[chunk_starts]
        & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return (
        segment_sums(
            mix64(chunks + mix64(remaining_bytes.astype(np.uint64))),
            chunk_offsets,
            np.uint64,
        ),
        text_offsets,
    )


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
