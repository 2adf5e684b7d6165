"""Hilbert curve indexing and locality-preserving sort keys for documents."""

import numpy as np

from statecourse.llm.batches import offsets_to_segment_ids
from statecourse.llm.words import mix64


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("a key has at most 63 bits")
    levels = range(bits - 1, -1, -1)
    for level in levels:
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - reflect)
            axes[0] ^= swap_mask | low_mask * reflect
            axis ^= swap_mask
    # Interleaving the bits level by level now gives the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in levels:
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class HilbertCurve:
    """Assigns nearby keys to documents with similar token distributions.

    Token counts are hashed into ``buckets``. Their square roots are L2-normalized and projected onto random
    directions, giving standard normal coordinates that are then mapped about uniformly onto the grid.
    """

    def __init__(self, dimensions: int = 6, buckets: int = 1024, seed: int = 0):
        self._bits = min(63 // dimensions, 31)
        self._directions = np.random.default_rng(seed).standard_normal(
            (buckets, dimensions)
        )

    def keys(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each document, where ``offsets`` delimits the documents in ``token_ids``."""
        n_docs = len(offsets) - 1
        buckets = len(self._directions)
        token_buckets = (
            mix64(np.arange(int(token_ids.max(initial=0)) + 1, dtype=np.uint64))
            % buckets
        ).astype(np.int64)
        counts = np.bincount(
            offsets_to_segment_ids(offsets) * buckets + token_buckets[token_ids],
            minlength=n_docs * buckets,
        )
        vectors = np.sqrt(
            counts.reshape(n_docs, buckets) / np.maximum(np.diff(offsets), 1)[:, None]
        )
        # Approximates the standard normal CDF to within 0.01.
        quantiles = (1 + np.tanh(0.85 * vectors @ self._directions)) / 2
        return hilbert_keys(quantiles * (2**self._bits - 1), self._bits)
