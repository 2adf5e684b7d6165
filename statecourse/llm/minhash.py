"""Word shingles and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statecourse.llm.batches import lengths_to_offsets
from statecourse.llm.words import GOLDEN_GAMMA, unique_per_segment, hash_words, mix64


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes, along with per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words has one shingle, or none if wordless.
    """
    hashes, word_offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    # Zero-pad each text so that a short one still fills a whole shingle.
    padded = np.insert(hashes, word_offsets[1:].repeat(shingle_words - 1), 0)
    shift = word_offsets - offsets + (shingle_words - 1) * np.arange(len(offsets))
    starts = np.arange(offsets[-1]) + shift[:-1].repeat(n_shingles)
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(shingle_words):
        shingles = shingles * GOLDEN_GAMMA + padded[position:][starts]
    return unique_per_segment(mix64(shingles), offsets)


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bands * rows`` hash values per set. Signatures keep the lowest ``bits`` bits of each value.

    With the defaults, the probability that two sets of similarity 0.75 share no band is about two in a million.
    """

    bands: int = 48
    rows: int = 5
    bits: int = 4
    seed: int = 0

    @property
    def size(self) -> int:
        """The number of MinHash values per set."""
        return self.bands * self.rows

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set with its minimum under each permutation, or zeros for an empty set."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        values = (shingles >> 32).astype(np.uint32)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.size, dtype=np.uint32
            )
            | 1
        )
        permuted = np.empty_like(values)
        minima = np.zeros((len(non_empty), self.size), np.uint32)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        minima[non_empty] = np.transpose(min_hashes)
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Hash each band's index and untruncated minima into a 64-bit LSH bucket key."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys * GOLDEN_GAMMA + minima[:, row :: self.rows])
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into bit planes indexed by (set, bit, word), with 64 minima per word."""
        padded = np.pad(minima, [(0, 0), (0, -self.size % 64)])
        bit_planes = (
            padded[:, None, :] >> np.arange(self.bits, dtype=np.uint32)[:, None] & 1
        )
        return np.packbits(bit_planes.astype(bool), axis=2).view(np.uint64)

    def estimates(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one set to others, correcting for chance collisions in the low bits."""
        n_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(others ^ signature, axis=1)
        ).sum(axis=1)
        return 1 - n_mismatches / (self.size * (1 - 0.5**self.bits))

    def least_estimate(self, similarity: float, deviations: float = 5.0) -> float:
        """Return a lower confidence bound on the estimate at this similarity (default miss rate below about 1e-6)."""
        scale = 1 - 0.5**self.bits
        mismatch_prob = (1 - similarity) * scale
        return (
            similarity
            - deviations
            * (mismatch_prob * (1 - mismatch_prob) / self.size) ** 0.5
            / scale
        )
