"""Exact integer matrix multiplication using floating-point BLAS.

A double represents every integer up to 2^53, so a product of integer matrices is exact in any summation order as
long as no partial sum exceeds that limit. Larger integers are split into sufficiently small limbs, and the limb
products are shifted and accumulated in 64-bit integers.
"""

import numpy as np

_EXACT_BITS = 53


def limb_bits(n_terms: int) -> int:
    """Return the largest limb width for which a sum of ``n_terms`` limb products cannot exceed 2^53."""
    return (_EXACT_BITS - (n_terms - 1).bit_length()) // 2


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into the fewest base-2^bits limbs, as doubles, least significant first. The last limb is signed."""
    limbs = []
    while values.min(initial=0) < -(1 << bits) or values.max(initial=0) >= 1 << bits:
        limbs.append(values & (1 << bits) - 1)
        values = values >> bits
    return [limb.astype(np.float64) for limb in (*limbs, values)]


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices or stacks of them. The result is exact if it fits in 64 bits."""
    bits = limb_bits(left.shape[-1])
    right_limbs, product = split_limbs(right, bits), 0
    for i, left_limb in enumerate(split_limbs(left, bits)):
        for j, right_limb in enumerate(right_limbs):
            product += (left_limb @ right_limb).astype(np.int64) << bits * (i + j)
    return product
