"""Exact integer matrix multiplication using float32 products and a residue number system.

The matrices are multiplied modulo several small primes, so no sum exceeds the 24 bits that float32
represents exactly. The results are combined with Garner's algorithm (Chinese remainder theorem).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# The largest primes below 256. Their product exceeds 2**64.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# How many products of centred residues (magnitude at most prime / 2) float32 can sum exactly.
_MAX_EXACT_TERMS = 2**24 // (PRIMES[0] // 2) ** 2


def _centred_mod(values: np.ndarray, prime: int) -> np.ndarray:
    return values - (values + prime // 2) // prime * prime


@dataclass(frozen=True)
class ResidueSystem:
    primes: tuple[int, ...]

    @classmethod
    def covering(cls, bound: int) -> ResidueSystem:
        """Return the smallest system that uniquely represents integers in ``[-bound, bound]``."""
        if bound >= 2**63:
            raise ValueError("products must fit 64 bits")
        n_primes = next(
            n for n in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:n]) > 2 * bound
        )
        return cls(PRIMES[:n_primes])

    def residues(self, matrix: np.ndarray) -> np.ndarray:
        """Convert an integer matrix to a stack of float32 residue matrices, one per prime."""
        return np.stack(
            [_centred_mod(matrix, prime).astype(np.float32) for prime in self.primes]
        )

    def inner_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise row dot products of ``left`` and ``right``, both given as ``residues``.

        The mixed-radix digits are also centred, so negative products need no sign correction.
        """
        products = np.zeros((left.shape[1], right.shape[1]), np.int64)
        place_value = 1
        for prime, left_residues, right_residues in zip(self.primes, left, right):
            delta = -_centred_mod(products, prime)
            for start in range(0, left.shape[2], _MAX_EXACT_TERMS):
                block = slice(start, start + _MAX_EXACT_TERMS)
                delta += (left_residues[:, block] @ right_residues[:, block].T).astype(
                    np.int32
                )
            products += (
                _centred_mod(delta * pow(place_value, -1, prime), prime) * place_value
            )
            place_value *= prime
        return products
