"""Binary vector quantization for unbiased cosine similarity estimates with a known error.

Implements the quantizer of Gao and Long (RaBitQ, SIGMOD 2024). A unit vector is randomly rotated and reduced to its
sign bits. The *correction factor* is the cosine similarity between the vector and its sign vector; dividing by it
gives an unbiased reconstruction. Here each vector has two codes from independent rotations. The inner product of one
vector's first reconstruction and another's second is also unbiased, so neither original vector is needed.
Runs on executors.
"""

from __future__ import annotations

import numpy as np

MIN_BITS = 256


class Quantizer:
    """Quantizer with two rotations for ``dims``-dimensional vectors. Short vectors are padded to reduce the error."""

    def __init__(self, dims: int, seed: int):
        self.dims = dims
        self.bits = max(MIN_BITS, -(-dims // 8) * 8)
        rng = np.random.default_rng([seed, dims])
        qr_factors = [
            np.linalg.qr(rng.standard_normal((self.bits, dims))) for _ in range(2)
        ]
        self._rotations = np.stack(
            [q * np.sign(np.diag(r)) for q, r in qr_factors]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each unit vector as one row holding both bit-packed codes, plus two correction factors."""
        rotated = (unit_vectors @ self._rotations.transpose(0, 2, 1)).transpose(1, 0, 2)
        codes = np.packbits(rotated > 0, axis=2).reshape(len(unit_vectors), -1)
        return codes, np.abs(rotated).sum(axis=2) / np.sqrt(self.bits)

    def decode(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return two independent, unbiased reconstructions of each vector, with shape ``(2, n_vectors, dims)``."""
        signs = (
            np.unpackbits(codes.reshape(len(codes), 2, -1), axis=2).astype(np.float32)
            * 2
            - 1
        )
        return (
            signs.transpose(1, 0, 2)
            @ self._rotations
            / (factors.T[:, :, None] * self.bits**0.5)
        )

    def standard_error(
        self, left_factors: np.ndarray, right_factors: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Bound the standard error of :func:`estimate_cosines` for each pair, given a true similarity of ``cosine``."""
        left, right = (
            1 / factors.min(axis=1) ** 2 - 1
            for factors in (left_factors, right_factors)
        )
        linear_term = (1 - cosine**2) * (left[:, None] + right)
        cross_term = self.dims / self.bits * left[:, None] * right
        return np.sqrt((linear_term + cross_term) / (self.bits - 1))


def estimate_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate pairwise cosine similarities between two sets of reconstructions. The estimator is symmetric."""
    return (left[0] @ right[1].T + left[1] @ right[0].T) / 2


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
