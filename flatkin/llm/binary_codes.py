"""Binary quantization of randomly rotated vectors for cosine estimation (based on Gao and Long, "RaBitQ", 2024).

A unit vector ``v`` is encoded as its sign bits after rotation. The code represents a unit vector ``c``, and the stored
correction factor is ``f = <c, v>``. Under a random rotation, ``c / f`` equals ``v`` plus an error of known norm
``sqrt(1 - f^2) / f`` in a uniformly random direction orthogonal to ``v``. Each vector is encoded under two independent
rotations. The dot product of one vector's first ``c / f`` with another's second is then an unbiased estimate of their
cosine similarity that requires neither original vector.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

MIN_BITS = 256


@dataclass
class Codes:
    """Codes of ``n`` vectors under both rotations: packed ``signs`` (n, 2, bytes) and correction ``factors`` (n, 2)."""

    signs: np.ndarray
    factors: np.ndarray
    seed: int

    @classmethod
    def of_vectors(cls, vectors: np.ndarray, seed: int) -> "Codes":
        """Quantize vectors. Low-dimensional vectors are zero-padded because more bits give tighter error bounds."""
        n_dimensions = vectors.shape[1]
        n_bits = max(MIN_BITS, 8 * math.ceil(n_dimensions / 8))
        unit_vectors = rescale(vectors)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        rotated = (
            unit_vectors @ _random_rotations(n_bits, seed)[:, :n_dimensions]
        ).transpose(1, 0, 2)
        return cls(
            np.packbits(rotated > 0, axis=2),
            np.abs(rotated).sum(axis=2) / math.sqrt(n_bits),
            seed,
        )

    @property
    def n_bits(self) -> int:
        return 8 * self.signs.shape[2]

    def take(self, indices: np.ndarray) -> "Codes":
        return Codes(self.signs[indices], self.factors[indices], self.seed)

    def estimate_cosines(self, other: "Codes") -> np.ndarray:
        """Return unbiased estimates of the pairwise cosine similarities between these vectors and ``other``."""
        return (
            self._corrected(0)
            @ _relative_rotation(self.n_bits, self.seed)
            @ other._corrected(1).T
        )

    def standard_errors(self, other: "Codes", min_cosine: float) -> np.ndarray:
        """Return an upper bound on each estimate's standard error, assuming a true cosine of at least ``min_cosine``."""
        sq_error = 1 / self.factors[:, :1] ** 2 - 1
        other_sq_error = 1 / other.factors[:, 1] ** 2 - 1
        return np.sqrt(
            (
                (sq_error + other_sq_error) * (1 - min_cosine**2)
                + sq_error * other_sq_error
            )
            / (self.n_bits - 1)
        )

    def band_keys(self, bands: np.ndarray) -> np.ndarray:
        """Return an integer LSH key per vector and band, packed from that band's bits of the first code."""
        return np.unpackbits(self.signs[:, 0], axis=1)[:, bands] @ (
            1 << np.arange(bands.shape[1])
        )

    def _corrected(self, rotation: int) -> np.ndarray:
        signs = (
            np.unpackbits(self.signs[:, rotation], axis=1).astype(np.float32) * 2 - 1
        )
        return signs / (
            self.factors[:, rotation, None] * math.sqrt(self.n_bits)
        ).astype(np.float32)


def sample_lsh_bands(
    band_width: int, cosine: float, miss_chance: float, seed: int
) -> np.ndarray:
    """Sample enough bands of bit positions to keep the false negative rate at ``cosine`` within ``miss_chance``.

    Each bit differs between two codes with probability ``angle / pi``. All bands sample from the same bits, so
    the false negative rate is averaged over the distribution of Hamming distances.
    """
    p_flip = math.acos(cosine) / math.pi
    hamming_pmf = [
        math.comb(MIN_BITS, n) * p_flip**n * (1 - p_flip) ** (MIN_BITS - n)
        for n in range(MIN_BITS + 1)
    ]
    band_miss_probs = 1 - (1 - np.arange(MIN_BITS + 1) / MIN_BITS) ** band_width
    n_bands = 1
    while np.dot(hamming_pmf, band_miss_probs**n_bands) > miss_chance:
        n_bands += 1
    return np.random.default_rng([seed, band_width]).integers(
        MIN_BITS, size=(n_bands, band_width)
    )


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=4)
def _random_rotations(n_bits: int, seed: int) -> np.ndarray:
    """Return two independent, uniformly random orthogonal matrices."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((2, n_bits, n_bits))
    )
    return q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]


@lru_cache(maxsize=4)
def _relative_rotation(n_bits: int, seed: int) -> np.ndarray:
    first, second = _random_rotations(n_bits, seed)
    return (first.T @ second).astype(np.float32)
