"""One-bit quantization of randomly rotated unit vectors, with error bounds (RaBitQ; Gao and Long, 2024)."""

import math

import numpy as np

# Probe (query) vectors are stochastically rounded to -7 .. 7, which fits in four bits.
_LEVELS = 7


class Quantizer:
    """Quantizer for unit vectors of a fixed dimension. The same arguments give the same rotation on every machine."""

    def __init__(self, dimension: int, min_bits: int, seed: int):
        self.dimension = dimension
        self.bits = 8 * math.ceil(max(dimension, min_bits) / 8)
        # The columns are orthonormal: equivalent to zero-padding to the code length, then a uniform random rotation.
        q, r = np.linalg.qr(
            np.random.default_rng([seed, dimension]).standard_normal(
                (self.bits, dimension)
            )
        )
        self.rotation = q * np.sign(np.diag(r))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each rotated vector's sign bits and correction factor (its cosine similarity to its own code)."""
        rotated = unit_vectors @ self.rotation.T
        return rotated > 0, np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)

    def round_probes(
        self, unit_vectors: np.ndarray, dither: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return packed 4-bit components and per-vector scales. Unbiased when ``dither`` is uniform in [0, 1)."""
        scales = np.abs(unit_vectors).max(axis=1) / _LEVELS
        levels = np.clip(
            np.floor(unit_vectors / scales[:, None] + dither) + _LEVELS, 0, 2 * _LEVELS
        ).astype(np.uint8)
        levels = np.pad(levels, [(0, 0), (0, self.dimension % 2)])
        return levels[:, ::2] << 4 | levels[:, 1::2], scales

    def decode(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Unpack codes, invert the rotation and apply corrections. Inner products with decoded probes are unbiased."""
        # Map bits to signs: sign = 2 * bit - 1.
        directions = 2 * (
            np.unpackbits(codes, axis=1) @ self.rotation
        ) - self.rotation.sum(axis=0)
        return directions / (math.sqrt(self.bits) * factors[:, None])

    def decode_probes(self, probes: np.ndarray, scales: np.ndarray) -> np.ndarray:
        levels = np.stack([probes >> 4, probes & 15], axis=2).reshape(len(probes), -1)[
            :, : self.dimension
        ]
        return (levels - float(_LEVELS)) * scales[:, None]

    def margins(
        self,
        factors: np.ndarray,
        scales: np.ndarray,
        min_cosine: float,
        miss_rate: float,
    ) -> np.ndarray:
        """Return bounds on the underestimation error, each exceeded with probability at most ``miss_rate``.

        The bounds hold for pairs with cosine similarity of at least ``min_cosine``. The code's quantization error and
        the probe's rounding error are independent and sub-Gaussian.
        """
        code_variance = (1 - min_cosine**2) * (1 - factors**2) / (self.bits - 1)
        return (
            np.sqrt(-2 * math.log(miss_rate) * (code_variance[:, None] + scales**2 / 4))
            / factors[:, None]
        )
