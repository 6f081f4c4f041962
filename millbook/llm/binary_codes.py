"""One-bit quantization of unit vectors, with unbiased inner product estimates (Gao and Long, 2024).

Each vector is randomly rotated and only its signs are kept. The inner product of those signs with the rotated vector
is stored as a correction factor. The estimation error is then the projection of a random direction, so it has zero
mean and known variance regardless of the data. The other operand, the *query*, is quantized to four bits per dimension
with stochastic rounding, which adds a little variance and no bias.
"""

from __future__ import annotations

import numpy as np

# Zero point of the 4-bit quantization levels, which range from 0 to 15.
_MIDDLE_LEVEL = 7.5


class BinaryCoder:
    """Binary quantizer for unit vectors of a fixed dimension. Deterministic for a given ``dimension`` and ``seed``."""

    def __init__(self, dimension: int, seed: int):
        self.dimension = dimension
        rng = np.random.default_rng([seed, dimension])
        q, r = np.linalg.qr(rng.standard_normal((dimension, dimension)))
        # The sign correction makes the rotation uniformly distributed.
        self._rotation = q * np.sign(np.diag(r))
        self._dither = rng.random(dimension)
        #: Encoded vector dtype: ``signs`` and correction ``factor``, plus the query ``levels`` and their ``step`` size.
        self.record = np.dtype(
            [
                ("signs", np.uint8, ((dimension + 7) // 8,)),
                ("factor", "<f4"),
                ("levels", np.uint8, ((dimension + 1) // 2,)),
                ("step", "<f4"),
            ]
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Quantize each row of ``unit_vectors`` into a record."""
        rotated = unit_vectors @ self._rotation
        codes = np.empty(len(unit_vectors), self.record)
        codes["signs"] = np.packbits(rotated > 0, axis=1)
        codes["factor"] = np.abs(rotated).sum(axis=1) / np.sqrt(self.dimension)
        codes["step"] = steps = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
        levels = (
            (rotated / steps[:, None] + _MIDDLE_LEVEL + self._dither)
            .clip(0, 15)
            .astype(np.uint8)
        )
        levels = np.pad(levels, [(0, 0), (0, self.dimension % 2)])
        codes["levels"] = levels[:, ::2] << 4 | levels[:, 1::2]
        return codes

    def estimate(self, codes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Estimate the inner product of every encoded vector (rows) with every query (columns)."""
        signs = (
            2
            * np.unpackbits(codes["signs"], axis=1, count=self.dimension).astype(
                np.float32
            )
            - 1
        )
        levels = np.stack([queries["levels"] >> 4, queries["levels"] & 15], axis=2)
        levels = levels.reshape(len(queries), 2 * levels.shape[1])[
            :, : self.dimension
        ].astype(np.float32)
        corrected = signs / (self.dimension**0.5 * codes["factor"][:, None])
        return corrected @ ((levels - _MIDDLE_LEVEL) * queries["step"][:, None]).T

    def standard_errors(
        self, codes: np.ndarray, queries: np.ndarray, sines: np.ndarray | float
    ) -> np.ndarray:
        """Return upper bounds on the standard errors, given the sine of each vector's angle with its queries."""
        inverse_squares = codes["factor"] ** -2
        sign_variance = (
            sines**2 * np.maximum(inverse_squares - 1, 0) / max(self.dimension - 1, 1)
        )
        return np.sqrt(
            sign_variance[:, None] + np.outer(inverse_squares, queries["step"] ** 2 / 4)
        )
