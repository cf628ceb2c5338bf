"""Binary quantization for unbiased estimation of inner products between unit vectors.

Each vector is randomly rotated and quantized to its sign bits. Its *correction factor* is its
inner product with the unit vector those signs represent. The quantized unit vector divided by
this factor equals the original vector plus an orthogonal error with a known norm and a uniformly
random direction (Gao and Long, "RaBitQ").

Each vector has two codes from independent rotations. Using the first code of one vector and
the second code of the other keeps their errors independent, so neither full vector is needed.
"""

import numpy as np

_MIN_BITS = 128


class Quantizer:
    """Binary quantizer for fixed-dimension vectors; the seed determines its two rotations."""

    def __init__(self, dimension: int, seed: int) -> None:
        self.bits = max(_MIN_BITS, -(-dimension // 64) * 64)
        gaussian = np.random.default_rng([seed, 0]).standard_normal(
            (2, self.bits, dimension)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
        self._record = np.dtype(
            [("signs", "u1", (2, self.bits // 8)), ("factors", "<f4", 2)]
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bytes with both codes and correction factors."""
        rotated = (self._rotations @ unit_vectors.T).transpose(2, 0, 1)
        records = np.zeros(len(unit_vectors), self._record)
        records["signs"] = np.packbits(rotated > 0, axis=2)
        records["factors"] = np.abs(rotated).sum(axis=2) / self.bits**0.5
        return records.view(np.uint8).reshape(len(unit_vectors), -1)

    def estimate(
        self, left: np.ndarray, right: np.ndarray, similarity: float
    ) -> tuple[np.ndarray, ...]:
        """Return pairwise inner product estimates and their standard errors.

        The standard errors assume that the true inner product is ``similarity``.
        """
        (left_vecs, left_sq_err), (right_vecs, right_sq_err) = self._restore(
            left, 0
        ), self._restore(right, 1)
        variance = np.add.outer(left_sq_err, right_sq_err) * (1 - similarity**2)
        # Only error components in the original vector space contribute to the cross term.
        variance += np.outer(
            left_sq_err * (left_vecs.shape[1] - 1) / (self.bits - 1), right_sq_err
        )
        return left_vecs @ right_vecs.T, np.sqrt(variance / (self.bits - 1))

    def _restore(
        self, codes: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the selected code into corrected vectors and their squared error norms."""
        records = np.ascontiguousarray(codes).view(self._record)[:, 0]
        signs = np.unpackbits(records["signs"][:, code_index], axis=1) * 2.0 - 1
        factors = records["factors"][:, code_index]
        vectors = (
            signs @ self._rotations[code_index] / (self.bits**0.5 * factors[:, None])
        )
        return vectors.astype(np.float32), np.maximum(factors**-2 - 1, 0)
