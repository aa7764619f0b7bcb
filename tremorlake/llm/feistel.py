"""A keyed permutation of ``0 .. size - 1`` that requires no lookup table or sort."""

from dataclasses import dataclass

import numpy as np

from tremorlake.llm.arrays import splitmix64

STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network over the next power of four, with cycle-walking (Black and Rogaway, 2002)."""

    size: int
    key: int

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        """Encrypt each index repeatedly until the result is below ``size``, averaging fewer than four iterations."""
        if ((indices < 0) | (indices >= self.size)).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        permuted = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        while len(pending):
            permuted[pending] = self._encipher(permuted[pending])
            pending = pending[permuted[pending] >= self.size]
        return permuted.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        left, right = values >> half_bits, values & mask
        for subkey in splitmix64(
            splitmix64(np.array([self.key % 2**64], np.uint64))
            + np.arange(1, STEPS + 1, dtype=np.uint64)
        ):
            left, right = right, left ^ (splitmix64(right ^ subkey) & mask)
        return (left << half_bits) | right
