"""Vectorised word tokenisation and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tremorlake.llm.arrays import (
    flatten_strings,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

# Odd multipliers for two independent polynomial hashes of a word n-gram.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains words ``offsets[t]`` to ``offsets[t + 1] - 1``.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, byte_offsets = flatten_strings(texts)
        non_space = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = non_space[1:] & non_space[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(non_space & ~continues_word[:-1])
        ends = np.flatnonzero(non_space & ~continues_word[1:]) + 1
        return cls(
            data,
            byte_offsets,
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
            _hash_words(data, starts, ends),
        )

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word sliding window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(
        self, width: int, starts: np.ndarray, base: int = HASH_BASES[0]
    ) -> np.ndarray:
        """Return the hash of the ``width``-word window at each index in ``starts``."""
        num_windows = max(len(self) - width + 1, 0)
        rolling_hashes = self.hashes[:num_windows].copy()
        for offset in range(1, width):
            rolling_hashes *= np.uint64(base)
            rolling_hashes += self.hashes[offset : offset + num_windows]
        return splitmix64(rolling_hashes[starts])


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words of any length in 8-byte blocks. Most words fit in a single block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(
        uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    block_no = concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    block_starts = np.repeat(starts[long_words], extra_blocks) + 8 * block_no
    blocks = (
        uint64_view[block_starts]
        & _BYTE_MASKS[
            np.minimum(np.repeat(ends[long_words], extra_blocks) - block_starts, 8)
        ]
    )
    hashes[long_words] += np.add.reduceat(
        splitmix64(blocks ^ splitmix64(block_no.astype(np.uint64))),
        lengths_to_offsets(extra_blocks)[:-1],
    )
    return splitmix64(hashes)
