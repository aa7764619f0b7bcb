"""MinHash signatures, sketches and exact overlap for sets of word shingles."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tremorlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    splitmix64,
    run_start_mask,
)
from tremorlake.llm.words import Words

TOKEN_BYTES = 2
# Sketch sizes in 64-bit words. One sketch stores a bit per leading MinHash value, the other a parity per hash bin.
BIT_WORDS = 2
PARITY_WORDS = 32
# The one-bit sketch discards a pair only if it is this many standard deviations below the threshold.
SKETCH_SIGMAS = 6

SIGNATURE_SCHEMA = "n_shingles long, fingerprint binary, tokens binary, bits array<long>, parity array<long>"

_SHINGLES_PER_BATCH = 1024


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words is treated as a single shingle. A text with no words has no shingles.
    """
    words = Words.of(pc.ascii_lower(texts))
    starts = words.window_starts(width)
    hashes = words.window_hashes(width, starts)
    offsets = np.searchsorted(starts, words.offsets)
    for row, count in enumerate(words.counts):
        if 0 < count < width:
            word_hashes = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            yield np.array([xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64)
        else:
            sorted_hashes = np.sort(hashes[offsets[row] : offsets[row + 1]])
            yield sorted_hashes[run_start_mask(sorted_hashes)]


def compute_signatures(
    texts: pa.Array, width: int, num_hashes: int, seed: int
) -> dict[str, pa.Array]:
    """Compute ``SIGNATURE_SCHEMA`` per text: shingle count, 128-bit fingerprint, MinHash values and both sketches."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(num_hashes, 1), dtype=np.uint32
        )
        | 1
    )
    minhashes = np.full((len(texts), num_hashes), 2**32 - 1, np.uint32)
    parity = np.zeros((len(texts), 64 * PARITY_WORDS), np.uint8)
    sizes = []
    fingerprints = []
    for row, shingles in enumerate(shingle_sets(texts, width)):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_BATCH
            ].astype(np.uint32)
            np.minimum(minhashes[row], permuted.min(axis=1), out=minhashes[row])
        parity[row] = (
            np.bincount(
                (shingles >> 32).view(np.int64) % parity.shape[1],
                minlength=parity.shape[1],
            )
            & 1
        )
        sizes.append(len(shingles))
        fingerprints.append(xxhash.xxh3_128_digest(shingles.tobytes()))

    rehashed = splitmix64(
        minhashes.astype(np.uint64) | (np.arange(num_hashes, dtype=np.uint64) << 32)
    )
    rows = np.arange(len(texts) + 1)
    return {
        "n_shingles": pa.array(sizes, pa.int64()),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "tokens": to_binary_array(
            rehashed.astype(f"<u{TOKEN_BYTES}").ravel(), rows * num_hashes
        ),
        "bits": to_list_array(
            np.packbits(rehashed[:, : 64 * BIT_WORDS] >= 2**63).view(np.int64),
            rows * BIT_WORDS,
        ),
        "parity": to_list_array(
            np.packbits(parity).view(np.int64), rows * PARITY_WORDS
        ),
    }


@dataclass(frozen=True)
class Sketches:
    """Set sizes and sketches from a batch of :func:`compute_signatures` output, one row per shingle set."""

    sizes: np.ndarray
    bits: np.ndarray
    parity: np.ndarray

    @classmethod
    def of(cls, signatures: pa.RecordBatch) -> "Sketches":
        sketches = (
            signatures[name].flatten().to_numpy().view(np.uint64)
            for name in ("bits", "parity")
        )
        return cls(
            signatures["n_shingles"].to_numpy(),
            *(sketch.reshape(len(signatures), -1) for sketch in sketches),
        )

    def possible_links(self, pairs: np.ndarray, threshold: float) -> np.ndarray:
        """Return the candidate row pairs whose Jaccard similarity may reach ``threshold``.

        The size difference and the parity Hamming distance are both lower bounds on the size of the symmetric
        difference, so those two filters produce no false negatives.
        """

        def max_symmetric_difference(pairs: np.ndarray) -> np.ndarray:
            return 0.5 + self.sizes[pairs].sum(axis=0) * (1 - threshold) / (
                1 + threshold
            )

        def hamming_distance(sketch: np.ndarray, pairs: np.ndarray) -> np.ndarray:
            return np.bitwise_count(sketch[pairs[0]] ^ sketch[pairs[1]]).sum(axis=1)

        num_bits = 64 * BIT_WORDS
        p_flip = (1 - threshold) / 2
        max_flips = math.ceil(
            num_bits * p_flip
            + SKETCH_SIGMAS * math.sqrt(num_bits * p_flip * (1 - p_flip))
        )
        pairs = pairs[
            :,
            np.abs(np.subtract(*self.sizes[pairs])) <= max_symmetric_difference(pairs),
        ]
        pairs = pairs[:, hamming_distance(self.bits, pairs) <= max_flips]
        return pairs[
            :, hamming_distance(self.parity, pairs) <= max_symmetric_difference(pairs)
        ]


def intersection_and_union_sizes(
    left: pa.Array, right: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes of the shingle sets for each pair of texts."""
    encoded = pa.concat_arrays([left, right]).dictionary_encode()
    sets = list(shingle_sets(encoded.dictionary, width))
    pairs = [(sets[a], sets[b]) for a, b in encoded.indices.to_numpy().reshape(2, -1).T]
    intersection_sizes = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs], np.int64
    )
    return (
        intersection_sizes,
        np.array([len(a) + len(b) for a, b in pairs], np.int64) - intersection_sizes,
    )
