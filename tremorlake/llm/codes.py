"""Four-bit scalar quantization of unit vectors, used to prune distant pairs with no false negatives.

A code stores each component as a multiple of a per-vector scale, plus the norm of the quantization residual.
By the triangle inequality, two vectors are at least as far apart as their codes, minus both residual norms.
"""

import math

import numpy as np
import pyarrow as pa

from tremorlake.llm.arrays import to_binary_array, flatten_strings

_QUANTIZATION_STEPS = 7
# The header stores the scale and the residual norm as float16 values.
_HEADER_BYTES = 4
# Exceeds the rounding error of a header value or of a float32 squared distance.
_TOLERANCE = 1e-3


def encode(unit_vectors: np.ndarray) -> pa.Array:
    """Quantize each row to a binary code about one eighth the size of its float32 vector."""
    unit_vectors = np.pad(unit_vectors, ((0, 0), (0, unit_vectors.shape[1] % 2)))
    scale = (
        np.abs(unit_vectors).max(axis=1, keepdims=True) / _QUANTIZATION_STEPS
    ).astype(np.float16)
    quantized = np.clip(
        np.rint(unit_vectors / scale), -_QUANTIZATION_STEPS, _QUANTIZATION_STEPS
    )
    residual_norms = (
        np.linalg.norm(unit_vectors - quantized * scale, axis=1, keepdims=True)
        + _TOLERANCE
    )
    nibbles = (quantized + _QUANTIZATION_STEPS).astype(np.uint8)
    header = np.hstack([scale, residual_norms]).astype("<f2").view(np.uint8)
    packed = np.hstack([header, nibbles[:, ::2] << 4 | nibbles[:, 1::2]])
    return to_binary_array(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])


def possible_links(
    codes: pa.Array, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of the row pairs whose cosine similarity may reach ``min_cosine``.

    All codes must have the same length.
    """
    packed = flatten_strings(codes)[0].reshape(len(codes), -1)
    scale, residual_norms = (
        packed[:, :_HEADER_BYTES].copy().view("<f2").astype(np.float32).T
    )
    body = packed[:, _HEADER_BYTES:]
    dequantized = (
        np.hstack([body >> 4, body & 15]).astype(np.float32) - _QUANTIZATION_STEPS
    ) * scale[:, None]
    squared_norms = np.einsum("ij,ij->i", dequantized, dequantized)
    squared_distances = (
        squared_norms[left, None]
        + squared_norms[right]
        - 2 * dequantized[left] @ dequantized[right].T
    )
    max_distances = (
        math.sqrt(2 - 2 * min_cosine)
        + residual_norms[left, None]
        + residual_norms[right]
    )
    return squared_distances <= max_distances**2 + _TOLERANCE
