"""Document-level statistics used by common text quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.arrays import (
    coverage_mask,
    splitmix64,
    run_start_mask,
    segment_sums,
)
from tremorlake.llm.words import Words

REPEAT_WINDOW = 8

# ASCII character sets, keyed by the name of the statistic that counts them.
CHARACTER_SETS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": b"!\"'(),-./:;?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *CHARACTER_SETS,
    "n_letterless_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_pairs",
)

_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0x80, 0x100))


def rule_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. All counts are zero for a null text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by an n-gram of
    ``REPEAT_WINDOW`` words that occurs more than once in the text. ``n_distinct_pairs`` counts distinct word
    bigrams. ``n_letterless_words`` counts words that consist only of non-letter ASCII characters.
    """
    words = Words.of(texts)
    text_indices = words.owners
    continuation_bytes = _count_per_text((words.data & 0xC0) == 0x80, words)
    stats = {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
    }
    data = words.data.tobytes()
    for name, charset in CHARACTER_SETS.items():
        stats[name] = _count_per_text(_byte_mask(data, charset), words)
    has_letter = np.logical_or.reduceat(_byte_mask(data, _LETTER_BYTES), words.starts)
    stats["n_letterless_words"] = segment_sums(~has_letter, words.offsets)

    bounds = zip(words.byte_offsets.tolist(), words.byte_offsets[1:].tolist())
    lines_per_text = [
        [line for line in data[start:end].split(b"\n") if line.strip()]
        for start, end in bounds
    ]
    stats["n_lines"] = np.array([len(lines) for lines in lines_per_text], np.int64)
    stats["n_dup_lines"] = np.array(
        [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
    )

    starts, hashes = _hash_windows_per_text(words, text_indices, REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[~run_start_mask(sorted_hashes)])
    ).to_numpy(zero_copy_only=False)
    stats["n_repeat_words"] = segment_sums(
        coverage_mask(starts[repeated], REPEAT_WINDOW, len(words)), words.offsets
    )

    starts, bigrams = _hash_windows_per_text(words, text_indices, 2)
    order = np.argsort(bigrams)
    stats["n_distinct_pairs"] = np.bincount(
        text_indices[starts[order[run_start_mask(bigrams[order])]]],
        minlength=len(texts),
    )
    return stats


def _byte_mask(data: bytes, charset: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(value in charset for value in range(256))), bool
    )


def _count_per_text(mask: np.ndarray, words: Words) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_offsets))


def _hash_windows_per_text(
    words: Words, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window starts and hashes, salted per text so that windows only match within the same text."""
    starts = words.window_starts(width)
    salts = splitmix64(np.arange(len(words.counts), dtype=np.uint64))
    return starts, words.window_hashes(width, starts) ^ salts[text_indices[starts]]
