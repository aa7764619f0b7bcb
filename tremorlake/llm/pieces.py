r"""Pre-tokenization for byte-level BPE: split text into pieces before merges are applied.

Equivalent to the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each piece boundary depends only on a few surrounding bytes, so a stream can be split incrementally.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from tokenizers import Regex, normalizers

# This byte never occurs in valid UTF-8, so it can delimit texts in a concatenated stream.
END_OF_TEXT = b"\xff"

_OTHER, _LETTER, _NUMBER, _SPACE, _BREAK = range(5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@dataclass(frozen=True)
class Splitter:
    kinds: np.ndarray
    specials: tuple[bytes, ...]

    @classmethod
    def around(cls, special_tokens: Iterable[bytes]) -> "Splitter":
        """Create a splitter that treats each special token as one piece. Rejects tokens that can overlap."""
        special_tokens = tuple(special_tokens)
        for token in special_tokens:
            for other in special_tokens:
                if (token != other and other in token) or any(
                    other.startswith(token[i:]) for i in range(1, len(token))
                ):
                    raise ValueError(
                        f"the special tokens {token!r} and {other!r} can overlap"
                    )
        return cls(_character_classes(), special_tokens)

    @property
    def context(self) -> int:
        """The number of context bytes needed on each side to determine a piece boundary."""
        return 16 + max(map(len, self.specials), default=0)

    def starts(self, data: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that start a piece."""
        padded = END_OF_TEXT + data + END_OF_TEXT * 4
        raw = np.frombuffer(padded, np.uint8)
        classes = self._byte_kinds(padded)
        is_start = raw == END_OF_TEXT[0]
        for token in self.specials:
            for match in re.finditer(re.escape(token), padded):
                classes[match.start() : match.end()], is_start[match.start()] = (
                    _BREAK,
                    True,
                )
        is_start[1:] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before non-whitespace. An ASCII space prefixes the next piece.
        is_last_whitespace = (classes[:-1] == _SPACE) & (classes[1:] < _SPACE)
        is_prefix_space = is_last_whitespace & (raw[:-1] == ord(" "))
        is_start[:-1] |= is_prefix_space
        is_start[1:] &= ~is_prefix_space
        standalone_positions = np.flatnonzero(is_last_whitespace ^ is_prefix_space)
        for _ in range(2):
            standalone_positions -= (raw[standalone_positions] & 0xC0) == 0x80
        is_start[standalone_positions] = True

        apostrophes = np.flatnonzero(is_start & (raw == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[
                    (raw[positions + offset] == letter)
                    & (classes[positions + offset] == _LETTER)
                ]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
        return is_start[1 : len(data) + 1]

    def _byte_kinds(self, padded: bytes) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        translation_table = self.kinds[:128].tobytes().ljust(
            255, bytes([_OTHER])
        ) + bytes([_BREAK])
        raw = np.frombuffer(padded, np.uint8)
        classes = np.frombuffer(padded.translate(translation_table), np.uint8).copy()
        lead_positions = np.flatnonzero(raw >= 0xC0)
        for width, prefix in ((2, 0b110), (3, 0b1110), (4, 0b11110)):
            positions = lead_positions[raw[lead_positions] >> (7 - width) == prefix]
            code_points = (raw[positions] & (0x7F >> width)).astype(np.int32)
            for offset in range(1, width):
                code_points = (code_points << 6) | (raw[positions + offset] & 0x3F)
            char_classes = self.kinds.take(code_points, mode="clip")
            for offset in range(width):
                classes[positions + offset] = char_classes
        return classes


def _character_classes() -> np.ndarray:
    """Classify every code point. Uses the tokenizers library's own tables because Unicode versions differ."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    characters = (
        np.r_[:0xD800, 0xE000 : len(classes)]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes
