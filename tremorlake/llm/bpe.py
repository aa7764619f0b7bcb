"""Streaming BPE encoder and decoder, with DataFrame transforms that apply them to a column."""

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tremorlake.llm.arrays import (
    to_binary_array,
    flatten_strings,
    to_list_array,
    split_batches,
)
from tremorlake.llm.pieces import END_OF_TEXT
from tremorlake.llm.vocabulary import Vocabulary

# Sentinel id that the encoder emits for END_OF_TEXT.
END_ID = -1
CHUNK_BYTES = 2 * 2**20
CHUNK_IDS = 2**16
# Pieces up to this length are merged in a vectorised batch, longer ones individually. Both give the same ids.
SHORT_PIECE_BYTES = 48

_TEXTS_PER_BATCH = 512


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids for ``text_col``, matching the tokenizers library without added special tokens.

    Null or empty text produces no ids, and a special token's string in the text is encoded as its id. Long
    texts are encoded in chunks without truncation. Rows are encoded independently, so duplicate rows get
    identical ids and empty input produces empty output. An existing ``output_col`` is replaced; all other
    columns pass through, including nulls. No shuffle is required.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = StreamEncoder(vocabulary)
        for batch in split_batches(
            (pa.record_batch({"text": texts}) for texts in batches),
            "text",
            limit=CHUNK_BYTES,
        ):
            ids = encoder.feed_texts(batch["text"])
            ends = np.flatnonzero(ids == END_ID)
            yield to_list_array(
                ids[ids != END_ID], np.concatenate([[0], ends - np.arange(len(ends))])
            )

    return docs.withColumn(output_col, encode(text_col))


def decode_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from the ``ids`` column, including special tokens. Invalid UTF-8 becomes U+FFFD.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped. Rows and other columns
    are handled as in :func:`encode_texts`.
    """
    tokens = pa.array(vocabulary.tokens)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(tokens)
        for id_lists in batches:
            for start in range(0, len(id_lists), _TEXTS_PER_BATCH):
                rows = id_lists[start : start + _TEXTS_PER_BATCH]
                yield pa.array(
                    [
                        decoder.whole_text(row.values) if row.is_valid else ""
                        for row in rows
                    ],
                    pa.string(),
                )

    return docs.withColumn(output_col, decode(ids))


class StreamEncoder:
    """Incrementally encode arbitrarily chunked UTF-8, emitting each id once further input cannot change it.

    A token is stable once its piece has ended, or once the vocabulary's lookahead has been read past it. The
    state between chunks is a few bytes of context and at most ``window`` bytes of an unfinished piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.window = 4 * (vocabulary.lookahead + vocabulary.longest_token)
        self._vocabulary = vocabulary
        self._whole = vocabulary.specials | {END_OF_TEXT: END_ID}
        self._behind = self._ahead = self._unfinished = b""

    @property
    def held_bytes(self) -> int:
        return len(self._behind) + len(self._ahead) + len(self._unfinished)

    def feed(self, chunk: bytes) -> np.ndarray:
        """Consume ``chunk`` and return the newly stable ids. ``END_OF_TEXT`` ends a text and emits ``END_ID``."""
        data, starts = self._split(chunk)
        offsets = np.concatenate([[0], starts + len(self._unfinished)])
        data = self._unfinished + data
        if data.endswith(END_OF_TEXT):
            offsets = np.append(offsets, len(data))
        finished_ids = self._encode_pieces(
            to_binary_array(np.frombuffer(data, np.uint8), offsets)
        )
        stable_ids, self._unfinished = self._stable_prefix(data[offsets[-1] :])
        return np.concatenate([finished_ids, np.array(stable_ids, np.int32)])

    def feed_texts(self, texts: pa.Array) -> np.ndarray:
        """Encode complete texts, appending ``END_ID`` after each one."""
        data, offsets = flatten_strings(texts)
        ends, parts = offsets[1:], []
        for start in range(0, len(data) + 1, CHUNK_BYTES):
            local_ends = (
                ends[slice(*np.searchsorted(ends, [start, start + CHUNK_BYTES]))]
                - start
            )
            parts.append(
                self.feed(
                    np.insert(
                        data[start : start + CHUNK_BYTES], local_ends, END_OF_TEXT[0]
                    ).tobytes()
                )
            )
        return np.concatenate(parts)

    def _split(self, chunk: bytes) -> tuple[bytes, np.ndarray]:
        """Return the next bytes that have enough context to be split, and the start offsets of their pieces."""
        splitter = self._vocabulary.splitter
        start = len(self._behind)
        data = self._behind + self._ahead + chunk
        end = (
            len(data)
            if data.endswith(END_OF_TEXT)
            else max(start, len(data) - splitter.context)
        )
        self._behind, self._ahead = (
            data[max(0, end - splitter.context) : end],
            data[end:],
        )
        return data[start:end], np.flatnonzero(splitter.starts(data)[start:end])

    def _encode_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Encode a chunk's pieces, running the BPE merges once per distinct piece."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        needs_fallback = pc.or_(
            pc.greater(pc.binary_length(distinct), SHORT_PIECE_BYTES),
            pc.is_in(distinct, pa.array(self._whole)),
        )
        short_ids = to_list_array(
            *self._vocabulary.merge_many(
                *flatten_strings(distinct.filter(pc.invert(needs_fallback)))
            )
        )
        fallback_ids = pa.array(
            [
                self._encode_apart(piece)
                for piece in distinct.filter(needs_fallback).to_pylist()
            ],
            short_ids.type,
        )
        ids_by_piece = pa.concat_arrays([short_ids, fallback_ids]).take(
            pc.subtract(pc.rank(needs_fallback, tiebreaker="first"), 1)
        )
        ids = to_binary_array(
            ids_by_piece.values.to_numpy(), ids_by_piece.offsets.to_numpy()
        )
        return flatten_strings(ids.take(dict_encoded.indices))[0].view(np.int32)

    def _encode_apart(self, piece: bytes) -> list[int]:
        if piece in self._whole:
            return [self._whole[piece]]
        stable_ids, remainder = self._stable_prefix(piece)
        return stable_ids + self._vocabulary.merge_one(remainder)

    def _stable_prefix(self, piece: bytes) -> tuple[list[int], bytes]:
        """Encode a piece with a sliding window and return the stable ids and the remaining bytes.

        A token is stable if it ends at least ``lookahead`` bytes before the end of the window.
        """
        stable_ids, offset = [], 0
        while len(piece) - offset > self.window:
            limit = offset + self.window - self._vocabulary.lookahead
            for token_id in self._vocabulary.merge_one(
                piece[offset : offset + self.window]
            ):
                if (end := offset + len(self._vocabulary.tokens[token_id])) > limit:
                    break
                stable_ids.append(token_id)
                offset = end
        return stable_ids, piece[offset:]


class StreamDecoder:
    """Incrementally decode token ids to text, buffering up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, tokens: pa.Array):
        self._tokens = tokens
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: pa.Array) -> str:
        ids = ids.drop_null().to_numpy()
        data, _ = flatten_strings(
            self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        )
        return self._utf8.decode(data.tobytes())

    def finish(self) -> str:
        """Flush any buffered bytes, leaving the decoder ready for the next text."""
        return self._utf8.decode(b"", final=True)

    def whole_text(self, ids: pa.Array) -> str:
        parts = [
            self.feed(ids[start : start + CHUNK_IDS])
            for start in range(0, len(ids), CHUNK_IDS)
        ]
        return "".join([*parts, self.finish()])
