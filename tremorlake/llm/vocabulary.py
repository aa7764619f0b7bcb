"""Byte-level BPE vocabulary: the merge list, its required lookahead and the merge algorithms."""

import heapq
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from tremorlake.llm.arrays import run_start_mask
from tremorlake.llm.pieces import Splitter

DEFAULT_FILE = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.int32).max


def required_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Appending input first affects the end of the text. The change propagates left only when a merge consumes
    the preceding token, and that merge's right part must start with the token consumed by the previous merge.
    Ranks increase along such a chain, so one pass over the merge list finds the longest (cf. Berglund and van
    der Merwe, "Formalizing BPE tokenization", 2023).
    """
    longest_chain: dict[bytes, int] = {}
    for left, right in merges:
        chain_length = len(left) + max(
            longest_chain.get(right[:size], 0) for size in range(1, len(right) + 1)
        )
        longest_chain[left] = max(chain_length, longest_chain.get(left, 0))
    return max(longest_chain.values(), default=0)


@dataclass(frozen=True)
class RankTable:
    """An open-addressing hash table that maps token id pairs to merge ranks, with vectorized lookups."""

    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[int, int]) -> "RankTable":
        size = 1 << (8 * len(ranks) + 1).bit_length()
        table = cls(np.full(size, -1), np.full(size, NO_MERGE, np.int32))
        for (pair, rank), slot in zip(
            ranks.items(), table._slots(np.fromiter(ranks, np.int64)).tolist()
        ):
            while table.pairs[slot] >= 0:
                slot -= 1
            table.pairs[slot], table.ranks[slot] = pair, rank
        return table

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32) | right
        slots = self._slots(pairs)
        stored_pairs = self.pairs[slots]
        collisions = np.flatnonzero((stored_pairs != pairs) & (stored_pairs >= 0))
        while len(collisions):
            slots[collisions] -= 1
            stored_pairs = self.pairs[slots[collisions]]
            collisions = collisions[
                (stored_pairs != pairs[collisions]) & (stored_pairs >= 0)
            ]
        return self.ranks[slots]

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs * -0x61C8864680B583EB >> (65 - len(self.pairs).bit_length())) & (
            len(self.pairs) - 1
        )


class Vocabulary:
    """Tokens indexed by id, merges ordered by rank, and special tokens, which are matched before pre-tokenization."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: dict[bytes, int],
    ):
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) >= rank
            for rank, parts in enumerate(merges)
            for part in parts
        ):
            raise ValueError(
                "a merge uses a token that a later merge makes, so no lookahead is known to suffice"
            )
        token_by_id = {
            token_id: token for token, token_id in [*ids.items(), *specials.items()]
        }
        self.tokens = [
            token_by_id.get(token_id, b"") for token_id in range(max(token_by_id) + 1)
        ]
        self.specials = specials
        self.splitter = Splitter.around(specials)
        self.lookahead = required_lookahead(merges)
        self.longest_token = max(map(len, self.tokens))
        self._byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int32
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int32)
        self._ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._table = RankTable.of(self._ranks)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a Hugging Face ``tokenizers`` JSON file. Defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
            ).read_bytes()
        )
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        options += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(options)
        ):
            raise ValueError("only plain byte-level BPE is supported")

        # The file stores printable bytes as themselves and maps the rest to consecutive code points from U+0100.
        non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        byte_decoder = dict(enumerate(non_printable, 0x100))
        token_bytes = {
            token_str: token_str.translate(byte_decoder).encode("latin-1")
            for token_str in model["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_bytes[token_str]: token_id
                for token_str, token_id in model["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {token["content"].encode(): token["id"] for token in added_tokens},
        )

    def merge_many(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode many short pieces into token ids and offsets. Each step applies every piece's lowest-rank merge."""
        sentinel = len(self.tokens)
        ids = np.insert(self._byte_ids[data], offsets[1:], sentinel)
        ranks = self._table.lookup(ids, np.roll(ids, -1))
        positions = np.arange(len(ids), dtype=np.int32)
        output = ids.copy()
        while len(ids):
            ends = np.flatnonzero(ids == sentinel) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            active = min_ranks != NO_MERGE
            merge_idx = _select_non_overlapping(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            output[positions[merge_idx]] = ids[merge_idx] = self._merged[
                ranks[merge_idx]
            ]
            (
                output[positions[merge_idx + 1]],
                active[merge_idx + 1],
                ranks[merge_idx],
            ) = (-1, False, -1)
            remaining = np.flatnonzero(active)
            ids = ids[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]
            merge_idx = np.flatnonzero(ranks < 0)
            ranks[merge_idx] = self._table.lookup(ids[merge_idx], ids[merge_idx + 1])
            ranks[merge_idx - 1] = self._table.lookup(
                ids[merge_idx - 1], ids[merge_idx]
            )
        output = output[np.flatnonzero(output >= 0)]
        sentinel_idx = np.flatnonzero(output == sentinel)
        return np.delete(output, sentinel_idx), np.concatenate(
            [[0], sentinel_idx - np.arange(len(sentinel_idx))]
        )

    def merge_one(self, piece: bytes) -> list[int]:
        """Encode one long piece into token ids in ``O(n log n)`` time."""
        sentinel = len(self.tokens)
        ids = [
            sentinel,
            *self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(),
            sentinel,
        ]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = []

        def get_rank(pos: int) -> int | None:
            return self._ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(1, len(piece)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), sentinel
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(pos)
                push_candidate(prev_pos[pos])
        return [token for token in ids if token != sentinel]


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Select merge positions, keeping every other one from the left where pairs overlap (e.g. a repeated byte)."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(indices * run_start_mask(positions - indices))
    return positions[(indices - run_starts) & 1 == 0]
