"""Substring deduplication using fixed-size blocks as anchors.

Each text is indexed by non-overlapping blocks of half a window, so every window contains a full block.
The index is probed at every word, and each hit is extended to the windows that contain it. Equal windows
are grouped, all but the earliest are marked as duplicates, and overlapping duplicates are merged into
maximal spans. Hits are grouped rather than compared pairwise, so the cost is linear in the number of copies.

There is about one probe per word, too many to shuffle as individual rows. Document partitions (the ``shelf``
column) and hash buckets therefore exchange batched packets, with hashes deduplicated within each partition.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tremorlake.llm.arrays import (
    to_binary_array,
    coverage_mask,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)
from tremorlake.llm.frames import PARTITION_BYTES, sort_partition, partition_documents
from tremorlake.llm.packets import Route
from tremorlake.llm.words import HASH_BASES, Words

PARTITIONS_PER_BUCKET = 3

# A probe packs a bucket id, 30 more hash bits and these two flags. A collision only costs an unnecessary extension.
_IS_BLOCK, _REPEATED, _FLAGS = 1, 2, 3

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, text string"


def deduplicate_substrings(
    docs: DataFrame, window: int = 20, shelf_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs earlier, ordered by ``doc_id`` and then position.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans``
    (zero-based word indices, end exclusive) and the ``text`` without those spans and their trailing whitespace.
    Duplicates are detected on the original input. Two windows are considered equal if their 64-bit
    fingerprints match within a bucket of a few million windows, which is assigned by a second hash.

    Null texts are treated as empty, and texts shorter than a window are unchanged. A long text is never split
    across tasks. Rows with the same id are ordered by text (per partition, if they span several), so a
    duplicate row counts as a copy of its first occurrence. Null ids sort last. Other columns are ignored,
    and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    partitions, num_partitions = partition_documents(docs, shelf_bytes)
    return _SubstringDeduplicator(window, num_partitions).run(partitions)


class _SubstringDeduplicator:
    """Five stages that alternate between document partitions and hash buckets, and the routes that connect them."""

    def __init__(self, window: int, shelves: int):
        self.window = window
        # The largest block size for which every window contains an aligned block.
        self.block = (window + 1) // 2
        self.buckets = math.ceil(shelves / PARTITIONS_PER_BUCKET)
        self.probes = Route.to(self.buckets, probes=np.uint32, shelves=np.uint32)
        self.hits = Route.to(shelves, anchors=np.uint64)
        self.extensions = Route.to(
            self.buckets,
            prints=np.uint64,
            doc_ids=np.int64,
            starts=np.int32,
            shelves=np.uint32,
        )
        self.repeats = Route.to(shelves, starts=np.int32)

    def run(self, shelves: GroupedData) -> DataFrame:
        """Chain the five stages. The three passes over the document partitions reuse one shuffle of the texts."""

        def map_buckets(
            packets: DataFrame, route: Route, stage: Callable, schema: str
        ) -> DataFrame:
            return route.deliver(packets).applyInArrow(
                lambda bucket: stage(bucket), schema
            )

        def cogroup_partitions(
            packets: DataFrame, route: Route, stage: Callable, schema: str
        ) -> DataFrame:
            return shelves.cogroup(route.deliver(packets)).applyInArrow(
                lambda docs, received: stage(docs, received), schema
            )

        probes = shelves.applyInArrow(
            lambda partition: self.probe(partition), self.probes.schema
        )
        hits = map_buckets(probes, self.probes, self.find_anchors, self.hits.schema)
        extensions = cogroup_partitions(
            hits, self.hits, self.extend, self.extensions.schema
        )
        duplicates = map_buckets(
            extensions, self.extensions, self.find_repeats, self.repeats.schema
        )
        return cogroup_partitions(duplicates, self.repeats, self.cut, _RESULT_SCHEMA)

    def probe(self, partition: pa.Table) -> pa.Table:
        """Send a partition's distinct probes to their buckets, flagging those that are also index blocks."""
        partition_id = partition["shelf"][0].as_py()
        words = Words.of(partition["text"].combine_chunks())
        starts, probes = self._rolling_probes(words)
        probes = _merge_probes(
            probes | ((starts - words.offsets[words.owners[starts]]) % self.block == 0)
        )
        return self.probes.send(
            partition_id,
            probes >> 32,
            probes=probes,
            shelves=np.full(len(probes), partition_id),
        )

    def find_anchors(self, bucket: pa.Table) -> pa.Table:
        """Send each partition its anchors: the probes that match an index block and occur more than once."""
        bucket_id = bucket["receiver"][0].as_py()
        probes = self.probes.open(bucket, "probes")
        merged = _merge_probes(probes)
        is_anchor = _is_in(
            probes | _FLAGS, merged[(merged & _FLAGS) == _IS_BLOCK | _REPEATED]
        )
        anchors = (probes[is_anchor] | _FLAGS).astype(np.uint64) | (bucket_id << 32)
        return self.hits.send(
            bucket_id, self.probes.open(bucket, "shelves")[is_anchor], anchors=anchors
        )

    def extend(self, partition: pa.Table, hits: pa.Table) -> pa.Table:
        """Extend each hit to all windows that contain it, and send each window's first occurrence in the partition."""
        partition_id = partition["shelf"][0].as_py()
        docs = sort_partition(partition)
        words = Words.of(docs["text"])
        slack = self.window - self.block
        starts, probes = self._rolling_probes(words)
        hit_starts = starts[_is_in(probes | _FLAGS, self.hits.open(hits, "anchors"))]
        windows = words.window_starts(self.window)
        windows = windows[
            coverage_mask(hit_starts - slack, slack + 1, len(words))[windows]
        ]

        fingerprints = words.window_hashes(self.window, windows, HASH_BASES[1])
        is_first = ~_duplicate_mask(fingerprints)
        windows = windows[is_first]
        return self.extensions.send(
            partition_id,
            self._bucket(words.window_hashes(self.window, windows, HASH_BASES[0])),
            prints=fingerprints[is_first],
            doc_ids=pc.fill_null(docs["doc_id"], np.iinfo(np.int64).max).to_numpy()[
                words.owners[windows]
            ],
            starts=windows,
            shelves=np.full(len(windows), partition_id),
        )

    def find_repeats(self, bucket: pa.Table) -> pa.Table:
        """Send each partition the starts of its windows that also occur in an earlier document of another partition."""
        columns = ("prints", "doc_ids", "starts", "shelves")
        fingerprints, doc_ids, starts, partition_ids = (
            self.extensions.open(bucket, name) for name in columns
        )
        doc_order = np.lexsort([partition_ids, doc_ids])
        duplicates = np.sort(doc_order[_duplicate_mask(fingerprints[doc_order])])
        return self.repeats.send(
            bucket["receiver"][0].as_py(),
            partition_ids[duplicates],
            starts=starts[duplicates],
        )

    def cut(self, partition: pa.Table, remote_dups: pa.Table) -> pa.Table:
        """Remove windows that duplicate an earlier window in this or another partition."""
        docs = sort_partition(partition)
        words = Words.of(docs["text"])
        windows = words.window_starts(self.window)
        local_dups = windows[
            _duplicate_mask(words.window_hashes(self.window, windows, HASH_BASES[1]))
        ]
        removed = coverage_mask(
            np.concatenate([local_dups, self.repeats.open(remote_dups, "starts")]),
            self.window,
            len(words),
        )
        counts = {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": segment_sums(removed, words.offsets),
        }
        return pa.table(counts | _remove_spans(words, removed))

    def _rolling_probes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and the unflagged probe of every block-length run of words."""
        starts = words.window_starts(self.block)
        hashes = words.window_hashes(self.block, starts)
        return starts, (self._bucket(hashes) << 32) | (hashes & (0xFFFFFFFF ^ _FLAGS))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.buckets)) >> 32


def _merge_probes(probes: np.ndarray) -> np.ndarray:
    """Sort and deduplicate probes by hash, combining their flags and setting ``_REPEATED`` on duplicated hashes."""
    probes = np.sort(probes)
    is_first = run_start_mask(probes >> 2)
    probes[~is_first] |= _REPEATED
    return np.bitwise_or.reduceat(probes, np.flatnonzero(is_first))


def _remove_spans(words: Words, removed: np.ndarray) -> dict[str, pa.Array]:
    """Return each text's maximal ``spans`` of removed words and its remaining ``text``."""
    text_indices = words.owners
    continued = np.zeros(len(words) + 1, bool)
    continued[1:-1] = (
        removed[1:] & removed[:-1] & (text_indices[1:] == text_indices[:-1])
    )
    starts = np.flatnonzero(removed & ~continued[:-1])
    ends = np.flatnonzero(removed & ~continued[1:]) + 1
    text_offsets = words.offsets[text_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )

    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.byte_offsets[text_indices[starts] + 1],
    )
    bounds = np.concatenate(
        [
            [0],
            np.column_stack([words.starts[starts], byte_ends]).ravel(),
            [len(words.data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    text = to_binary_array(
        words.data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, words.byte_offsets)),
    )
    return {
        "spans": to_list_array(spans, np.searchsorted(starts, words.offsets)),
        "text": text.cast(pa.string()),
    }


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every occurrence of a value except the first."""
    order = np.argsort(values)
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[
        np.minimum.reduceat(order, np.flatnonzero(run_start_mask(values[order])))
    ] = False
    return is_duplicate
