"""Read and write token sequences in their final training order as fixed-stride binary shards.

An output folder contains ``shard-NNNNNN.bin`` files, a Parquet ``index`` with each sequence's provenance,
and ``manifest.json``, which is written last. A slot (a position in the training order) maps directly to a
file and byte offset, so a trainer can read the shards sequentially and resume from any slot with one seek.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from tremorlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tremorlake.llm.bpe import END_ID, StreamEncoder
from tremorlake.llm.feistel import FeistelPermutation
from tremorlake.llm.frames import (
    PARTITION_BYTES,
    sort_partition,
    partition_documents,
    checkpoint_with_metric,
)
from tremorlake.llm.task_files import create_output_folder, whole_file
from tremorlake.llm.vocabulary import Vocabulary
from tremorlake.operators.joins import Lookup
from tremorlake.operators.partitions import get_shuffle_partitions
from tremorlake.sources.files import SharedPath, resolve_uri

_PACKED_SCHEMA = "shelf int, place long, n_tokens long, doc_ids array<long>, first_token_no long, tokens binary"
# Partition offsets are computed in this many groups, so only the group totals are collected to the driver.
_PARTITION_GROUPS = 1024
_READ_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ShardLayout:
    """The contents of ``manifest.json``. ``dtype`` is the NumPy dtype of the token ids."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: int

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return math.ceil(self.sequences / self.sequences_per_shard)

    def position(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, row = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:06}.bin", row * self.stride

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ShardLayout":
        return cls(
            **json.loads(SharedPath(spark, f"{folder}/manifest.json").read_text())
        )


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: int = 0,
    end_token: bytes = b"<|endoftext|>",
    waves: int = 4,
    shelf_bytes: int = PARTITION_BYTES,
) -> ShardLayout:
    """Tokenize and pack all documents, permute the sequences using ``key``, and write them to a new folder.

    Within each document partition, documents are terminated with ``end_token``, concatenated in id order and
    split into sequences. The partition's last sequence is padded with the same token. Shards are written in
    up to ``waves`` batches, so only one batch's tokens are in shuffle files at a time. The output bytes do
    not depend on ``waves``, the Spark partitioning or task retries.

    A null or empty text produces only the end token, and a long text spans as many sequences as needed.
    Duplicate rows are all written. Within a partition, rows with the same id are ordered by text, and null
    ids sort last. Other columns are ignored. Empty input produces a manifest, an empty index and no shards.
    """
    spark = docs.sparkSession
    end_id = vocabulary.specials[end_token]
    folder_uri = create_output_folder(spark, folder)
    dtype = "<u2" if len(vocabulary.tokens) <= 2**16 else "<u4"
    partitions, _ = partition_documents(docs, shelf_bytes)
    packed = partitions.applyInArrow(
        lambda table: _pack(table, vocabulary, sequence_length, end_id, dtype),
        _PACKED_SCHEMA,
    )
    packed, num_sequences = checkpoint_with_metric(packed, "count(1)")
    layout = ShardLayout(
        num_sequences, sequence_length, sequences_per_shard, dtype, end_id, key
    )

    @arrow_udf("long")
    def assign_slots(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(
            FeistelPermutation(num_sequences, key)(sequence_numbers.to_numpy())
        )

    numbered = (
        _sequence_offsets(packed)
        .join(packed, ["shelf"])
        .selectExpr("*", "first_number + place AS sequence_no")
    )
    sequences = numbered.withColumn("slot", assign_slots("sequence_no"))
    sequences.select(
        "slot", "sequence_no", "n_tokens", "doc_ids", "first_token_no"
    ).write.parquet(f"{folder_uri}/index")
    shards_per_wave = max(1, math.ceil(layout.shards / waves))
    for start in range(0, layout.shards, shards_per_wave):
        _write_shards(
            sequences,
            layout,
            folder_uri,
            range(start, min(start + shards_per_wave, layout.shards)),
        )
    SharedPath(spark, f"{folder_uri}/manifest.json").create_text(
        json.dumps(asdict(layout), indent=2)
    )
    return layout


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each slot's unpadded ``n_tokens``, its ``doc_ids`` and its token offset in the first document."""
    return spark.read.parquet(f"{folder}/index")


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read ``(slot, tokens)`` in training order, starting at ``first_slot``. ``tokens`` holds the ids as raw bytes."""
    layout = ShardLayout.read(spark, folder)
    folder_uri = SharedPath(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = max(1, _READ_BYTES // layout.stride)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            start_slot = max(first_slot, shard * layout.sequences_per_shard)
            end_slot = min(layout.sequences, (shard + 1) * layout.sequences_per_shard)
            name, offset = layout.position(start_slot)
            filesystem, path = resolve_uri(f"{folder_uri}/{name}")
            with filesystem.open_input_file(path) as stream:
                stream.seek(min(offset, stream.size()))
                for batch_start in range(start_slot, end_slot, batch_size):
                    slots = np.arange(
                        batch_start, min(batch_start + batch_size, end_slot)
                    )
                    data = np.frombuffer(
                        stream.read(len(slots) * layout.stride),
                        np.uint8,
                        len(slots) * layout.stride,
                    )
                    tokens = to_binary_array(
                        data, np.arange(len(slots) + 1) * layout.stride
                    )
                    yield pa.record_batch({"slot": slots, "tokens": tokens})

    shards = spark.range(
        min(first_slot // layout.sequences_per_shard, layout.shards), layout.shards
    )
    # Without the hint, Spark would estimate the output size from the shard ids and broadcast the sequences in a join.
    return shards.mapInArrow(read_partition, "slot long, tokens binary").hint("merge")


def _pack(
    partition: pa.Table,
    vocabulary: Vocabulary,
    sequence_length: int,
    end_id: int,
    dtype: str,
) -> pa.Table:
    docs = sort_partition(partition)
    ids = StreamEncoder(vocabulary).feed_texts(docs["text"])
    doc_ends = np.flatnonzero(ids == END_ID)
    starts = np.arange(0, len(ids), sequence_length)
    ends = np.minimum(starts + sequence_length, len(ids))
    tokens = np.full(len(starts) * sequence_length, end_id, dtype)
    tokens[: len(ids)] = ids
    tokens[doc_ends] = end_id
    first_doc = np.searchsorted(doc_ends, starts)
    n_docs = np.searchsorted(doc_ends, ends - 1) - first_doc + 1
    return pa.table(
        {
            "shelf": pa.repeat(docs["shelf"][0], len(starts)),
            "place": np.arange(len(starts)),
            "n_tokens": ends - starts,
            "doc_ids": to_list_array(
                docs["doc_id"].take(concat_ranges(first_doc, n_docs)),
                lengths_to_offsets(n_docs),
            ),
            "first_token_no": starts - np.append(0, doc_ends + 1)[first_doc],
            "tokens": to_binary_array(tokens, np.append(starts, len(tokens))),
        }
    )


def _sequence_offsets(packed: DataFrame) -> Lookup:
    """Compute each partition's ``first_number`` so that all sequences are numbered consecutively from 0."""
    counts = (
        packed.groupBy("shelf")
        .count()
        .withColumn("part", (col("shelf") % _PARTITION_GROUPS).cast("int"))
    )
    totals = dict(counts.groupBy("part").sum("count").collect())
    group_starts = lengths_to_offsets(
        [totals.get(group, 0) for group in range(max(totals, default=0))]
    )
    offset_in_group = F.sum("count").over(
        Window.partitionBy("part").orderBy("shelf")
    ) - col("count")
    group_offset = expr(
        f"array({', '.join(f'{start}L' for start in group_starts)})[part]"
    )
    return Lookup.of(
        counts.select("shelf", (group_offset + offset_in_group).alias("first_number"))
    )


def _write_shards(
    sequences: DataFrame, layout: ShardLayout, folder_uri: str, shards: range
) -> None:
    """Write the given shards. Slots are dense, so they are range-partitioned on shard boundaries without sampling."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["slot"].to_pylist(), batch["tokens"].to_pylist())
        )
        for name, shard_rows in groupby(rows, lambda row: layout.position(row[0])[0]):
            with whole_file(f"{folder_uri}/{name}") as stream:
                size = sum(stream.write(tokens) for _, tokens in shard_rows)
            yield pa.record_batch({"size": [size]})

    slots_per_shard = layout.sequences_per_shard
    num_tasks = min(len(shards), get_shuffle_partitions(sequences))
    start_slot = shards.start * slots_per_shard
    end_slot = min(shards.stop * slots_per_shard, layout.sequences)
    selected = sequences.select("slot", "tokens").where(
        col("slot").between(start_slot, end_slot - 1)
    )
    task_id = expr(
        f"int((slot - {start_slot}) div {slots_per_shard} * {num_tasks} div {len(shards)})"
    )
    written = (
        selected.repartitionById(num_tasks, task_id)
        .sortWithinPartitions("slot")
        .mapInArrow(write_partition, "size long")
    )
    if (size := checkpoint_with_metric(written, "sum(size)")[1]) != (
        end_slot - start_slot
    ) * layout.stride:
        raise RuntimeError(f"slots {start_slot} to {end_slot - 1} came to {size} bytes")
