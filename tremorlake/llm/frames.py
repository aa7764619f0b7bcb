"""DataFrame utilities shared by the corpus operators."""

import math
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tremorlake.operators.joins import Lookup
from tremorlake.operators.partitions import get_shuffle_partitions
from tremorlake.session import configured
from tremorlake.sources.scratch import materialize_iteration

PARTITION_BYTES = 4 * 2**20
ROW_KEY = ["id_hash", "text_hash"]

# Spark settings for steps that write their output to shared storage, after which shuffle files can be cleaned up.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 2**20),
    "spark.sql.parquet.compression.codec": "zstd",
}


def checkpoint_with_metric(df: DataFrame, metric_expr: str) -> tuple[DataFrame, Any]:
    """Write ``df`` to the shared checkpoint directory and return it with an SQL aggregate computed during the write.

    Per-key aggregates are checkpointed before being joined back to their rows. Both sides then reach the
    join through a plain shuffle, which lets adaptive query execution split a skewed key across tasks.
    """
    with configured(df.sparkSession, STEP_SETTINGS):
        return materialize_iteration(df, metric_expr)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with :func:`checkpoint_with_metric` and return only the DataFrame."""
    return checkpoint_with_metric(df, "count(1)")[0]


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, a non-null join key that distinguishes documents with duplicate or null ids."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def pack_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Expand the struct from :func:`pack_row` and add ``output_cols``, replacing columns with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in output_cols.items()}
        ).values()
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id long, text)``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def partition_documents(
    docs: DataFrame, partition_bytes: int = PARTITION_BYTES
) -> tuple[GroupedData, int]:
    """Hash-partition documents into groups of about ``partition_bytes``.

    Returns ``(shelf, doc_id, text)`` grouped by the partition id ``shelf``, and the number of partitions.

    Each partition fits in memory, and its contents do not depend on input partitioning or task retries. Rows
    with the same id are co-located unless together they exceed ``partition_bytes``, in which case they are
    salted across all partitions.
    """
    texts = select_id_and_text(docs).withColumn(
        "key", coalesce("doc_id", xxhash64("text"))
    )
    size = F.sum(octet_length("text").cast("long") + 16)
    key_stats = texts.groupBy("key").agg(
        size.alias("size"),
        ((count("*") > 1) & (size > partition_bytes)).alias("crowded"),
    )
    total_bytes, n_skewed_keys = key_stats.selectExpr(
        "coalesce(sum(size), 0)", "count_if(crowded)"
    ).first()
    if n_skewed_keys:
        skewed_keys = Lookup.of(key_stats.where("crowded").select("key")).hinted()
        salted = _with_unique_keys(texts.join(skewed_keys, "key", "left_semi"))
        texts = texts.join(skewed_keys, "key", "left_anti").unionByName(salted)
    n_partitions = max(1, math.ceil(total_bytes / partition_bytes))
    partition_id = pmod(xxhash64("key"), lit(n_partitions))
    return (
        group_round_robin(
            texts.select(partition_id.alias("shelf"), "doc_id", "text"),
            "shelf",
            n_partitions,
        ),
        n_partitions,
    )


def _with_unique_keys(texts: DataFrame) -> DataFrame:
    """Assign each row a unique ``key``. Duplicates are counted, then regenerated in parallel with a copy number."""
    counts = texts.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    salted = counts.selectExpr("*", "explode(sequence(1, ceil(sqrt(copies)))) AS lane")
    salted = salted.repartition(get_shuffle_partitions(texts), "doc_id", "text", "lane")
    copies = salted.selectExpr(
        "*", "explode(sequence(lane, copies, ceil(sqrt(copies)))) AS copy_no"
    )
    return copies.selectExpr("doc_id", "text", "xxhash64(doc_id, text, copy_no) AS key")


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by ``group_col``, an integer id below ``n_groups``.

    Groups are assigned to tasks round-robin to avoid the uneven load caused by hash collisions.
    """
    n_tasks = max(2, min(n_groups, get_shuffle_partitions(df)))
    return (
        df.withColumn(group_col, col(group_col).cast("int"))
        .repartitionById(n_tasks, group_col)
        .groupBy(group_col)
    )


def sort_partition(partition: pa.Table) -> pa.RecordBatch:
    """Sort a partition's documents by id (nulls last), then by text."""
    return (
        partition.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
