"""Tests for key skew: one ``doc_id`` can dominate a corpus after mixing, since copies keep their original ID."""

from collections import Counter

import pytest

from tests.compare import records, rows
from tests.llm.corpus import generate_text
from tremorlake.llm.frames import partition_documents
from tremorlake.llm.repeats import deduplicate_substrings

SCHEMA = "doc_id long, text string"
PARTITION_BYTES = 20_000
# Synthetic data: unique documents, duplicates of one row, one ID with many texts, and duplicates with a null ID.
CORPUS = [
    *((doc_id, generate_text(doc_id, 30)) for doc_id in range(10, 310)),
    *[(1, generate_text(1, 30))] * 601,
    *((2, generate_text(seed, 30)) for seed in range(1000, 1300)),
    *[(None, generate_text(3, 30))] * 300,
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(CORPUS, SCHEMA)


def collect_partitioned_rows(docs) -> list[tuple]:
    partitions, _ = partition_documents(docs, PARTITION_BYTES)
    return rows(
        partitions.applyInArrow(lambda partition: partition, f"shelf int, {SCHEMA}")
    )


def test_partitioning_of_skewed_ids_is_balanced_lossless_and_deterministic(docs):
    result_rows = collect_partitioned_rows(docs)
    partition_sizes = Counter()
    for partition_id, _, text in result_rows:
        partition_sizes[partition_id] += len(text)
    assert max(partition_sizes.values()) < 2 * PARTITION_BYTES
    assert Counter((doc_id, text) for _, doc_id, text in result_rows) == Counter(CORPUS)
    assert Counter(collect_partitioned_rows(docs.repartition(5))) == Counter(
        result_rows
    )


def test_substring_dedup_keeps_text_in_one_copy_of_heavily_duplicated_rows(docs):
    result_rows = records(deduplicate_substrings(docs, shelf_bytes=PARTITION_BYTES))
    assert len(result_rows) == len(CORPUS)
    assert Counter(
        (row["doc_id"], row["text"]) for row in result_rows if row["text"]
    ) == Counter(set(CORPUS))
