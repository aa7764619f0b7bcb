import numpy as np
import pytest

from tests.compare import records
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tremorlake.llm import queries
from tremorlake.llm.feistel import FeistelPermutation
from tremorlake.llm.shards import (
    ShardLayout,
    read_index,
    read_sequences,
    write_training_shards,
)

SMALL = {"sequence_length": 16, "sequences_per_shard": 50, "shelf_bytes": 2000}
TEXTS = [
    None,
    "",
    "a<|endoftext|>b",
    generate_text(0, 3000),
    *(generate_text(seed, seed) for seed in range(1, 40)),
]


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("token shards")
    write_training_shards(
        with_conflicting_columns(documents(spark, TEXTS), "slot", "shelf"),
        vocabulary,
        str(path),
        **SMALL,
    )
    return path


def read_shard_bytes(shard_dir) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1024, 1025, 99_991])
def test_feistel_permutation_is_bijective(size):
    assert sorted(FeistelPermutation(size, key=-3)(np.arange(size))) == list(
        range(size)
    )


def test_feistel_permutations_are_key_dependent_and_uncorrelated():
    indices = np.arange(20_000)
    slots_a = FeistelPermutation(len(indices), 1)(indices)
    slots_b = FeistelPermutation(len(indices), 2)(indices)
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    assert FeistelPermutation(10**15, 1)(indices).max() < 10**15


def test_documents_round_trip_through_shards_and_index(spark, folder, tokenizer):
    layout, actual_tokens, doc_order = ShardLayout.read(spark, str(folder)), [], []
    expected_tokens = [
        [*tokenizer.encode(text or "").ids, layout.end_id] for text in TEXTS
    ]
    index = sorted(
        records(read_index(spark, str(folder))), key=lambda row: row["sequence_no"]
    )
    for row in index:
        file_name, offset = layout.position(row["slot"])
        token_ids = np.fromfile(
            folder / file_name, layout.dtype, layout.sequence_length, offset=offset
        ).tolist()
        assert token_ids[0] == expected_tokens[row["doc_ids"][0]][row["first_token_no"]]
        assert set(token_ids[row["n_tokens"] :]) <= {layout.end_id}
        actual_tokens += token_ids[: row["n_tokens"]]
        doc_order += row["doc_ids"]
    assert set(doc_order) == set(range(len(TEXTS)))
    assert actual_tokens == [
        token
        for doc_id in dict.fromkeys(doc_order)
        for token in expected_tokens[doc_id]
    ]
    slots = FeistelPermutation(layout.sequences, layout.key)(
        np.arange(layout.sequences)
    )
    assert [row["slot"] for row in index] == slots.tolist()
    assert {len(content) for content in read_shard_bytes(folder)[:-1]} == {50 * 16 * 2}


@pytest.mark.parametrize("first_slot", [0, 50, 123, 10**6])
def test_reading_resumes_at_any_slot(spark, folder, first_slot):
    result_rows = records(read_sequences(spark, str(folder), first_slot))
    assert [row["slot"] for row in result_rows] == list(
        range(first_slot, ShardLayout.read(spark, str(folder)).sequences)
    )
    assert (
        b"".join(row["tokens"] for row in result_rows)
        == b"".join(read_shard_bytes(folder))[first_slot * 32 :]
    )


def test_shard_bytes_are_independent_of_partitioning_and_wave_count(
    spark, vocabulary, folder, tmp_path
):
    write_training_shards(
        documents(spark, TEXTS).repartition(5),
        vocabulary,
        str(tmp_path),
        waves=1,
        **SMALL,
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(folder)


def test_write_fails_if_output_already_exists(spark, vocabulary, folder):
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, ["x"]), vocabulary, str(folder))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame(
        [(None, "c"), (1, "b"), (1, "a"), (1, "a")], "doc_id long, text string"
    )
    layout = write_training_shards(
        docs, vocabulary, str(tmp_path / "odd"), sequence_length=8
    )
    assert np.frombuffer(read_shard_bytes(tmp_path / "odd")[0], layout.dtype)[
        ::2
    ].tolist() == [64, 64, 65, 66]
    assert (
        write_training_shards(
            docs.limit(0), vocabulary, empty_dir := str(tmp_path / "empty")
        ).shards
        == 0
    )
    assert (
        read_index(spark, empty_dir).count()
        == read_sequences(spark, empty_dir).count()
        == 0
    )


def test_training_shards_query_packs_every_token(spark, data_dir, table, tokenizer):
    result_rows = records(queries.training_shards(spark, data_dir))
    docs = table("documents")
    assert sorted(row["slot"] for row in result_rows) == list(range(len(result_rows)))
    assert sum(row["n_tokens"] for row in result_rows) == sum(
        len(tokenizer.encode(row["text"] or "")) + 1 for row in docs
    )
    assert {doc_id for row in result_rows for doc_id in row["doc_ids"]} == {
        row["doc_id"] for row in docs
    }
