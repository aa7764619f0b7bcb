import pytest
from pyspark.sql.functions import array, sort_array

from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    expected_jaccard_clusters,
    generate_text,
    with_conflicting_columns,
)
from tremorlake.llm import chosen_path, queries
from tremorlake.llm.chosen_path import (
    ChosenPathConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tremorlake.llm.tiles import find_mixed_nodes, replicate_to_tiles


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(count))


def test_minhash_dedup_query_matches_brute_force(spark, data_dir, table):
    texts = {row["doc_id"]: row["text"] for row in table("documents")}
    assert_rows_equal(
        queries.minhash_dedup(spark, data_dir), expected_jaccard_clusters(texts, 2)
    )


def test_clusters_threshold_pairs_chains_and_oversized_nodes(spark):
    at_threshold = [
        make_numbered_words(f"a{n}", 1 + size * (n % 30 + 1))
        for n in range(120)
        for size in (4, 5)
    ]
    below_threshold = [
        make_numbered_words(f"b{n}", size) for n in range(20) for size in (80, 101)
    ]
    chain = [
        " ".join(make_numbered_words("c", 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    templated = [
        f"{generate_text(1, 60)} {generate_text(seed, 4 + seed % 12)}"
        for seed in range(2, 200)
    ]
    texts = [*at_threshold, *below_threshold, *chain, *templated]
    result_df = cluster_near_duplicates(
        documents(spark, texts), ChosenPathConfig(2, node_limit=4, max_branchings=2)
    )
    assert_rows_equal(result_df, expected_jaccard_clusters(dict(enumerate(texts)), 2))


@pytest.mark.parametrize("edits", [1, 5])
def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch, edits):
    pair_counts = []
    verify_pairs = chosen_path._confirmed

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(chosen_path, "_confirmed", count_and_verify_pairs)
    texts = [
        replace_random_words(generate_text(0, 100), seed, edits) for seed in range(1500)
    ] + [generate_text(0, 100)] * 500
    result_df = cluster_near_duplicates(documents(spark, texts), ChosenPathConfig(2))
    assert rows(result_df.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000, vocabulary=10**9)
    cases = [
        ((1, None), (0, 1)),
        ((2, " \n"), (0, 2)),
        ((3, ""), (0, 3)),
        ((-4, "Two  WORDS"), (1, -4)),
        ((5, "two\twords"), (1, -4)),
        ((6, "É"), (1, 6)),
        ((7, "é"), (1, 7)),
        ((7, "é"), (1, 7)),
        ((8, long_text), (99_996, 8)),
        ((9, replace_random_words(long_text, 1, 100)), (99_996, 8)),
        ((None, "two words"), (1, None)),
    ]
    docs = spark.createDataFrame([row for row, _ in cases], "doc_id long, text string")
    docs = with_conflicting_columns(docs, "id", "kept", "row", "number")
    expected = [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for (doc_id, _), (n_shingles, component_id) in cases
    ]
    assert_rows_equal(cluster_near_duplicates(docs), expected)
    deduplicated_rows = {
        row for row, (_, component_id) in cases if row[0] == component_id
    }
    assert_rows_equal(
        drop_near_duplicates(docs),
        [(*row, *["extra"] * 4) for row in deduplicated_rows],
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_tiles_are_bounded_and_cover_each_cross_group_pair_once(spark):
    members_df = spark.range(300).selectExpr(
        "0 AS node", "id", "if(id < 240, -1, id) AS team"
    )
    tiles_df = replicate_to_tiles(
        members_df.join(find_mixed_nodes(members_df), "node"), block_rows=20
    )
    left_df = tiles_df.where("block = low").alias("a")
    right_df = tiles_df.where("block = high").alias("b")
    pairs_df = (
        left_df.join(right_df, ["low", "high"])
        .where("low < high OR a.id < b.id")
        .select(sort_array(array("a.id", "b.id")))
    )
    assert_rows_equal(
        pairs_df,
        [
            ([left_id, right_id],)
            for right_id in range(240, 300)
            for left_id in range(right_id)
        ],
    )
    assert (
        max(count for _, _, count in rows(tiles_df.groupBy("low", "high").count())) < 70
    )
