import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.compare import assert_rows_equal, records, rows
from tests.llm.corpus import with_conflicting_columns
from tremorlake.llm import mixing, queries
from tremorlake.llm.mixing import mix_sources, build_poisson_tables

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def docs(spark):
    """Create equal-length documents: 16,000 from one source and 4,000 from another."""
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", "if(id % 5 = 0, 'small', 'large') source"
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 7.0, 5000.0])
def test_lookup_tables_match_poisson_cdf(spark, rate):
    (table,) = records(
        build_poisson_tables(
            spark.createDataFrame([("a", rate)], "source_key string, rate double")
        )
    )
    counts = range(table["least_count"] + len(table["cumulative"]))
    expected_cdf = list(
        accumulate(
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in counts
        )
    )
    assert table["cumulative"] == pytest.approx(
        expected_cdf[table["least_count"] :], abs=1e-9
    )


def test_poisson_sampling_matches_source_weights(docs):
    mixed_rows = records(
        mix_sources(docs, {"small": 3, "large": 1, "absent": 9}, epochs=0.8)
    )
    source_counts = Counter(row["source"] for row in mixed_rows)
    assert source_counts["small"] == pytest.approx(12_000, rel=0.04) and source_counts[
        "large"
    ] == pytest.approx(4_000, rel=0.06)
    copy_counts = Counter(
        row["doc_id"] for row in mixed_rows if row["source"] == "small"
    )
    for n_copies, n_docs in Counter(copy_counts.values()).items():
        assert n_docs / 4000 == pytest.approx(
            math.exp(-3) * 3**n_copies / math.factorial(n_copies), abs=0.025
        )
    assert all(
        copy_counts[row["doc_id"]] == row["n_copies"]
        for row in mixed_rows
        if row["source"] == "small"
    )


def test_order_is_shuffled_and_depends_only_on_seed(docs):
    def collect_order(df, seed):
        return [
            (row["doc_id"], row["copy_no"])
            for row in records(mix_sources(df, seed=seed))
        ]

    baseline = collect_order(docs, 1)
    assert baseline == collect_order(docs.repartition(7), 1) != collect_order(docs, 2)
    assert sum(doc_id % 5 == 0 for doc_id, _ in baseline[:3000]) == pytest.approx(
        1000, rel=0.1
    )
    assert sum(a[0] == b[0] for a, b in zip(baseline, baseline[1:])) < 10


def test_copy_numbers_are_contiguous_for_heavily_upsampled_document(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_PER_RUN", 64)
    mixed_rows = records(
        mix_sources(spark.createDataFrame([(1, "x", "a")], SCHEMA), epochs=1000)
    )
    assert sorted(row["copy_no"] for row in mixed_rows) == list(
        range(mixed_rows[0]["n_copies"])
    )
    assert len(mixed_rows) == pytest.approx(1000, rel=0.15)


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, None, None),
        (2, "", ""),
        (3, "x", "a"),
        (3, "x", "a"),
        (4, "x" * 10**6, "unlisted"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(edge_cases, SCHEMA), "row", "rate", "copy_no"
    )
    mixed_df = mix_sources(docs, {None: 1, "": 1, "a": 4}, epochs=2e-4)
    copy_stats_df = mixed_df.groupBy("doc_id", "row", "rate").agg(
        count("*") / F.max("n_copies"), F.min("copy_no")
    )
    assert_rows_equal(
        copy_stats_df,
        [
            (doc_id, "extra", "extra", n_rows, 0)
            for doc_id, n_rows in [(None, 1.0), (2, 1.0), (3, 2.0)]
        ],
    )


def test_handles_empty_inputs_and_rejects_negative_weights(spark, docs):
    assert (
        mix_sources(spark.createDataFrame([], SCHEMA)).count()
        == mix_sources(docs, {}).count()
        == 0
    )
    with pytest.raises(ValueError):
        mix_sources(docs, {"small": -1})


def test_source_mixing_query_returns_whole_documents_without_python_udfs(
    spark, data_dir, table
):
    mixed_df = queries.source_mixing(spark, data_dir)
    assert set(rows(mixed_df.select("doc_id", "text"))) <= {
        (row["doc_id"], row["text"]) for row in table("documents")
    }
    assert not any(
        keyword in mixed_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )
