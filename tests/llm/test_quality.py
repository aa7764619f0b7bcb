from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, records
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tremorlake.llm import queries
from tremorlake.llm.dataset import read_table
from tremorlake.llm.isolation import IsolationForest
from tremorlake.llm.quality import (
    calibrated_threshold,
    drop_low_quality,
    evaluate_quality,
)
from tremorlake.llm.rules import rule_statistics

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
LABELS = "doc_id long, quality int"
FRAGMENTS = [
    *"ab#<é😀 \n\r\t\v\x1c\x00 ",
    "a a a a ",
    "b a b a b a ",
    "\na\n",
    "abcdefghijklmnopq",
]


def base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(max_examples=200, deadline=None)
def test_rule_statistics_match_reference_implementation(texts):
    stats = rule_statistics(pa.array(["skipped", *texts], pa.string())[1:])
    assert list(zip(*(stats[name] for name in BASE_STATISTICS))) == [
        base_statistics(text) for text in texts
    ]


def test_quality_rules_query_computes_statistics_for_every_document(
    spark, data_dir, table
):
    result_df = queries.quality_rules(spark, data_dir)
    expected_stats = [
        (row["doc_id"], *base_statistics(row["text"])) for row in table("documents")
    ]
    expected = [
        (*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected_stats
    ]
    assert_rows_equal(
        result_df.select("doc_id", *BASE_STATISTICS, "base_failed"), expected
    )
    assert result_df.where("base_failed AND kept").count() == 0


def test_isolation_forest_agrees_with_held_out_labels(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels").where("quality IS NOT NULL")
    scored_df = evaluate_quality(
        read_table(spark, data_dir, "documents"),
        labels_df.where("hash(doc_id) % 2 = 0"),
    )
    held_out_rows = records(
        scored_df.where("NOT base_failed").join(
            labels_df.where("hash(doc_id) % 2 != 0"), "doc_id"
        )
    )
    assert (
        np.mean([row["kept"] for row in held_out_rows if row["quality"] == 1]) >= 0.98
    )
    assert np.mean([row["kept"] for row in held_out_rows if row["quality"] == 0]) <= 0.1


def test_outliers_and_unseen_values_get_higher_anomaly_scores():
    points = np.column_stack(
        [np.random.default_rng(0).normal(0.5, 0.05, 500), np.zeros(500)]
    )
    forest = IsolationForest.fit(points, trees=100, subsample=128, depth=8, seed=0)
    inlier_score, outlier_score, unseen_score = forest.scores(
        np.array([[0.5, 0], [0.9, 0], [0.5, 0.4]])
    )
    assert inlier_score + 0.1 < min(outlier_score, unseen_score)


def test_calibration_minimizes_errors_and_prefers_higher_threshold_on_ties():
    scores = np.array([0.5, 0.6, 0.7, 0.8])
    assert (
        calibrated_threshold(scores, np.array([9, 0, 1, 0]), np.array([0, 2, 0, 3]))
        == 0.55
    )
    assert (
        calibrated_threshold(scores, np.array([9, 0, 1, 0]), np.array([0, 1, 0, 3]))
        == 0.75
    )
    assert calibrated_threshold(scores, np.ones(4), np.zeros(4)) == 1


def test_handles_edge_case_rows(spark):
    # The low-quality texts are synthetic test data.
    clean_texts, noisy_texts = [generate_text(seed, 60) for seed in range(40)], [
        generate_text(seed, 60).replace(" ", "### ") for seed in range(4)
    ]
    accepted = [
        *enumerate(clean_texts),
        (0, clean_texts[0]),
        (None, clean_texts[1]),
        (50, generate_text(1, 200_000)),
    ]
    rejected = [
        *enumerate(noisy_texts, 40),
        (0, noisy_texts[0]),
        (None, noisy_texts[0]),
        (51, None),
        (52, ""),
        (53, "spam " * 50),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(accepted + rejected, "doc_id long, text string"),
        "kept",
        "row",
        "n_words",
    )
    labels = [(n, int(n < 40)) for n in range(1, 42)] + [
        (41, 1),
        (None, 0),
        (5, None),
        (999, 1),
    ]
    result_df = drop_low_quality(docs, spark.createDataFrame(labels, LABELS))
    assert_rows_equal(
        result_df, [(*row, "extra", "extra", "extra") for row in accepted]
    )


def test_applies_only_base_rules_without_labels(spark):
    docs = documents(spark, [generate_text(1, 19), generate_text(1, 20).upper()])
    labels_df = spark.createDataFrame([], LABELS)
    assert_rows_equal(
        evaluate_quality(docs, labels_df).select("doc_id", "kept"),
        [(0, False), (1, True)],
    )
    assert evaluate_quality(docs.limit(0), labels_df).count() == 0
