from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import records
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tremorlake.llm.dataset import TABLE_SCHEMAS
from tremorlake.llm.frames import checkpoint
from tremorlake.sources.dataset import table_path

FOOTER = "bace dife gulo hamu"
CLEAN_TEXTS = {n: generate_text(n, 200) for n in range(60)} | {
    60: generate_text(60, 50_000)
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus: clean documents with a shared footer, duplicates and low-quality documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {n: f"{text}\n{FOOTER}" for n, text in CLEAN_TEXTS.items()}
    texts |= {
        70: None,
        71: "",
        72: "too short",
        73: generate_text(73, 99).replace(" ", "%%% "),
        74: "echo " * 99,
    }
    texts |= {80: CLEAN_TEXTS[1], 81: replace_random_words(CLEAN_TEXTS[2], 0, 1)} | {
        n: CLEAN_TEXTS[3] for n in range(90, 102)
    }
    doc_rows = [
        (n, text, None, None if n == 7 else f"site{n % 12}", None)
        for n, text in texts.items()
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*doc_rows, doc_rows[5]], TABLE_SCHEMAS["documents"]),
        "kept",
        "token_ids",
    )
    docs.write.parquet(table_path(path, "documents"))
    labels_df = spark.createDataFrame(
        [(n, int(n < 70), None) for n in range(75)], TABLE_SCHEMAS["labels"]
    )
    labels_df.write.parquet(table_path(path, "labels"))
    return path


def test_each_stage_produces_expected_output(spark, folder, tokenizer):
    docs = spark.read.parquet(table_path(folder, "documents"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, folder))
        stage_outputs.append(records(docs))
    filtered, stripped, deduplicated, mixed, encoded = stage_outputs
    assert all(list(rows[0]) == corpus_pipeline.COLUMNS for rows in stage_outputs[:-1])

    assert sorted(row["doc_id"] for row in filtered) == sorted(
        [*CLEAN_TEXTS, 5, 80, 81, *range(90, 102)]
    )
    assert sorted(row["doc_id"] for row in stripped) == sorted(
        [*CLEAN_TEXTS, 5, 80, 81]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stripped)
    expected_texts = CLEAN_TEXTS | {0: f"{CLEAN_TEXTS[0]}\n{FOOTER}"}
    assert sorted((row["doc_id"], row["text"]) for row in deduplicated) == sorted(
        expected_texts.items()
    )
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert max(copy_counts.values()) > 1 and copy_counts == Counter(
        row["doc_id"] for row in encoded
    )
    assert all(
        row["token_ids"] == tokenizer.encode(expected_texts[row["doc_id"]]).ids
        for row in encoded
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_null_rows(spark, folder, name, stage):
    nulls_df = spark.createDataFrame(
        [(None,) * 5, (None,) * 5, (1, "", None, None, None)],
        TABLE_SCHEMAS["documents"],
    )
    result_df = stage(
        spark, with_conflicting_columns(nulls_df, "row", "n_tokens"), folder
    )
    expected_counts = {
        "quality_rules": 0,
        "line_dedup": 0,
        "minhash_dedup": 3,
        "bpe_encoding": 3,
    }
    assert "row" not in result_df.columns
    assert (
        result_df.count() == expected_counts[name]
        if name in expected_counts
        else result_df.where("doc_id IS NULL").count() % 2 == 0
    )


def test_run_handles_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(
            table_path(str(tmp_path), name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
