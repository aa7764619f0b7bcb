import duckdb
from pyspark.sql.functions import explode, lit, sequence

from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import with_conflicting_columns
from tremorlake.llm import queries
from tremorlake.llm.boilerplate import (
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tremorlake.sources.dataset import table_path

SCHEMA = "doc_id long, text string, source string"


def test_line_dedup_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        result_df = queries.line_dedup(spark, data_dir)
        assert_rows_equal(result_df, connection.sql(queries.LINE_DEDUP_SQL).fetchall())
    assert result_df.where("n_removed_lines > 0").count() > 0


def test_counts_distinct_sites_and_handles_edge_cases(spark):
    long_text = "\n".join(["menu", "own"] * 30_000)
    cases = [
        ((1, "menu\nstory\n\nmenu", "a"), ("story\n", 4, 2)),
        ((2, " menu\r\n \npair", "b"), (" \npair", 3, 1)),
        ((3, "menu", "c"), ("", 1, 1)),
        ((3, "menu", "c"), ("", 1, 1)),
        ((3, "pair\nlocal\nlocal\nlocal", "c"), ("pair\nlocal\nlocal\nlocal", 4, 0)),
        ((None, "pair\nmenu\nMenu", None), ("pair\nMenu", 3, 1)),
        ((5, None, "d"), (None, 0, 0)),
        ((6, "", "d"), ("", 1, 0)),
        ((7, long_text, "a"), ("\n".join(["own"] * 30_000), 60_000, 30_000)),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([row for row, _ in cases], SCHEMA),
        "row",
        "lines",
        "a.b",
        "n_lines",
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    assert cleaned_df.columns == [*docs.columns, "n_removed_lines"]
    result_df = cleaned_df.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "row", "lines", "`a.b`"
    )
    assert_rows_equal(
        result_df,
        [(row[0], *expected, "extra", "extra", "extra") for row, expected in cases],
    )


def test_keep_first_preserves_line_in_first_document(spark):
    docs = spark.createDataFrame(
        [(9, "news", "a"), (4, "news", "b"), (None, "news", "c")], SCHEMA
    )
    result_df = remove_boilerplate(docs, min_sites=3, keep_first=True).select(
        "doc_id", "text"
    )
    assert_rows_equal(result_df, [(9, ""), (4, "news"), (None, "")])


def test_threshold_is_exact_with_low_precision_sketches(spark):
    """Line n appears on n distinct sites."""
    line_sites_df = spark.range(1, 400).select(
        "id", explode(sequence(lit(1), "id")).alias("site")
    )
    docs = line_sites_df.selectExpr(
        "id AS doc_id", "string(id) AS text", "concat(id, '.', site) AS source"
    )
    result_df = find_boilerplate_lines(
        hash_lines(docs, "source"), min_sites=150, sketch_bits=6
    )
    assert {
        first_doc_id for (first_doc_id,) in rows(result_df.select("first_doc_id"))
    } == set(range(150, 400))


def test_handles_empty_input(spark):
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
