"""Queries that run the corpus operators with production parameters on a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Each ``*_SQL`` constant is an independent
DuckDB reference implementation of the query above it, and the test suite compares their results.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, regexp_replace, sha2, size, trim

from tremorlake.llm import shards, warc
from tremorlake.llm.boilerplate import remove_boilerplate
from tremorlake.llm.bpe import decode_ids, encode_texts
from tremorlake.llm.chosen_path import ChosenPathConfig, cluster_near_duplicates
from tremorlake.llm.dataset import read_table
from tremorlake.llm.language import identify_languages
from tremorlake.llm.mixing import mix_sources
from tremorlake.llm.ngrams import TrigramModel
from tremorlake.llm.projection_trees import SpillForest, cluster_embeddings
from tremorlake.llm.quality import evaluate_quality
from tremorlake.llm.repeats import deduplicate_substrings
from tremorlake.llm.vocabulary import Vocabulary
from tremorlake.sources.scratch import create_scratch_folder


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisit records, and return the records read back."""
    output_dir = create_scratch_folder(spark, "archives")
    warc.archive_pages(
        read_table(spark, data_dir, "pages"), output_dir, captured_at=datetime.now(UTC)
    )
    return warc.record_payloads(warc.read_archives(spark, output_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page. The trigram model is trained on all documents."""
    model = TrigramModel.fit(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes both the base rules and the isolation forest."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from each document."""
    cleaned_df = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "source", "n_lines", "n_removed_lines", "text")


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, trimmed != '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 10 AS removed
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed FROM lines)
)
SELECT doc_id, documents.source, count(line), count(*) FILTER (removed),
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), ''), NULL)
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY ALL
"""


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on word bigrams."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        ChosenPathConfig(shingle_words=2, threshold=0.8),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate cluster, using a cosine threshold of 0.93 within a label."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), SpillForest(threshold=0.93)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word sequences, and hash the remaining words."""
    cleaned_df = deduplicate_substrings(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), repeats AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS later
    FROM windows
), judged AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    vocabulary = Vocabulary.load()
    encoded_df = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded_df, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled 2,048-token sequences. Return the index with a hash of each one read back."""
    output_dir = create_scratch_folder(spark, "shards")
    layout = shards.write_training_shards(
        read_table(spark, data_dir, "documents"), Vocabulary.load(), output_dir
    )
    sequences_df = shards.read_sequences(spark, output_dir).selectExpr(
        "slot",
        f"slot div {layout.sequences_per_shard} AS shard",
        f"slot % {layout.sequences_per_shard} * {layout.stride} AS byte_offset",
        "sha2(tokens, 256) AS tokens_sha256",
    )
    return sequences_df.join(shards.read_index(spark, output_dir), "slot")
