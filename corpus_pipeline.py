"""Build a cleaned, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last return only the ``documents`` columns.
See the operator docstrings for the handling of nulls, empty and long texts, ties and duplicate rows.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tremorlake.llm.boilerplate import remove_boilerplate
from tremorlake.llm.bpe import encode_texts
from tremorlake.llm.chosen_path import ChosenPathConfig, drop_near_duplicates
from tremorlake.llm.dataset import read_table
from tremorlake.llm.frames import checkpoint
from tremorlake.llm.mixing import mix_sources
from tremorlake.llm.quality import drop_low_quality
from tremorlake.llm.vocabulary import Vocabulary

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or by the isolation forest calibrated on ``labels``.

    This includes documents with null or empty text.
    """
    return drop_low_quality(docs.select(COLUMNS), read_table(spark, sf_dir, "labels"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least ten sources from all but the first document containing them.

    Recomputes ``n_chars`` and drops documents left with no words.
    """
    cleaned_df = remove_boilerplate(docs.select(COLUMNS), keep_first=True)
    non_blank_df = cleaned_df.where(col("text").rlike(r"[^\x20\x09-\x0D]"))
    return non_blank_df.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by Jaccard similarity >= 0.8 over five-word shingles."""
    return drop_near_duplicates(
        docs.select(COLUMNS), ChosenPathConfig(shingle_words=5, threshold=0.8)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Copies keep their ``doc_id``."""
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens``.

    Null text produces no token IDs.
    """
    encoded_df = encode_texts(docs.select(COLUMNS), Vocabulary.load())
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("minhash_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``.

    Each stage's output is written to the shared checkpoint directory as Parquet and read back.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
