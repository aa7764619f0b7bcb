"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.sources.dataset import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS``. Exact types come from the file, which may have extra columns."""
    return spark.read.parquet(table_path(data_dir, name))
