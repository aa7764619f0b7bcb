"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake import schemas

TABLES = {
    "quake_reports": schemas.REPORT,
    "stored_quakes": schemas.RAW_EVENT,
    "feed_responses": schemas.RESPONSE,
    "quake_messages": schemas.MESSAGE,
    "batch_manifests": schemas.MANIFEST,
    "country_shapes": schemas.COUNTRY_LAYER,
    "region_shapes": schemas.REGION_LAYER,
    "boundary_files": schemas.NAMED_FILE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
