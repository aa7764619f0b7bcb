"""Input preparation helpers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake.functions.times import start_of_day
from tremorlake.operators.geocode import Geocoder
from tremorlake.operators.partitions import repartition_small_scan
from tremorlake.sources.dataset import read_table, read_tables
from tremorlake.sources.files import write_files
from tremorlake.sources.scratch import create_scratch_folder

FIRST_LOAD_END = "2024-02-01"


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "feed_responses"))


def first_load(events_df: DataFrame) -> DataFrame:
    """Return the raw rows for the first of two incremental loads: those updated before ``FIRST_LOAD_END``."""
    return events_df.where(col("updated_time") < start_of_day(FIRST_LOAD_END))


def stage_boundary_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Stage the boundary files as the load job expects them and return the country and region layer paths."""
    staging_dir = create_scratch_folder(spark, "boundaries")
    write_files(read_table(spark, data_dir, "boundary_files"), staging_dir)
    return f"{staging_dir}/countries.shp", f"{staging_dir}/regions.geojson"


def build_geocoder_from_files(spark: SparkSession, data_dir: str) -> Geocoder:
    return Geocoder.from_files(spark, *stage_boundary_files(spark, data_dir))


def build_geocoder_from_tables(spark: SparkSession, data_dir: str) -> Geocoder:
    return Geocoder.build(
        *read_tables(spark, data_dir, "country_shapes", "region_shapes")
    )
