"""Queries that build each star schema model in two overlapping incremental loads and read from the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake.analytics import activity
from tremorlake.functions.text import NULL_KEY_PART
from tremorlake.functions.times import start_of_day
from tremorlake.plans import models, star
from tremorlake.plans.models import Model
from tremorlake.plans.warehouse import Warehouse
from tremorlake.queries.inputs import FIRST_LOAD_END, first_load
from tremorlake.sources.dataset import read_table

# Exclusive event time cutoffs for the first two builds. The third build includes all events.
BUILD_ENDS = ("2023-01-01", "2024-01-01")

LOCATION_KEY = f"md5(coalesce(country, '{NULL_KEY_PART}') || '-' || coalesce(region, '{NULL_KEY_PART}'))"
STAGING_ALIASES = ", ".join(
    f'"{raw_name}" AS {staging_name}'
    for raw_name, staging_name in models.STAGING_NAMES.items()
)
# The stored events with their staging column names and dimension keys.
STAGED_EVENTS = f"""(
    SELECT * REPLACE (event_time::TIMESTAMP AS event_time, updated_time::TIMESTAMP AS updated_time), {STAGING_ALIASES},
           strftime(event_time, '%Y%m%d') AS date_key, event_time::DATE AS full_date,
           year AS the_year, month AS the_month, day AS the_day,
           {LOCATION_KEY} AS location_key, updated_time < '{FIRST_LOAD_END}' AS in_first_load
    FROM stored_quakes)"""
_TWO_LOADS_TEMPLATE = f"""
WITH first_load AS (SELECT DISTINCT {{columns}} FROM {STAGED_EVENTS} WHERE in_first_load)
SELECT * FROM first_load UNION ALL SELECT DISTINCT {{columns}} FROM {STAGED_EVENTS} ANTI JOIN first_load USING ({{key}})
"""


def _load_twice(
    spark: SparkSession, data_dir: str, *layers: Sequence[Model]
) -> Warehouse:
    events_df = read_table(spark, data_dir, "stored_quakes")
    warehouse = Warehouse.temporary(spark)
    for raw_df in (first_load(events_df), events_df):
        star.add_to_star_schema(raw_df, warehouse, layers)
    return warehouse


def _two_loads_sql(model: Model) -> str:
    return _TWO_LOADS_TEMPLATE.format(
        columns=", ".join(model.schema.names), key=model.key
    )


def staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging table: the raw table with the warehouse's column names."""
    return (
        _load_twice(spark, data_dir, [models.STAGING_TABLE])
        .model(models.STAGING_TABLE)
        .read()
    )


STAGING_TABLE_SQL = _two_loads_sql(models.STAGING_TABLE)


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension with one row per date that has events."""
    return _load_twice(spark, data_dir, [models.DATE_DIM]).model(models.DATE_DIM).read()


DATE_DIM_SQL = _two_loads_sql(models.DATE_DIM)


def network_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the network dimension, recording event codes that conflict within or across loads as violations."""
    warehouse = _load_twice(spark, data_dir, [models.NETWORK_DIM])
    loaded_df = warehouse.model(models.NETWORK_DIM).read()
    source_df = models.star_views(read_table(spark, data_dir, "stored_quakes"))[
        "network_dim"
    ]
    star.run_data_tests(
        models.NETWORK_DIM,
        star.with_refused_rows(loaded_df, source_df),
        {},
        warehouse,
        build_no=2,
    )
    return loaded_df


NETWORK_DIM_SQL = _two_loads_sql(models.NETWORK_DIM)


def location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location dimension with (country, region) pairs and their surrogate keys."""
    return (
        _load_twice(spark, data_dir, [models.LOCATION_DIM])
        .model(models.LOCATION_DIM)
        .read()
    )


LOCATION_DIM_SQL = _two_loads_sql(models.LOCATION_DIM)


def event_info_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event info dimension with the descriptive attributes of each event."""
    return (
        _load_twice(spark, data_dir, [models.EVENT_INFO_DIM])
        .model(models.EVENT_INFO_DIM)
        .read()
    )


EVENT_INFO_DIM_SQL = _two_loads_sql(models.EVENT_INFO_DIM)


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table with one row of measures per event and foreign keys from the three stored dimensions."""
    dimensions = [models.DATE_DIM, models.NETWORK_DIM, models.LOCATION_DIM]
    return (
        _load_twice(spark, data_dir, dimensions, [models.FACT_TABLE])
        .model(models.FACT_TABLE)
        .read()
    )


FACT_TABLE_SQL = _two_loads_sql(models.FACT_TABLE)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three builds with data tests over a growing raw table and return the outcome per build and model."""
    events_df = read_table(spark, data_dir, "stored_quakes")
    warehouse = Warehouse.temporary(spark)
    for raw_df in (
        *(
            events_df.where(col("event_time") < start_of_day(cutoff))
            for cutoff in BUILD_ENDS
        ),
        events_df,
    ):
        star.build_star_schema(raw_df, warehouse)
    return warehouse.build_outcomes.read()


def daily_region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and maximum magnitude per country, region and day from the star schema."""
    return activity.daily_region_activity(
        models.star_views(read_table(spark, data_dir, "stored_quakes"))
    )


DAILY_REGION_ACTIVITY_SQL = f"""
WITH shown AS (
    SELECT location_key, country, region FROM {STAGED_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY country) = 1)
SELECT shown.country, shown.region, full_date, count(*) AS event_count, max(magnitude) AS max_magnitude,
       count(*) FILTER (tsunami = 1) AS tsunami_events, coalesce(sum(felt), 0)::BIGINT AS felt_reports
FROM {STAGED_EVENTS} JOIN shown USING (location_key) GROUP BY ALL
"""
