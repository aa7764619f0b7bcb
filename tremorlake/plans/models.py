"""Star schema model definitions: each model's schema, key, transformation, upstream models and data tests."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tremorlake import schemas
from tremorlake.functions.text import surrogate_key
from tremorlake.functions.times import date_key, utc_date
from tremorlake.operators.joins import Lookup, lookup_join
from tremorlake.operators.keyed import skip_existing
from tremorlake.plans.data_tests import (
    DataTest,
    accepted_values,
    not_null,
    relationship,
    unique,
)
from tremorlake.schemas import DATE, INT, STRING
from tremorlake.session import run_concurrently

# The raw columns that staging renames, and those that it drops.
STAGING_NAMES = {
    "felt": "felt_reports",
    "cdi": "community_intensity",
    "mmi": "mercalli_intensity",
    "status": "event_status",
    "tsunami": "tsunami_flag",
    "significance": "significance_score",
    "network": "source_network",
    "code": "network_event_code",
    "ids": "associated_ids",
    "sources": "id_sources",
    "types": "available_data_types",
    "nst": "station_count",
    "dmin": "nearest_station_distance",
    "rms": "rms_residual",
    "gap": "azimuthal_gap",
    "title": "event_title",
    "year": "event_year",
    "month": "event_month",
    "day": "event_day",
    "hour": "event_hour",
}
STAGING_EXCLUDED_COLUMNS = ("tz", "alert")

_STAGED_COLUMNS = [
    *(name for name in schemas.EVENT.names if name not in STAGING_EXCLUDED_COLUMNS),
    *("country", "region", "year", "month", "day", "hour"),
]
_STAGING_SCHEMA = schemas.struct(
    **{
        STAGING_NAMES.get(name, name): schemas.RAW_EVENT[name].dataType
        for name in _STAGED_COLUMNS
    }
)
_ALL_COLUMNS_SCHEMA = schemas.struct(
    _STAGING_SCHEMA,
    date_key=STRING,
    location_key=STRING,
    full_date=DATE,
    the_year=INT,
    the_month=INT,
    the_day=INT,
)

# DataFrames for the raw table and the models built so far, keyed by name.
Inputs = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Model:
    """Definition of a table in the star schema."""

    name: str
    schema: StructType
    key: str
    upstream: tuple[str, ...]
    derive: Callable[[Inputs], DataFrame]
    tests: tuple[DataTest, ...]
    # True if many events map to the same row, so the model's rows must be deduplicated.
    shared: bool = False
    # True if cardinality is bounded by the number of dates or locations, regardless of event volume.
    bounded: bool = False

    def rows(self, inputs: Inputs) -> DataFrame:
        """Derive all of the model's rows from ``inputs``, including any that are already stored."""
        return self.project(self.derive(inputs))

    def project(self, events: DataFrame) -> DataFrame:
        """Select the model's columns, which ``events`` must all contain, and deduplicate if ``shared``."""
        projected = events.selectExpr(*self.schema.names)
        return projected.distinct() if self.shared else projected

    def probe(self, existing_df: DataFrame, events: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in ``events``. A small batch needs a scan but no shuffle."""
        keys = events.select(self.key)
        return existing_df.join(
            keys.distinct() if self.shared else keys, self.key, "left_semi"
        )


def staging_projection(inputs: Inputs) -> DataFrame:
    return inputs["raw"].withColumnsRenamed(STAGING_NAMES)


def keyed_events(inputs: Inputs) -> DataFrame:
    """Add the derived dimension keys and date attributes to the staged events."""
    return inputs["staging_table"].withColumns(
        {
            "date_key": date_key("event_time"),
            "location_key": surrogate_key("country", "region"),
            "full_date": utc_date("event_time"),
            **{
                f"the_{part}": col(f"event_{part}") for part in ("year", "month", "day")
            },
        }
    )


def events_with_dimension_keys(inputs: Inputs) -> DataFrame:
    """Look up the staged events' three foreign keys in the dimensions. Unmatched keys become null."""
    dimensions = (DATE_DIM, NETWORK_DIM, LOCATION_DIM)
    events = keyed_events(inputs)
    pruned_dimensions = {
        model.name: model.probe(inputs[model.name], events) for model in dimensions
    }
    joined = _join_known_keys(events, pruned_dimensions, dimensions)
    return joined.withColumns(
        {model.key: col(f"known_{model.key}") for model in dimensions}
    )


_EVENT_TESTS = (
    *not_null(
        "event_id", "event_time", "updated_time", "tsunami_flag", "significance_score"
    ),
    *not_null("longitude", "latitude", "depth"),
    unique("event_id"),
    accepted_values("tsunami_flag", schemas.TSUNAMI_FLAGS),
)

STAGING_TABLE = Model(
    name="staging_table",
    schema=_STAGING_SCHEMA,
    key="event_id",
    upstream=(),
    derive=staging_projection,
    tests=(
        *_EVENT_TESTS,
        *not_null("event_year", "event_month", "event_day", "event_hour"),
    ),
)
DATE_DIM = Model(
    name="date_dim",
    schema=schemas.select_fields(
        _ALL_COLUMNS_SCHEMA, "date_key", "full_date", "the_year", "the_month", "the_day"
    ),
    key="date_key",
    upstream=("staging_table",),
    derive=keyed_events,
    tests=not_null("date_key", "full_date", "the_year", "the_month", "the_day"),
    shared=True,
    bounded=True,
)
NETWORK_DIM = Model(
    name="network_dim",
    schema=schemas.select_fields(
        _ALL_COLUMNS_SCHEMA, "network_event_code", "source_network", "id_sources"
    ),
    key="network_event_code",
    upstream=("staging_table",),
    derive=keyed_events,
    tests=(*not_null("network_event_code"), unique("network_event_code")),
    shared=True,
)
LOCATION_DIM = Model(
    name="location_dim",
    schema=schemas.select_fields(
        _ALL_COLUMNS_SCHEMA, "location_key", "country", "region"
    ),
    key="location_key",
    upstream=("staging_table",),
    derive=keyed_events,
    tests=(*not_null("location_key"), unique("location_key")),
    shared=True,
    bounded=True,
)
EVENT_INFO_DIM = Model(
    name="event_info_dim",
    schema=schemas.select_fields(
        _ALL_COLUMNS_SCHEMA,
        "event_id",
        "event_status",
        "event_type",
        "event_title",
        "magnitude_type",
        "available_data_types",
        "associated_ids",
    ),
    key="event_id",
    upstream=("staging_table",),
    derive=keyed_events,
    tests=(
        *not_null("event_id"),
        unique("event_id"),
        accepted_values("event_status", schemas.STATUSES),
    ),
)
FACT_TABLE = Model(
    name="fact_table",
    schema=schemas.select_fields(
        _ALL_COLUMNS_SCHEMA,
        "event_id",
        "date_key",
        "network_event_code",
        "location_key",
        "event_time",
        "updated_time",
        "magnitude",
        "felt_reports",
        "community_intensity",
        "mercalli_intensity",
        "tsunami_flag",
        "significance_score",
        "station_count",
        "nearest_station_distance",
        "rms_residual",
        "azimuthal_gap",
        "depth",
        "longitude",
        "latitude",
    ),
    key="event_id",
    upstream=("staging_table", "date_dim", "network_dim", "location_dim"),
    derive=events_with_dimension_keys,
    tests=(
        *_EVENT_TESTS,
        *not_null("date_key", "location_key"),
        relationship("date_key", "date_dim"),
        relationship("location_key", "location_dim"),
    ),
)

# Models in the same layer depend only on earlier layers and are built concurrently.
LAYERS = (
    (STAGING_TABLE,),
    (DATE_DIM, NETWORK_DIM, LOCATION_DIM, EVENT_INFO_DIM),
    (FACT_TABLE,),
)
MODELS = tuple(model for layer in LAYERS for model in layer)


def star_views(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Return the models as lazy views equivalent to a single load from ``raw_df``, without a warehouse.

    After a single load every key exists in its dimension, so the fact table needs no lookups.
    """
    staging = STAGING_TABLE.rows({"raw": raw_df})
    events = keyed_events({STAGING_TABLE.name: staging})
    return {model.name: model.project(events) for model in MODELS}


def with_dimension_check(tables: Inputs) -> DataFrame:
    """Add ``has_dimensions`` to the fact table: whether the date and location keys exist in their dimensions."""
    fact = _join_known_keys(tables["fact_table"], tables, (DATE_DIM, LOCATION_DIM))
    return fact.selectExpr(
        *tables["fact_table"].columns,
        "known_date_key IS NOT NULL AND known_location_key IS NOT NULL AS has_dimensions",
    )


def _join_known_keys(
    events: DataFrame, tables: Inputs, dimensions: tuple[Model, ...]
) -> DataFrame:
    """Add ``known_<key>`` from each dimension. A dimension may have duplicate keys, so only distinct keys are joined.

    If there are too many keys to broadcast, join against the few missing keys instead to avoid shuffling the events.
    """

    def build_key_lookup(model: Model) -> Lookup:
        keys = tables[model.name].select(model.key).distinct()
        return Lookup.of(keys.withColumn(f"known_{model.key}", col(model.key)))

    lookups = run_concurrently(
        events.sparkSession, *(partial(build_key_lookup, model) for model in dimensions)
    )
    joined = events
    for model, lookup in zip(dimensions, lookups):
        if lookup.is_small:
            joined = lookup.join(joined, [model.key], "left")
        else:
            missing_keys = skip_existing(
                events.select(model.key).dropna().distinct(),
                lookup.hinted(),
                [model.key],
            )
            flagged = lookup_join(
                joined,
                missing_keys.withColumn("_missing", lit(True)),
                [model.key],
                "left",
            )
            known_key = expr(f"if(_missing, NULL, {model.key})")
            joined = flagged.withColumn(f"known_{model.key}", known_key).drop(
                "_missing"
            )
    return joined
