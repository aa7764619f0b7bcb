"""Deduplicate records across seismic networks into one preferred record per earthquake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, explode

from tremorlake import schemas
from tremorlake.analytics.sequences import cross_network_duplicates
from tremorlake.functions.text import list_items
from tremorlake.operators.graph import connected_components
from tremorlake.operators.joins import Lookup, lookup_join
from tremorlake.operators.keyed import first_per_key
from tremorlake.plans.warehouse import Warehouse
from tremorlake.schemas import LONG, STRING
from tremorlake.session import run_concurrently
from tremorlake.sources.scratch import materialize
from tremorlake.sources.tables import Table

# Prefer reviewed records, then the highest station count, the latest update and the lowest id.
PREFERENCE_ORDER = (
    "NOT status <=> 'reviewed'",
    "nst IS NULL",
    "-bigint(nst)",
    "-unix_micros(updated_time)",
    "event_id",
)

_COLOCATION_KEYS = ["network", "event_time", "longitude", "latitude"]


def catalogue_table(warehouse: Warehouse) -> Table:
    schema = schemas.struct(schemas.RAW_EVENT, record_count=LONG, network_count=LONG)
    return warehouse.table("unified_catalogue", schema, ["year", "month"])


def preferred_ids(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "preferred_ids", schemas.struct(event_id=STRING, preferred_id=STRING)
    )


def unify_catalogue(raw_df: DataFrame, warehouse: Warehouse) -> None:
    """Write the preferred record for each earthquake and a mapping from every event id to its preferred id.

    Records belong to the same earthquake if they are linked, directly or transitively, by their ``ids`` lists or
    by proximity across different networks. Deleted records are ignored, and ``raw_df`` is not modified.
    """
    events = raw_df.where("NOT status <=> 'deleted'")
    id_edges = events.select("event_id", explode(list_items("ids"))).toDF("a", "b")
    components = connected_components(
        id_edges.union(_build_duplicate_edges(events))
    ).toDF("event_id", "quake")
    records = events.select(
        "event_id", "status", "nst", "updated_time", "network"
    ).join(components, "event_id", "left")
    records = materialize(records.withColumn("quake", coalesce("quake", "event_id")))

    counts = count("*").alias("record_count"), count_distinct("network").alias(
        "network_count"
    )
    top_ranked = first_per_key(records, ["quake"], PREFERENCE_ORDER, *counts)
    quakes = Lookup.of(
        top_ranked.selectExpr(
            "quake", "event_id AS preferred_id", "record_count", "network_count"
        )
    )
    preferred = events.join(
        quakes.rows.drop("quake").withColumnRenamed("preferred_id", "event_id"),
        "event_id",
    )
    run_concurrently(
        warehouse.spark,
        lambda: catalogue_table(warehouse).replace(preferred),
        lambda: preferred_ids(warehouse).replace(
            quakes.join(records, ["quake"]).select("event_id", "preferred_id")
        ),
    )


def _build_duplicate_edges(events: DataFrame) -> DataFrame:
    """Build edges that yield the same connected components as the full set of duplicate pairs.

    Records with the same network, location and second have the same matches, so only the lowest id is paired.
    """
    groups = materialize(
        events.groupBy(*_COLOCATION_KEYS).agg(
            F.min("event_id").alias("event_id"), count("*").alias("records")
        )
    )
    pairs = materialize(cross_network_duplicates(groups).select("event_a", "event_b"))
    paired_ids = pairs.selectExpr(
        "explode(array(event_a, event_b)) AS event_id"
    ).distinct()
    colocated = (
        groups.where("records > 1")
        .join(paired_ids, "event_id", "left_semi")
        .withColumnRenamed("event_id", "first_id")
    )
    return pairs.union(
        lookup_join(
            events.select("event_id", *_COLOCATION_KEYS), colocated, _COLOCATION_KEYS
        ).select("event_id", "first_id")
    )
