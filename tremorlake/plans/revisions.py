"""Jobs for changes that first-write-wins loading ignores: revision upserts, version history and re-geocoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tremorlake import schemas
from tremorlake.operators.geocode import Geocoder
from tremorlake.operators.keyed import last_per_key
from tremorlake.operators.ordered import versions
from tremorlake.plans.load import loadable, to_raw_rows
from tremorlake.plans.star import ModelResult, revise_models
from tremorlake.plans.warehouse import Warehouse
from tremorlake.sources.scratch import materialize, materialize_iteration
from tremorlake.sources.tables import Table

# A change in any of these columns creates a new version of an event.
TRACKED_COLUMNS = ("magnitude", "status", "longitude", "latitude", "depth")
HISTORY_SCHEMA = schemas.struct(
    schemas.struct(
        event_id=schemas.STRING,
        version_no=schemas.INT,
        valid_from=schemas.LONG,
        valid_to=schemas.LONG,
    ),
    schemas.select_fields(schemas.EVENT, *TRACKED_COLUMNS),
)

_REVISION_SCHEMA = schemas.struct(revision_no=schemas.INT)
# 2**22 milliseconds is about 70 minutes.
_HISTORY_SLICE_BITS = 22


def merge_revisions(
    reports: DataFrame, raw_table: Table, geocoder: Geocoder | None = None
) -> DataFrame:
    """Upsert each event's latest loadable report if it is newer than the stored row, and remove deleted events.

    Returns ``(event_id, outcome)`` for the applied reports: ``inserted``, ``updated`` or ``deleted``.
    Without a geocoder, a row keeps its country and region if its coordinates are unchanged and gets nulls
    otherwise. The merge is atomic, so an interrupted run is safe to retry.
    """
    changes = _compute_changes(reports, raw_table, geocoder)
    _upsert_changes(changes, raw_table)
    return changes.select("event_id", "outcome")


def revised_events(warehouse: Warehouse) -> Table:
    """Return the change log of events inserted, updated or deleted by each :func:`revise_star_schema` run."""
    return warehouse.table(
        "revised_events",
        schemas.struct(
            _REVISION_SCHEMA, event_id=schemas.STRING, outcome=schemas.STRING
        ),
    )


def revise_star_schema(
    reports: DataFrame, geocoder: Geocoder, warehouse: Warehouse
) -> dict[str, ModelResult]:
    """Merge as in :func:`merge_revisions`, propagate the changes to the six models, and run their data tests.

    Changed events are logged before any table is updated, and the revision is marked complete after the last
    update. An interrupted run is completed by the next run, regardless of which reports that run receives.
    """
    change_log = revised_events(warehouse)
    commit_log = warehouse.table("finished_revisions", _REVISION_SCHEMA)
    revision_no = (commit_log.read().agg(F.max("revision_no")).first()[0] or 0) + 1
    is_resumed = not change_log.read().where(f"revision_no = {revision_no}").isEmpty()
    changes = _compute_changes(reports, warehouse.raw, geocoder)
    entries = changes.withColumn("revision_no", lit(revision_no)).select(
        change_log.schema.names
    )
    change_log.append_new(
        entries, change_log.schema.names, among=f"revision_no = {revision_no}"
    )
    _upsert_changes(changes, warehouse.raw)
    pending = change_log.read().where(f"revision_no = {revision_no}")
    # Rows already merged by an interrupted run are not in ``changes`` and must be read from the raw table.
    upserted_rows = (
        None if is_resumed else changes.where("outcome != 'deleted'").drop("outcome")
    )
    results = revise_models(pending, warehouse, upserted_rows)
    commit_log.append(pending.select("revision_no").limit(1))
    return results


def revision_history(reports: DataFrame) -> DataFrame:
    """Build each event's SCD Type 2 history, with every version valid over ``[valid_from, valid_to)``.

    Among an event's reports with the same ``updated_time``, the last one delivered is kept.
    """
    projected = reports.select(
        "event_id", "updated_time", "report_id", *TRACKED_COLUMNS
    )
    valid_reports = projected.dropna(subset=["event_id", "updated_time"])
    deduplicated = last_per_key(
        valid_reports, ["event_id", "updated_time"], ["report_id"]
    )
    return versions(
        deduplicated, "event_id", "updated_time", TRACKED_COLUMNS, _HISTORY_SLICE_BITS
    )


def versions_as_of(history: DataFrame, epoch_ms: int) -> DataFrame:
    """Return a point-in-time snapshot of the catalogue as of ``epoch_ms``."""
    return history.where(
        f"valid_from <= {epoch_ms} AND (valid_to IS NULL OR valid_to > {epoch_ms})"
    )


def regeocode(events: DataFrame, geocoder: Geocoder, raw_table: Table) -> DataFrame:
    """Overwrite the raw table with re-geocoded ``events``, and return those whose country or region changed."""
    geocoded = geocoder.label(
        events.selectExpr("*", "country AS old_country", "region AS old_region")
    )
    raw_table.replace(geocoded.select(events.columns))
    changed = geocoded.where("NOT (old_country <=> country AND old_region <=> region)")
    return changed.selectExpr(
        "event_id",
        "old_country",
        "old_region",
        "country AS new_country",
        "region AS new_region",
    )


def _compute_changes(
    reports: DataFrame, raw_table: Table, geocoder: Geocoder | None
) -> DataFrame:
    latest = to_raw_rows(
        last_per_key(loadable(reports), ["event_id"], ["updated_time", "report_id"])
    )
    stored = raw_table.read().selectExpr(
        "event_id",
        "struct(updated_time, longitude, latitude, country, region) AS stored",
    )
    candidates = latest.join(stored, "event_id", "left").where(
        "stored IS NULL OR updated_time > stored.updated_time"
    )
    outcome = "CASE WHEN status = 'deleted' THEN 'deleted' WHEN stored IS NULL THEN 'inserted' ELSE 'updated' END"
    same_location = "longitude = stored.longitude AND latitude = stored.latitude"
    labels = {
        name: expr(f"if({same_location}, stored.{name}, NULL)")
        for name in ("country", "region")
    }
    applicable = candidates.where("stored IS NOT NULL OR NOT status <=> 'deleted'")
    changes = applicable.withColumns({"outcome": expr(outcome), **labels}).drop(
        "stored"
    )
    if geocoder is None:
        return materialize(changes)
    # Geocode once and store the result as a table: every table reads the changes, and most need only a few columns.
    return materialize_iteration(geocoder.label(materialize(changes.drop(*labels))))[0]


def _upsert_changes(changes: DataFrame, raw_table: Table) -> None:
    raw_table.upsert(
        changes.drop("outcome"),
        ["event_id"],
        removed=col("status").eqNullSafe("deleted"),
    )
