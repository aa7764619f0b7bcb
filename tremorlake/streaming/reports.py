"""Report streaming jobs whose state must never expire, so it is kept in tables instead of a watermarked state store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tremorlake import schemas
from tremorlake.operators.keyed import first_per_key, last_per_key
from tremorlake.plans.warehouse import Warehouse
from tremorlake.sources.scratch import materialize_with_metric
from tremorlake.sources.tables import Table
from tremorlake.streaming.runs import for_each_batch

VERSION_KEYS = ["event_id", "updated_time"]


def report_versions(warehouse: Warehouse) -> Table:
    return warehouse.table("report_versions", schemas.REPORT)


def latest_reports(warehouse: Warehouse) -> Table:
    """Return the table of each event's latest report as of the last compaction and in each subsequent batch.

    Deletions are kept as tombstones so that a late-arriving older report cannot restore a deleted event.
    """
    return warehouse.table("latest_reports", schemas.REPORT)


def current_events(warehouse: Warehouse) -> DataFrame:
    return _get_latest_per_event(latest_reports(warehouse).read()).where(
        "NOT status <=> 'deleted'"
    )


def drop_redeliveries(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the first report for each event version, dropping duplicates no matter how late they arrive."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        deduped_df = first_per_key(batch_df, VERSION_KEYS, ["report_id"])
        deduped_df, min_updated_time = materialize_with_metric(
            deduped_df, "coalesce(min(updated_time), 0)"
        )
        report_versions(warehouse).append_new(
            deduped_df, VERSION_KEYS, among=col("updated_time") >= min_updated_time
        )

    return for_each_batch(
        reports.dropna(subset=VERSION_KEYS), warehouse, "report_versions", write_batch
    )


def keep_latest(
    reports: DataFrame, warehouse: Warehouse, compact_every: int = 100
) -> DataStreamWriter:
    """Upsert the latest report for each event, regardless of arrival order.

    Each batch only appends its own latest reports, and :func:`current_events` merges them on read, so
    replaying a batch is idempotent. The table is compacted every ``compact_every`` batches.
    """
    table = latest_reports(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(_get_latest_per_event(batch_df))
        if (batch_id + 1) % compact_every == 0:
            table.replace(_get_latest_per_event(table.read()))

    return for_each_batch(
        reports.dropna(subset=VERSION_KEYS), warehouse, "latest_reports", write_batch
    )


def _get_latest_per_event(reports: DataFrame) -> DataFrame:
    return last_per_key(reports, ["event_id"], ["updated_time", "report_id"])
