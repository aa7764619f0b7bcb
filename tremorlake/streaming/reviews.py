"""Measure the time between each automatic report and its review.

A stream-stream join would pair every automatic report of an event with every review of that event.
This job looks up only the next review, and persists pending reports between micro-batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tremorlake import schemas
from tremorlake.operators.ordered import next_value
from tremorlake.plans.warehouse import Warehouse
from tremorlake.schemas import BOOLEAN, LONG, STRING
from tremorlake.session import run_concurrently
from tremorlake.sources.scratch import materialize_with_metric
from tremorlake.sources.tables import Table
from tremorlake.streaming.runs import append_batch, for_each_batch

REVIEW_WAIT_SCHEMA = schemas.struct(
    report_id=LONG, event_id=STRING, review_report_id=LONG, wait_ms=LONG
)
DEADLINE_HOURS = 48

_ARRIVAL_SCHEMA = schemas.struct(
    report_id=LONG, event_id=STRING, received_us=LONG, is_review=BOOLEAN
)
_MICROS_PER_HOUR = 3600 * 10**6


def review_waits(warehouse: Warehouse) -> Table:
    """Return the table with one row per finalized automatic report. Overdue reports have null review columns."""
    return warehouse.table(
        "review_waits", schemas.struct(REVIEW_WAIT_SCHEMA, batch_no=LONG)
    )


def time_reviews(
    reports: DataFrame, warehouse: Warehouse, deadline_hours: int = DEADLINE_HOURS
) -> DataStreamWriter:
    """Write each automatic report's result once it is final. Reports must arrive in ``received_at`` order."""
    arrivals = reports.where(
        "event_id IS NOT NULL AND status IN ('automatic', 'reviewed')"
    ).selectExpr(
        "report_id",
        "event_id",
        "unix_micros(received_at) AS received_us",
        "status = 'reviewed' AS is_review",
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        combined_df = batch_df.unionByName(
            _read_pending_reviews(warehouse, batch_no - 1)
        )
        matched_df, max_received_us = materialize_with_metric(
            _with_next_review(combined_df), "coalesce(max(received_us), 0)"
        )
        # Use a strict comparison: the next batch may contain more reports with this batch's latest timestamp.
        is_final = f"least(review.received_us, received_us + {deadline_hours * _MICROS_PER_HOUR}) < {max_received_us}"
        results_df = _compute_review_waits(matched_df.where(is_final), deadline_hours)
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_batch(
                review_waits(warehouse), results_df, batch_no, ["report_id"]
            ),
            lambda: append_batch(
                _pending_reviews_table(warehouse),
                matched_df.where(f"NOT {is_final}"),
                batch_no,
                ["report_id"],
            ),
        )

    return for_each_batch(arrivals, warehouse, "review_waits", write_batch)


def flush_pending_reviews(
    warehouse: Warehouse, deadline_hours: int = DEADLINE_HOURS
) -> None:
    """Write the results for pending reports. Call only after the stream has stopped permanently."""
    last_batch_no = (
        _pending_reviews_table(warehouse).read().agg(F.max("batch_no")).first()[0]
    )
    if last_batch_no is not None:
        results_df = _compute_review_waits(
            _with_next_review(_read_pending_reviews(warehouse, last_batch_no)),
            deadline_hours,
        )
        append_batch(
            review_waits(warehouse), results_df, last_batch_no + 1, ["report_id"]
        )


def _pending_reviews_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "review_waits_open",
        schemas.struct(_ARRIVAL_SCHEMA, batch_no=LONG),
        ["batch_no"],
    )


def _read_pending_reviews(warehouse: Warehouse, batch_no: int) -> DataFrame:
    return (
        _pending_reviews_table(warehouse)
        .read()
        .where(col("batch_no") == batch_no)
        .select(_ARRIVAL_SCHEMA.names)
    )


def _with_next_review(arrivals: DataFrame) -> DataFrame:
    annotated_df = arrivals.distinct().selectExpr(
        "*", "if(is_review, struct(received_us, report_id), NULL) AS itself"
    )
    order_by = ["received_us", "is_review", "report_id"]
    return next_value(
        annotated_df,
        "event_id",
        f"received_us div {_MICROS_PER_HOUR}",
        order_by,
        "itself",
        "review",
    )


def _compute_review_waits(matched_df: DataFrame, deadline_hours: int) -> DataFrame:
    within_deadline = (
        f"review.received_us - received_us <= {deadline_hours * _MICROS_PER_HOUR}"
    )
    return matched_df.where("NOT is_review").selectExpr(
        "report_id",
        "event_id",
        f"if({within_deadline}, review.report_id, NULL) AS review_report_id",
        f"if({within_deadline}, (review.received_us - received_us) div 1000, NULL) AS wait_ms",
    )
