"""Plan and fetch request windows that stay within the feed's result size limit."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds

from tremorlake.operators.keyed import skip_existing
from tremorlake.plans.publish import answered_requests, next_response_id
from tremorlake.plans.warehouse import Warehouse
from tremorlake.sources.live_feed import IDS_PER_WINDOW, fetch_windows
from tremorlake.sources.scratch import materialize_with_metric

_WINDOW_COLUMNS = ["start_time", "end_time"]


def plan_windows(
    events: DataFrame,
    limit: int,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Bisect ``[start, end)``, by default the events' time range, until no window has more than ``limit`` events.

    Returns ``start_time``, ``end_time``, ``event_count`` and ``too_large``, which can only be true for a one-second
    window. The candidate windows for a given second do not depend on the data, so all are counted in one pass.
    """
    per_second = events.groupBy(unix_seconds("event_time").alias("second")).count()
    if start is not None:
        per_second = per_second.where(col("second") >= _to_epoch_seconds(start))
    if end is not None:
        per_second = per_second.where(col("second") < _to_epoch_seconds(end))
    per_second, (low, high, total) = materialize_with_metric(
        per_second, "array(min(second), max(second) + 1, sum(count))"
    )
    low = low if start is None else _to_epoch_seconds(start)
    high = high if end is None else _to_epoch_seconds(end)
    low, high = (0, 0) if low is None or high is None else (low, high)

    midpoint = "path[0].low + (path[0].high - path[0].low) div 2"
    half = f"if(second < {midpoint}, (path[0].low, {midpoint} AS high), ({midpoint} AS low, path[0].high))"
    levels = f"sequence(0, {(high - low).bit_length()})"
    root_path = f"array(({low}L AS low, {high}L AS high))"
    candidates = per_second.selectExpr(
        "*",
        f"inline(aggregate({levels}, {root_path}, (path, _) -> array_prepend(path, {half})))",
    )
    splittable = candidates.where("high - low > 1").selectExpr(
        "*", "low + (high - low) div 2 AS cut"
    )
    window_counts = splittable.groupBy("low", "cut", "high").agg(
        F.sum("count").alias("events"),
        expr("sum(if(second < cut, count, 0)) AS earlier"),
    )
    halves = window_counts.where(f"events > {limit}").selectExpr(
        "stack(2, low, cut, earlier, cut, high, events - earlier)"
    )
    root = events.sparkSession.range(1).selectExpr(
        f"{low}L AS low", f"{high}L AS high", f"{total or 0}L AS events"
    )
    return (
        root.union(halves)
        .where(f"high - low = 1 OR high > low AND events <= {limit}")
        .selectExpr(
            "timestamp_seconds(low) AS start_time",
            "timestamp_seconds(high) AS end_time",
            "events AS event_count",
            f"events > {limit} AS too_large",
        )
    )


def fetch_planned_windows(
    warehouse: Warehouse, url_template: str, **request_options
) -> int:
    """Fetch the :func:`unfetched_windows`, store the responses and return the response count."""
    windows, min_start = materialize_with_metric(
        unfetched_windows(warehouse), "coalesce(min(unix_seconds(start_time)), 0)"
    )
    id_expr = f"{next_response_id(warehouse)}L + {IDS_PER_WINDOW} * (unix_seconds(start_time) - {min_start}L) AS response_id"
    requests = windows.selectExpr(*_WINDOW_COLUMNS, id_expr)
    warehouse.window_requests.append(requests)
    return warehouse.responses.append(
        fetch_windows(requests, url_template, **request_options)
    )


def unfetched_windows(warehouse: Warehouse) -> DataFrame:
    """Return the planned windows in ``warehouse.request_windows`` that have no usable response."""
    planned = warehouse.request_windows.read()
    requests = warehouse.window_requests.read().join(
        planned, _WINDOW_COLUMNS, "left_semi"
    )
    responses = warehouse.responses.read().where(
        col("response_id") >= requests.agg(F.min("response_id")).first()[0]
    )
    return skip_existing(
        planned,
        requests.join(answered_requests(responses), "response_id", "left_semi"),
        _WINDOW_COLUMNS,
    )


def _to_epoch_seconds(dt: datetime) -> int:
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return int(dt.replace(microsecond=0).timestamp())
