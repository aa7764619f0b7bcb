"""Fetch the live feed on the executors, with one request per time window."""

import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, date_add, unix_seconds
from pyspark.sql.pandas.types import to_arrow_schema

from tremorlake import schemas
from tremorlake.functions.times import utc_date

# The status recorded when no HTTP response is received.
NO_RESPONSE_STATUS = 0
# Maximum number of times a rejected window is bisected. For a one-day window this reaches under 90 seconds.
MAX_SPLIT_DEPTH = 10
IDS_PER_WINDOW = 2**MAX_SPLIT_DEPTH

_RETRYABLE_STATUSES = (NO_RESPONSE_STATUS, 429, 500, 502, 503, 504)
# Statuses that services return when a window contains too many events.
_TOO_LARGE_STATUSES = (400, 413)


def fdsn_url(service_url: str) -> str:
    """Return the URL template for an FDSN event web service, the standard API for seismic feeds."""
    return service_url + "?format=geojson&starttime={window_start}&endtime={window_end}"


def fetch_windows(
    windows_df: DataFrame,
    url_template: str,
    connections: int = 8,
    attempts: int = 3,
    backoff_seconds: float = 1.0,
    timeout_seconds: float = 60.0,
) -> DataFrame:
    """Fetch each ``(response_id, start_time, end_time)`` window and return the responses.

    A response's ``window_start`` and ``window_end`` are the requested range widened to whole days.
    At most ``connections`` requests run concurrently. Transient failures are retried with exponential
    backoff; a persistent failure affects only its own window, which gets that status and a null body. A window
    that is split produces several responses, with up to ``IDS_PER_WINDOW`` consecutive ids.
    Every evaluation repeats the requests, so materialize the result before using it.
    """
    arrow_schema = to_arrow_schema(schemas.RESPONSE)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window in batch.to_pylist():
                start, end = (
                    datetime(1970, 1, 1) + timedelta(seconds=seconds)
                    for seconds in window["seconds"]
                )
                responses = fetch_time_range(
                    url_template, start, end, attempts, backoff_seconds, timeout_seconds
                )
                for response_id, (status, body) in enumerate(
                    responses, window["response_id"]
                ):
                    response = {
                        "fetched_at": datetime.now(timezone.utc),
                        "http_status": status,
                        "body": body,
                    }
                    yield pa.RecordBatch.from_pylist(
                        [window | response | {"response_id": response_id}], arrow_schema
                    )

    requests_df = windows_df.select(
        "response_id",
        utc_date("start_time").alias("window_start"),
        date_add(utc_date("timestamp_seconds(unix_seconds(end_time) - 1)"), 1).alias(
            "window_end"
        ),
        array(unix_seconds("start_time"), unix_seconds("end_time")).alias("seconds"),
    )
    return requests_df.repartition(connections).mapInArrow(
        fetch_partition, schemas.RESPONSE
    )


def fetch_time_range(
    url_template: str,
    start: datetime,
    end: datetime,
    *request_options,
    halvings: int = MAX_SPLIT_DEPTH
) -> list[tuple[int, str | None]]:
    """Return the responses covering a UTC time range, or only the first failure if any part fails.

    The template uses ``{window_start}`` and ``{window_end}``; midnight is formatted as a date only. A range
    that the service rejects as too large is bisected recursively, up to ``halvings`` levels deep.
    """
    start_iso, end_iso = (
        timestamp.isoformat().removesuffix("T00:00:00") for timestamp in (start, end)
    )
    status, body = request(
        url_template.format(window_start=start_iso, window_end=end_iso),
        *request_options
    )
    midpoint = start + timedelta(seconds=(end - start).total_seconds() // 2)
    if status not in _TOO_LARGE_STATUSES or not halvings or midpoint <= start:
        return [(status, body)]
    responses = []
    for subrange in ((start, midpoint), (midpoint, end)):
        responses += fetch_time_range(
            url_template, *subrange, *request_options, halvings=halvings - 1
        )
        if responses[-1][1] is None:
            return responses[-1:]
    return responses


def request(
    url: str, attempts: int, backoff_seconds: float, timeout_seconds: float
) -> tuple[int, str | None]:
    """Fetch a URL and return its status and body, retrying transient failures with exponential backoff."""
    status = NO_RESPONSE_STATUS
    for attempt in range(attempts):
        time.sleep(backoff_seconds * (2**attempt - 1))
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            status = error.code
        except (OSError, HTTPException):
            status = NO_RESPONSE_STATUS
        if status not in _RETRYABLE_STATUSES:
            break
    return status, None
