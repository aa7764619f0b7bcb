"""Queries over the saved HTTP responses from the event feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake import schemas
from tremorlake.analytics import audits
from tremorlake.plans.warehouse import Warehouse
from tremorlake.plans.windows import plan_windows
from tremorlake.queries.inputs import read_responses
from tremorlake.sources import feed
from tremorlake.sources.dataset import read_table

SCAN_START = date(2024, 1, 10)
SCAN_END = date(2024, 2, 20)

_JSON_PATHS = {
    name: f"properties.{feed.PROPERTY_NAMES.get(name, name)}"
    for name in schemas.EVENT.names
}
_JSON_PATHS |= {"event_id": "id"} | {
    name: f"geometry.coordinates[{index}]"
    for index, name in enumerate(feed.COORDINATES)
}
_FIELDS_SQL = ", ".join(
    f"CAST(feature ->> '$.{_JSON_PATHS[field.name]}' AS {field.dataType.simpleString()}) AS {field.name}"
    for field in schemas.EVENT
)
HAS_REQUIRED_FIELDS = " AND ".join(
    f"{name} IS NOT NULL" for name in schemas.REQUIRED_FIELDS
)
WITHIN_TEXT_LIMITS = " AND ".join(
    f"coalesce(length({name}), 0) <= {limit}"
    for name, limit in schemas.TEXT_LIMITS.items()
)
# Shared CTEs: ``answers`` holds the responses with their parsed ``items``; ``records`` has one row per feature.
WITH_FEED_RECORDS = f"""
WITH documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document FROM feed_responses),
answers AS (
    SELECT * EXCLUDE (body, document),
           CASE WHEN json_type(document, '$.features') = 'ARRAY' THEN document -> '$.features[*]' END AS items
    FROM documents),
records AS (
    SELECT response_id, window_start, feature_no, {_FIELDS_SQL},
           event_time >= epoch_ms(window_start::TIMESTAMP) AND event_time < epoch_ms(window_end::TIMESTAMP) AS in_window
    FROM (SELECT * EXCLUDE (items), unnest(items) AS feature, unnest(range(len(items)))::INT AS feature_no
          FROM answers))
"""


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each parseable response into one 28-field record per feature."""
    return feed.flatten_features(read_responses(spark, data_dir))


FLATTEN_FEATURES_SQL = (
    f"{WITH_FEED_RECORDS} SELECT * EXCLUDE (window_start, in_window) FROM records"
)


def feed_window_scan(
    spark: SparkSession, data_dir: str, start: date = SCAN_START, end: date = SCAN_END
) -> DataFrame:
    """Write the responses to files, then read the features in a time range and record its failed windows."""
    responses_df = read_responses(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    responses_dir = f"{warehouse.location}/responses"
    feed.save_responses(responses_df, responses_dir)
    failed_windows_df = feed.failed_windows(feed.overlapping(responses_df, start, end))
    warehouse.table("failed_windows", failed_windows_df.schema).append(
        failed_windows_df
    )
    saved_responses_df = feed.read_saved_responses(spark, responses_dir)
    return feed.scan_time_range(
        saved_responses_df, start, end, ["event_id", "event_time", "magnitude", "place"]
    )


FEED_WINDOW_SCAN_SQL = f"""{WITH_FEED_RECORDS}
SELECT response_id, feature_no, event_id, event_time, magnitude, place FROM records
WHERE in_window AND event_time >= epoch_ms(TIMESTAMP '{SCAN_START}') AND event_time < epoch_ms(TIMESTAMP '{SCAN_END}')
"""


def failed_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that returned an HTTP error or a malformed body, with their request windows."""
    return feed.failed_windows(read_responses(spark, data_dir))


FAILED_FEED_WINDOWS_SQL = f"""{WITH_FEED_RECORDS}
SELECT window_start, window_end, response_id, if(http_status = 200, 'malformed', 'http_error') AS outcome
FROM answers WHERE items IS NULL
"""


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response's outcome and invalid feature counts to identify requests that need a retry."""
    return audits.response_audit(read_responses(spark, data_dir))


FEED_RESPONSE_AUDIT_SQL = f"""{WITH_FEED_RECORDS},
faults AS (
    SELECT response_id, count(*) FILTER (NOT ({HAS_REQUIRED_FIELDS})) AS lacking, count(*) FILTER (NOT in_window) AS outside,
           count(event_id) - count(DISTINCT event_id) AS repeats
    FROM records GROUP BY ALL)
SELECT response_id,
       CASE WHEN http_status != 200 THEN 'http_error' WHEN items IS NULL THEN 'malformed'
            WHEN lacking > 0 THEN 'incomplete' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       len(items) AS features, coalesce(lacking, features) AS incomplete,
       coalesce(outside, features) AS outside_window, coalesce(repeats, features) AS repeated
FROM answers LEFT JOIN faults USING (response_id)
"""


def day_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily windows since the first requested day and flag those that still need a run."""
    return audits.day_coverage(read_responses(spark, data_dir))


DAY_WINDOW_COVERAGE_SQL = f"""{WITH_FEED_RECORDS},
days AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 DAY))::DATE AS day FROM answers)
SELECT day::TEXT AS start_date, (day + 1)::TEXT AS end_date, count(response_id) AS attempts, count(items) AS successes,
       max(fetched_at::TIMESTAMP) FILTER (items IS NOT NULL) AS last_success, count(items) = 0 AS needs_run
FROM days LEFT JOIN answers ON window_start = day GROUP BY day
"""


def request_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored events' time range into request windows of at most 100 events each."""
    windows_table = Warehouse.temporary(spark).request_windows
    windows_table.replace(
        plan_windows(read_table(spark, data_dir, "stored_quakes"), limit=100)
    )
    return windows_table.read()
