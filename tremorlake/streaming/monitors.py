"""Magnitude alerts, sliding window counts and burst detection.

Counts and bursts use Spark's built-in stateful aggregations, with state evicted by a watermark.
Rows that arrive later than ``lateness`` allows are dropped, and the runners in ``runs`` count them.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, session_window, trunc, window
from pyspark.sql.streaming import DataStreamWriter

from tremorlake import schemas
from tremorlake.analytics.activity import map_cells
from tremorlake.functions.projection import valid_position
from tremorlake.functions.times import SECONDS_PER_DAY, utc_date
from tremorlake.operators.containment import ContainmentIndex
from tremorlake.operators.keyed import skip_existing, deduplicate_within_batches
from tremorlake.plans.warehouse import Warehouse
from tremorlake.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP
from tremorlake.sources.files import SharedPath
from tremorlake.sources.scratch import materialize_with_metric
from tremorlake.sources.tables import Table
from tremorlake.streaming.runs import append_batch, for_each_batch

ALERT_SCHEMA = schemas.struct(
    event_id=STRING,
    alert_level=INT,
    report_id=LONG,
    magnitude=DOUBLE,
    previous_level=INT,
)
COUNTRY_RATE_SCHEMA = schemas.struct(
    window_start=TIMESTAMP, country=STRING, reports=LONG, max_magnitude=DOUBLE
)
BURST_SCHEMA = schemas.struct(
    cell_x=INT,
    cell_y=INT,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    event_count=LONG,
    max_magnitude=DOUBLE,
)

# The watermark starts at 1970 and would drop older events as late, so its column is shifted forward by this offset.
_CLOCK_OFFSET_SECONDS = 1_000_000 * SECONDS_PER_DAY


def alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.table("magnitude_alerts", ALERT_SCHEMA)


def country_rates(warehouse: Warehouse) -> Table:
    """Return the country rates table, partitioned by month so that a batch rewrites only the latest windows."""
    return warehouse.table(
        "country_rates",
        schemas.struct(COUNTRY_RATE_SCHEMA, month=schemas.DATE),
        ["month"],
    )


def bursts(warehouse: Warehouse) -> Table:
    return warehouse.table("bursts", schemas.struct(BURST_SCHEMA, batch_no=LONG))


def raise_alerts(
    reports: DataFrame, warehouse: Warehouse, lowest: int = 5, highest: int = 10
) -> DataStreamWriter:
    """Alert when an event first reaches magnitude ``lowest``, and again at each higher integer magnitude.

    An event's first report at a level triggers an alert unless an earlier report was higher. Previous alerts
    are read from the alert table, so the query is stateless. Reports must arrive in ``report_id`` order.
    """
    eligible_df = reports.where(
        f"event_id IS NOT NULL AND magnitude BETWEEN {lowest} AND {highest}"
    )
    report_sql = "struct(report_id, int(magnitude) AS alert_level, magnitude)"
    first_per_level_sql = ", ".join(
        f"min(if(int(magnitude) = {level}, {report_sql}, NULL))"
        for level in range(lowest, highest + 1)
    )
    table = alerts_table(warehouse)
    columns = ["event_id", "report_id", "magnitude"]

    def write_batch(batch_df: DataFrame, _: int) -> None:
        existing_df = table.read().join(
            batch_df.select("event_id").distinct(), "event_id", "left_semi"
        )
        alerts_df = (
            batch_df.union(existing_df.select(columns))
            .groupBy("event_id")
            .agg(expr(f"array({first_per_level_sql}) AS firsts"))
            .selectExpr("*", "inline(firsts)")
            .selectExpr(
                "*",
                "array_max(filter(firsts, f -> f.report_id < report_id).alert_level) AS previous_level",
            )
            .where(f"alert_level > coalesce(previous_level, {lowest - 1})")
        )
        table.append(
            skip_existing(
                alerts_df.select(ALERT_SCHEMA.names),
                existing_df,
                ["event_id", "alert_level"],
            )
        )

    return for_each_batch(
        eligible_df.select(columns), warehouse, "magnitude_alerts", write_batch
    )


def count_by_country(
    reports: DataFrame,
    country_index: ContainmentIndex,
    warehouse: Warehouse,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    lateness: str = "1 hour",
) -> DataStreamWriter:
    """Count distinct reports per country over sliding windows. Open windows are also upserted as they change."""
    positions_df = reports.where(valid_position()).select(
        "report_id", "received_at", "magnitude", "longitude", "latitude"
    )
    watermarked_df = _with_watermark(
        deduplicate_within_batches(positions_df, "report_id"), "received_at", lateness
    )
    counts_df = (
        country_index.first_touching(
            watermarked_df.dropDuplicates(["report_id", "clock"]), "feature"
        )
        .groupBy(window("clock", window_duration, slide_duration), "feature.country")
        .agg(count("*").alias("reports"), F.max("magnitude").alias("max_magnitude"))
        .withColumn(
            "window_start",
            expr(
                f"timestamp_seconds(unix_seconds(window.start) - {_CLOCK_OFFSET_SECONDS})"
            ),
        )
        .select(
            *COUNTRY_RATE_SCHEMA.names,
            trunc(utc_date("window_start"), "month").alias("month"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        updates_df, row_count = materialize_with_metric(batch_df)
        if row_count:
            country_rates(warehouse).upsert(updates_df, ["window_start", "country"])

    return for_each_batch(counts_df, warehouse, "country_rates", write_batch, "update")


def detect_bursts(
    events: DataFrame,
    warehouse: Warehouse,
    cell_degrees: float = 0.5,
    quiet: str = "1 hour",
    min_events: int = 3,
    lateness: str = "1 hour",
) -> DataStreamWriter:
    """Sessionize events per grid cell and write each burst once, after an inactivity gap longer than ``quiet``.

    A session closes only when later events or :func:`advance_watermark` move the watermark past its end.
    """
    spark = events.sparkSession
    SharedPath(spark, _heartbeat_path(warehouse)).make_folder()
    heartbeats_df = spark.readStream.schema("event_time timestamp").parquet(
        _heartbeat_path(warehouse)
    )
    cell_events_df = map_cells(events, cell_degrees).select(
        "cell_x", "cell_y", "event_time", "magnitude"
    )
    sessions_df = (
        _with_watermark(
            cell_events_df.unionByName(heartbeats_df, allowMissingColumns=True),
            "event_time",
            lateness,
        )
        .groupBy("cell_x", "cell_y", session_window("clock", quiet))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("cell_x").alias("event_count"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            bursts(warehouse), batch_df, batch_id, ["cell_x", "cell_y", "first_time"]
        )

    return for_each_batch(
        sessions_df.where(col("event_count") >= min_events),
        warehouse,
        "bursts",
        write_batch,
    )


def advance_watermark(warehouse: Warehouse, event_time: datetime) -> None:
    """Send a heartbeat marking :func:`detect_bursts` input complete up to ``event_time``, e.g. for an idle or ended feed."""
    heartbeat_df = warehouse.spark.range(1, numPartitions=1).select(
        lit(event_time).alias("event_time")
    )
    heartbeat_df.write.mode("append").parquet(_heartbeat_path(warehouse))


def _heartbeat_path(warehouse: Warehouse) -> str:
    return warehouse.stream_checkpoint("announced_times")


def _with_watermark(df: DataFrame, time_col: str, lateness: str) -> DataFrame:
    shifted_time = expr(
        f"timestamp_micros(unix_micros({time_col}) + {_CLOCK_OFFSET_SECONDS * 10**6})"
    )
    return df.withColumn("clock", shifted_time).withWatermark("clock", lateness)
