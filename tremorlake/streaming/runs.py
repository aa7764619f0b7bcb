"""Helpers for running Structured Streaming jobs.

A job is a ``DataStreamWriter`` with its sink and checkpoint configured. The caller chooses the
trigger: :func:`run` runs it continuously, and :func:`run_available_now` stops once all available data is processed.
"""

import logging
import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tremorlake.plans.warehouse import Warehouse
from tremorlake.session import configured
from tremorlake.sources.scratch import create_scratch_folder
from tremorlake.sources.tables import Table

# Merge session windows within each partition first, so that a hot key shuffles few rows.
_STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# By default Spark runs one listing task per file in a batch, and every task reports to the driver.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_POLL_SECONDS = 5


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a job that passes each micro-batch to ``write_batch``, which must be idempotent to allow retries."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", warehouse.stream_checkpoint(name)
    )
    return writer.foreachBatch(write_batch)


def append_batch(
    table: Table, df: DataFrame, batch_no: int, keys: Sequence[str]
) -> None:
    """Idempotently append a micro-batch to a table with a ``batch_no`` column.

    Duplicates can only come from an earlier attempt at the same batch, so only that batch's files are scanned.
    """
    batch_df = df.withColumn("batch_no", lit(batch_no).cast("long")).select(
        table.schema.names
    )
    table.append_new(batch_df, keys, among=f"batch_no = {batch_no}")


def run_available_now(job: DataStreamWriter) -> int:
    """Resume a job from its checkpoint, process all available data, and stop. Return :func:`run`'s late row count."""
    return run(job.trigger(availableNow=True))


def run(job: DataStreamWriter) -> int:
    """Run a job until it terminates and return the number of late rows dropped by watermarks.

    Logs a warning for each batch that drops rows. Spark counts them after partial aggregation, so the
    count reflects updates rather than input rows.
    """
    spark = SparkSession.active()
    # A file source reads this session's config for every batch, rather than that of the clone made at query start.
    with configured(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        with configured(spark, _STREAM_SETTINGS):
            query = job.start()
        return _count_late_rows(query)


def _count_late_rows(query: StreamingQuery) -> int:
    total_dropped = 0
    last_reported_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and progress.batchId > last_reported_batch_id:
                logging.getLogger(__name__).warning(
                    "batch %d dropped %d rows as late", progress.batchId, num_dropped
                )
                total_dropped = total_dropped + num_dropped
                last_reported_batch_id = progress.batchId
    return total_dropped


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split a DataFrame into up to ``num_batches`` batches of roughly equal size by ranges of ``order_by``.

    ``order_by`` is a SQL expression that evaluates to a non-null number or timestamp.
    """
    percentiles_sql = ", ".join(str(i / num_batches) for i in range(1, num_batches + 1))
    upper_bounds = (
        df.selectExpr(
            f"percentile_approx(double({order_by}), array({percentiles_sql}), 1000)"
        ).first()[0]
        or []
    )
    order_col = expr(f"double({order_by})")
    boundaries = [-math.inf, *sorted(set(upper_bounds[:-1])), math.inf]
    return [
        df.where((order_col > start) & (order_col <= end))
        for start, end in pairwise(boundaries)
    ]


def replay(
    df: DataFrame,
    order_by: str,
    make_job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> DataStreamWriter:
    """Replay a static DataFrame through a streaming job, for a backfill or test run, and return the job.

    Batches from :func:`split_into_batches` are written one at a time to the job's input directory,
    and the job is stopped and resumed between them.
    """
    input_dir = create_scratch_folder(df.sparkSession, "inbox")
    job = make_job(df.sparkSession.readStream.schema(df.schema).parquet(input_dir))
    *earlier_batches, last_batch = split_into_batches(df, order_by, num_batches)
    # No-data micro-batches only apply the watermark, so they are unnecessary while more batches remain.
    with configured(
        df.sparkSession, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        for batch_df in earlier_batches:
            _replay_batch(batch_df, input_dir, job)
    _replay_batch(last_batch, input_dir, job)
    return job


def _replay_batch(batch_df: DataFrame, input_dir: str, job: DataStreamWriter) -> None:
    batch_df.write.mode("append").parquet(input_dir)
    run_available_now(job)
