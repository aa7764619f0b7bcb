"""Row selection and deduplication by key. Each operator reduces rows map-side before the shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the smallest ``order_by`` (SQL expressions, nulls first) per key, plus any ``aggregates``."""
    return _select_row_per_key(df, "min_by", keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the largest ``order_by`` per key. Also supports streaming DataFrames."""
    return _select_row_per_key(df, "max_by", keys, order_by, aggregates)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_no``.

    Spark turns the rank filter into a limit before the shuffle, so each task shuffles at most ``limit``
    rows per key.
    """
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("rank_no") <= limit)


def skip_existing(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is in ``existing``, reading only its key columns. A null key always counts as new."""
    new_rows = df.join(existing.select(*keys), list(keys), "left_anti")
    return new_rows if new_rows.columns == df.columns else new_rows.select(df.columns)


def distinct_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Select ``report_id`` and ``columns``, with one row per delivery. Rows that share an id are duplicates."""
    return reports.select("report_id", *columns).distinct()


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so without this step
    every duplicate of a hot key would go to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate, df.schema)


def _select_row_per_key(
    df: DataFrame,
    agg_func: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    selected_row = expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) AS _chosen"
    )
    return (
        df.groupBy(*keys)
        .agg(selected_row, *aggregates)
        .select("*", "_chosen.*")
        .drop("_chosen")
    )
