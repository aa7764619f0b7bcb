"""Repartition small inputs with expensive rows, which adaptive query execution would otherwise run in one task."""

from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism, capped at the number of shuffle partitions."""
    return min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` so that later aggregations and windows that include them need no further shuffle."""
    return df.repartition(get_parallelism(df), *keys)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin repartition a scan that is too small to use the whole cluster. Larger scans are returned unchanged."""
    parallelism = get_parallelism(df)
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
