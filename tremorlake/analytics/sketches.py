"""Approximate aggregations using mergeable, bounded-size sketches. Only the sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)

from tremorlake import schemas
from tremorlake.functions.times import utc_date

DAILY_SKETCH_SCHEMA = schemas.struct(
    network=schemas.STRING, received_date=schemas.DATE, sketch=schemas.BINARY
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def daily_event_sketches(reports: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of event ids per network and day. The default standard error is below 1%."""
    grouped = reports.where("event_id IS NOT NULL").groupBy(
        "network", utc_date("received_at").alias("received_date")
    )
    # Hash the ids first because the sketch ignores empty strings.
    return grouped.agg(
        hll_sketch_agg(xxhash64("event_id"), precision_bits).alias("sketch")
    )


def trailing_distinct_events(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct events over a trailing window of ``days`` days ending on each daily sketch's date."""
    exploded = sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
    merged = exploded.groupBy(
        "network", expr("date_add(received_date, age) AS received_date")
    ).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_events"),
        F.min("age").alias("newest"),
    )
    return merged.where("newest = 0").drop("newest")


def measure_quantiles(
    events: DataFrame,
    measures: Sequence[str] = ("depth", "magnitude"),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate ``QUANTILES`` of each measure per country, with a relative rank error of at most ``rank_error``."""
    probabilities = list(QUANTILES.values())
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, accuracy).alias("values"),
        )
        for name in measures
    ]
    by_country = events.groupBy("country").agg(array(*summaries).alias("summaries"))
    exploded = by_country.select("country", inline("summaries"))
    quantiles = [f"`values`[{index}] AS {name}" for index, name in enumerate(QUANTILES)]
    return exploded.where("value_count > 0").selectExpr(
        "country", "measure", "value_count", *quantiles
    )


def frequent_places(reports: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all place names with a relative frequency of at least ``min_share``, and none below half of it.

    A frequent-items sketch with ``k`` entries has a count error of at most ``3.5 / k`` of the rows.
    The sketch is sized to keep that error below a quarter of ``min_share``.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    name_sql = "if(contains(place, ' of '), substring(place, instr(place, ' of ') + 4), place) AS name"
    names = reports.selectExpr(name_sql).where("name != ''")
    partial_sketches = (
        names.withColumn("share", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("share")
        .agg(
            expr(f"approx_top_k_accumulate(name, {max_items_tracked}) AS sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so empty input yields no rows; a global sketch aggregate would fail on it.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("total").alias("total"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {top_k})) AS (place_name, estimated_rows)"
    estimates = merged.selectExpr("total", top_k_sql)
    return estimates.where(f"estimated_rows >= {0.75 * min_share}D * total").drop(
        "total"
    )
