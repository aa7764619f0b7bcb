"""Quality and coverage metrics for the reporting networks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    lead,
    split,
    transform,
    trim,
)

from tremorlake.functions.text import ascii_lower
from tremorlake.functions.times import utc_date
from tremorlake.operators.joins import null_safe_join
from tremorlake.operators.keyed import top_per_key
from tremorlake.operators.ordered import exact_medians

# Maps each location quality measure to the output column for its median.
MEDIANS = {"nst": "median_stations", "gap": "median_gap", "rms": "median_rms"}


def quality_profile(events: DataFrame, max_gap_degrees: float = 180) -> DataFrame:
    """Compute the reviewed fraction and exact medians of the location quality measures per network and year."""
    keys = ["network", "year"]
    totals = events.groupBy(*keys).agg(
        F.count("*").alias("event_count"),
        expr("count_if(status = 'reviewed') / count(1) AS reviewed_share"),
        count_if(col("gap") > max_gap_degrees).alias("poorly_located"),
    )
    medians = exact_medians(
        events.unpivot(keys, list(MEDIANS), "measure", "value"),
        [*keys, "measure"],
        "value",
    )
    pivot_columns = [
        expr(f"max(if(measure = '{name}', median, NULL)) AS {MEDIANS[name]}")
        for name in MEDIANS
    ]
    profile = null_safe_join(
        totals, medians.groupBy(*keys).agg(*pivot_columns), keys, "left"
    )
    return profile.select(
        *keys, "event_count", "reviewed_share", *MEDIANS.values(), "poorly_located"
    )


def longest_event_gaps(events: DataFrame, count: int = 3) -> DataFrame:
    """Return each network's longest gaps between consecutive events.

    Intraday gaps are computed over distinct timestamps partitioned by day. Gaps that span midnight
    are computed from one row per day, so no single task sorts all of a network's events.
    """
    times = (
        events.where("network IS NOT NULL").select("network", "event_time").distinct()
    )
    day_window = Window.partitionBy("network", utc_date("event_time")).orderBy(
        "event_time"
    )
    intraday_gaps = times.select(
        "network", "event_time", lead("event_time").over(day_window)
    )
    daily_bounds = times.groupBy("network", utc_date("event_time")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )
    next_first_time = lead("first_time").over(
        Window.partitionBy("network").orderBy("first_time")
    )
    gaps = (
        intraday_gaps.union(
            daily_bounds.select("network", "last_time", next_first_time)
        )
        .toDF("network", "silent_from", "silent_to")
        .where("silent_to IS NOT NULL")
        .selectExpr(
            "*",
            "(unix_micros(silent_to) - unix_micros(silent_from)) div 1000000 AS gap_seconds",
        )
    )
    longest = top_per_key(
        gaps, ["network"], [desc("gap_seconds"), "silent_from"], count
    )
    return longest.select(
        "network", "rank_no", "silent_from", "silent_to", "gap_seconds"
    )


def product_coverage(events: DataFrame) -> DataFrame:
    """Compute the fraction of each network's events listing each data product. Identical lists are parsed once."""
    type_lists = events.groupBy("network", "types").agg(F.count("*").alias("events"))
    products = array_distinct(
        transform(split(ascii_lower("types"), ","), lambda item: trim(item))
    )
    exploded = type_lists.select(
        "network", "events", explode_outer(products).alias("product")
    ).where("product != ''")
    counts = exploded.groupBy("network", "product").agg(
        F.sum("events").alias("event_count")
    )
    totals = type_lists.groupBy("network").agg(F.sum("events").alias("total"))
    return null_safe_join(counts, totals, ["network"]).selectExpr(
        *counts.columns, "event_count / total AS share"
    )
