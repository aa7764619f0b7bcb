"""Magnitude statistics. Events are pre-aggregated by bin or month to keep window partitions small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number

# Magnitudes outside these bounds are sentinel values or data errors.
PLAUSIBLE_MAGNITUDE = "magnitude BETWEEN -3 AND 10"
# The energy radiated by an event (Gutenberg and Richter, 1956).
ENERGY_JOULES = "pow(10, 1.5D * magnitude + 4.8D)"


def magnitude_frequency(events: DataFrame) -> DataFrame:
    """Count earthquakes per country and 0.1-magnitude bin, with the cumulative count at or above each bin."""
    cumulative_window = Window.partitionBy("country").orderBy(desc("magnitude_bin"))
    bins = _magnitude_bins(events, "country").drop("magnitudes")
    return bins.withColumn(
        "at_least_count", F.sum("event_count").over(cumulative_window)
    )


def b_values(events: DataFrame, min_events: int = 20) -> DataFrame:
    """Estimate each region's magnitude of completeness and Gutenberg-Richter b-value.

    The catalogue is treated as complete at and above its modal bin. The b-value is the maximum-likelihood
    estimate (Aki, 1965), corrected for magnitudes reported to a precision of 0.01.
    """
    cumulative_window = Window.partitionBy("country", "region").orderBy(
        desc("magnitude_bin")
    )
    rank_window = Window.partitionBy("country", "region").orderBy(
        desc("event_count"), "magnitude_bin"
    )
    cumulative_bins = _magnitude_bins(events, "country", "region").withColumns(
        {
            "complete_events": F.sum("event_count").over(cumulative_window),
            "magnitudes": F.sum("magnitudes").over(cumulative_window),
            "place": row_number().over(rank_window),
        }
    )
    mean_excess_sql = "(magnitudes / complete_events - magnitude_bin / 10 + 0.005D)"
    return cumulative_bins.where(
        f"place = 1 AND complete_events >= {min_events}"
    ).selectExpr(
        "country",
        "region",
        "magnitude_bin AS completeness_bin",
        "complete_events",
        f"if({mean_excess_sql} > 0, log10(e()) / {mean_excess_sql}, NULL) AS b_value",
    )


def cumulative_energy(events: DataFrame) -> DataFrame:
    """Compute the energy released per country and month, its running total, and the strongest event's share."""
    earthquakes = events.where(f"event_type = 'earthquake' AND {PLAUSIBLE_MAGNITUDE}")
    monthly_energy = earthquakes.groupBy("country", "year", "month").agg(
        expr(f"sum({ENERGY_JOULES}) AS energy_joules"),
        expr(f"max({ENERGY_JOULES}) AS largest"),
    )
    cumulative_window = Window.partitionBy("country").orderBy("year", "month")
    return monthly_energy.withColumns(
        {
            "cumulative_joules": F.sum("energy_joules").over(cumulative_window),
            "largest_share": expr("largest / energy_joules"),
        }
    ).drop("largest")


def _magnitude_bins(events: DataFrame, *keys: str) -> DataFrame:
    earthquakes = events.where("event_type = 'earthquake' AND magnitude IS NOT NULL")
    magnitude_bin = expr("int(floor(round(magnitude * 100) / 10)) AS magnitude_bin")
    aggregates = count("*").alias("event_count"), F.sum("magnitude").alias("magnitudes")
    return earthquakes.groupBy(*keys, magnitude_bin).agg(*aggregates)
