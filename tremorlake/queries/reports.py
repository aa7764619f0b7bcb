"""Queries that compute exact and sketch-based aggregates of event activity, networks and magnitudes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analytics import activity, networks, seismicity, sketches
from tremorlake.plans.warehouse import Warehouse
from tremorlake.queries.geography import VALID_POSITION
from tremorlake.sources.dataset import read_table

_BINNED_EARTHQUAKES = """(
    SELECT *, floor(round(magnitude * 100) / 10)::INT AS magnitude_bin FROM stored_quakes
    WHERE event_type = 'earthquake' AND magnitude IS NOT NULL)"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event activity along the location and date hierarchies."""
    return activity.activity_rollup(read_table(spark, data_dir, "stored_quakes"))


ACTIVITY_ROLLUP_SQL = """
SELECT CASE grouping(country, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'world' END AS place_level,
       CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS time_level,
       country, region, year, month, count(*) AS event_count, avg(depth) AS mean_depth, max(magnitude) AS max_magnitude,
       count(DISTINCT network) AS networks
FROM stored_quakes GROUP BY ROLLUP (country, region), ROLLUP (year, month) HAVING count(*) > 0
"""


def strongest_events_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five events by magnitude for each country and year."""
    return activity.strongest_events(read_table(spark, data_dir, "stored_quakes"))


STRONGEST_EVENTS_PER_COUNTRY_SQL = """
SELECT country, year,
       (row_number() OVER (PARTITION BY country, year ORDER BY magnitude DESC, event_time, event_id))::INT AS rank_no,
       event_id, magnitude, event_time::TIMESTAMP AS event_time, region, title
FROM stored_quakes WHERE magnitude IS NOT NULL AND status IS DISTINCT FROM 'deleted' QUALIFY rank_no <= 5
"""


def epicentre_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into grid cells of 8, 2 and 0.5 degrees."""
    return activity.epicentre_grid(read_table(spark, data_dir, "stored_quakes"))


EPICENTRE_GRID_SQL = f"""
SELECT zoom, floor(longitude / size)::INT AS cell_x, floor(latitude / size)::INT AS cell_y, count(*) AS event_count,
       max(magnitude) AS max_magnitude, max(depth) AS max_depth
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([8, 2, 0.5]) AS size FROM stored_quakes WHERE {VALID_POSITION})
GROUP BY ALL
"""


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a region's event count was at least three times its daily mean over the previous 30 days."""
    return activity.activity_anomalies(read_table(spark, data_dir, "stored_quakes"))


ACTIVITY_ANOMALIES_SQL = """
WITH days AS (
    SELECT country, region, event_time::DATE AS full_date, count(*) AS event_count, max(magnitude) AS max_magnitude
    FROM stored_quakes GROUP BY ALL)
SELECT d.country, d.region, d.full_date, d.event_count, coalesce(sum(p.event_count), 0)::BIGINT AS prior_count,
       d.max_magnitude
FROM days d LEFT JOIN days p ON d.country IS NOT DISTINCT FROM p.country AND d.region IS NOT DISTINCT FROM p.region
                            AND d.full_date - p.full_date BETWEEN 1 AND 30
WHERE d.event_count >= 5 GROUP BY ALL HAVING d.event_count * 10 >= prior_count
"""


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge half-degree grid cells with above-average event counts into hotspot zones."""
    return activity.hotspot_zones(read_table(spark, data_dir, "stored_quakes"))


def network_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of reviewed events and location quality metrics per network and year."""
    return networks.quality_profile(read_table(spark, data_dir, "stored_quakes"))


NETWORK_QUALITY_PROFILE_SQL = """
SELECT network, year, count(*) AS event_count, count(*) FILTER (status = 'reviewed') / count(*) AS reviewed_share,
       median(nst) AS median_stations, median(gap) AS median_gap, median(rms) AS median_rms,
       count(*) FILTER (gap > 180) AS poorly_located
FROM stored_quakes GROUP BY ALL
"""


def network_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three longest gaps between consecutive events for each network."""
    return networks.longest_event_gaps(read_table(spark, data_dir, "stored_quakes"))


NETWORK_SILENCES_SQL = """
WITH silences AS (
    SELECT network, moment AS silent_from, lead(moment) OVER (PARTITION BY network ORDER BY moment) AS silent_to,
           date_diff('second', silent_from, silent_to) AS gap_seconds
    FROM (SELECT DISTINCT network, event_time::TIMESTAMP AS moment FROM stored_quakes WHERE network IS NOT NULL))
SELECT network, (row_number() OVER (PARTITION BY network ORDER BY gap_seconds DESC, silent_from))::INT AS rank_no,
       silent_from, silent_to, gap_seconds
FROM silences WHERE silent_to IS NOT NULL QUALIFY rank_no <= 3
"""


def data_product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each network's events that have each data product."""
    return networks.product_coverage(read_table(spark, data_dir, "stored_quakes"))


DATA_PRODUCT_COVERAGE_SQL = f"""
WITH listed AS (
    SELECT event_id, network, total,
           trim(unnest(string_split(translate(types, '{ascii_uppercase}', '{ascii_lowercase}'), ',')), ' ') AS product
    FROM (SELECT *, count(*) OVER (PARTITION BY network) AS total FROM stored_quakes))
SELECT network, product, count(DISTINCT event_id) AS event_count, event_count / total AS share
FROM listed WHERE product != '' GROUP BY network, product, total
"""


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's frequency-magnitude distribution."""
    return seismicity.magnitude_frequency(read_table(spark, data_dir, "stored_quakes"))


MAGNITUDE_FREQUENCY_SQL = f"""
SELECT DISTINCT country, magnitude_bin, count(*) OVER (PARTITION BY country, magnitude_bin) AS event_count,
       count(*) OVER (PARTITION BY country ORDER BY magnitude_bin DESC) AS at_least_count
FROM {_BINNED_EARTHQUAKES}
"""


def b_value_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's magnitude of completeness and b-value."""
    return seismicity.b_values(read_table(spark, data_dir, "stored_quakes"))


B_VALUE_BY_REGION_SQL = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY country, region, magnitude_bin) AS size FROM {_BINNED_EARTHQUAKES}),
marked AS (
    SELECT *, first(magnitude_bin) OVER (PARTITION BY country, region ORDER BY size DESC, magnitude_bin)
                  AS completeness_bin
    FROM sized),
tails AS (
    SELECT country, region, completeness_bin, count(*) AS complete_events,
           avg(magnitude) - completeness_bin / 10 + 0.005 AS excess
    FROM marked WHERE magnitude_bin >= completeness_bin GROUP BY country, region, completeness_bin)
SELECT * EXCLUDE (excess), CASE WHEN excess > 0 THEN log10(exp(1)) / excess END AS b_value
FROM tails WHERE complete_events >= 20
"""


def cumulative_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly energy release and its running total for each country."""
    return seismicity.cumulative_energy(read_table(spark, data_dir, "stored_quakes"))


CUMULATIVE_ENERGY_SQL = """
SELECT country, year, month, sum(joules) AS energy_joules,
       sum(sum(joules)) OVER (PARTITION BY country ORDER BY year, month) AS cumulative_joules,
       max(joules) / sum(joules) AS largest_share
FROM (SELECT *, pow(10, 1.5 * magnitude + 4.8) AS joules FROM stored_quakes
      WHERE event_type = 'earthquake' AND magnitude BETWEEN -3 AND 10)
GROUP BY country, year, month
"""


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events per network over a trailing seven-day window from stored daily sketches."""
    sketch_table = Warehouse.temporary(spark).table(
        "daily_event_sketches", sketches.DAILY_SKETCH_SCHEMA
    )
    sketch_table.append(
        sketches.daily_event_sketches(read_table(spark, data_dir, "quake_reports"))
    )
    return sketches.trailing_distinct_events(sketch_table.read())


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of depth and magnitude for each country."""
    return sketches.measure_quantiles(read_table(spark, data_dir, "stored_quakes"))


def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent place names in the feed, with estimated counts."""
    return sketches.frequent_places(read_table(spark, data_dir, "quake_reports"))
