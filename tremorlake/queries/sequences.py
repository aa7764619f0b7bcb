"""Queries that relate events to each other in space and time."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analytics import sequences
from tremorlake.analytics.swarms import find_swarms
from tremorlake.queries.geography import VALID_POSITION
from tremorlake.sources.dataset import read_table

_LOCATED_EVENTS = (
    f"SELECT *, epoch(event_time) AS t FROM stored_quakes WHERE {VALID_POSITION}"
)
# The haversine distance between the events ``a`` and ``b``.
_HAVERSINE_KM = """(2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))"""


def cross_network_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earthquakes that two networks reported under different ids."""
    return sequences.cross_network_duplicates(
        read_table(spark, data_dir, "stored_quakes")
    )


CROSS_NETWORK_DUPLICATES_SQL = f"""
WITH placed AS ({_LOCATED_EVENTS})
SELECT a.event_id AS event_a, b.event_id AS event_b, abs(a.t - b.t)::BIGINT AS seconds_apart, {_HAVERSINE_KM} AS distance_km
FROM placed a JOIN placed b ON b.t BETWEEN a.t - 16 AND a.t + 16
WHERE least(a.event_id, b.event_id) = a.event_id AND a.network != b.network AND distance_km <= 100
"""


def aftershock_declustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag aftershocks and link each one to its mainshock."""
    return sequences.decluster(read_table(spark, data_dir, "stored_quakes"))


AFTERSHOCK_DECLUSTERING_SQL = f"""
WITH placed AS ({_LOCATED_EVENTS} AND magnitude IS NOT NULL),
mains AS (
    SELECT *, t + 86400 * pow(10, if(magnitude >= 6.5, 0.032 * magnitude + 2.7389, 0.5409 * magnitude - 0.547)) AS until
    FROM placed WHERE magnitude >= 5),
held AS (
    SELECT b.event_id, first(a.event_id ORDER BY a.magnitude DESC, a.t, a.event_id) AS mainshock_id
    FROM mains a JOIN placed b ON b.t > a.t AND b.t <= a.until
    WHERE a.magnitude > b.magnitude AND {_HAVERSINE_KM} <= pow(10, 0.1238 * a.magnitude + 0.983) GROUP BY ALL)
SELECT event_id, mainshock_id IS NOT NULL AS is_aftershock, mainshock_id FROM placed LEFT JOIN held USING (event_id)
"""


def nearest_past_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event of magnitude 6 and above, find the five nearest earlier events of magnitude 5 and above."""
    return sequences.nearest_past_events(read_table(spark, data_dir, "stored_quakes"))


NEAREST_PAST_EVENTS_SQL = f"""
WITH placed AS ({_LOCATED_EVENTS} AND magnitude >= 5),
pairs AS (
    SELECT a.event_id, b.event_id AS past_event_id, b.magnitude AS past_magnitude,
           round(1000 * {_HAVERSINE_KM})::BIGINT AS distance_m
    FROM placed a JOIN placed b ON b.t < a.t WHERE a.magnitude >= 6)
SELECT event_id, (row_number() OVER (PARTITION BY event_id ORDER BY distance_m, past_event_id))::INT AS rank_no,
       past_event_id, past_magnitude, distance_m
FROM pairs QUALIFY rank_no <= 5
"""


def trigger_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each event of magnitude 4 and above to its latest nearby predecessor and the root of its chain."""
    return sequences.trigger_chains(read_table(spark, data_dir, "stored_quakes"))


TRIGGER_CHAINS_SQL = f"""
WITH RECURSIVE placed AS ({_LOCATED_EVENTS} AND magnitude >= 4),
parents AS MATERIALIZED (
    SELECT b.event_id, first(a.event_id ORDER BY a.t DESC, a.event_id) AS parent_id
    FROM placed a JOIN placed b ON b.t > a.t AND b.t <= a.t + 7 * 86400 WHERE {_HAVERSINE_KM} <= 50 GROUP BY ALL),
chains AS (
    SELECT event_id, NULL::TEXT AS parent_id, event_id AS root_id, 0 AS generation
    FROM placed ANTI JOIN parents USING (event_id)
    UNION ALL
    SELECT p.event_id, p.parent_id, root_id, generation + 1 FROM parents p JOIN chains c ON p.parent_id = c.event_id)
SELECT * FROM chains
"""


def swarm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events in swarms, clustered by linking events at most one hour and 20 km apart."""
    return find_swarms(read_table(spark, data_dir, "stored_quakes"))


def associated_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that networks use for the same earthquake."""
    return sequences.associated_id_groups(read_table(spark, data_dir, "quake_reports"))
