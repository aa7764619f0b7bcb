"""Exact k-nearest-neighbour join of events to earlier events on the globe, with no fixed search radius.

The globe is indexed by a multi-level grid of cubes, and each cube keeps only its k earliest candidates.
Those in an event's own cubes give an upper bound on the distance to its neighbours, which an equi-join
on cubes of that size then finds. An event searches large cubes only if it is among the earliest in its
smaller ones, so few events are compared with all candidates in a dense region. Among candidates with
identical coordinates, an event is compared only with those that rank in the top k at around its time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_sort,
    col,
    collect_list,
    expr,
    flatten,
    get,
    sort_array,
    spark_partition_id,
)

from tremorlake.functions import sphere
from tremorlake.operators.joins import lookup_join, salted_join
from tremorlake.operators.keyed import top_per_key
from tremorlake.operators.partitions import get_shuffle_partitions
from tremorlake.operators.spacetime import with_cubes_within
from tremorlake.sources.scratch import materialize, materialize_with_metric

_PAST_POINT = sphere.prefixed_axes("past")
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
# Cube width grows by a factor of four per level. A single top-level cube contains the globe.
_MAX_LEVEL = 11
_CUBE_SIDE_KM_SQL = f"({sphere.MIN_CUBE_SIDE_KM}D * shiftleft(1, 2 * level))"


def join_nearest_earlier(events: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Join each event to its ``k`` nearest strictly earlier candidates.

    Both inputs are events with an ``event_id`` and space-time coordinates. Candidate columns are prefixed
    with ``past_``. ``rank_no`` ranks the neighbours by ``distance_m``, in whole metres, and then by id.
    """
    past = candidates.withColumnsRenamed(
        {name: f"past_{name}" for name in candidates.columns}
    )
    span = (
        "if(until IS NULL, -1, greatest(int(ceil(log(16, until - past_t))), 0)) AS span"
    )
    past, spans = materialize_with_metric(
        _with_expiry(past, k).selectExpr("*", span), "collect_set(span)"
    )
    past = _explode_grid_levels(past, _PAST_POINT)
    earliest = top_per_key(
        past, ["level", "cube"], ["past_t", "past_event_id"], k
    ).drop("rank_no")
    seed_pairs = _earlier_pairs_with_distance(
        lookup_join(
            _explode_grid_levels(events, sphere.AXES), earliest, ["level", "cube"]
        )
    )
    # Each event has at most ``k`` seed candidates per level. The extra metre allows for rounding.
    nearest_seeds = (
        f"slice(sort_array(collect_set(struct(distance_m, past_event_id))), 1, {k})"
    )
    with_radius = seed_pairs.groupBy(*events.columns).agg(
        expr(f"(array_max({nearest_seeds}).distance_m + 1) / 1000D AS reach")
    )
    level = (
        f"int(greatest(ceil(log(4, reach / {sphere.MIN_CUBE_SIDE_KM}D)), 0)) AS level"
    )
    probes = with_cubes_within(
        materialize(with_radius.selectExpr("*", level)),
        sphere.AXES,
        "reach",
        _CUBE_SIDE_KM_SQL,
    )
    probes = probes.selectExpr(
        "*", f"explode(array({', '.join(map(str, {-1, *spans}))})) AS span"
    )
    probes = probes.selectExpr("*", f"{_period_sql('t')} AS period")
    past = past.selectExpr(
        "*",
        f"explode(sequence({_period_sql('past_t')}, {_period_sql('until')})) AS period",
    )
    join_keys = ["level", "cube", "span", "period"]
    matches = _earlier_pairs_with_distance(salted_join(past, probes, join_keys)).where(
        "distance_m <= 1000 * reach"
    )
    return top_per_key(
        matches.drop(*join_keys, "reach", "until"),
        ["event_id"],
        ["distance_m", "past_event_id"],
        k,
    )


def _explode_grid_levels(df: DataFrame, point: sphere.Point) -> DataFrame:
    levels = df.selectExpr("*", f"explode(sequence(0, {_MAX_LEVEL})) AS level")
    return levels.selectExpr(
        "*", f"{sphere.cube_id_sql(point, _CUBE_SIDE_KM_SQL)} AS cube"
    )


def _earlier_pairs_with_distance(pairs: DataFrame) -> DataFrame:
    distance_sql = f"floor(1000 * {sphere.great_circle_sql(sphere.AXES, _PAST_POINT)} + 0.5D) AS distance_m"
    return pairs.where("past_t < t").selectExpr("*", distance_sql)


def _with_expiry(past: DataFrame, k: int) -> DataFrame:
    """Add the expiry time ``until``, when ``k`` candidates with smaller ids have occurred at the same coordinates.

    After that time a candidate cannot rank in the top ``k``. This prunes co-located candidates, which no grid
    level separates. Each point's candidates are range-partitioned by id, and each partition passes only its
    earliest times to later ones. Candidates that expire at or before their own time are dropped.
    """
    ranges = past.repartitionByRange(
        get_shuffle_partitions(past), *_PAST_POINT, "past_event_id"
    )
    partitioned = materialize(ranges.withColumn("slice_no", spark_partition_id()))
    keys = [*_PAST_POINT, "slice_no"]
    earliest_times = (
        top_per_key(partitioned, keys, ["past_t"], k)
        .groupBy(*keys)
        .agg(collect_list("past_t").alias("times"))
    )
    preceding_window = (
        Window.partitionBy(*_PAST_POINT)
        .orderBy("slice_no")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    preceding_times = F.slice(
        sort_array(flatten(collect_list("times").over(preceding_window))), 1, k
    )

    # Each iteration finds the earliest remaining time among the smaller ids, then carries forward
    # the later of that time and the row's own remaining time.
    df = partitioned.join(
        earliest_times.withColumn("times", preceding_times), keys
    ).withColumn("rest", col("past_t"))
    running_min = F.min("rest").over(
        Window.partitionBy(*keys)
        .orderBy("past_event_id")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    later_time = expr(
        "CASE WHEN rest > earliest THEN rest WHEN rest <= earliest THEN earliest END"
    )
    for _ in range(k):
        df = df.withColumn("earliest", running_min)
        df = df.withColumns(
            {"times": array_append("times", col("earliest")), "rest": later_time}
        )
    expiry = get(array_sort("times"), k - 1).alias("until")
    return df.select(*past.columns, expiry).where("until IS NULL OR until > past_t")


def _period_sql(time_col: str) -> str:
    """Return SQL for the time bucket of ``time_col``. Buckets last ``16 ** span`` seconds, unbounded if ``span`` is -1."""
    return f"if(span < 0, 0L, floor({time_col} / pow(16, span)))"
