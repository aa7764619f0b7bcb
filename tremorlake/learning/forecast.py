"""Smoothed-seismicity forecast: future events are most likely at or near the locations of past events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, log1p

from tremorlake.functions.projection import valid_position
from tremorlake.sources.scratch import materialize_with_metric

# Mixture weights for the unseen probability mass: near past target events, by overall activity, and uniform.
SMOOTHING_WEIGHTS = {"beside": 0.45, "activity": 0.4, "anywhere": 0.15}


def forecast(
    events: DataFrame, cutoff: Column, min_magnitude: float = 4, cell_degrees: int = 5
) -> DataFrame:
    """Return, for every grid cell, the ``probability`` that a target event after ``cutoff`` falls in it.

    Only events before the cutoff are used for fitting; ``later_events`` is for evaluation. The probability mass
    for cells with no past target event is the Good-Turing estimate from singleton cells (Good, 1953).
    """
    num_cols = 360 // cell_degrees
    num_rows = 180 // cell_degrees
    is_past = col("event_time") < cutoff
    is_target = col("magnitude") >= min_magnitude
    counts = (
        events.where(valid_position())
        .groupBy(
            expr(
                f"least({num_cols - 1}, floor((longitude + 180) / {cell_degrees})) AS x"
            ),
            expr(
                f"least({num_rows - 1}, floor((latitude + 90) / {cell_degrees})) AS y"
            ),
        )
        .agg(
            count_if(is_past & is_target).alias("past_events"),
            count_if(~is_past & is_target).alias("later_events"),
            log1p(count_if(is_past)).alias("activity"),
        )
    )
    all_cells = events.sparkSession.range(
        num_cols * num_rows, numPartitions=1
    ).selectExpr(f"id % {num_cols}", f"id div {num_cols}", "0L", "0L", "0D")
    neighbour_offsets = [
        f"explode(sequence(-1, 1)) AS {direction}" for direction in ("east", "north")
    ]
    exploded = counts.union(all_cells).selectExpr("*", *neighbour_offsets)
    cell_sums = [
        expr(f"sum({name}) FILTER (WHERE east = 0 AND north = 0) AS {name}")
        for name in counts.columns[2:]
    ]
    cells = (
        exploded.where(f"y + north BETWEEN 0 AND {num_rows - 1}")
        .groupBy(
            expr(f"int(pmod(x + east, {num_cols})) AS cell_x"),
            expr("int(y + north) AS cell_y"),
        )
        .agg(
            *cell_sums,
            expr("sum(sqrt(past_events)) AS beside"),
            lit(1.0).alias("anywhere"),
        )
    )
    components = ["past_events", *SMOOTHING_WEIGHTS]
    sums = ", ".join(f"sum({name}) AS {name}" for name in components)
    cells, totals = materialize_with_metric(
        cells, f"struct({sums}, count_if(past_events = 1) AS alone)"
    )

    p_unseen = (totals.alone + 1) / (totals.past_events + 2)
    weights = {"past_events": 1 - p_unseen} | {
        name: p_unseen * weight for name, weight in SMOOTHING_WEIGHTS.items()
    }
    weights = {name: weight for name, weight in weights.items() if totals[name] > 0}
    probability = sum(
        col(name) * (weight / totals[name]) for name, weight in weights.items()
    ) / sum(weights.values())
    return cells.select(
        "cell_x",
        "cell_y",
        "past_events",
        "later_events",
        probability.alias("probability"),
    )
