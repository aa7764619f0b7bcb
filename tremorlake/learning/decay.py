"""Estimate the aftershock decay exponent of the Omori-Utsu law (Utsu, 1961).

The likelihood depends only on the aftershock count and the sum of log delays. Both statistics are
additive, so aftershocks are never collected, and in dense regions whole bounding boxes are
aggregated from a few moments of their event times.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tremorlake.functions.times import SECONDS_PER_DAY
from tremorlake.operators.spacetime import (
    Grid,
    WindowSearch,
    open_windows,
    place_events,
)

# The rate is proportional to (delay + ONSET_DAYS) ** -p, with p between these bounds.
ONSET_DAYS = 0.05
EXPONENT_BOUNDS = (0.2, 3.0)

# A box is aggregated from its moments when its period is at most this fraction of its delay.
# The truncation error of the log series is then under 5e-17, below double-precision rounding error,
# so an aftershock contributes the same value individually or as part of a box.
_MAX_RELATIVE_BOX_WIDTH = 0.5
_MOMENT_ORDERS = range(1, 25)
_BISECTION_STEPS = 50


def fit_decay(
    events: DataFrame,
    min_magnitude: float = 5,
    radius_km: float = 50,
    days: float = 30,
    min_followers: int = 10,
) -> DataFrame:
    """Return ``(event_id, followers, decay_p)`` for each mainshock with at least ``min_followers`` aftershocks."""
    window_seconds = days * SECONDS_PER_DAY
    mainshocks = place_events(
        events.where(col("magnitude") >= min_magnitude), "event_id"
    )
    grid = Grid(2 * radius_km, window_seconds)
    offers = grid.offers(
        open_windows(mainshocks, radius_km, "t", f"t + {window_seconds}", "event_id")
    )
    # Include the ID so that salting can split events with the same position and second.
    followers = place_events(events, "event_id AS follower_id")
    partial_sums = WindowSearch(
        _pair_log_delays, _aggregate_box_log_delays, _time_moments
    ).run(followers, offers, grid)
    totals = partial_sums.groupBy("event_id").agg(
        *(F.sum(name).alias(name) for name in ("followers", "log_delays"))
    )
    exponent = _exponent_sql("log_delays / followers", days)
    return totals.where(f"followers >= {min_followers}").selectExpr(
        "event_id", "followers", f"{exponent} AS decay_p"
    )


def _delay_sql(time: str) -> str:
    return f"(({time} - after) / {SECONDS_PER_DAY} + {ONSET_DAYS}D)"


def _pair_log_delays(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "event_id", "1L AS followers", f"ln({_delay_sql('t')}) AS log_delays"
    )


def _time_moments(grid: Grid) -> list[str]:
    """Return SQL aggregates for a box's period midpoint, width, and power sums of centred, width-scaled times."""
    span = f"{grid.span_seconds}D"
    midpoint = f"(floor(t / {span}) + 0.5D) * {span}"
    moments = [
        f"sum(pow((t - {midpoint}) / {span}, {order})) AS moment_{order}"
        for order in _MOMENT_ORDERS
    ]
    return [
        f"min({midpoint}) AS middle",
        f"min({span} / {SECONDS_PER_DAY}) AS width",
        *moments,
    ]


def _aggregate_box_log_delays(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    delay = _delay_sql("middle")
    series = " + ".join(
        f"moment_{order} * pow(-width / {delay}, {order}) / {order}"
        for order in _MOMENT_ORDERS
    )
    log_delays = f"if(first_t = last_t, events * ln({_delay_sql('first_t')}), events * ln({delay}) - ({series}))"
    can_aggregate = expr(
        f"holds_all AND (first_t = last_t OR width <= {_MAX_RELATIVE_BOX_WIDTH}D * {delay})"
    )
    box_sums = offers.where(can_aggregate).selectExpr(
        "event_id", "events AS followers", f"{log_delays} AS log_delays"
    )
    return box_sums, offers.where(~can_aggregate)


def _exponent_sql(mean_log_delay: str, days: float) -> str:
    """Return SQL that bisects for the p whose expected mean log delay (decreasing in p) matches the observed one."""
    log_start = math.log(ONSET_DAYS)
    log_range = math.log(days / ONSET_DAYS + 1)
    midpoint = "((p.low + p.high) / 2)"
    z = f"((1 - {midpoint}) * {log_range}D)"
    expected = f"{log_start}D + {log_range}D * if(abs({z}) < 1e-4, 0.5D + {z} / 12, -1 / expm1(-{z}) - 1 / {z})"
    return f"""aggregate(
        sequence(1, {_BISECTION_STEPS}),
        named_struct('low', {EXPONENT_BOUNDS[0]}D, 'high', {EXPONENT_BOUNDS[1]}D),
        (p, step) -> if({expected} > {mean_log_delay},
            named_struct('low', {midpoint}, 'high', p.high), named_struct('low', p.low, 'high', {midpoint})),
        p -> round({midpoint}, 12))"""
