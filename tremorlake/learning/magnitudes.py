"""Estimate per-network magnitude bias and conversions between magnitude scales from report revisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, lit, struct

from tremorlake import schemas
from tremorlake.analytics.seismicity import PLAUSIBLE_MAGNITUDE
from tremorlake.functions.text import ascii_lower
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.keyed import last_per_key
from tremorlake.sources.scratch import materialize, materialize_with_metric

# One row per network. The row with a null network holds the default correction for unseen networks.
CORRECTION_SCHEMA = schemas.struct(network=schemas.STRING, correction=schemas.DOUBLE)

_NETWORK_KEY_SQL = "coalesce(lower(trim(network)), '')"
# Magnitude revisions are clipped to this limit, since larger ones reflect gross errors rather than bias.
_MAX_BIAS = 1.0


def review_pairs(reports: DataFrame) -> DataFrame:
    """Return the earliest automatic report and the latest reviewed magnitude for each event that has both."""
    automatic = "struct(updated_time, report_id, magnitude, network, received_at)"
    reviewed = "struct(updated_time, report_id, magnitude)"
    pairs = (
        _filter_valid_reports(reports)
        .where("status IN ('automatic', 'reviewed')")
        .groupBy("event_id")
        .agg(
            expr(f"min({automatic}) FILTER (WHERE status = 'automatic') AS automatic"),
            expr(f"max({reviewed}) FILTER (WHERE status = 'reviewed') AS reviewed"),
        )
    )
    return pairs.dropna().selectExpr(
        "event_id",
        "automatic.network",
        "automatic.received_at",
        "automatic.magnitude AS automatic_magnitude",
        "reviewed.magnitude AS reviewed_magnitude",
    )


def fit_corrections(pairs: DataFrame, prior_weight: float = 1.0) -> DataFrame:
    """Return each network's mean correction, shrunk toward the global mean with pseudocount ``prior_weight``."""
    clipped_delta = f"greatest(-{_MAX_BIAS}D, least(reviewed_magnitude - automatic_magnitude, {_MAX_BIAS}D))"
    by_network = pairs.groupBy(expr(f"{_NETWORK_KEY_SQL} AS network"))
    sums = by_network.agg(expr(f"sum({clipped_delta}) AS total"), count("*").alias("n"))
    sums, global_mean = materialize_with_metric(
        sums, "coalesce(sum(total) / sum(n), 0D)"
    )
    corrections = sums.select(
        "network",
        ((col("total") + prior_weight * global_mean) / (col("n") + prior_weight)),
    )
    default_row = pairs.sparkSession.range(1, numPartitions=1).select(
        lit(None), lit(global_mean)
    )
    return corrections.union(default_row).toDF(*CORRECTION_SCHEMA.names)


def predict_reviewed(automatic_reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add ``predicted_magnitude`` to rows with a ``network`` and an ``automatic_magnitude``."""
    default_correction = corrections.where("network IS NULL").first()["correction"]
    keyed = automatic_reports.selectExpr("*", f"{_NETWORK_KEY_SQL} AS _network")
    joined = lookup_join(
        keyed,
        corrections.withColumnRenamed("network", "_network"),
        ["_network"],
        "left",
    )
    predicted = col("automatic_magnitude") + coalesce(
        "correction", lit(default_correction)
    )
    return joined.select(
        *automatic_reports.columns, predicted.alias("predicted_magnitude")
    )


def fit_scale_conversions(reports: DataFrame, min_events: int = 10) -> DataFrame:
    """Fit a linear regression for each pair of magnitude scales with at least ``min_events`` events in common.

    Only the latest value per event and scale is used. Scales with too few events are filtered out before
    each event's values are paired, so spurious scale names cannot inflate the number of pairs.
    """
    with_scale = (
        _filter_valid_reports(reports)
        .where("magnitude_type IS NOT NULL")
        .withColumn("scale", ascii_lower("magnitude_type"))
    )
    revisions = with_scale.select(
        "event_id", "scale", "updated_time", "report_id", "magnitude"
    )
    latest = last_per_key(
        revisions, ["event_id", "scale"], ["updated_time", "report_id"]
    )
    magnitudes = materialize(latest.select("event_id", "scale", "magnitude"))
    frequent_scales = (
        magnitudes.groupBy("scale").count().where(col("count") >= min_events)
    )
    by_event = lookup_join(magnitudes, frequent_scales, ["scale"], "left_semi").groupBy(
        "event_id"
    )
    pairs = (
        by_event.agg(collect_list(struct("scale", "magnitude")).alias("scales"))
        .where("size(scales) > 1")
        .selectExpr(
            "inline(scales) AS (from_scale, x)", "inline(scales) AS (to_scale, y)"
        )
        .where("from_scale != to_scale")
    )
    coefficients = [
        expr(f"if(min(x) < max(x), regr_{name}(y, x), NULL) AS {name}")
        for name in ("slope", "intercept")
    ]
    fitted = pairs.groupBy("from_scale", "to_scale").agg(
        count("*").alias("event_count"), *coefficients
    )
    return fitted.where(col("event_count") >= min_events)


def _filter_valid_reports(reports: DataFrame) -> DataFrame:
    return reports.where(
        f"event_id IS NOT NULL AND updated_time IS NOT NULL AND {PLAUSIBLE_MAGNITUDE}"
    )
