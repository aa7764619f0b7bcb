"""Fast, approximate point-in-polygon lookup using scanlines.

The layer is rasterized into longitude spans along evenly spaced parallels, and each point is matched
against the nearest scanline. Errors occur only within half the scanline spacing of a boundary.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.operators import outlines
from tremorlake.operators.joins import Lookup
from tremorlake.operators.partitions import repartition_by_keys

# Spans are bucketed into longitude segments of this width, so each point is compared with only a few spans.
_SEGMENT_DEGREES = 10
_SPAN_BYTES = 96


def approximate_spatial_join(
    points: DataFrame, layer: DataFrame, output_col: str, tolerance_degrees: float
) -> DataFrame:
    """Add ``output_col``: the lowest-numbered feature at a location within the tolerance of the point, or null.

    The points must have valid coordinates.
    """
    spacing = f"{1.9 * tolerance_degrees}D"
    bucketed = points.selectExpr(
        "*",
        f"floor(latitude / {spacing} + 0.5D) AS _line",
        f"floor(longitude / {_SEGMENT_DEGREES}) AS _stretch",
    )
    spans = Lookup.of(_scanline_spans(layer, spacing), f"{_SPAN_BYTES} * size(_spans)")
    feature = expr(
        "array_min(filter(_spans, span -> longitude >= span.west AND longitude <= span.east).feature)"
    )
    return spans.join(bucketed, ["_line", "_stretch"], "left").select(
        *points.columns, feature.alias(output_col)
    )


def _scanline_spans(layer: DataFrame, spacing: str) -> DataFrame:
    """Build each scanline's spans by pairing a polygon's sorted edge crossings, which alternate entry and exit."""
    y = f"_line * {spacing}"
    scanlines = f"explode(sequence(floor(least(y1, y2) / {spacing}), ceil(greatest(y1, y2) / {spacing}))) AS _line"
    segments = f"explode(sequence(floor(west / {_SEGMENT_DEGREES}), floor(east / {_SEGMENT_DEGREES}))) AS _stretch"
    crossings = (
        outlines.explode_edges(layer)
        .selectExpr("*", scanlines)
        .where(f"(y1 > {y}) != (y2 > {y})")
    )
    feature_cols = outlines.feature_columns(layer)
    return (
        repartition_by_keys(crossings, "_line")
        .groupBy("_line", *feature_cols, "polygon_no")
        .agg(
            expr(
                f"sort_array(collect_list(x1 + (x2 - x1) * ({y} - y1) / (y2 - y1))) AS xs"
            )
        )
        .selectExpr("*", "explode(sequence(0, size(xs) - 2, 2)) AS entry")
        .selectExpr(
            "_line",
            f"struct({', '.join(feature_cols)}) AS feature",
            "xs[entry] AS west",
            "xs[entry + 1] AS east",
        )
        .selectExpr("*", segments)
        .groupBy("_line", "_stretch")
        .agg(expr("collect_list(struct(west, east, feature)) AS _spans"))
    )
