"""Point-in-polygon as an equi-join on grid cells.

Uses ray casting: a point is inside a polygon if an eastward ray from it crosses an odd number of edges
(Hormann and Agathos, 2001). Rings are closed, so the edges entirely east of the point's cell can be replaced
by those that exit the cell's grid column to the east: each of these flips the parity if its eastern endpoint
is north of the point. Edges entirely north of the cell affect every point in it equally, so their parity
is precomputed as a flag. Each cell therefore stores only that flag and its own few edges. The result
is exact, and points are never shuffled as long as the index is small enough to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, expr, first

from tremorlake.functions.projection import valid_position_sql
from tremorlake.operators import outlines
from tremorlake.operators.joins import Lookup
from tremorlake.operators.partitions import repartition_by_keys

CELL_DEGREES = 1.0

_EDGE_BYTES, _POLYGON_BYTES = 56, 128


@dataclass(frozen=True)
class ContainmentIndex:
    """A spatial index that maps each grid cell to its candidate polygons."""

    cells: Lookup
    cell_degrees: float

    @classmethod
    def of_layer(
        cls, layer: DataFrame, cell_degrees: float = CELL_DEGREES
    ) -> "ContainmentIndex":
        """Index a layer. Smaller cells give a larger index and cheaper lookups, but do not change the results."""
        cell_bytes = f"{_POLYGON_BYTES} * size(_polygons) + {_EDGE_BYTES} * size(flatten(_polygons.edges))"
        return cls(
            Lookup.of(
                _polygons_by_cell(_edges_by_cell(layer, cell_degrees)), cell_bytes
            ),
            cell_degrees,
        )

    def touching(
        self,
        points: DataFrame,
        output_col: str,
        x: str = "longitude",
        y: str = "latitude",
    ) -> DataFrame:
        """Add ``output_col`` with the features that intersect each point, boundaries included, sorted by id.

        All rows are preserved, and an invalid position gets an empty array. ``points`` may be a streaming DataFrame.
        """
        is_valid = valid_position_sql(x, y)
        points_with_cell = points.selectExpr(
            "*",
            f"floor(if({is_valid}, {x}, NULL) / {self.cell_degrees}D) AS _column",
            f"floor(if({is_valid}, {y}, NULL) / {self.cell_degrees}D) AS _row",
        )
        features = f"array_distinct(filter(_polygons, polygon -> {_intersects_sql('polygon', x, y)}).feature)"
        joined = self.cells.join(points_with_cell, ["_column", "_row"], "left")
        return joined.withColumn(
            output_col, expr(f"coalesce({features}, array())")
        ).drop(*self.cells.rows.columns)

    def first_touching(
        self,
        points: DataFrame,
        output_col: str,
        x: str = "longitude",
        y: str = "latitude",
    ) -> DataFrame:
        """Add ``output_col`` with the intersecting feature that has the lowest id, or null if there is none."""
        # The generator blocks predicate pushdown. With a plain column, each filter would repeat the ray casting.
        return self.touching(points, output_col, x, y).withColumn(
            output_col, explode_outer(F.slice(output_col, 1, 1))
        )


def _intersects_sql(polygon: str, x: str, y: str) -> str:
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    in_bbox = f"{x} >= e.x1 AND {x} <= e.x2 AND {y} >= least(e.y1, e.y2) AND {y} <= greatest(e.y1, e.y2)"
    crosses_ray = (
        f"(e.y1 > {y}) != (e.y2 > {y}) AND ({cross_product} > 0) = (e.y2 > e.y1)"
    )
    parity_flips = f"size(filter({polygon}.edges, e -> ({crosses_ray}) != (e.leaves AND e.y2 > {y})))"
    return f"({parity_flips} % 2 = 1) != {polygon}.odd OR exists({polygon}.edges, e -> {in_bbox} AND {cross_product} = 0)"


def _edges_by_cell(layer: DataFrame, cell_degrees: float) -> DataFrame:
    """Orient each edge west to east and emit one row per grid cell that its bounding box overlaps."""

    def cell_index_sql(coordinate: str) -> str:
        return f"floor({coordinate} / {cell_degrees}D)"

    oriented_edges = outlines.explode_edges(layer).selectExpr(
        f"struct({', '.join(outlines.feature_columns(layer))}) AS feature",
        "polygon_no",
        "least(x1, x2) AS x1",
        "greatest(x1, x2) AS x2",
        "if(x1 <= x2, y1, y2) AS y1",
        "if(x1 <= x2, y2, y1) AS y2",
    )
    by_column = oriented_edges.selectExpr(
        "*",
        f"explode(sequence({cell_index_sql('x1')}, {cell_index_sql('x2')})) AS _column",
    )
    south = cell_index_sql("least(y1, y2)")
    north = cell_index_sql("greatest(y1, y2)")
    return repartition_by_keys(by_column, "_column").selectExpr(
        "*",
        f"{cell_index_sql('x2')} > _column AS leaves",
        f"{south} AS south",
        f"explode(sequence({south}, {north})) AS _row",
    )


def _polygons_by_cell(edges: DataFrame) -> DataFrame:
    """Collect the polygons per cell with a north-to-south scanline fill, adding interior cells where parity is odd."""
    boundary_cells = edges.groupBy(
        "_column", "feature.feature_id", "polygon_no", "_row"
    ).agg(
        first("feature").alias("feature"),
        expr("collect_list(struct(x1, y1, x2, y2, leaves)) AS edges"),
        expr("count_if(leaves AND south = _row) AS flips"),
    )
    window = "OVER (PARTITION BY _column, feature_id, polygon_no ORDER BY _row DESC)"
    with_parity = boundary_cells.selectExpr(
        "*", f"sum(flips) {window} AS flips_so_far", f"lead(_row) {window} AS next_row"
    )
    num_interior_cells = "if(flips_so_far % 2 = 1, coalesce(_row - next_row - 1, 0), 0)"
    filled = with_parity.selectExpr(
        "*", f"explode(sequence(0, {num_interior_cells})) AS step"
    ).selectExpr(
        "_column",
        "_row - step AS _row",
        "feature",
        "step > 0 OR (flips_so_far - flips) % 2 = 1 AS odd",
        "if(step = 0, edges, array()) AS edges",
    )
    polygons = expr(
        "sort_array(collect_list(struct(feature, odd, edges))) AS _polygons"
    )
    return filled.groupBy("_column", "_row").agg(polygons)
