"""Radius search: a filter for a single circle, and a spatial equi-join on grid cells for a table of circles."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions import geodesy
from firmatlas.functions.points import in_box
from firmatlas.operators.joins import broadcast_if_small
from firmatlas.settings import BoundingBox
from firmatlas.sources.scratch import checkpoint_with_metrics

# The grid at level L has 4**L cells around the globe. Cells at the finest level are about ten metres wide.
FINEST_LEVEL = 11

# Up to this many circles, each bounding box is pushed down to the points scan so it can skip the data between them.
MAX_NAMED_BOXES = 32

_ROW_OVERHEAD_BYTES = 128

# The sides of a circle's bounding box. A box that crosses the antimeridian covers all longitudes.
_BOUNDING_BOX_EXPRS = {
    "south": "_box.south",
    "north": "_box.north",
    "west": "IF(_box.east >= 180, -180, _box.west)",
    "east": "IF(_box.west <= -180, 180, _box.east)",
}


def filter_within_radius(
    points: DataFrame, latitude: float, longitude: float, radius_m: float
) -> DataFrame:
    """Return the rows within ``radius_m`` of the centre, with ``distance_m``. The scan filters by the bounding box."""
    lat_delta, lon_delta = geodesy.radius_to_degrees(latitude, radius_m)
    crosses_antimeridian = lon_delta + abs(longitude) >= 180
    candidates = points.where(
        F.col("latitude").between(latitude - lat_delta, latitude + lat_delta)
        & (
            crosses_antimeridian
            | F.col("longitude").between(longitude - lon_delta, longitude + lon_delta)
        )
    )
    distance = geodesy.distance_m(
        "latitude", "longitude", latitude, longitude, exact_up_to_m=radius_m
    )
    return candidates.withColumn("distance_m", distance).where(
        F.col("distance_m") <= radius_m
    )


def _cell(degrees: str) -> str:
    """Return SQL for the index of the cell containing ``degrees``, on a grid with ``_around`` cells per 360 degrees."""
    return f"floor(({degrees}) * _around / 360)"


def _cell_key(row: str, column: str) -> Column:
    """Return a cell's join key, unique across all grid levels. Grid columns wrap around at the antimeridian."""
    return F.expr(
        f"coalesce(({row} + 2L * _around) * _around + pmod({column}, _around), -1)"
    )


def _assign_grid_cells(circles: DataFrame) -> DataFrame:
    """Add each circle's ECEF centre, bounding ``_box`` in degrees, grid size and the grid rows and columns it covers."""
    lat_delta, lon_delta = geodesy.radius_to_degrees("centre_latitude", "radius_m")
    centre_cols = geodesy.ecef_columns(
        "centre_latitude", "centre_longitude", "_centre_"
    )
    box_sql = """struct(centre_latitude - _north AS south, centre_latitude + _north AS north,
        centre_longitude - _east AS west, centre_longitude + _east AS east)"""
    grid_size_sql = f"int(pow(4, least(ceil(log(4, 360 / _east)), {FINEST_LEVEL})))"
    return (
        circles.withColumns({"_north": lat_delta, "_east": lon_delta, **centre_cols})
        .selectExpr("*", f"nvl2(_centre_x + radius_m, {box_sql}, NULL) AS _box")
        .selectExpr("*", f"nvl2(_box, {grid_size_sql}, NULL) AS _around")
        .selectExpr(
            "* EXCEPT (_north, _east)",
            f"sequence({_cell('_box.south')}, {_cell('_box.north')}) AS _ys",
            f"slice(sequence({_cell('_box.west')}, {_cell('_box.east')}), 1, _around) AS _xs",
        )
    )


class CircleIndex:
    """Spatial index for joining points to a table with ``centre_latitude``, ``centre_longitude`` and ``radius_m``.

    Each circle is assigned to the grid whose cells are at least a quarter of its radius, so it covers at most about
    eighty cells regardless of its size. A point is looked up once per grid level in use. Rows with a null centre or
    radius are allowed and match no points.

    The table is checkpointed and its metrics are collected once; ``rows`` exposes the checkpointed rows.
    """

    def __init__(self, circles: DataFrame):
        row_bytes = (
            F.octet_length(F.to_json(F.struct(*circles.columns))).cast("bigint")
            + _ROW_OVERHEAD_BYTES
        )
        metric_exprs = {
            "grids": F.bit_or("_around"),
            "widest_m": F.max("radius_m"),
            "bytes": F.sum(row_bytes * F.expr("array_size(_ys) * array_size(_xs)")),
            **{
                side: F.min(F.expr(_BOUNDING_BOX_EXPRS[side]))
                for side in ("south", "west")
            },
            **{
                side: F.max(F.expr(_BOUNDING_BOX_EXPRS[side]))
                for side in ("north", "east")
            },
            "circles": F.count("_box"),
        }
        checkpointed, metrics = checkpoint_with_metrics(
            _assign_grid_cells(circles), metric_exprs
        )
        self.rows = checkpointed.select(circles.columns)
        self._grids = [
            4**level for level in range(FINEST_LEVEL + 1) if metrics["grids"] & 4**level
        ]
        self._all_near = metrics["widest_m"] <= geodesy.NEAR_THRESHOLD_M
        self._boxes = [BoundingBox(*map(metrics.get, _BOUNDING_BOX_EXPRS))]
        if 1 < metrics["circles"] <= MAX_NAMED_BOXES:
            self._boxes = [
                BoundingBox(*row)
                for row in checkpointed.where("_box IS NOT NULL")
                .selectExpr(*_BOUNDING_BOX_EXPRS.values())
                .collect()
            ]
        cells = checkpointed.withColumn("_y", F.explode("_ys")).withColumn(
            "_x", F.explode("_xs")
        )
        cells = cells.withColumn("_cell", _cell_key("_y", "_x")).drop(
            "_box", "_around", "_ys", "_xs", "_y", "_x"
        )
        self._cells = broadcast_if_small(cells, metrics["bytes"])

    def join(self, points: DataFrame) -> DataFrame:
        """Join each located point to the circles that contain it, returning the columns of both and ``distance_m``.

        ``points`` may be a stream. Its scan filters by each circle's bounding box, or by one overall box if there are
        many circles.
        """
        point_cells = (
            points.where(reduce(or_, map(in_box, self._boxes)))
            .withColumns(geodesy.ecef_columns("latitude", "longitude", "_point_"))
            .withColumn("_around", F.explode(F.lit(self._grids).cast("array<int>")))
            .withColumn("_cell", _cell_key(_cell("latitude"), _cell("longitude")))
        )
        distance = geodesy.near_distance_m("_point_", "_centre_")
        if not self._all_near:
            far_distance = geodesy.far_distance_m(
                "latitude", "longitude", "centre_latitude", "centre_longitude"
            )
            distance = F.when(
                F.least(distance, "radius_m") > geodesy.NEAR_THRESHOLD_M, far_distance
            ).otherwise(distance)
        # IS TRUE stops the optimizer from inferring null checks that would compute every position a second time.
        within_radius = "(distance_m <= radius_m) IS TRUE"
        pairs = (
            point_cells.join(self._cells, "_cell")
            .withColumn("distance_m", distance)
            .where(within_radius)
        )
        return pairs.drop(
            "_around",
            "_cell",
            *(
                prefix + axis
                for prefix in ("_point_", "_centre_")
                for axis in geodesy.AXES
            ),
        )
