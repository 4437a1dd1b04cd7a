"""Cluster points into sales territories with k-means.

Lloyd's algorithm is implemented here instead of using MLlib for two reasons. It is initialised from equal-sized bands,
a baseline it can only improve on, and it sums decimals, so the result does not depend on how the rows are partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from firmatlas.operators.ranking import add_global_row_number
from firmatlas.sources.schemas import POINT_COLUMNS

Centre = tuple[float, float]

# The region is small enough for a planar approximation.
KM_PER_DEGREE_LATITUDE = 111
KM_PER_DEGREE_LONGITUDE = 102

BANDS_BY_LONGITUDE, BANDS_BY_LATITUDE = 4, 3

# The fit has converged when another iteration would reduce the sum of squared distances by at most this fraction.
TOLERANCE = 0.01


def fit_centres(
    points: DataFrame,
    lon_bands: int = BANDS_BY_LONGITUDE,
    lat_bands: int = BANDS_BY_LATITUDE,
    tolerance: float = TOLERANCE,
) -> list[Centre]:
    """Fit ``lon_bands * lat_bands`` distinct centres, each with at least one point assigned to it.

    Fewer centres are returned only if there are fewer distinct points. Each iteration is a single aggregation that
    returns one row per centre.
    """
    banded = _assign_initial_territories(
        points.select("id", *POINT_COLUMNS), lon_bands, lat_bands
    )
    centres = _update_centres(
        _summarise_territories(banded.withColumn("squared_km", F.lit(0.0))), wanted=0
    )
    while centres:
        summaries = _summarise_territories(assign_nearest_centres(banded, centres))
        new_centres = _update_centres(summaries, wanted=lon_bands * lat_bands)
        if len(summaries) == len(centres) == len(new_centres):
            cost_reduction = sum(
                row.n
                * _squared_distance_km(centres[row.territory], _compute_centroid(row))
                for row in summaries
            )
            if cost_reduction <= tolerance * sum(row.squared_km for row in summaries):
                break
        centres = new_centres
    return centres


def assign_nearest_centres(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Return each ``id`` and point with the ``territory``, coordinates and ``squared_km`` of its nearest centre."""
    distance_exprs = [
        f"struct(pow((latitude - {latitude!r}D) * {KM_PER_DEGREE_LATITUDE}, 2)"
        f" + pow((longitude - {longitude!r}D) * {KM_PER_DEGREE_LONGITUDE}, 2) AS squared_km,"
        f" {territory} AS territory, {latitude!r}D AS centre_latitude, {longitude!r}D AS centre_longitude)"
        for territory, (latitude, longitude) in enumerate(centres or [(0.0, 0.0)])
    ]
    nearest = points.withColumn(
        "nearest", F.expr(f"array_min(array({', '.join(distance_exprs)}))")
    )
    return nearest.select("id", *POINT_COLUMNS, "nearest.*")


def _assign_initial_territories(
    points: DataFrame, lon_bands: int, lat_bands: int
) -> DataFrame:
    """Assign an initial ``territory`` by splitting the points into equal-sized bands by longitude, then by latitude."""
    ranked_by_lon = add_global_row_number(points, ["longitude", "id"], "position")
    total = max(ranked_by_lon.count(), 1)

    def band_index(num_bands: int) -> Column:
        return F.expr(f"int((position - 1) * {num_bands} div {total})")

    with_lon_band = ranked_by_lon.withColumn(
        "column", band_index(num_bands=lon_bands)
    ).drop("position")
    # Each longitude band spans the same positions in both orderings, so the finer bands of the second subdivide it.
    ranked_by_lat = add_global_row_number(
        with_lon_band, ["column", "latitude", "id"], "position"
    )
    return ranked_by_lat.withColumn(
        "territory", band_index(num_bands=lon_bands * lat_bands)
    )


def _summarise_territories(assigned: DataFrame) -> list[Row]:
    """Collect each territory's sums, whether it has multiple distinct points, and the point farthest from its centre."""
    point = F.struct(*POINT_COLUMNS)
    summaries = assigned.groupBy("territory").agg(
        F.count("*").alias("n"),
        F.sum("squared_km").alias("squared_km"),
        *(
            F.sum(F.col(name).cast("decimal(18, 15)")).alias(name)
            for name in POINT_COLUMNS
        ),
        (F.min(point) != F.max(point)).alias("divisible"),
        F.max(F.struct("squared_km", point.alias("point")))["point"].alias("farthest"),
    )
    return sorted(summaries.collect())


def _compute_centroid(summary: Row) -> Centre:
    if not summary.divisible:
        return tuple(summary.farthest)
    return float(summary.latitude / summary.n), float(summary.longitude / summary.n)


def _squared_distance_km(a: Centre, b: Centre) -> float:
    return ((a[0] - b[0]) * KM_PER_DEGREE_LATITUDE) ** 2 + (
        (a[1] - b[1]) * KM_PER_DEGREE_LONGITUDE
    ) ** 2


def _update_centres(summaries: list[Row], wanted: int) -> list[Centre]:
    """Return the centroids. If there are fewer than ``wanted``, add the highest-cost territories' farthest points."""
    centres = dict.fromkeys(map(_compute_centroid, summaries))
    for row in sorted(summaries, key=lambda row: -round(row.squared_km, 6)):
        if row.divisible and len(centres) < wanted:
            centres[tuple(row.farthest)] = None
    return list(centres)
