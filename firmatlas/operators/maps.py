"""Map datasets derived from the registry: viewports, shared locations, grid density and commercial areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.addresses import build_address_key
from firmatlas.functions.points import (
    SPOTS_PER_DEGREE,
    cell_columns,
    is_approximate,
    is_located,
    is_pending,
    is_precise,
    spot_columns,
)
from firmatlas.functions.text import or_empty, or_null, squeeze
from firmatlas.operators.fills import apply_points
from firmatlas.operators.graph import connected_components
from firmatlas.operators.joins import lookup, with_size_stats
from firmatlas.operators.requests import lookup_cache
from firmatlas.operators.views import bounds, max_zoom
from firmatlas.settings import Level, GeocodingOrigin
from firmatlas.sources.scratch import pin

GRID_SIZES = (1, 10, 100)

# A commercial area consists of grid cells about 500 metres wide, each with at least this many precisely geocoded rows.
CLUSTER_CELLS_PER_DEGREE = 200
CLUSTER_MIN_ROWS = 3

_LOCATION_KEYS = ["spot_y", "spot_x"]
_CELL_KEYS = ["cell_y", "cell_x"]


def compute_city_viewports(registry: DataFrame) -> DataFrame:
    """Compute each city's point and distinct location counts, bounds of all and of precise points, and maximum zoom."""
    approximate = F.col("is_approximate")
    coordinates = F.col("latitude"), F.col("longitude")
    located = registry.where(is_located()).withColumns(
        {
            **spot_columns(),
            "cidade": or_empty("cidade"),
            "uf": or_empty("uf"),
            "is_approximate": is_approximate(),
        }
    )
    return located.groupBy("cidade", "uf").agg(
        F.count("*").alias("n_points"),
        F.count_if(approximate).alias("n_approximate"),
        F.count_distinct(*_LOCATION_KEYS).alias("n_spots"),
        *bounds(*coordinates),
        *bounds(
            *(F.when(~approximate, coordinate) for coordinate in coordinates),
            prefix="precise_",
        ),
        max_zoom(),
    )


def find_shared_locations(registry: DataFrame) -> DataFrame:
    """Return the locations shared by multiple rows, with the number of distinct addresses at each."""
    location_stats = (
        registry.where(is_located())
        .withColumns(spot_columns())
        .groupBy(_LOCATION_KEYS)
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.count_if(is_approximate()).alias("n_approximate"),
            F.count_distinct(squeeze("logradouro"), squeeze("numero")).alias(
                "n_addresses"
            ),
        )
    )
    return location_stats.where("n_rows > 1").select(
        "first_id",
        (F.col("spot_y") / SPOTS_PER_DEGREE).alias("latitude"),
        (F.col("spot_x") / SPOTS_PER_DEGREE).alias("longitude"),
        "n_rows",
        "n_approximate",
        "n_addresses",
    )


def refine_points(registry: DataFrame, cache: DataFrame) -> DataFrame:
    """Return rows whose point is missing or shared within their city, refined for display from the cache if possible."""
    # Wrapping city and state in a struct makes the join null-safe.
    located = registry.where(is_located()).withColumns(
        {**spot_columns(), "city": F.struct("cidade", "uf")}
    )
    join_keys = ["city", *_LOCATION_KEYS]
    shared_locations = with_size_stats(
        located.groupBy(join_keys).count().where("count > 1")
    )
    shared_rows = lookup(located, shared_locations, join_keys, "inner").select(
        *registry.columns, F.lit("shared").alias("reason")
    )
    missing_rows = registry.where(is_pending()).withColumn("reason", F.lit("missing"))

    cache_results = lookup_cache(
        shared_rows.unionByName(missing_rows).withColumn(
            "cache_key", build_address_key()
        ),
        cache,
    )
    metadata = {
        "geocoding_nivel": F.lit(Level.TEMPORARY),
        "geocoding_origem": F.lit(GeocodingOrigin.VIEW_LOOKUP),
    }
    return apply_points(cache_results, metadata).withColumn(
        "refined", F.col("cache_state") == "hit"
    )


def compute_grid_density(
    registry: DataFrame, grid_sizes: Sequence[int] = GRID_SIZES
) -> DataFrame:
    """Compute row counts and the most common activity per non-empty cell, for each grid size in cells per degree."""
    group_keys = ["cells_per_degree", *_CELL_KEYS]
    activity_counts = (
        registry.where(is_located())
        .withColumns({"activity": or_null("cnae_principal"), "precise": is_precise()})
        .withColumn("cells_per_degree", F.explode(F.lit(list(grid_sizes))))
        .withColumns(cell_columns(F.col("cells_per_degree")))
        .groupBy(*group_keys, "activity")
        .agg(F.count("*").alias("n"), F.count_if("precise").alias("n_precise"))
    )
    activity_sort_key = F.when(
        F.col("activity").isNotNull(), F.struct(-F.col("n"), "activity")
    )
    return activity_counts.groupBy(group_keys).agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_precise").alias("n_precise"),
        F.min(activity_sort_key)["activity"].alias("top_activity"),
    )


def cluster_commercial_areas(
    registry: DataFrame,
    cells_per_degree: int = CLUSTER_CELLS_PER_DEGREE,
    min_rows: int = CLUSTER_MIN_ROWS,
) -> DataFrame:
    """Assign each precise row to its cluster of adjacent dense cells, if any, identified by the cluster's lowest row id."""
    precise_rows = (
        registry.where(is_precise())
        .withColumns(cell_columns(cells_per_degree))
        .select("id", *_CELL_KEYS)
    )
    cell_counts = precise_rows.groupBy(_CELL_KEYS).agg(
        F.min("id").alias("node"), F.count("*").alias("n")
    )
    dense_cells = pin(cell_counts.where(F.col("n") >= min_rows))

    # Checking the cell to the east and the three to the north finds each adjacent pair exactly once.
    neighbour_cells = dense_cells.selectExpr(
        "node AS other",
        "stack(4, cell_y, cell_x + 1, cell_y + 1, cell_x - 1, cell_y + 1, cell_x, cell_y + 1, cell_x + 1)"
        " AS (cell_y, cell_x)",
    )
    components = connected_components(neighbour_cells.join(dense_cells, _CELL_KEYS))
    clustered_cells = dense_cells.join(components, "node", "left").withColumn(
        "cluster_id", F.coalesce("component", "node")
    )
    cluster_sizes = clustered_cells.groupBy("cluster_id").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_cells")
    )
    cluster_by_cell = with_size_stats(
        lookup(clustered_cells, cluster_sizes, "cluster_id").select(
            *_CELL_KEYS, *cluster_sizes.columns
        )
    )
    return lookup(precise_rows, cluster_by_cell, _CELL_KEYS).select(
        "id", *cluster_sizes.columns
    )
