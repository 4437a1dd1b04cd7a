"""Listing, summary and map queries over the full registry."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators import catalogue, maps, point_checks
from firmatlas.sources.inputs import read_input


def registry_sorted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry sorted by legal name and paginated."""
    return catalogue.build_directory(read_input(spark, data_dir, "registry"))


def company_detail_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each establishment's title, formatted CNPJ, address, precision label and map link."""
    return catalogue.build_detail_cards(read_input(spark, data_dir, "registry"))


def activity_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's distinct activities as autocomplete options."""
    return catalogue.build_activity_options(read_input(spark, data_dir, "registry"))


def top_activities_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent activities per city."""
    return catalogue.top_activities_by_city(read_input(spark, data_dir, "registry"))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute email, phone and coordinate coverage per city, per state and overall."""
    return catalogue.compute_coverage(read_input(spark, data_dir, "registry"))


def approx_distinct_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of locations, postcodes and companies per city."""
    return catalogue.estimate_distinct_counts(read_input(spark, data_dir, "registry"))


def approx_radius_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the search radii that cover 50%, 90% and nearly all of each city's establishments."""
    registry_df, centres_df = (
        read_input(spark, data_dir, name) for name in ("registry", "city_centres")
    )
    return point_checks.estimate_covering_radii(registry_df, centres_df)


def shared_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates shared by multiple establishments."""
    return maps.find_shared_locations(read_input(spark, data_dir, "registry"))


def city_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map viewport (bounding box and zoom level) for each city."""
    return maps.compute_city_viewports(read_input(spark, data_dir, "registry"))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments per grid cell at three resolutions, for maps too large for individual markers."""
    return maps.compute_grid_density(read_input(spark, data_dir, "registry"))


def business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each precisely geocoded establishment to its commercial cluster, if any."""
    return maps.cluster_commercial_areas(read_input(spark, data_dir, "registry"))
