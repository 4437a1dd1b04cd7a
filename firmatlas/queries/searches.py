"""Search queries and the tables, charts, maps and exports derived from their results."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.matching import Contact
from firmatlas.functions.points import in_cities
from firmatlas.operators import catalogue, search, views
from firmatlas.operators.search import RESULT_COLUMNS, SavedSearches
from firmatlas.plans import exporting, loading, searching, sql_access
from firmatlas.plans.runs import Run
from firmatlas.settings import REGION_CENTRE, TARGET_CITIES
from firmatlas.sources.inputs import read_input
from firmatlas.sources.schemas import TEXT_COLUMNS
from firmatlas.sources.warehouse import Warehouse

_SAMPLE_CALLS = """
    SELECT 1 AS call_no, * FROM radius_search(-23.4205, -51.9331, 15)
    UNION ALL SELECT 2, * FROM radius_search(-23.4205, -51.9331, 15, 500, '47')
    UNION ALL SELECT 3, * FROM radius_search(-23.4436, -51.876, 200, 5000, '')
    UNION ALL SELECT 4, * FROM radius_search(-23.485, -51.7917, 50, NULL, '4_1')"""


def _saved(spark: SparkSession, data_dir: str) -> tuple[SavedSearches, DataFrame]:
    return SavedSearches(read_input(spark, data_dir, "saved_searches")), read_input(
        spark, data_dir, "registry"
    )


def _build_search_views(spark: SparkSession, data_dir: str) -> DataFrame:
    searches, registry_df = _saved(spark, data_dir)
    return views.build_search_views(searches.results(registry_df), searches.valid)


def radius_search(
    spark: SparkSession,
    data_dir: str,
    centre: tuple[float, float] = REGION_CENTRE,
    radius_km: float = 15,
    limit: int | None = search.DEFAULT_LIMIT,
    activity: str | None = None,
) -> DataFrame:
    """Return the nearest establishments within ``radius_km`` of ``centre`` (the region's centre by default)."""
    return search.radius_search(
        read_input(spark, data_dir, "registry"), *centre, radius_km, limit, activity
    )


def radius_search_sql(
    spark: SparkSession, data_dir: str, statement: str = _SAMPLE_CALLS
) -> DataFrame:
    """Run SQL that calls ``radius_search``. The default makes four calls, with and without limit and activity."""
    return sql_access.run_sql(Warehouse.trial(spark, data_dir), statement)


def town_centre_businesses(
    spark: SparkSession, data_dir: str, radius_km: float = 1
) -> DataFrame:
    """Return all establishments in the stored registry within ``radius_km`` of each target city's centre."""
    registry_df = loading.prepare_registry(Run.trial(spark, data_dir)).rows
    centres_df = read_input(spark, data_dir, "city_centres").where(
        in_cities(TARGET_CITIES)
    )
    return search.find_rows_near_places(
        registry_df, centres_df.withColumnRenamed("cidade", "place"), radius_km
    )


def closest_establishments(
    spark: SparkSession,
    data_dir: str,
    activity: str | None = "47",
    count: int = 10,
    max_km: float = 200,
) -> DataFrame:
    """Find an activity's nearest precisely geocoded establishments per city centre (ten retailers by default)."""
    run = Run.trial(spark, data_dir)
    loading.prepare_registry(run)
    return searching.find_closest(
        run, read_input(spark, data_dir, "city_centres"), count, max_km, activity
    ).rows


def contact_text_filter(
    spark: SparkSession,
    data_dir: str,
    text: str = "Comércio",
    contact: Contact = Contact.BOTH,
) -> DataFrame:
    """Build a contact list from rows that contain ``text`` and have the required contact details."""
    return search.filter_contacts(
        read_input(spark, data_dir, "registry"), text, contact
    ).select("id", *TEXT_COLUMNS)


def radius_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest establishments matching each saved search's activity."""
    searches, registry_df = _saved(spark, data_dir)
    return searches.by_radius(registry_df).select(
        "search_id", "id", "cnpj", "distancia_km", "row_pos"
    )


def radius_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the establishments within each saved search's radius that match its activity code."""
    searches, registry_df = _saved(spark, data_dir)
    return searches.market_sizes(registry_df)


def city_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishments matching each saved search's city, state and activity."""
    searches, registry_df = _saved(spark, data_dir)
    return searches.by_city(registry_df).select("search_id", *RESULT_COLUMNS)


def search_city_then_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search by radius, falling back to a city search if nothing matches in the requested city."""
    return exporting.run_saved_searches(
        Run.trial(spark, data_dir), read_input(spark, data_dir, "saved_searches")
    ).rows


def search_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, contact counts and mean distance for each saved search."""
    searches, registry_df = _saved(spark, data_dir)
    return searches.key_figures(searches.results(registry_df))


def search_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of each saved search's filtered and sorted results."""
    pages_df = views.get_requested_pages(_build_search_views(spark, data_dir))
    return pages_df.select(
        "search_id", "row_pos", "id", "cnpj", "distancia_km", "view_rows"
    )


def search_top_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent activities in each saved search's view, with chart labels."""
    return views.get_top_activities(_build_search_views(spark, data_dir))


def search_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map markers for each saved search."""
    return views.build_map_markers(_build_search_views(spark, data_dir))


def search_map_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five activities for each saved search's map legend."""
    return views.build_map_legends(_build_search_views(spark, data_dir))


def search_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the initial map viewport (bounding box and zoom level) for each saved search."""
    searches, registry_df = _saved(spark, data_dir)
    markers_df = views.build_map_markers(
        views.build_search_views(searches.results(registry_df), searches.valid)
    )
    return views.compute_map_viewports(markers_df, searches.valid)


def resolve_search_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the city centre for each saved search and count the rows the search then returns."""
    input_dfs = (
        read_input(spark, data_dir, name)
        for name in ("saved_searches", "city_centres", "geocode_replies")
    )
    resolved_df = searching.resolve_centres(Run.trial(spark, data_dir), *input_dfs).rows
    results_df = SavedSearches(resolved_df).results(
        read_input(spark, data_dir, "registry")
    )
    counts_df = resolved_df.join(
        results_df.groupBy("search_id", "found_by").count(), "search_id", "left"
    )
    centre_columns = (
        "search_id",
        "request_text",
        "source",
        "found_latitude",
        "found_longitude",
        "filled",
    )
    return counts_df.selectExpr(
        *centre_columns, "coalesce(count, 0) AS n_rows", "found_by"
    )


def search_from_form(
    spark: SparkSession,
    data_dir: str,
    city: str = "Maringá",
    state: str = "PR",
    radius_km: float = searching.FORM_RADIUS_KM,
    limit: int = searching.FORM_LIMIT,
    activity: str | None = "47",
) -> DataFrame:
    """Run a single search from form input, by default for retailers in the region's largest city."""
    centres_df, responses_df = (
        read_input(spark, data_dir, name)
        for name in ("city_centres", "geocode_replies")
    )
    result = searching.search_city(
        Run.trial(spark, data_dir),
        centres_df,
        city,
        state,
        radius_km,
        limit,
        activity,
        responses_df,
    )
    return result.rows.select(
        "id", "row_pos", *RESULT_COLUMNS[1:], "distancia_km", "found_by"
    )


def export_search_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved search's results to CSV and return the rows read back from the files."""
    return exporting.export_searches(
        Run.trial(spark, data_dir), read_input(spark, data_dir, "saved_searches")
    ).rows


def activity_match_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities matching each search term, ignoring case and accents."""
    registry_df, searches_df = (
        read_input(spark, data_dir, name) for name in ("registry", "saved_searches")
    )
    return catalogue.resolve_terms(registry_df, searches_df)
